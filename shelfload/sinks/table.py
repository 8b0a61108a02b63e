"""Tables defined by a `TableSpec` and registered in the session catalog."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit
from pyspark.sql.types import StructField

from shelfload.functions.sql import quote_name, quote_text
from shelfload.sinks.folder import Folder, create_literal_df
from shelfload.sinks.layout import repartition_by_range
from shelfload.sinks.target import APPEND, validate_write_mode
from shelfload.spec import Field, TableSpec
from shelfload.storage import ScratchSpace, isolated_staging_options, path_exists

# Spark DDL rejects CLUSTER BY combined with PARTITIONED BY, so the clustering keys go in a table property. It stores
# their indexes among the non-partition columns, since Spark redacts properties containing strings such as 'url'.
_CLUSTER_PROPERTY = "shelfload.cluster_columns"
_LABEL_PREFIX = "label."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COLUMN_METADATA_SCHEMA = "column_name string, ordinal int, data_type string, is_partition_key boolean, cluster_rank int, has_default boolean"

# Partition values as strings, in partition key order.
Partition = tuple[str | None, ...]


def build_create_table_ddl(
    name: str, spec: TableSpec, location: str | None = None
) -> str:
    """Build the CREATE TABLE statement for `spec` and a qualified table name."""
    properties = {_LABEL_PREFIX + key: value for key, value in spec.labels.items()}
    data_columns = [column for column in spec.names if column not in spec.partition_by]
    properties[_CLUSTER_PROPERTY] = json.dumps(
        [data_columns.index(key) for key in spec.cluster_by]
    )
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(map(_build_column_ddl, spec.fields))})",
        "USING parquet",
    ]
    if spec.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(quote_name, spec.partition_by))})"
        )
    if location:
        clauses.append(f"LOCATION {quote_text(location)}")
    clauses += [
        f"COMMENT {quote_text(spec.description)}",
        f"TBLPROPERTIES ({_format_properties(properties)})",
    ]
    return "\n".join(clauses)


def _build_column_ddl(column: Field) -> str:
    default = f" DEFAULT {column.default}" if column.default else ""
    comment = f" COMMENT {quote_text(column.comment)}" if column.comment else ""
    return f"{quote_name(column.name)} {column.data_type}{default}{comment}"


def _parse_struct_field(column: StructField) -> Field:
    metadata = column.metadata
    return Field(
        column.name,
        column.dataType.simpleString(),
        metadata.get("CURRENT_DEFAULT"),
        metadata.get("comment"),
    )


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_text(key)} = {quote_text(value)}" for key, value in properties.items()
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _get_added_columns_folder(spark: SparkSession, location: str) -> Folder:
    """Return the sidecar folder that records added columns, for catalogs that do not persist across sessions."""
    schema = "place int, name string, data_type string, default string, comment string"
    return Folder(spark, f"{location.rstrip('/')}.added_columns", schema, "json")


@dataclass(frozen=True)
class Table:
    """A Parquet table. Writes resolve columns by name and preserve the spec's partitioning and clustering."""

    spark: SparkSession
    name: str
    spec: TableSpec

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        location: str | None = None,
    ) -> Table:
        """Create the table if it does not exist. An existing table keeps its data and definition."""
        if spark.catalog.tableExists(name):
            return cls.open(spark, name)
        if (
            location
            and (sidecar := _get_added_columns_folder(spark, location)).exists()
        ):
            added_fields = (
                Field(*row[1:]) for row in sidecar.read().orderBy("place").collect()
            )
            spec = spec.with_fields(
                *(column for column in added_fields if column.name not in spec.names)
            )
        spark.sql(build_create_table_ddl(name, spec, location))
        if location and spec.partition_by and path_exists(spark, location):
            spark.catalog.recoverPartitions(name)
        return cls(spark, name, spec)

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Table:
        """Open an existing table, building its spec from the catalog metadata."""
        metadata = _describe_table(spark, name)
        properties = metadata.get("table_properties", {})
        fields = tuple(map(_parse_struct_field, spark.table(name).schema))
        spec = TableSpec(
            fields=fields,
            partition_by=tuple(metadata.get("partition_columns", ())),
            cluster_by=tuple(
                fields[index].name
                for index in json.loads(properties.get(_CLUSTER_PROPERTY, "[]"))
            ),
            description=metadata.get("comment", ""),
            labels={
                key.removeprefix(_LABEL_PREFIX): value
                for key, value in properties.items()
                if key.startswith(_LABEL_PREFIX)
            },
        )
        return cls(spark, name, spec)

    def describe(self) -> DataFrame:
        """Return each column's ordinal, type, partitioning and clustering role, and whether it has a default."""
        cluster_ranks = {key: rank for rank, key in enumerate(self.spec.cluster_by, 1)}
        columns = [
            {
                "column_name": column.name,
                "ordinal": ordinal,
                "data_type": column.data_type,
                "is_partition_key": column.name in self.spec.partition_by,
                "cluster_rank": cluster_ranks.get(column.name),
                "has_default": column.default is not None,
            }
            for ordinal, column in enumerate(self.spec.fields, 1)
        ]
        return create_literal_df(self.spark, _COLUMN_METADATA_SCHEMA, columns)

    def add_columns(self, fields: Sequence[Field]) -> Table:
        """Add columns and return the updated table. The new columns are null in existing rows."""
        if not fields:
            return self
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(map(_build_column_ddl, fields))})"
        )
        records = [
            {**asdict(column), "place": index}
            for index, column in enumerate(fields, len(self.spec.fields))
        ]
        _get_added_columns_folder(
            self.spark, unquote(_describe_table(self.spark, self.name)["location"])
        ).record_all(records)
        return self.open(self.spark, self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from streams and other sessions."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        validate_write_mode(mode)
        return self.append(df) if mode == APPEND else self.overwrite(df)

    def append(self, df: DataFrame) -> int:
        """Append `df` without deduplicating. Missing columns get their defaults; unknown columns raise an error."""
        return self._insert("INTO", self._in_ranges(df))[0]

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows, keeping the table definition. Old data is removed only after the new data is written."""
        if self.spec.partition_by:
            return self.replace_partitions(df, also=self.partitions())
        if not self.read().inputFiles():
            return self.append(df)
        # Spark truncates an unpartitioned table before computing the new rows, so stage them first.
        with ScratchSpace(self.spark) as scratch:
            return self._insert("OVERWRITE", self._in_ranges(scratch.store(df)))[0]

    def replace_partitions(self, df: DataFrame, also: Iterable[Partition] = ()) -> int:
        """Overwrite the partitions present in `df` and drop any other partitions listed in `also`.

        New files are staged and swapped in at commit, so `df` may be derived from this table, and a
        failed write leaves the table unchanged.
        """
        if not self.spec.partition_by:
            raise ValueError(f"{self.name} has no partitions")
        row_count, written_partitions = self._insert("OVERWRITE", self._in_ranges(df))
        self.drop_partitions(set(also) - written_partitions)
        return row_count

    def delete_where(self, condition: Column) -> dict[Partition, int]:
        """Delete the rows matching `condition` and return the deleted row count for each affected partition.

        Only affected partitions are rewritten, and their old files are kept until the new ones are complete.
        """
        table_df = self.read()
        partition_col = array(
            *(col(quote_name(key)).cast("string") for key in self.spec.partition_by)
        )
        deleted_counts = {
            tuple(values): count
            for values, count in table_df.filter(condition)
            .groupBy(partition_col)
            .count()
            .collect()
        }
        remaining_df = table_df.filter(~coalesce(condition, lit(False)))
        if deleted_counts and self.spec.partition_by:
            is_affected = partition_col.isin(
                *(lit(list(values)).cast("array<string>") for values in deleted_counts)
            )
            self.replace_partitions(
                remaining_df.filter(is_affected), also=deleted_counts
            )
        elif deleted_counts:
            self.overwrite(remaining_df)
        return deleted_counts

    def replace_files(self, partitioned_df: DataFrame, rows_per_file: int) -> int:
        """Overwrite partitions like `replace_partitions`, for data that is already repartitioned for writing."""
        return self._insert(
            "OVERWRITE", partitioned_df, maxRecordsPerFile=str(rows_per_file)
        )[0]

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog."""
        if not self.spec.partition_by:
            return set()
        paths = [
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]
        partition_values = [
            [unquote(segment.split("=", 1)[1]) for segment in path.split("/")]
            for path in paths
        ]
        return {
            tuple(None if value == _NULL_PARTITION else value for value in values)
            for values in partition_values
        }

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions and delete their data."""
        clauses = [self._partition_clause(partition) for partition in partitions]
        if not clauses:
            return
        if _describe_table(self.spark, self.name)["type"] != "MANAGED":
            # Empty external partitions first: DROP only removes metadata, so a later append would restore their rows.
            nulls = ", ".join(
                "NULL" for name in self.spec.names if name not in self.spec.partition_by
            )
            for clause in clauses:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
                )
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)}")

    def _partition_clause(self, partition: Partition) -> str:
        key_values = zip(self.spec.partition_by, partition, strict=True)
        return f"PARTITION ({', '.join(f'{quote_name(key)} = {quote_text(value)}' for key, value in key_values)})"

    def _layout_keys(self, df: DataFrame) -> list[str]:
        return [
            key
            for key in (*self.spec.partition_by, *self.spec.cluster_by)
            if key in df.columns
        ]

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        return repartition_by_range(df, self._layout_keys(df))

    def _insert(
        self, insert_mode: str, partitioned_df: DataFrame, **options: str
    ) -> tuple[int, set[Partition]]:
        """Sort within partitions and insert, returning the row count and the table partitions written."""
        partition_sql = ", ".join(
            f"CAST({quote_name(key) if key in partitioned_df.columns else self._default(key)} AS STRING)"
            for key in self.spec.partition_by
        )
        # Observe after the shuffle so that range sampling and stage retries do not double-count rows.
        observation = Observation()
        df = partitioned_df.observe(
            observation,
            expr("count(*) AS rows"),
            expr(f"collect_set(array({partition_sql})) AS partitions"),
        )
        if sort_keys := self._layout_keys(partitioned_df):
            df = df.sortWithinPartitions(*map(quote_name, sort_keys))
        options_sql = _format_properties(
            {
                "partitionOverwriteMode": "dynamic",
                **isolated_staging_options(),
                **options,
            }
        )
        df.sparkSession.sql(
            f"INSERT {insert_mode} {self.name} WITH ({options_sql}) BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )
        metrics = observation.get
        return metrics["rows"], set(map(tuple, metrics["partitions"]))

    def _default(self, name: str) -> str:
        return (
            next(column.default for column in self.spec.fields if column.name == name)
            or "NULL"
        )

"""Sinks backed by a caller-specified Spark data source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from shelfload.functions.sql import quote_name
from shelfload.sinks.target import (
    APPEND,
    OVERWRITE,
    validate_write_mode,
    write_and_count,
)
from shelfload.spec import PRODUCTS, TableSpec

# The JSON writer truncates timestamps to milliseconds without this format.
MICROSECOND_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Option names and values defined by the cloud warehouse connector.
_DIRECT_WRITE_OPTIONS = {
    "writeMethod": "direct",
    "createDisposition": "CREATE_IF_NEEDED",
}
_WRITE_DISPOSITIONS = {APPEND: "WRITE_APPEND", OVERWRITE: "WRITE_TRUNCATE"}


@dataclass(frozen=True)
class Connector:
    """A batch data source defined by format and options. Use `try_write` to capture failures without raising."""

    format_name: str
    options: Mapping[str, str] = field(repr=False)

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        validate_write_mode(mode)
        return write_and_count(
            df,
            lambda output_df: output_df.write.format(self.format_name)
            .options(**self.options)
            .mode(mode)
            .save(),
        )

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return spark.read.options(**self.options).load(
            format=self.format_name, schema=schema
        )


@dataclass(frozen=True)
class WarehouseTable:
    """A remote warehouse table, written directly by the executors and created if needed.

    `format_name` is the name of the warehouse's Spark connector, whose JAR must be on the classpath.
    `options` holds credentials and any other connector settings.
    """

    spark: SparkSession
    format_name: str
    table: str
    spec: TableSpec = PRODUCTS
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        validate_write_mode(mode)
        write_options = {
            **_DIRECT_WRITE_OPTIONS,
            "writeDisposition": _WRITE_DISPOSITIONS[mode],
            **self._layout(),
        }
        return self._connector(write_options).write(self._conform(df), mode)

    def read(self) -> DataFrame:
        return self._connector({}).read(self.spark)

    def _connector(self, request_options: Mapping[str, str]) -> Connector:
        return Connector(
            self.format_name, {"table": self.table, **request_options, **self.options}
        )

    def _layout(self) -> dict[str, str]:
        """Return the partitioning and clustering options used if the write creates the table."""
        layout_columns = {
            "partitionField": self.spec.partition_by[:1],
            "clusteredFields": self.spec.cluster_by,
        }
        return {
            option: ",".join(columns)
            for option, columns in layout_columns.items()
            if columns
        }

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast and order columns to match the spec, so the first write creates the table with the right schema."""
        unknown_columns = [name for name in df.columns if name not in self.spec.names]
        if unknown_columns:
            raise ValueError(f"{self.table} has no columns {unknown_columns}")
        quoted_columns = {name: quote_name(name) for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(column.name, column.default or 'NULL')} AS {column.data_type})"
                f" AS {quote_name(column.name)}"
                for column in self.spec.fields
            )
        )

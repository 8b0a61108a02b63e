"""Storage location for a job's tables, side outputs and streaming checkpoints."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfload.functions.sql import to_catalog_identifier, quote_name, quote_text
from shelfload.session import is_local
from shelfload.sinks.folder import Folder
from shelfload.sinks.table import Table
from shelfload.spec import LONG, PRODUCTS, Field, TableSpec, get_lineage_fields
from shelfload.storage import new_folder_path, path_exists

QUARANTINE_SCHEMA = "seq bigint, raw string, reason string"


@dataclass(frozen=True)
class Workspace:
    """A directory on shared storage and the session catalog database located in it."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> Workspace:
        """Return a new, empty workspace in the cluster's shared directory."""
        root = new_folder_path(spark, label)
        return cls(spark, root, to_catalog_identifier(root.rsplit("/", 1)[1]))

    @classmethod
    def for_dataset(
        cls, spark: SparkSession, project_id: str, dataset_id: str
    ) -> Workspace:
        """Return the persistent workspace for a project's dataset, in the session's warehouse directory."""
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        if not is_local(spark) and re.fullmatch("file:.*/spark-warehouse", warehouse):
            raise ValueError(
                "set spark.sql.warehouse.dir to a folder that the whole cluster shares"
            )
        database = (
            f"{to_catalog_identifier(project_id)}__{to_catalog_identifier(dataset_id)}"
        )
        return cls(spark, f"{warehouse}/{database}", database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def folder(self, name: str, schema: str, file_format: str = "parquet") -> Folder:
        return Folder(self.spark, self.path(name), schema, file_format)

    def quarantine(self, name: str = "quarantine") -> Folder:
        """Return a folder for rejected records, holding their sequence number, raw text and rejection reason."""
        return self.folder(name, QUARANTINE_SCHEMA)

    def table(self, name: str, spec: TableSpec = PRODUCTS) -> Table:
        """Return the named table, creating it if it does not exist.

        Data files left at its location by an earlier session are registered with the table, so a
        workspace stays usable with a catalog that does not persist across sessions.
        """
        database = quote_name(self.database)
        name = to_catalog_identifier(name)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quote_text(self.path('tables'))}"
        )
        table_path = self.path(f"tables/{name}")
        location = table_path if path_exists(self.spark, table_path) else None
        return Table.create(
            self.spark, f"{database}.{quote_name(name)}", spec, location
        )

    def traced_table(
        self, name: str, spec: TableSpec = PRODUCTS, per: Sequence[str] = ()
    ) -> Table:
        """Like `table`, but with lineage columns. Any that are missing from an existing table are added."""

        def get_missing_fields(table_spec: TableSpec) -> list[Field]:
            return [
                column
                for column in get_lineage_fields(per)
                if column.name not in table_spec.names
            ]

        table = self.table(name, spec.with_fields(*get_missing_fields(spec)))
        if "seq" in table.spec.names and "seq" not in table.spec.names_of(LONG):
            raise ValueError(
                f"{table.name} has a field of its own named seq, so its rows cannot be traced"
            )
        return table.add_columns(get_missing_fields(table.spec))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table with `df` and return the table's contents."""
        spec = TableSpec(
            tuple(Field(column, data_type) for column, data_type in df.dtypes)
        )
        table = self.table(name, spec)
        table.overwrite(df)
        return table.read()

"""File-based sinks with an explicit schema, for quarantines, ledgers and dead letters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from shelfload.functions.instants import as_utc
from shelfload.sinks.target import APPEND, validate_write_mode, write_and_count
from shelfload.storage import list_names, isolated_staging_options, path_exists, touch

# Use a custom marker because many clusters disable Spark's _SUCCESS files.
_COMPLETION_MARKER = "_COMPLETE"


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small single-partition DataFrame in the JVM to avoid starting a Python worker."""
    rows_json = json.dumps(
        rows, default=lambda timestamp: as_utc(timestamp).isoformat()
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


@dataclass(frozen=True)
class Folder:
    """A directory of files with a shared schema. It needs no catalog and is created on the first write."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "parquet"

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def part(self, name: str) -> Folder:
        """Return a subfolder that can be overwritten independently and is included when reading this folder."""
        return replace(self, path=f"{self.path}/{name}")

    def mark_complete(self) -> None:
        touch(self.spark, f"{self.path}/{_COMPLETION_MARKER}")

    def last_complete_part(self, prefix: str) -> int | None:
        """Return the highest n for which subfolder `<prefix><n>` has a completion marker, or None."""
        part_ids = sorted(
            int(name.removeprefix(prefix))
            for name in list_names(self.spark, self.path, prefix)
        )
        completed_ids = (
            n
            for n in reversed(part_ids)
            if path_exists(self.spark, f"{self.path}/{prefix}{n}/{_COMPLETION_MARKER}")
        )
        return next(completed_ids, None)

    def empty(self) -> DataFrame:
        return create_literal_df(self.spark, self.schema, [])

    def read(self) -> DataFrame:
        """Read the folder recursively, returning an empty DataFrame if nothing has been written yet."""
        if not self.exists():
            return self.empty()
        return self.spark.read.load(
            self.path, self.file_format, self.schema, recursiveFileLookup=True
        )

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        """Write the columns of `df` listed in the folder's schema and return the row count."""
        validate_write_mode(mode)
        columns = StructType.fromDDL(self.schema).fieldNames()
        return write_and_count(
            df.select(*columns), lambda output_df: self._save(output_df, mode)
        )

    def record(self, **values: object) -> None:
        """Atomically append one row as a single file."""
        self.record_all([values])

    def record_all(self, rows: Sequence[Mapping[str, object]]) -> None:
        self._save(create_literal_df(self.spark, self.schema, rows), APPEND)

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.save(self.path, self.file_format, mode, **isolated_staging_options())

"""A keyed table maintained incrementally by a streaming aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from shelfload.sinks.folder import Folder
from shelfload.sinks.target import OVERWRITE
from shelfload.streaming.runner import process_available_batches
from shelfload.workspace import Workspace


class LiveTable:
    """A merge-on-read table: micro-batches write only changed rows, and `read` returns the latest row per key.

    Write cost therefore scales with the changes rather than the table size. Every `snapshot_every`
    micro-batches a full snapshot is written instead, which limits the directories that a read must merge.
    """

    def __init__(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        workspace: Workspace,
        name: str,
        snapshot_every: int = 50,
    ) -> None:
        self._updates = updates
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._pieces = workspace.folder(
            f"{name}/pieces", f"{updates.schema.toDDL()}, piece_id bigint"
        )
        self._checkpoint = workspace.path(f"{name}/checkpoint")

    def refresh(self, max_pieces: int | None = None) -> int:
        """Process data that has arrived since the last call, up to `max_pieces` micro-batches."""
        return process_available_batches(
            self._updates, self._publish, self._checkpoint, max_pieces, mode="update"
        )

    def read(self) -> DataFrame:
        """Return the table as of the last fully written micro-batch."""
        return self._newest(
            self._rows_up_to(self._pieces.last_complete_part("piece_"))
        ).drop("piece_id")

    def _publish(self, changes_df: DataFrame, batch_id: int) -> None:
        output_df = changes_df.withColumn("piece_id", lit(batch_id).cast("bigint"))
        if batch_id and batch_id % self._snapshot_every == 0:
            output_df = self._newest(
                output_df.unionByName(self._rows_up_to(batch_id - 1))
            )
        self._piece(batch_id).write(output_df, OVERWRITE)
        self._piece(batch_id).mark_complete()

    def _piece(self, batch_id: int) -> Folder:
        return self._pieces.part(f"piece_{batch_id}")

    def _rows_up_to(self, batch_id: int | None) -> DataFrame:
        """Read the latest snapshot and subsequent changes, up to and including `batch_id`."""
        if batch_id is None:
            return self._pieces.empty()
        paths = [
            self._piece(n).path
            for n in range(batch_id - batch_id % self._snapshot_every, batch_id + 1)
        ]
        return self._pieces.spark.read.schema(self._pieces.schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in self._keys]
        latest_df = df.groupBy(*self._keys).agg(
            max_by(struct(*value_columns), "piece_id").alias("_row")
        )
        return latest_df.select(*self._keys, "_row.*").select(*df.columns)

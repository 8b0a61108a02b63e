"""Live views of running loads, from log lines that arrive late, twice or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lag, unix_micros

from shelfload.analytics.runs import FAILED, RECORDS_LOADED, SUCCEEDED
from shelfload.functions.instants import MICROS_PER_SECOND, epoch_bucket
from shelfload.streaming.deduplicate import deduplicate_stream
from shelfload.streaming.live_table import LiveTable
from shelfload.workspace import Workspace


def _batches(log: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(
        log.select("run_id", "batch_no", "status", "records_read", *columns),
        ["run_id", "batch_no"],
    )


def track_run_statuses(
    log: DataFrame, runs: DataFrame, workspace: Workspace, name: str = "run_statuses"
) -> LiveTable:
    """Each run's counts so far, its last batch, and whether it has reached its limit. `runs` is static."""
    counts = (
        _batches(log)
        .groupBy("run_id")
        .agg(
            expr(f"count_if({SUCCEEDED}) AS ok_batches"),
            expr(f"count_if({FAILED}) AS failed_batches"),
            expr(f"sum({RECORDS_LOADED}) AS total_records"),
            expr("max(batch_no) AS last_batch_no"),
            expr("max_by(status, batch_no) AS last_status"),
        )
    )
    statuses = counts.join(
        runs.select("run_id", "target_table", "max_batches"), "run_id", "left"
    ).selectExpr(
        "run_id",
        "target_table",
        *counts.columns[1:],
        "coalesce(max_batches > 0 AND ok_batches >= max_batches, false) AS limit_reached",
    )
    return LiveTable(statuses, ["run_id"], workspace, name)


class ActivitySessions:
    """Each run's spells of activity: a spell ends where no batch is logged for more than `gap_seconds`.

    The stream sums batches into time cells as wide as the gap, so a cell never holds two spells, and
    `read` joins neighbouring cells. A late line just updates its cell, and may thereby join two spells.
    Session windows could only do that by emitting all spells after every piece.
    """

    def __init__(
        self,
        log: DataFrame,
        workspace: Workspace,
        name: str = "activity",
        gap_seconds: float = 300,
    ) -> None:
        self._gap = round(gap_seconds * MICROS_PER_SECOND)
        if self._gap < 1:
            raise ValueError(f"gap_seconds must be positive, not {gap_seconds}")
        cells = (
            _batches(log, "logged_at")
            .groupBy("run_id", epoch_bucket("logged_at", self._gap).alias("cell"))
            .agg(
                expr("min(logged_at) AS first_at"),
                expr("max(logged_at) AS last_at"),
                expr("count(*) AS batches"),
                expr(f"count_if({FAILED}) AS failures"),
                expr(f"sum({RECORDS_LOADED}) AS records"),
            )
        )
        # Cells of another width could not be mixed with the stored ones, so the width is part of the name.
        self._cells = LiveTable(
            cells, ["run_id", "cell"], workspace, f"{name}/gap_{self._gap}us"
        )

    def refresh(self, max_pieces: int | None = None) -> int:
        return self._cells.refresh(max_pieces)

    def read(self) -> DataFrame:
        """One row per spell. The window here sees a run's cells, which its duration bounds, not its batches."""
        in_time = Window.partitionBy("run_id").orderBy("cell")
        pause = unix_micros("first_at") - unix_micros(lag("last_at").over(in_time))
        cells = self._cells.read().withColumn("after_pause", pause > self._gap)
        return (
            cells.withColumn("spell", count_if("after_pause").over(in_time))
            .groupBy("run_id", "spell")
            .agg(
                F.min("first_at").alias("first_logged_at"),
                F.max("last_at").alias("last_logged_at"),
                F.sum("batches").alias("batch_count"),
                F.sum("failures").alias("failed_batches"),
                F.sum("records").alias("total_records"),
            )
            .drop("spell")
        )

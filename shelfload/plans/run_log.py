"""Log ingestion runs and their batches to a workspace.

The log uses the layout of the standard `ingest_runs` and `batch_log` tables, so any run history report
can read directly from a workspace directory.
"""

from __future__ import annotations

import secrets
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros

from shelfload.functions.instants import MICROS_PER_SECOND, timestamp_literal
from shelfload.plans.policy import BatchPolicy
from shelfload.plans.records import Commit
from shelfload.sources.tables import BATCH_LOG_SCHEMA, RUNS_SCHEMA
from shelfload.storage import make_folder
from shelfload.workspace import Workspace


class RunLog:
    """Log writer for a single run. The run ID is random, so concurrent runs need no coordination."""

    def __init__(self, workspace: Workspace, started_at: datetime) -> None:
        self.run_id = secrets.randbits(63)
        self._started_at = started_at
        self._logged, self._elapsed_s = 0, 0.0
        self._runs = workspace.folder("ingest_runs.parquet", RUNS_SCHEMA)
        self._batches = workspace.folder("batch_log.parquet", BATCH_LOG_SCHEMA)

    def start(
        self, config_name: str | None, target_table: str, policy: BatchPolicy
    ) -> None:
        """Record the settings before processing, so a run that crashes early still appears, with no batches."""
        make_folder(self._batches.spark, self._batches.path)
        self._runs.record(
            run_id=self.run_id,
            config_name=config_name,
            target_table=target_table,
            batch_size=policy.batch_size,
            max_batches=policy.max_batches,
            started_at=self._started_at,
        )

    def add(self, commit: Commit, ledger: DataFrame) -> None:
        """Log the batches of the latest commit. They share one write, so its duration is split evenly among them."""
        batch_count = commit.ok_batches + commit.failed_batches
        batch_position = col("batch_id") - (commit.last_batch - batch_count)
        elapsed_s = self._elapsed_s + (commit.elapsed_s - self._elapsed_s) * (
            batch_position / batch_count
        )
        logged_at_micros = unix_micros(timestamp_literal(self._started_at)) + floor(
            elapsed_s * MICROS_PER_SECOND
        )
        log_cols = {
            "run_id": lit(self.run_id).cast("bigint"),
            "batch_no": self._logged + batch_position - 1,
            "elapsed_s": elapsed_s,
            "logged_at": timestamp_micros(logged_at_micros),
        }
        self._batches.write(ledger.withColumns(log_cols))
        self._logged, self._elapsed_s = self._logged + batch_count, commit.elapsed_s

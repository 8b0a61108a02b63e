"""Ingestion entry point: run a load configured by five settings and report its statistics."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from shelfload.functions.instants import as_utc, utc_now
from shelfload.functions.sql import to_catalog_identifier
from shelfload.operators.batching import DEFAULT_BATCH_SIZE
from shelfload.operators.typed import records_as_lines
from shelfload.plans.batched import BatchedLoad
from shelfload.plans.file_source import FileSource
from shelfload.plans.policy import BatchPolicy
from shelfload.plans.records import Commit, RunRecords
from shelfload.plans.run_log import RunLog
from shelfload.sinks.table import Table
from shelfload.sinks.target import DeclaredTarget
from shelfload.sources.json_lines import LineFiles
from shelfload.sources.loaded_files import LoadedFiles
from shelfload.spec import PRODUCTS, TableSpec
from shelfload.workspace import Workspace

DEFAULT_DATASET = "catalog"
DEFAULT_TABLE = "products"
REPORT_SCHEMA = (
    "target string, total_records bigint, total_batches bigint, failed_batches bigint, records_written bigint,"
    " records_rejected bigint, execution_time double, avg_rate double"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Run statistics. `total_batches` counts only successful batches, and `total_records` all lines in them."""

    target: str
    total_records: int = 0
    total_batches: int = 0
    failed_batches: int = 0
    records_written: int = 0
    records_rejected: int = 0
    execution_time: float = 0.0
    avg_rate: float = 0.0
    commits: int = field(default=0, compare=False)
    load_name: str = field(default="", compare=False)

    def after(self, commit: Commit) -> RunReport:
        """Return a copy of this report updated with the metrics from `commit`."""
        total_records = self.total_records + commit.ok_records
        return replace(
            self,
            total_records=total_records,
            total_batches=self.total_batches + commit.ok_batches,
            failed_batches=self.failed_batches + commit.failed_batches,
            records_written=self.records_written + commit.records_written,
            records_rejected=self.records_rejected + commit.records_rejected,
            execution_time=commit.elapsed_s,
            avg_rate=total_records / commit.elapsed_s if commit.elapsed_s > 0 else 0.0,
            commits=self.commits + 1,
        )

    @property
    def success_pct(self) -> float | None:
        """The percentage of attempted batches that succeeded, or None if none were attempted."""
        attempted_batches = self.total_batches + self.failed_batches
        return (
            100 * self.total_batches / attempted_batches if attempted_batches else None
        )


def qualified_name(project_id: str, dataset_id: str, table_id: str) -> str:
    if not (project_id and dataset_id and table_id):
        raise ValueError("the project, dataset and table ids must not be empty")
    return f"{project_id}.{dataset_id}.{table_id}"


def run_ingest(
    source: DataFrame | LineFiles,
    project_id: str,
    dataset_id: str = DEFAULT_DATASET,
    table_id: str = DEFAULT_TABLE,
    batch_size: int = DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    *,
    id_column: str | None = None,
    keep_undeclared: bool = False,
    batches_per_write: int | None = None,
    load_name: str | None = None,
    on_progress: Callable[[RunReport], None] | None = None,
    config: str | None = None,
    workspace: Workspace | None = None,
    target: DeclaredTarget | None = None,
    loaded_at: datetime | None = None,
    clock: Callable[[], float] = time.monotonic,
    spec: TableSpec = PRODUCTS,
) -> RunReport:
    """Append a source to the product table in incremental commits, creating the table if needed.

    The source is a DataFrame of JSON lines (`seq`, `raw`), the files of one source, or typed records ordered
    by a unique `id_column`. See `BatchPolicy` for the batch settings and `keep_undeclared`. After each
    commit, the cumulative report is logged and passed to `on_progress`. Reusing an earlier `load_name`
    resumes that load, and the report covers only the current run. `load_name` defaults to the run ID.

    The table, the run log, and the load's ledger, quarantine, samples and dead letters are stored in the
    dataset's workspace; `config` identifies the source in the log. `target` overrides the destination, for
    example with a remote warehouse. Failed batches are reported without raising, even if all of them fail.
    An unreadable source raises, and earlier commits are preserved.
    """
    target_name = qualified_name(project_id, dataset_id, table_id)
    policy = BatchPolicy(
        batch_size,
        max_batches,
        keep_failed=True,
        batches_per_write=batches_per_write,
        keep_undeclared=keep_undeclared,
    )
    if keep_undeclared and not isinstance(target, Table | None):
        raise ValueError("only a table in the session's catalog can gain columns")
    loaded_at = as_utc(loaded_at or utc_now())
    spark = source.spark if isinstance(source, LineFiles) else source.sparkSession
    workspace = workspace or Workspace.for_dataset(spark, project_id, dataset_id)
    run_log = RunLog(workspace, loaded_at)
    load_name = load_name or str(run_log.run_id)
    loaded_files = LoadedFiles(workspace, table_id if target is None else target_name)
    target = target or workspace.traced_table(table_id, spec)
    load = BatchedLoad(
        target, records_of(workspace, load_name), policy, loaded_at, spec, clock
    )
    run_log.start(config, target_name, policy)
    logger.info(
        "Run %d of load %s started: %s into %s",
        run_log.run_id,
        load_name,
        policy,
        target_name,
    )

    if isinstance(source, LineFiles):
        source = FileSource(source, loaded_files)
    elif id_column:
        source = _ensure_unique_order(
            records_as_lines(source, id_column, spec), id_column
        )
    report = RunReport(target_name, load_name=load_name)
    for commit, ledger in load.commits(source):
        run_log.add(commit, ledger)
        report = report.after(commit)
        logger.info(
            "Commit %d %s: %s",
            commit.commit_no,
            "was refused" if commit.error else "ended",
            report,
        )
        if on_progress:
            on_progress(report)
    if report.failed_batches or report.records_rejected:
        logger.warning(
            "%d batches failed and %d lines were rejected",
            report.failed_batches,
            report.records_rejected,
        )
    return report if report.commits else replace(report, execution_time=load.elapsed())


def records_of(workspace: Workspace, load_name: str) -> RunRecords:
    """Return the ledger, quarantine, sample and dead-letter stores that `run_ingest` uses for a load."""
    return RunRecords.under(workspace, f"runs/{to_catalog_identifier(load_name)}")


def _ensure_unique_order(lines: DataFrame, id_column: str) -> DataFrame:
    row_count, distinct_count = lines.agg(count("*"), count_distinct("seq")).first()
    if distinct_count < row_count:
        raise ValueError(
            f"{id_column} is not a unique integer, so it cannot order batches; use load_records"
        )
    return lines

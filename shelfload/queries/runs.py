"""Metrics and diagnostics for past runs, computed from `batch_log` and `ingest_runs`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfload.analytics import incidents, runs
from shelfload.models.batch_time import fit_batch_times
from shelfload.sources.tables import read_batch_log, read_runs


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final record and batch counts for each run."""
    return runs.summarize_runs(
        read_batch_log(spark, data_dir), read_runs(spark, data_dir)
    )


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of successful batches for each run."""
    return runs.success_rates(
        read_batch_log(spark, data_dir), read_runs(spark, data_dir)
    )


def throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elapsed seconds and records per second for each run."""
    return runs.run_throughput(read_batch_log(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of loaded records after each successful batch."""
    return runs.cumulative_records(read_batch_log(spark, data_dir))


def progress_checkpoints(
    spark: SparkSession, data_dir: str, every: int = 10
) -> DataFrame:
    """Return each run's progress whenever its successful batch count is a multiple of `every`."""
    return runs.progress_reports(
        read_batch_log(spark, data_dir), read_runs(spark, data_dir), every
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive failed batches and the number of records lost in each."""
    return incidents.outages(read_batch_log(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed batches by target and error message to show which errors lose the most records."""
    return incidents.failures_by_cause(
        read_batch_log(spark, data_dir), read_runs(spark, data_dir)
    )


def batch_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the batch log for gaps, duplicates and inconsistencies that could distort derived metrics."""
    return incidents.audit_log(
        read_batch_log(spark, data_dir), read_runs(spark, data_dir)
    )


def slow_batches(spark: SparkSession, data_dir: str, factor: float = 5) -> DataFrame:
    """Return batches that took more than `factor` times their run's typical batch duration."""
    return incidents.stalled_batches(read_batch_log(spark, data_dir), factor)


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each target's per-batch overhead and per-record cost, for tuning the batch size."""
    return fit_batch_times(read_batch_log(spark, data_dir), read_runs(spark, data_dir))

"""Run statistics derived from a batch log.

The log has one entry per batch, keyed by `run_id` and `batch_no`. Duplicate entries are counted once.
Any status other than 'ok' is a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from shelfload.functions.numbers import percentage
from shelfload.operators.batching import OK
from shelfload.operators.running import add_running_sums

SUCCEEDED = f"status = '{OK}'"
FAILED = f"status != '{OK}'"
RECORDS_LOADED = f"IF({SUCCEEDED}, records_read, 0)"

_FINITE_ELAPSED = "IF(abs(elapsed_s) < double('Infinity'), elapsed_s, NULL)"


def deduplicate_batch_log(log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per batch, with its key and `columns`. Only those columns are read and shuffled."""
    return log.select("run_id", "batch_no", *columns).distinct()


def batch_total_aggs() -> list[Column]:
    """Return aggregate expressions for a run's totals over its batches. `total_records` includes rejected records."""
    return [
        expr(f"coalesce(sum({RECORDS_LOADED}), 0) AS total_records"),
        expr(f"count_if({SUCCEEDED}) AS total_batches"),
        expr(f"count_if({FAILED}) AS failed_batches"),
        expr(
            f"coalesce(sum(IF({SUCCEEDED}, records_read - zeroifnull(records_rejected), 0)), 0) AS records_written"
        ),
        expr("coalesce(sum(records_rejected), 0) AS records_rejected"),
    ]


def summarize_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the totals for every run in either input. All counts are 0 for a run with no log entries."""
    totals = (
        deduplicate_batch_log(log, "status", "records_read", "records_rejected")
        .groupBy("run_id")
        .agg(*batch_total_aggs())
    )
    return (
        runs.select("run_id", "target_table").join(totals, "run_id", "full").fillna(0)
    )


def success_rates(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the percentage of successful batches for each run.

    `net_success_pct` is the legacy metric, (successes - failures) / successes. It can be negative.
    """
    counts = (
        deduplicate_batch_log(log, "status")
        .groupBy("run_id")
        .agg(
            expr(f"count_if({SUCCEEDED}) AS ok_batches"),
            expr(f"count_if({FAILED}) AS failed_batches"),
        )
    )
    all_runs = runs.select("run_id").join(counts, "run_id", "full").fillna(0)
    return all_runs.selectExpr(
        "*",
        f"{percentage('ok_batches', 'ok_batches + failed_batches')} AS success_pct",
        f"{percentage('ok_batches - failed_batches', 'ok_batches')} AS net_success_pct",
    )


def run_throughput(log: DataFrame) -> DataFrame:
    """Compute each run's elapsed seconds and records per second. The rate is 0 if no time elapsed."""
    totals = (
        deduplicate_batch_log(log, "status", "records_read", "elapsed_s")
        .groupBy("run_id")
        .agg(
            expr(f"sum({RECORDS_LOADED}) AS total_records"),
            expr(f"coalesce(max({_FINITE_ELAPSED}), 0D) AS execution_time"),
        )
    )
    return totals.selectExpr(
        "*", "IF(execution_time > 0, total_records / execution_time, 0D) AS avg_rate"
    )


def cumulative_records(log: DataFrame) -> DataFrame:
    """Return each successful batch with the running totals of successful batches and their records in its run."""
    successes = deduplicate_batch_log(log.filter(SUCCEEDED), "records_read")
    sum_exprs = {"success_no": "1", "total_so_far": "records_read"}
    running_totals = add_running_sums(successes, ["run_id"], "batch_no", sum_exprs)
    return running_totals.select(
        "run_id", "batch_no", "success_no", "records_read", "total_so_far"
    )


def progress_reports(log: DataFrame, runs: DataFrame, every: int = 10) -> DataFrame:
    """Return running totals after each full batch where the run's success count is a multiple of `every`.

    Reports can therefore occur at 0 successes and repeat after a failure. Partial batches never produce one.
    """
    if every < 1:
        raise ValueError(f"every must be at least 1, not {every}")
    sum_exprs = {
        "ok_batches": f"int({SUCCEEDED})",
        "failed_batches": f"int({FAILED})",
        "total_records": RECORDS_LOADED,
    }
    batches = deduplicate_batch_log(log, "status", "records_read", "elapsed_s")
    running_totals = add_running_sums(batches, ["run_id"], "batch_no", sum_exprs)
    candidates = running_totals.filter(f"pmod(ok_batches, {every}) = 0").join(
        runs.select("run_id", "batch_size"), "run_id"
    )
    rate = f"CASE WHEN {_FINITE_ELAPSED} > 0 THEN total_records / elapsed_s WHEN {_FINITE_ELAPSED} <= 0 THEN 0D END"
    return candidates.filter("records_read >= batch_size").selectExpr(
        "run_id", "batch_no", *sum_exprs, f"{rate} AS rate"
    )


def batch_durations(log: DataFrame, *columns: str) -> DataFrame:
    """Compute `duration_us`, the time since the previous batch, for each batch whose predecessor is logged.

    Each entry is also emitted as the next batch's start time, so a single aggregation by batch deduplicates
    entries and pairs the timestamps. Using `lag` would send an entire run to one task.
    """
    end_times = log.select(
        "run_id", "batch_no", *columns, unix_micros("logged_at").alias("end_us")
    )
    start_times = log.selectExpr(
        "run_id",
        "try_add(batch_no, 1) AS batch_no",
        "unix_micros(logged_at) AS start_us",
    )
    return (
        end_times.unionByName(start_times, allowMissingColumns=True)
        .groupBy("run_id", "batch_no")
        .agg(
            *(F.max(name).alias(name) for name in columns),
            expr("max(end_us) - max(start_us) AS duration_us"),
        )
        .filter("duration_us IS NOT NULL")
    )

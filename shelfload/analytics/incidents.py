"""Incident reports for past runs: outages, failure causes, stalled batches and log inconsistencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shelfload.analytics.runs import (
    FAILED,
    SUCCEEDED,
    batch_durations,
    deduplicate_batch_log,
)
from shelfload.functions.instants import MICROS_PER_SECOND
from shelfload.functions.text import error_signature
from shelfload.operators.lookup import lookup_join
from shelfload.operators.median import middle_values
from shelfload.operators.running import add_running_sums
from shelfload.storage import materialize


def outages(log: DataFrame) -> DataFrame:
    """Find ranges of consecutively numbered failed batches, and flag whether the run later recovered."""
    failures = deduplicate_batch_log(log.filter(FAILED), "records_read", "logged_at")
    ranked = add_running_sums(failures, ["run_id"], "batch_no", {"failure_no": "1"})
    # Gaps and islands: both numbers increase by one across consecutive failures, so their difference is constant.
    failure_ranges = ranked.groupBy(
        "run_id", expr("batch_no - failure_no AS stretch")
    ).agg(
        F.min("batch_no").alias("first_batch_no"),
        F.max("batch_no").alias("last_batch_no"),
        F.sum("records_read").alias("records_lost"),
        F.min("logged_at").alias("first_failed_at"),
    )
    last_success = (
        log.filter(SUCCEEDED)
        .groupBy("run_id")
        .agg(F.max("batch_no").alias("last_success"))
    )
    return lookup_join(failure_ranges, last_success, ["run_id"]).selectExpr(
        "* EXCEPT (stretch, last_success)",
        "coalesce(last_success > last_batch_no, false) AS recovered",
    )


def failures_by_cause(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Count failed batches and lost records by target table, status and error signature."""
    failures = deduplicate_batch_log(
        log.filter(FAILED).withColumn("cause", error_signature("error")),
        "status",
        "cause",
        "records_read",
        "logged_at",
    )
    per_run = failures.groupBy("run_id", "status", "cause").agg(
        count("*").alias("batches"),
        F.sum("records_read").alias("records"),
        F.max("logged_at").alias("seen_at"),
    )
    return (
        per_run.join(runs.select("run_id", "target_table"), "run_id", "left")
        .groupBy("target_table", "status", "cause")
        .agg(
            F.sum("batches").alias("batch_count"),
            count("*").alias("run_count"),
            F.sum("records").alias("records_lost"),
            F.max("seen_at").alias("last_seen_at"),
        )
    )


def audit_log(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Report inconsistencies within the log or against the run settings, one row per run and finding."""
    batches = log.groupBy("run_id", "batch_no", "status").count()
    per_run = batches.groupBy("run_id").agg(
        expr("count(*) AS batches"),
        expr("sum(count) - count(*) AS repeated"),
        expr("max(batch_no) - count_if(batch_no >= 0) + 1 AS missing"),
        expr(f"count_if({SUCCEEDED}) AS successes"),
    )
    settings = runs.selectExpr("run_id", "max_batches", "true AS known")
    finding_counts = settings.join(per_run, "run_id", "full").selectExpr(
        "run_id",
        "IF(batches IS NULL, 1L, 0L) AS no_log",
        "IF(known, 0L, batches) AS unknown_run",
        "missing AS missing_batches",
        "repeated AS repeated_lines",
        "IF(max_batches > 0, successes - max_batches, 0L) AS over_limit",
    )
    return finding_counts.unpivot("run_id", None, "finding", "amount").filter(
        "amount > 0"
    )


def stalled_batches(log: DataFrame, factor: float = 5) -> DataFrame:
    """Return batches that took more than `factor` times their run's (lower) median duration."""
    durations = materialize(batch_durations(log, "status"))
    medians = middle_values(durations, ["run_id"], "duration_us").filter(
        "low_middle > 0"
    )
    with_median = lookup_join(
        durations, medians.select("run_id", "low_middle"), ["run_id"], "inner"
    )
    return with_median.filter(
        col("duration_us") > col("low_middle") * factor
    ).selectExpr(
        "run_id",
        "batch_no",
        "status",
        f"duration_us / {MICROS_PER_SECOND} AS duration_s",
        f"low_middle / {MICROS_PER_SECOND} AS median_s",
    )

"""Model batch duration for each target table as a fixed overhead plus a time per record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfload.analytics.runs import SUCCEEDED, batch_durations
from shelfload.functions.instants import MICROS_PER_SECOND
from shelfload.operators.batching import DEFAULT_BATCH_SIZE


def fit_batch_times(
    log: DataFrame, runs: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Fit a linear regression of duration in seconds on record count for each target table's successful batches.

    `default_batch_s` is the predicted duration at `batch_size`. Estimates are null if a target's batch size never varies.
    """
    batches = batch_durations(log, "status", "records_read").filter(SUCCEEDED)
    regression_args = f"duration_us / {MICROS_PER_SECOND}, records_read"
    has_varying_sizes = "min(records_read) < max(records_read)"
    coefficients = (
        batches.join(runs.select("run_id", "target_table"), "run_id")
        .groupBy("target_table")
        .agg(
            expr("count(*) AS batch_count"),
            expr(
                f"IF({has_varying_sizes}, regr_intercept({regression_args}), NULL) AS overhead_s"
            ),
            expr(
                f"IF({has_varying_sizes}, regr_slope({regression_args}), NULL) AS seconds_per_record"
            ),
        )
    )
    return coefficients.selectExpr(
        "*", f"overhead_s + seconds_per_record * {batch_size} AS default_batch_s"
    )

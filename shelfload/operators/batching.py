"""Assign a `batch_id` to each line and track batches in a ledger with one row per batch.

`run_keys` lists the columns that identify independent runs, such as a source's configuration and
split. If it is empty, the whole input is treated as one run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log1p,
    shiftright,
    try_subtract,
    when,
)

from shelfload.operators.lookup import lookup_join
from shelfload.operators.running import Bounds, add_row_numbers, add_running_sums

DEFAULT_BATCH_SIZE = 10_000

OK = "ok"
EMPTY = "empty"
WRITE_FAILED = "write_failed"
ERROR = "error"

_BATCHES_PER_BUCKET = 64


def validate_batch_settings(batch_size: int, max_batches: int | None = None) -> None:
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    if max_batches is not None and max_batches < 0:
        raise ValueError(f"max_batches must not be negative, not {max_batches}")


def assign_batches(
    lines: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    run_keys: Sequence[str] = (),
    start_seq: int | None = None,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Add zero-based `line_no` and `batch_id` columns in `seq` order. A run's last batch may be partial.

    For a single run with contiguous `seq` values, pass the first one as `start_seq` to skip row numbering.
    Otherwise, passing the `bounds` of `seq` saves one scan of the input.
    """
    validate_batch_settings(batch_size)
    if start_seq is None:
        numbered_df = add_row_numbers(lines, run_keys, "seq", "line_no", bounds)
    else:
        numbered_df = lines.withColumn("line_no", col("seq") - start_seq)
    return numbered_df.withColumn("batch_id", expr(f"line_no div {batch_size}"))


@dataclass(frozen=True)
class BatchRanges:
    """Batch membership, stored in `rows` as inclusive ranges from `first_seq` to `last_seq`.

    With about one row per batch instead of one per line, it is usually small enough to broadcast, which
    avoids shuffling wide rows. Ranges are split at `seq` bucket boundaries (`_span`), turning the range
    join into an equi-join that compares each line with only the few batches in its bucket.
    """

    rows: DataFrame
    per: Sequence[str]
    span_bits: int

    def join(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Join each line to the range that contains its `seq`."""
        bucketed_df = lines.withColumn("_span", _span(self.span_bits))
        joined_df = lookup_join(
            bucketed_df,
            self.rows,
            [*self.per, "_span"],
            how,
            also="seq BETWEEN first_seq AND last_seq",
        )
        return joined_df.drop("_span", "first_seq", "last_seq")


def build_batch_ranges(
    batched_lines: DataFrame,
    batch_size: int,
    run_keys: Sequence[str] = (),
    measures: Sequence[Column] = (),
    ledger: DataFrame | None = None,
) -> BatchRanges:
    """Build `seq` ranges from lines that have a `batch_id`, computing the `measures` aggregates for each range.

    If `ledger` is given, buckets are sized from it instead of from the lines. Each batch is then counted in the
    bucket where it starts, so a bucket can overlap one extra batch.
    """
    if ledger is None:
        record_counts = batched_lines.select(
            *run_keys, "seq", lit(1).alias("records_read")
        )
    else:
        record_counts = ledger.select(
            *run_keys, col("first_seq").alias("seq"), "records_read"
        )
    bucket_bits = _max_bucket_bits(
        record_counts, batch_size * _BATCHES_PER_BUCKET, run_keys
    )
    ranges = batched_lines.groupBy(
        *run_keys, _span(bucket_bits).alias("_span"), "batch_id"
    ).agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), *measures)
    return BatchRanges(ranges, run_keys, bucket_bits)


def _max_bucket_bits(
    record_counts: DataFrame, max_lines: int, run_keys: Sequence[str]
) -> int:
    """Return the largest candidate bucket width, in low bits of `seq`, at which no bucket exceeds `max_lines`."""
    min_bits = min(max_lines.bit_length() - 1, 63)
    counts = record_counts.groupBy(*run_keys, _span(min_bits).alias("_span")).agg(
        F.sum("records_read").alias("count")
    )
    candidates = counts.selectExpr("*", f"explode(sequence({min_bits}, 63, 4)) AS bits")
    bucket_sizes = candidates.groupBy(
        *run_keys, "bits", expr(f"shiftright(_span, bits - {min_bits})")
    ).sum("count")
    min_oversized_bits = (
        bucket_sizes.filter(col("sum(count)") > max_lines).agg(F.min("bits")).first()[0]
    )
    return 63 if min_oversized_bits is None else max(min_oversized_bits - 4, min_bits)


def _span(bits: int) -> Column:
    return shiftright(col("seq").cast("bigint"), bits)


def estimate_seq_cutoffs(
    lines: DataFrame, min_lines: int, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Return a `stop_seq` cutoff per run that covers at least `min_lines` lines, or the whole run if it is shorter.

    The cutoff comes from a histogram of `seq`, so no lines are numbered or shuffled. Bins are log-scaled
    by offset from the minimum `seq`, so each window partition has at most a few hundred rows.
    """
    min_seq = lines.agg(F.min("seq")).first()[0] or 0
    offset = coalesce(try_subtract("seq", lit(min_seq).cast("bigint")), lit(2**63 - 1))
    bins = lines.groupBy(*run_keys, floor(16 * log1p(offset)).alias("bin"))
    histogram = bins.agg(count("*").alias("size"), F.max("seq").alias("last_seq"))
    preceding_count = F.sum("size").over(
        Window.partitionBy(*run_keys).orderBy("bin")
    ) - col("size")
    required_bins = histogram.withColumn("before", preceding_count).filter(
        col("before") < min(min_lines, 2**63 - 1)
    )
    return required_bins.groupBy(*run_keys).agg(F.max("last_seq").alias("stop_seq"))


def build_batch_ledger(
    validated_df: DataFrame, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate lines with `batch_id`, `seq` and three error columns into one row per batch.

    `reason` holds a validation error, `refusal` a rejection by the target, and `fault` a processing
    error. A validation error only drops that line; either of the others fails the whole batch.
    """
    batches = validated_df.groupBy(*run_keys, "batch_id").agg(
        expr("min(seq) AS first_seq"),
        expr("max(seq) AS last_seq"),
        expr("count(*) AS records_read"),
        expr("count(reason) AS records_rejected"),
        expr("min(refusal) AS refusal"),
        expr("min(fault) AS fault"),
    )
    status_expr = f"""CASE
        WHEN records_rejected = records_read THEN '{EMPTY}'
        WHEN fault IS NOT NULL THEN '{ERROR}'
        WHEN refusal IS NOT NULL THEN '{WRITE_FAILED}'
        ELSE '{OK}'
    END"""
    return batches.withColumn("status", expr(status_expr)).selectExpr(
        "* EXCEPT (refusal, fault, status)",
        f"IF(status = '{OK}', records_read - records_rejected, 0) AS records_written",
        "status",
        f"IF(status = '{EMPTY}', 'The batch has no valid line', coalesce(fault, refusal)) AS error",
    )


def batches_overlap(ledger: DataFrame, run_keys: Sequence[str] = ()) -> bool:
    """Return whether any batch ranges overlap because a duplicate `seq` ends one batch and starts the next."""
    boundaries = ledger.select(
        *run_keys, expr("explode(array_distinct(array(first_seq, last_seq))) AS seq")
    )
    return (
        not boundaries.groupBy(*run_keys, "seq").count().filter("count > 1").isEmpty()
    )


def limit_batches(
    ledger: DataFrame,
    max_batches: int | str,
    run_keys: Sequence[str] = (),
    order_col: str = "batch_id",
) -> DataFrame:
    """Return each run's batches up to and including its `max_batches`-th successful one.

    Failed batches do not count toward the limit, and null or 0 means unlimited. `max_batches` can be
    a number or the name of a column that holds per-run limits.
    """
    success_expr = f"int(status = '{OK}')"
    cumulative_df = add_running_sums(
        ledger, run_keys, order_col, {"_successes": success_expr}
    )
    within_limit = f"coalesce({max_batches}, 0) <= 0 OR _successes - {success_expr} < {max_batches}"
    return cumulative_df.filter(within_limit).drop("_successes")


def mark_write_failed(ledger: DataFrame, error: Column) -> DataFrame:
    """Record failed writes in the ledger. `error` is a batch's write error message, or null on success."""
    write_failed = (col("status") == OK) & error.isNotNull()
    updates = {"records_written": lit(0), "status": lit(WRITE_FAILED), "error": error}
    return ledger.withColumns(
        {
            name: when(write_failed, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )

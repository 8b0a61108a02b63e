"""Compact the small files left by repeated appends into fewer, clustered files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfload.operators.lookup import lookup_join
from shelfload.plans.load import ReconciliationError
from shelfload.sinks.layout import repartition_by_range
from shelfload.sinks.table import Table
from shelfload.storage import ScratchSpace

DEFAULT_ROWS_PER_FILE = 100_000


def compact(
    table: Table,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    partitions: Column | None = None,
) -> int:
    """Rewrite each partition into the fewest files of at most `rows_per_file` rows, sorted by cluster key.

    `partitions` is an optional predicate on the partition keys that selects the partitions to compact.
    A sorted copy is staged on shared storage and its row counts are reconciled with the table before any
    file is replaced. Concurrent writes to those partitions are not safe. Returns the number of rows rewritten.
    """
    if rows_per_file < 1:
        raise ValueError(f"rows_per_file must be at least 1, not {rows_per_file}")
    partition_cols = list(table.spec.partition_by)
    sort_cols = [*partition_cols, *table.spec.cluster_by]
    source_df = table.read()
    if partitions is not None:
        # Fail analysis if the predicate uses non-partition columns, since it could select only part of a partition.
        source_df.select(*partition_cols).select(partitions)
        source_df = source_df.filter(partitions)

    sorted_df = repartition_by_range(source_df, sort_cols).sortWithinPartitions(
        *sort_cols
    )
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
    )
    with ScratchSpace(table.spark) as scratch:
        staged_df = scratch.store(indexed_df)
        expected_counts = _count_rows_per_partition(source_df, partition_cols)
        if _count_rows_per_partition(staged_df, partition_cols) != expected_counts:
            raise ReconciliationError(
                f"the sorted copy of {table.name} differs from it; the table was left alone"
            )

        # The writer starts a new file every `rows_per_file` rows, so one task can write several complete files.
        joined_df = lookup_join(
            staged_df,
            scratch.store(_compute_range_offsets(staged_df, partition_cols)),
            [*partition_cols, "_range"],
        )
        output_df = joined_df.repartition(
            *partition_cols, expr(f"(_id + _shift) div {rows_per_file}")
        )
        written_count = table.replace_files(
            output_df.drop("_range", "_id", "_shift"), rows_per_file
        )
        if written_count != sum(expected_counts.values()):
            raise ReconciliationError(
                f"wrote {written_count} of the {sum(expected_counts.values())} rows of {table.name}"
            )
    return written_count


def _count_rows_per_partition(
    df: DataFrame, partition_cols: Sequence[str]
) -> dict[tuple, int]:
    return {
        tuple(row[:-1]): row[-1]
        for row in df.groupBy(*partition_cols).count().collect()
    }


def _compute_range_offsets(
    staged_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Compute, per table partition and sorted range, the offset from `_id` to the row's index in the partition."""
    ranges_df = staged_df.groupBy(*partition_cols, "_range").agg(
        count("*").alias("size"), F.min("_id").alias("first_id")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("_range")
    )
    return ranges_df.select(
        *partition_cols,
        "_range",
        (running_total - expr("size + first_id")).alias("_shift"),
    )

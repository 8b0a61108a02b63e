"""Compute running sums and row numbers without moving a large group into one task.

A window partitioned by group sends all of the group's rows to one task. Instead, the order column, an
integer that is unique within the group, is split into fixed-width blocks. The window runs within each
block, and the total of the preceding blocks, computed recursively, is added as an offset. Uniqueness
bounds the size of every window partition regardless of skew or gaps, and nothing depends on sampling
or on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

_BLOCK_WIDTH = 2**14

# The (min, max) of an order column; both are None if it has no values.
Bounds = tuple[int | None, int | None]


def add_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_exprs: Mapping[str, str],
    bounds: Bounds | None = None,
) -> DataFrame:
    """Add inclusive running sums per group. `sum_exprs` maps each output column to the SQL expression to sum.

    `order_col` must be a non-null integer that is unique within each group; `group_cols` may contain nulls. `df` is
    read more than once, so it should be cheap to recompute. Passing the `bounds` of `order_col` saves one scan.
    """
    min_order, max_order = bounds or df.agg(F.min(order_col), F.max(order_col)).first()
    values_df = df.withColumns(
        {
            name: F.expr(f"coalesce(bigint({expr}), 0)")
            for name, expr in sum_exprs.items()
        }
    )
    return _compute_prefix_sums(
        values_df,
        group_cols,
        order_col,
        list(sum_exprs),
        reach=max(abs(min_order or 0), abs(max_order or 0)),
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    bounds: Bounds | None = None,
) -> DataFrame:
    """Add consecutive, zero-based row numbers within each group."""
    return add_running_sums(
        df, group_cols, order_col, {output_col: "1"}, bounds
    ).withColumn(output_col, col(output_col) - 1)


def _compute_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: list[str],
    reach: int,
) -> DataFrame:
    """Replace each column in `sum_cols` with its running sum. `reach` bounds the absolute value of `order_col`."""
    # Use one struct as both the join key and the window key, so they share a shuffle and nulls match.
    blocks = df.withColumn(
        "_block", _block_key(group_cols, f"{order_col} div {_BLOCK_WIDTH}")
    )
    block_window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if reach < _BLOCK_WIDTH:
        return blocks.withColumns(
            {name: F.sum(name).over(block_window) for name in sum_cols}
        ).drop("_block")

    offsets = _compute_block_offsets(
        blocks, group_cols, sum_cols, reach // _BLOCK_WIDTH
    )
    running_sums = {
        name: col(f"_before_{name}") + F.sum(name).over(block_window)
        for name in sum_cols
    }
    return (
        blocks.join(offsets, "_block", "left")
        .withColumns(running_sums)
        .drop(*offsets.columns)
    )


def _compute_block_offsets(
    blocks: DataFrame, group_cols: Sequence[str], sum_cols: list[str], reach: int
) -> DataFrame:
    """For each block, return the totals of the preceding blocks in its group as `_before_<name>` columns."""
    grouped = blocks.select("_block.*", *sum_cols).groupBy(*group_cols, "_block_no")
    block_totals = grouped.agg(
        *(
            F.sum(name).alias(prefix + name)
            for name in sum_cols
            for prefix in ("", "_own_")
        )
    )
    return _compute_prefix_sums(
        block_totals, group_cols, "_block_no", sum_cols, reach
    ).select(
        _block_key(group_cols, "_block_no").alias("_block"),
        *(F.expr(f"{name} - _own_{name} AS _before_{name}") for name in sum_cols),
    )


def _block_key(group_cols: Sequence[str], block_no_expr: str) -> Column:
    return struct(*group_cols, F.expr(block_no_expr).alias("_block_no"))

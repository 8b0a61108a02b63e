"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from shelfload.operators.lookup import lookup_join

# The sketch's relative rank error is at most 1 / accuracy; the margin is three times that.
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _SKETCH_ACCURACY


def middle_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the lower and upper median of each group's non-null values. They are equal for an odd count.

    Spark's exact percentile collects a group's values in one task. Instead, a mergeable quantile sketch
    bounds the median, and only the distinct values within the bounds (under 0.1% of a large group) are
    sorted. Values below the lower bound are only counted. Returns `group_cols`, `low_middle` and `high_middle`.
    """
    values_df = df.selectExpr(*group_cols, f"{value_col} AS _value").filter(
        "_value IS NOT NULL"
    )
    bounds_df = values_df.groupBy(*group_cols).agg(
        count("*").alias("_size"),
        percentile_approx(
            expr("double(_value)"),
            [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN],
            _SKETCH_ACCURACY,
        ).alias("_ends"),
    )
    value_counts = (
        lookup_join(values_df, bounds_df, group_cols, "inner")
        .filter("double(_value) <= _ends[1]")
        .groupBy(
            *group_cols,
            "_size",
            expr("IF(double(_value) < _ends[0], NULL, _value)").alias("_value"),
        )
        .count()
    )
    ranked_df = value_counts.withColumn(
        "_place", F.sum("count").over(Window.partitionBy(*group_cols).orderBy("_value"))
    )
    return ranked_df.groupBy(*group_cols).agg(
        expr("min(_value) FILTER (WHERE 2 * _place >= _size)").alias("low_middle"),
        expr("min(_value) FILTER (WHERE 2 * _place > _size)").alias("high_middle"),
    )

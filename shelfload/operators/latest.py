"""Deduplicate to one row per product.

These functions use aggregations instead of windows to handle skew: with map-side partial aggregation,
even a product that dominates the table shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfload.functions.text import is_non_empty
from shelfload.spec import LOADED_AT, PRODUCT_CODE


def max_row_per_product(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return `order_cols` and `value_cols` from each product's greatest row, ordered by `order_cols`.

    Nulls sort lowest and NaN highest. Rows without a product code are dropped. `measures` are additional
    aggregates computed over all of the product's rows.
    """
    sort_key = f"struct({', '.join(order_cols)})"
    row_struct = f"struct({', '.join([*order_cols, *value_cols])})"
    max_row = expr(
        f"max_by({row_struct}, {sort_key})" if value_cols else f"max({sort_key})"
    )
    aggregated_df = (
        df.filter(is_non_empty(PRODUCT_CODE))
        .groupBy(PRODUCT_CODE)
        .agg(max_row.alias("_row"), *measures)
    )
    return aggregated_df.selectExpr(PRODUCT_CODE, "_row.*", *aggregated_df.columns[2:])


def get_latest_stored(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each product's most recently loaded row, breaking ties by the greatest values."""
    return max_row_per_product(catalog, [LOADED_AT, *columns]).drop(LOADED_AT)


def get_latest_fetched(
    cleaned_df: DataFrame, measures: Sequence[Column] = ()
) -> DataFrame:
    """Return all columns of each product's most recently fetched line, breaking ties by the highest `seq`."""
    order_cols = ["fetched_at", "seq"]
    value_cols = [
        name for name in cleaned_df.columns if name not in (PRODUCT_CODE, *order_cols)
    ]
    return max_row_per_product(cleaned_df, order_cols, value_cols, measures)

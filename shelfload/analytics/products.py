"""Product reports over the append-only catalog: latest records, deduplicated versions and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, sequence

from shelfload.functions.numbers import exact_sum
from shelfload.functions.text import null_if_empty
from shelfload.operators.latest import max_row_per_product
from shelfload.spec import LOAD_DAY, LOADED_AT, PRODUCT_CODE


def latest_rows(catalog: DataFrame) -> DataFrame:
    """Return each product's full latest row, with its load count and first load timestamp.

    Ties on load timestamp are broken by the remaining columns, so the result is deterministic.
    """
    order_cols = [
        LOADED_AT,
        *(name for name in catalog.columns if name not in (LOADED_AT, PRODUCT_CODE)),
    ]
    aggs = [count("*").alias("load_count"), F.min(LOADED_AT).alias("first_loaded_at")]
    latest = max_row_per_product(catalog, order_cols, measures=aggs)
    return latest.select(*catalog.columns, "load_count", "first_loaded_at")


def drop_rerun_copies(catalog: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load time within the same day, keeping the earliest."""
    dedup_cols = [name for name in catalog.columns if name != LOADED_AT]
    return (
        catalog.groupBy(*dedup_cols)
        .agg(F.min(LOADED_AT).alias(LOADED_AT))
        .select(*catalog.columns)
    )


def load_counts(catalog: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count, distinct product count and latest load timestamp per group."""
    return catalog.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        count_distinct(null_if_empty(PRODUCT_CODE)).alias("product_count"),
        F.max(LOADED_AT).alias("last_loaded_at"),
    )


def category_contents(catalog: DataFrame) -> DataFrame:
    """Count the rows, ratings, features and details loaded for each category."""
    return catalog.groupBy("main_cat").agg(
        count("*").alias("row_count"),
        count("average_rating").alias("rated_rows"),
        expr(exact_sum("rating_number")).alias("rating_number_sum"),
        expr("coalesce(sum(array_size(features)), 0)").alias("feature_elements"),
        count("details").alias("detail_rows"),
    )


def daily_growth(catalog: DataFrame) -> DataFrame:
    """Count rows, products and new products per calendar day, including days with no loads."""
    per_product_day = catalog.groupBy(
        null_if_empty(PRODUCT_CODE).alias("code"), LOAD_DAY
    ).count()
    daily_counts = per_product_day.groupBy(LOAD_DAY).agg(
        F.sum("count").alias("rows_loaded"), count("code").alias("products_loaded")
    )
    first_seen = catalog.groupBy(null_if_empty(PRODUCT_CODE).alias("code")).agg(
        F.min(LOAD_DAY).alias(LOAD_DAY)
    )
    new_counts = first_seen.groupBy(LOAD_DAY).agg(count("code").alias("new_products"))
    calendar = catalog.agg(sequence(F.min(LOAD_DAY), F.max(LOAD_DAY)).alias("days"))
    per_day = (
        calendar.select(explode("days").alias(LOAD_DAY))
        .join(daily_counts, LOAD_DAY, "left")
        .join(new_counts, LOAD_DAY, "left")
    )
    # The unpartitioned window is safe because its input has only one row per calendar day.
    return per_day.fillna(0).withColumn(
        "total_products", F.sum("new_products").over(Window.orderBy(LOAD_DAY))
    )

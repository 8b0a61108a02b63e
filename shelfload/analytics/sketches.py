"""Approximate aggregations over very large tables using small, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
)

from shelfload.functions.text import null_if_empty
from shelfload.operators.lookup import lookup_join
from shelfload.operators.typed import union_by_name
from shelfload.spec import LOAD_DAY, PRODUCT_CODE, PRODUCTS

# 2**14 registers: about 8 kB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Above this value, a double cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def distinct_summaries(catalog_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of products and stores per day and category.

    Summaries of later loads can be appended to previously stored summaries.
    """
    return catalog_df.groupBy(LOAD_DAY, "main_cat").agg(
        count("*").alias("row_count"),
        hll_sketch_agg(null_if_empty(PRODUCT_CODE), _HLL_LG_CONFIG_K).alias("products"),
        hll_sketch_agg(null_if_empty("store"), _HLL_LG_CONFIG_K).alias("stores"),
    )


def distinct_estimates(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct products and stores per day, per category and overall from `distinct_summaries` output."""
    merge_exprs = [
        expr("coalesce(sum(row_count), 0) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(products, true)) AS product_estimate"),
        expr("hll_sketch_estimate(hll_union_agg(stores, true)) AS store_estimate"),
    ]
    grains = {"day": [LOAD_DAY], "category": ["main_cat"], "all": []}
    estimates_df = union_by_name(
        summaries_df.groupBy(*keys).agg(*merge_exprs).withColumn("grain", lit(grain))
        for grain, keys in grains.items()
    )
    return estimates_df.select(
        "grain", LOAD_DAY, "main_cat", "row_count", "product_estimate", "store_estimate"
    )


def rating_count_quantiles(
    catalog_df: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of `rating_number` per category, with a relative rank error of at most 1 / `accuracy`."""
    non_null_df = catalog_df.filter("rating_number IS NOT NULL")
    quantiles_df = non_null_df.groupBy("main_cat").agg(
        count("*").alias("value_count"),
        percentile_approx(
            expr("double(rating_number)"), [pct / 100 for pct in percentiles], accuracy
        ).alias("near"),
    )
    exploded_percentiles = inline(
        arrays_zip(lit(list(percentiles)).alias("pct"), "near")
    )
    estimates_df = quantiles_df.select("main_cat", "value_count", exploded_percentiles)
    # The sketch stores doubles, so map the rare counts that lose precision back to an actual source value.
    exact_values_df = (
        non_null_df.filter(
            f"rating_number NOT BETWEEN -{_MAX_EXACT_DOUBLE_INT} AND {_MAX_EXACT_DOUBLE_INT}"
        )
        .groupBy("main_cat", expr("double(rating_number) AS near"))
        .agg(F.min("rating_number").alias("exact"))
    )
    return lookup_join(estimates_df, exact_values_df, ["main_cat", "near"]).selectExpr(
        "main_cat", "pct", "value_count", "coalesce(exact, bigint(near)) AS estimate"
    )


def heavy_keys(
    df: DataFrame, keys: Sequence[str] = PRODUCTS.cluster_by, min_per_mille: int = 5
) -> DataFrame:
    """Find heavy hitters: key combinations that account for at least `min_per_mille` thousandths of all rows.

    Counts are exact. Each task aggregates partially before the shuffle, and in a clustered table a key spans
    few tasks, so a frequent-items sketch would offer little benefit.
    """
    total_rows = df.count()
    counts_df = df.groupBy(*keys).agg(count("*").alias("row_estimate"))
    heavy_hitters_df = counts_df.filter(
        1000 * col("row_estimate") >= min_per_mille * total_rows
    )
    return heavy_hitters_df.withColumn("table_rows", lit(total_rows).cast("bigint"))

"""Maintenance and reporting jobs for the loaded `product_catalog`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfload.analytics import (
    categories,
    details,
    history,
    products,
    quality,
    sketches,
)
from shelfload.operators.lookup import lookup_join
from shelfload.sources.tables import read_catalog
from shelfload.spec import LOAD_DAY, LOADED_AT
from shelfload.workspace import Workspace


def current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest row for each product to a table and return it."""
    return Workspace.fresh(spark, "current").publish(
        "products", products.latest_rows(read_catalog(spark, data_dir))
    )


def rerun_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog without duplicates from reruns, and count the removed rows per day and category."""
    catalog_df = read_catalog(spark, data_dir)
    table = Workspace.fresh(spark, "deduplicated").table("products")
    table.append(products.drop_rerun_copies(catalog_df))

    group_cols = [LOAD_DAY, "main_cat"]
    before_df = catalog_df.groupBy(*group_cols).agg(F.count("*").alias("rows_before"))
    after_df = (
        table.read()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("rows_after"), F.max(LOADED_AT).alias("last_kept_at"))
    )
    return lookup_join(before_df, after_df, group_cols).selectExpr(
        *group_cols,
        "rows_before",
        "rows_after",
        "rows_before - rows_after AS rows_removed",
        "last_kept_at",
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's price and store history, with validity periods (SCD Type 2), to a table and return it."""
    return Workspace.fresh(spark, "history").publish(
        "versions", history.version_history(read_catalog(spark, data_dir))
    )


def daily_catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volume and new products, including days with no loads."""
    return products.daily_growth(read_catalog(spark, data_dir))


def catalog_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's rows against data quality rules that the load does not enforce."""
    return quality.check_rules(read_catalog(spark, data_dir))


def catalog_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each product field per category."""
    return quality.field_completeness(read_catalog(spark, data_dir))


def store_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map store name variants that split a cluster key to the most common spelling."""
    return quality.store_spellings(read_catalog(spark, data_dir))


def category_store_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products and ratings by category and store, with category subtotals and a grand total."""
    return categories.rating_rollup(read_catalog(spark, data_dir))


def top_products_by_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the products with the most ratings in each category."""
    return categories.most_rated(read_catalog(spark, data_dir), count)


def price_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored price strings and compute price statistics per category."""
    return categories.price_statistics(read_catalog(spark, data_dir))


def category_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a tree from the stored category paths, with product counts at every node."""
    return categories.category_tree(read_catalog(spark, data_dir))


def details_attribute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the attributes and values used in product details per category."""
    return details.attribute_usage(read_catalog(spark, data_dir))


def harmonize_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product's details into typed columns, merging synonyms and converting units."""
    return details.typed_attributes(read_catalog(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per day and category, and use them to estimate distinct product and store counts."""
    sketches_df = sketches.distinct_summaries(read_catalog(spark, data_dir))
    return sketches.distinct_estimates(
        Workspace.fresh(spark, "sketches").publish("summaries", sketches_df)
    )


def approx_rating_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of rating counts per category."""
    return sketches.rating_count_quantiles(read_catalog(spark, data_dir))


def approx_heavy_cluster_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed cluster keys: category and store pairs that account for at least 0.5% of rows."""
    return sketches.heavy_keys(read_catalog(spark, data_dir))

"""Jobs that profile `product_feed` before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfload.analytics import feed
from shelfload.sources.tables import read_catalog, read_feed


def feed_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed with the catalog to find new, changed, unchanged and missing products."""
    return feed.compare_with_catalog(
        read_feed(spark, data_dir), read_catalog(spark, data_dir)
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types of each configuration, to help define the table's rules."""
    return feed.profile_fields(read_feed(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: the days on which a configuration starts or stops sending a key."""
    return feed.key_drift(read_feed(spark, data_dir))


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that cleaning silently drops or changes in valid lines."""
    return feed.cleaning_losses(read_feed(spark, data_dir))


def reject_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down rejections by type of malformed line or invalid number, to identify upstream fixes."""
    return feed.rejects_by_cause(read_feed(spark, data_dir))


def corrupt_stretches(
    spark: SparkSession, data_dir: str, min_lines: int = 10
) -> DataFrame:
    """Find long ranges of consecutive invalid lines in each source, so they can be refetched."""
    return feed.bad_stretches(read_feed(spark, data_dir), min_lines)

"""Read-only jobs that validate and clean the feed, either in full or one rule at a time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfload.operators.normalize import clean_lines, rejected_lines, stamp
from shelfload.operators.typed import clean_records
from shelfload.queries.common import RUN_TIMESTAMP
from shelfload.sources.tables import read_feed, read_table
from shelfload.spec import DOUBLE, LONG, PRODUCT_CODE, PRODUCTS, TEXT, TEXT_LIST


def reject_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid feed lines, each with the first applicable rejection reason."""
    return rejected_lines(read_feed(spark, data_dir).select("seq", "raw"))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid feed line into a typed row with the sixteen product fields."""
    return clean_lines(read_feed(spark, data_dir))


def normalize_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid line's array fields: arrays are kept, other values become [], missing keys become null."""
    return _clean_fields_of_type(spark, data_dir, TEXT_LIST)


def coerce_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each valid line's text fields to strings, regardless of their JSON type."""
    return _clean_fields_of_type(spark, data_dir, TEXT)


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each valid line's rating from a number, numeric string or boolean to a double."""
    return _clean_fields_of_type(spark, data_dir, DOUBLE)


def coerce_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each valid line's rating count to a long, truncating toward zero."""
    return _clean_fields_of_type(spark, data_dir, LONG)


def nested_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the nested fields of each valid typed record to JSON. Empty arrays become null."""
    records_df = clean_records(
        read_table(spark, data_dir, "product_records"), "record_id"
    )
    return records_df.select("record_id", "details", "metadata", "images")


def stamp_ingestion(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Return each valid line's product code with the run's load timestamp and date, overwriting any source values."""
    return stamp(
        clean_lines(read_feed(spark, data_dir), fields=[PRODUCT_CODE]), loaded_at
    )


def _clean_fields_of_type(
    spark: SparkSession, data_dir: str, data_type: str
) -> DataFrame:
    return clean_lines(read_feed(spark, data_dir), fields=PRODUCTS.names_of(data_type))

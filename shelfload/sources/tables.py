"""Readers for the standard input tables, each stored as `<data_dir>/<name>.parquet` (a file or a directory).

Schemas are explicit, so planning reads no files and a source with a mismatched schema raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfload.spec import PRODUCTS

FEED_SCHEMA = "seq bigint, config_name string, split_name string, fetched_at timestamp, raw string"
RUNS_SCHEMA = (
    "run_id bigint, config_name string, target_table string, batch_size bigint, max_batches bigint,"
    " started_at timestamp"
)
BATCH_LOG_SCHEMA = (
    "run_id bigint, batch_no bigint, records_read bigint, records_rejected bigint, status string, error string,"
    " elapsed_s double, logged_at timestamp"
)
ROUTES_SCHEMA = "config_name string, target_table string"

# The feed columns that identify a source.
SOURCE_KEYS = ("config_name", "split_name")


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table with the given schema, or infer it from the files if omitted (for typed exports)."""
    return spark.read.load(f"{data_dir}/{name}.parquet", "parquet", schema)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all cores if the existing partitions would use at most half of them.

    The shuffle only pays off before expensive per-row work, such as parsing. Large inputs are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > cores else df.repartition(cores, key)


def scan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's raw JSON lines. `seq` gives their arrival order."""
    return read_table(spark, data_dir, "product_feed", FEED_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with `scan_feed` and repartition it for parsing if needed."""
    return repartition_if_needed(scan_feed(spark, data_dir), "seq")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product table populated by earlier appends."""
    return read_table(spark, data_dir, "product_catalog", PRODUCTS.schema)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingestion runs: one row per started run, with its settings."""
    return read_table(spark, data_dir, "ingest_runs", RUNS_SCHEMA)


def read_batch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-batch log of the ingestion runs. Entries may be duplicated or missing."""
    return read_table(spark, data_dir, "batch_log", BATCH_LOG_SCHEMA)


def read_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from source configuration to target table."""
    return read_table(spark, data_dir, "source_configs", ROUTES_SCHEMA)

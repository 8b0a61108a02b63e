"""Helpers for producing and inspecting partitioned, clustered file layouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, expr, spark_partition_id

from shelfload.functions.sql import quote_name


def repartition_by_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition `df` by `keys`, so that partitions overlap only at their boundary keys.

    The input partition ID is appended as a salt. It spreads a skewed key across adjacent partitions, even
    if its rows are identical, and unlike a random salt it is deterministic across task retries.
    """
    if not keys:
        return df
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(*map(quote_name, keys), "_origin").drop(
        "_origin"
    )


def count_files_per_key(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the files that contain each key in a file-based table."""
    files_df = table_df.select(*keys, "_metadata.file_path").distinct()
    return files_df.groupBy(*keys).agg(count("*").alias("file_count"))


def check_key_contiguity(table_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's row count and whether its rows are contiguous in every Parquet file that contains it."""
    positions_df = table_df.select(*keys, "_metadata.file_path", "_metadata.row_index")
    file_stats_df = positions_df.groupBy(*keys, "file_path").agg(
        count("*").alias("row_count"),
        expr("max(row_index) - min(row_index) + 1 = count(*)").alias("contiguous"),
    )
    return file_stats_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        bool_and("contiguous").alias("contiguous"),
    )

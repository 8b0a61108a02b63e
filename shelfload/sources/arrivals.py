"""Streaming sources backed by directories of Parquet files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_piece: int
) -> DataFrame:
    """Read a Parquet directory as a stream, with at most `files_per_piece` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_piece)
        .parquet(path)
    )


def replay_as_stream(df: DataFrame, path: str, min_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of at least `min_batches` micro-batches, given enough rows.

    Use this to backfill a streaming job. Rows are copied unchanged, without a shuffle, to a new directory
    at `path`, with enough files for each micro-batch to use every core. Row order is not guaranteed.
    """
    if min_batches < 2:
        raise ValueError(f"a replay needs at least 2 pieces, not {min_batches}")
    spark = df.sparkSession
    rows_per_file = max(
        1, df.count() // (min_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    file_count = spark.read.format("binaryFile").load(path).count()
    # Split the files evenly, unless rounding up would leave none for the last micro-batch.
    files_per_piece = min(
        ceil(file_count / min_batches), (file_count - 1) // (min_batches - 1)
    )
    return read_file_stream(spark, path, df.schema, max(1, files_per_piece))

"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    length,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    zeroifnull,
)

from shelfload.functions.sql import quote_name
from shelfload.llm.arrays import BLOCK_BYTES
from shelfload.operators.graph import component_summary, connected_components
from shelfload.session import session_defaults
from shelfload.storage import ScratchSpace

# Rows are narrow, so capping the row count and total string size limits a broadcast to a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
BROADCAST_STRING_BYTES = 16 << 20
_SMALL_INPUT_ROWS_PER_CORE = 2_500
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # By default Parquet buffers 100 rows before checking the page size, but here one row can be a whole block.
    "parquet.page.size.row.check.min": "1",
}


class StepStorage(ScratchSpace):
    """Scratch storage that cleans up a step's shuffle files as soon as its result is materialized.

    Arrow batches and Parquet pages are limited by size in bytes. Their buffers are off-heap, where Spark
    neither tracks nor spills them, and executors retain that memory after the step finishes.
    """

    def store(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        with session_defaults(
            df.sparkSession, _STEP_SPARK_CONF
        ), limit_arrow_batch_bytes(df.sparkSession):
            return super().store(df, partition_by)

    def store_for_join(self, df: DataFrame) -> DataFrame:
        """Materialize a narrow DataFrame, adding a broadcast hint if its row count and total string size are small."""
        strings = concat_ws(
            "",
            *(
                quote_name(name)
                for name, dtype in df.dtypes
                if dtype.startswith("string")
            ),
        )
        metrics = struct(count("*"), zeroifnull(F.sum(octet_length(strings))))
        stored, (row_count, string_bytes) = self.store_measuring(df, metrics)
        return (
            broadcast_if_small(stored, row_count)
            if string_bytes <= BROADCAST_STRING_BYTES
            else stored.hint("merge")
        )


def limit_arrow_batch_bytes(
    spark: SparkSession, block_bytes: int = BLOCK_BYTES
) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about one block, unless the session already sets a byte limit.

    A batch includes the row that exceeds the limit. Without headroom for that row, it would span two blocks.
    """
    return session_defaults(
        spark,
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": str(
                block_bytes - block_bytes // 32
            )
        },
    )


def broadcast_if_small(df: DataFrame, rows: int | None) -> DataFrame:
    """Add a broadcast hint if `rows` is within the limit. Larger inputs use a shuffle join, where AQE handles skew."""
    return broadcast(df) if (rows or 0) <= MAX_BROADCAST_ROWS else df


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null `key` and keep the row with the greatest `value` for each key.

    Distinct keys are counted first to avoid shuffling a large table that has no duplicates. A small table
    is repartitioned across all cores, since it is usually read as a single split.
    """
    rows = rows.filter(col(key).isNotNull())
    row_count, key_count = rows.agg(count(key), count_distinct(key)).first()
    if key_count < row_count:
        nested = rows.select(key, value, struct("*").alias("row"))
        rows = (
            nested.groupBy(key)
            .agg(max_by("row", struct(value, to_json("row"))).alias("row"))
            .select("row.*")
        )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key).sortWithinPartitions(key)
        if row_count <= _SMALL_INPUT_ROWS_PER_CORE * cores
        else rows
    )


def select_document_texts(documents: DataFrame, *also: str) -> DataFrame:
    """Return one row per document with `doc_id` as a long, a non-null `text` and the extra columns in `also`."""
    deduplicated = deduplicate_by_key(documents.select("doc_id", "text", *also))
    return deduplicated.withColumns(
        {"doc_id": col("doc_id").cast("long"), "text": coalesce("text", lit(""))}
    )


def update_texts(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """Apply the text updates in `changed` (`doc_id`, `text`) and recompute `n_chars` if that column exists.

    Replaced texts are not read again. Unchanged documents are not shuffled as long as there are few updates.
    """
    updates = StepStorage(documents.sparkSession).store(
        changed.select("doc_id", "text")
    )
    target = deduplicate_by_key(documents)
    columns = {name: target[quote_name(name)] for name in target.columns} | {
        "text": updates["text"]
    }
    if "n_chars" in columns:
        columns["n_chars"] = length(updates["text"]).cast(
            target.schema["n_chars"].dataType
        )
    return exclude_documents(documents, updates).union(
        target.join(updates, target["doc_id"] == updates["doc_id"]).select(
            *columns.values()
        )
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, preserving column order."""
    excluded_ids = StepStorage(documents.sparkSession).store_for_join(
        excluded.select("doc_id")
    )
    documents = deduplicate_by_key(documents)
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def assign_component_ids(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`source`, `target`) with its component's minimum node as `component_id`."""
    return component_summary(connected_components(links)).selectExpr(
        "node", "least_node AS component_id"
    )

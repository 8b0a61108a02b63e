"""Tests that a step's off-heap memory usage is bounded in bytes, regardless of row width."""

import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from shelfload.llm.arrays import BLOCK_BYTES, flatten_to_bytes, iter_text_blocks
from shelfload.llm.corpus import StepStorage
from shelfload.llm.exchange import BlockStore
from shelfload.llm.repeated_passages import (
    _extract_anchored_reads,
    _hash_substrings,
    _WindowConfig,
)

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ROWS, ROW_BYTES = 2500, 8000


@pytest.fixture
def texts(spark):
    return spark.range(ROWS, numPartitions=1).selectExpr(
        "id AS doc_id", f"repeat('x', {ROW_BYTES}) AS text"
    )


def measure_batch_sizes(texts_df):
    def measure(batches):
        for batch in batches:
            yield pa.record_batch({"size": [len(flatten_to_bytes(batch["text"])[0])]})

    return [
        row.size
        for row in StepStorage(texts_df.sparkSession)
        .store(texts_df.mapInArrow(measure, "size long"))
        .collect()
    ]


def test_arrow_batches_cover_all_texts_within_block_size(spark, texts):
    sizes = measure_batch_sizes(texts)
    assert max(sizes) <= BLOCK_BYTES
    assert (len(sizes), sum(sizes)) == (5, ROWS * ROW_BYTES)
    assert spark.conf.get(MAX_BATCH_BYTES_SETTING, None) is None


def test_respects_session_batch_size_limit(texts, configure):
    configure({MAX_BATCH_BYTES_SETTING: "1000000"})
    assert max(measure_batch_sizes(texts)) <= 1_000_000 + ROW_BYTES


@pytest.mark.parametrize(
    "block_bytes, expected", [(BLOCK_BYTES, 5), (3 * BLOCK_BYTES, 2)]
)
def test_batch_size_limit_does_not_create_extra_blocks(
    spark, texts, block_bytes, expected
):
    blocks = BlockStore(
        StepStorage(spark),
        texts,
        lambda block: flatten_to_bytes(block["text"]),
        block_bytes,
    )
    sizes = [
        row.size
        for row in blocks.finish(
            lambda block: pa.table({"size": [len(block[0])]}), "size long"
        ).collect()
    ]
    assert (len(sizes), sum(sizes)) == (expected, ROWS * ROW_BYTES)


def test_large_rows_are_written_to_separate_parquet_pages(spark):
    def generate_payloads(_):
        for seed in range(8):
            yield pa.record_batch({"payload": [random.Random(seed).randbytes(2 << 20)]})

    (path,) = (
        StepStorage(spark)
        .store(
            spark.range(1, numPartitions=1).mapInArrow(
                generate_payloads, "payload binary"
            )
        )
        .inputFiles()
    )
    apache = spark._jvm.org.apache
    reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(path)
    )
    page_count = sum(
        reader.readOffsetIndex(group.getColumns()[0]).getPageCount()
        for group in reader.getRowGroups()
    )
    reader.close()
    assert page_count == 8


def test_unused_memory_is_released_after_each_block(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    blocks = iter_text_blocks(
        [pa.record_batch({"text": ["x" * 9] * 3})], block_bytes=10
    )
    assert [pool.release_unused.call_count for _ in blocks] == [0, 1, 2]
    assert pool.release_unused.call_count == 3


@pytest.fixture
def block():
    return np.frombuffer(random.Random(0).randbytes(BLOCK_BYTES), np.uint8)


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_anchoring_peak_memory_is_below_one_hash_per_byte(block):
    (*_, window_counts), peak_bytes = measure_peak_memory(
        _extract_anchored_reads,
        _WindowConfig(50, 10_000),
        block,
        np.array([0, BLOCK_BYTES]),
    )
    assert window_counts.sum() == BLOCK_BYTES - 49
    assert peak_bytes < 8 * BLOCK_BYTES


def test_sparse_window_hashing_peak_memory_is_below_one_hash_per_byte(block):
    hashes, peak_bytes = measure_peak_memory(
        _hash_substrings, block, 50, np.arange(100)
    )
    assert hashes.tolist() == _hash_substrings(block[:149], 50, slice(100)).tolist()
    assert peak_bytes < 2 * BLOCK_BYTES

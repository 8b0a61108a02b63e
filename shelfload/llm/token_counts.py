"""Count the tokens in a corpus without storing token ids. Each distinct pre-token is tokenized once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2

from shelfload.llm.arrays import (
    SplitTexts,
    segment_ids,
    split_before_spaces,
    iter_text_blocks,
)
from shelfload.llm.corpus import StepStorage, select_document_texts

# This byte never occurs in UTF-8. It marks a text's first pre-token, where a tokenizer may add a prefix space.
_TEXT_START_MARKER = b"\xff"
_PRE_TOKENS_PER_CALL = 2048
_FREQUENCIES_SCHEMA = "pre_token binary, frequency long"


def count_tokens(
    documents: DataFrame, tokenizer_path: str, common_pre_tokens: int = 1 << 18
) -> DataFrame:
    """Return `n_bytes` (UTF-8) and `n_tokens` per `doc_id`, without added special tokens, truncation or padding.

    The tokenizer must be a SentencePiece `.model` or `tokenizers` `.json` file in which no token spans a word
    and the following space. A pre-token is a word with its leading space. Subword piece counts are joined to
    each document's pre-token frequencies in two stages: counts for up to `common_pre_tokens` of the most
    frequent short pre-tokens are broadcast to avoid shuffling hot keys, and the rest use a shuffle join.
    `common_pre_tokens` does not affect the result. Null or empty texts have zero tokens.

    Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and empty input
    returns no rows.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    model = spark.sparkContext.broadcast(
        (Path(tokenizer_path).suffix, Path(tokenizer_path).read_bytes())
    )
    with StepStorage(spark) as steps:
        block_frequencies = texts.mapInArrow(_count_pre_tokens, _FREQUENCIES_SCHEMA)
        corpus_frequencies = block_frequencies.groupBy("pre_token").agg(
            F.sum("frequency").alias("frequency")
        )
        piece_counts = steps.store(
            corpus_frequencies.mapInArrow(
                partial(_count_pieces, model), f"{_FREQUENCIES_SCHEMA}, pieces long"
            )
        )

        broadcast_candidates = piece_counts.filter(
            "frequency > 1 AND length(pre_token) <= 64"
        )
        common = spark.sparkContext.broadcast(
            _collect_frequent_pre_tokens(broadcast_candidates, common_pre_tokens)
        )
        schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: binary, frequency: int>>"
        partial_counts = steps.store(
            texts.mapInArrow(partial(_count_common_pieces, common), schema)
        )

        rare_counts = partial_counts.select("doc_id", inline("rare")).join(
            piece_counts.drop("frequency"), "pre_token"
        )
        subtotals = partial_counts.drop("rare").union(
            rare_counts.selectExpr("doc_id", "0L", "frequency * pieces")
        )
        totals = (
            subtotals.groupBy("doc_id")
            .sum("n_bytes", "n_tokens")
            .toDF("doc_id", "n_bytes", "n_tokens")
        )
        return StepStorage(spark).store(totals)


def _collect_frequent_pre_tokens(piece_counts: DataFrame, max_rows: int) -> pa.Table:
    """Collect the pre-tokens in the highest frequency buckets that together fit within `max_rows`."""
    bucketed = piece_counts.withColumn("level", floor(8 * log2("frequency")))
    bucket_sizes = sorted(bucketed.groupBy("level").count().collect(), reverse=True)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(
            bucket_sizes, np.cumsum([size for _, size in bucket_sizes])
        )
        if total <= max_rows
    ]
    return (
        bucketed.filter(col("level").isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _pre_tokenize(texts: pa.Array) -> SplitTexts:
    return split_before_spaces(
        pc.binary_join_element_wise(_TEXT_START_MARKER, texts.cast(pa.binary()), b"")
    )


def _count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        pre_tokens = _pre_tokenize(block["text"])
        yield pa.record_batch(
            {
                "pre_token": pre_tokens.distinct,
                "frequency": np.bincount(pre_tokens.codes),
            }
        )


def _count_pieces(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count pieces per pre-token. Mid-text pre-tokens get a dummy prefix word, whose piece count is subtracted."""
    piece_counter = _load_piece_counter(*model.value)
    prefix_count = piece_counter(["a"])[0]
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(_PRE_TOKENS_PER_CALL):
            pre_tokens = chunk["pre_token"].to_pylist()
            is_mid_text = np.array(
                [
                    not pre_token.startswith(_TEXT_START_MARKER)
                    for pre_token in pre_tokens
                ]
            )
            texts = [
                b"a" + pre_token if needs_prefix else pre_token[1:]
                for pre_token, needs_prefix in zip(pre_tokens, is_mid_text)
            ]
            counts = np.array(
                piece_counter([text.decode(errors="replace") for text in texts]),
                np.int64,
            )
            yield chunk.append_column(
                "pieces", pa.array(counts - prefix_count * is_mid_text)
            )


def _load_piece_counter(
    suffix: str, content: bytes
) -> Callable[[list[str]], list[int]]:
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _count_common_pieces(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's piece count for broadcast pre-tokens, and the frequencies of its remaining pre-tokens."""
    lookup_keys = common.value["pre_token"].combine_chunks()
    piece_counts = np.append(common.value["pieces"].to_numpy(), 0)
    for block in iter_text_blocks(batches):
        pre_tokens = _pre_tokenize(block["text"])
        lookup_idx = (
            pc.index_in(pre_tokens.distinct, lookup_keys).fill_null(-1).to_numpy()
        )
        packed_pairs, frequency = np.unique(
            segment_ids(pre_tokens.offsets) << 32 | pre_tokens.codes, return_counts=True
        )
        text_idx = packed_pairs >> 32
        codes = packed_pairs & 0xFFFFFFFF
        is_rare = lookup_idx[codes] < 0
        rare_columns = [
            pre_tokens.distinct.take(codes[is_rare]),
            frequency[is_rare].astype(np.int32),
        ]
        rare_offsets = np.searchsorted(
            text_idx[is_rare], np.arange(block.num_rows + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["text"]).cast(pa.int64()),
                "n_tokens": np.bincount(
                    text_idx, frequency * piece_counts[lookup_idx[codes]]
                ).astype(np.int64),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets,
                    pa.StructArray.from_arrays(
                        rare_columns, ["pre_token", "frequency"]
                    ),
                ),
            }
        )

"""Pack documents into fixed-length training sequences by concatenating their tokens and splitting the stream."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
)

from shelfload.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    iter_text_blocks,
)
from shelfload.llm.corpus import StepStorage, select_document_texts
from shelfload.llm.vocabulary import SPLIT_PATTERN, BlockEncoder, read_tokenizer_json
from shelfload.operators.running import add_running_sums

_TOKENIZED_SCHEMA = (
    "doc_id long, block long, before_in_block long, doc_tokens long, ids binary"
)
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack documents into sequences of `length` tokens, returning one row per document piece in a sequence.

    Each piece has `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian uint32),
    `doc_tokens`, `sequence_id` and `offset` (token offset in the sequence). Every sequence but the last is full.

    The first pass stores the token ids and token count of each block in a partition. Prefix sums over these
    counts give each block's offset in a global token stream, ordered by first document id. The second pass
    splits that stream at fixed intervals, so a document of any length may be split at any token. Each
    document ends with `end_id`; a null or empty document has only that id. Duplicate texts are all packed.
    The tokenizer is a byte-level BPE file from the `tokenizers` library. As in that library, a special
    token's string is encoded as its id.

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    produces an empty result.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one token")
    spark = documents.sparkSession
    steps = StepStorage(spark)
    ranks, special_tokens = read_tokenizer_json(tokenizer_path)
    stored_as = np.min_scalar_type(
        max(end_id, *ranks.values(), *special_tokens.values())
    )
    tokenize = partial(
        _tokenize,
        spark.sparkContext.broadcast((ranks, special_tokens)),
        end_id,
        stored_as,
    )
    tokenized = steps.store(
        select_document_texts(documents).mapInArrow(tokenize, _TOKENIZED_SCHEMA)
    )

    block_totals = steps.store(
        tokenized.groupBy("block").agg(F.sum("doc_tokens").alias("total"))
    )
    running_totals = add_running_sums(block_totals, [], "block", {"through": "total"})
    block_offsets = steps.store_for_join(
        running_totals.selectExpr("block", "through - total AS before_block")
    )
    with_positions = tokenized.join(block_offsets, "block").selectExpr(
        "doc_id", "before_block + before_in_block AS position", "ids"
    )
    return with_positions.mapInArrow(
        partial(_split_at_sequence_boundaries, length, stored_as), _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `length`, `n_tokens` and the piece `boundaries`.

    A sequence has at most `length` pieces, so every group is small.
    """
    piece = struct("offset", "doc_id", "start", "length", "ids")
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"), F.sum("length")
    )
    concatenated_ids = expr(
        "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids))"
    )
    return grouped.select(
        "sequence_id",
        rpad(concatenated_ids, 4 * length, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        col("sum(length)").alias("n_tokens"),
        transform("pieces", lambda entry: entry.dropFields("ids")).alias("boundaries"),
    )


def _tokenize(
    vocabulary: Broadcast,
    end_id: int,
    stored_as: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ranks, special_tokens = vocabulary.value
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    encoder = BlockEncoder(
        partial(
            encoding.encode, allowed_special=set(special_tokens), disallowed_special=()
        )
    )
    for block in iter_text_blocks(batches):
        block = block.sort_by("doc_id")
        ids, offsets = encoder.encode(block["text"])
        ids = np.insert(ids.astype(stored_as), offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "block": pa.repeat(block["doc_id"][0], block.num_rows),
                "before_in_block": offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
        )


def _split_at_sequence_boundaries(
    length: int, stored_as: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, column="ids"):
        data, offsets = flatten_to_bytes(block["ids"])
        doc_tokens = np.diff(offsets) // stored_as.itemsize
        doc_starts = block["position"].to_numpy()
        piece_offsets = lengths_to_offsets(
            (doc_starts + doc_tokens - 1) // length - doc_starts // length + 1
        )
        doc_indices = segment_ids(piece_offsets)
        sequence_ids = doc_starts[doc_indices] // length + positions_in_segment(
            piece_offsets
        )
        begin = np.maximum(sequence_ids * length, doc_starts[doc_indices])
        end = np.minimum(
            (sequence_ids + 1) * length, (doc_starts + doc_tokens)[doc_indices]
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "start": begin - doc_starts[doc_indices],
                "length": end - begin,
                "ids": binary_array(
                    data.view(stored_as).astype("<u4"), lengths_to_offsets(end - begin)
                ),
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": sequence_ids,
                "offset": begin % length,
            }
        )

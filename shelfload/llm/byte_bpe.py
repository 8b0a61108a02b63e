"""Byte-level BPE as a monoid: a string is encoded by joining the encodings of its halves.

Two tokens are compatible if running BPE on their concatenated bytes returns the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible: the first merge
to cross a token boundary in the full sequence would also cross it within that pair. A join therefore
re-encodes a window around the boundary and expands it until both edges are compatible with the tokens
outside the window, which guarantees that those tokens do not change.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from tokenizers import Regex, pre_tokenizers

from shelfload.llm.arrays import (
    binary_array,
    flatten_to_bytes,
    list_array,
    lengths_to_offsets,
    iter_text_blocks,
)
from shelfload.llm.corpus import select_document_texts
from shelfload.llm.vocabulary import (
    SPLIT_PATTERN,
    BlockEncoder,
    read_ranks,
    memoize_short_inputs,
)

TokenIds = tuple[int, ...]

_NODE_CACHE_SIZE = 1 << 17
_IDS_PER_LEAF = 1 << 16


def encode_documents(
    documents_df: DataFrame, ranks_path: str, verify: bool = False
) -> DataFrame:
    """Encode the full text of each `doc_id` as token `ids` using a `.tiktoken` ranks file, without special tokens.

    With `verify`, add a `decoded` column with the round-tripped bytes. Null or empty text yields no tokens.
    Encoding needs no shuffle and takes roughly linear time, even on long runs of a single character.

    Rows with a null ID are dropped, rows are deduplicated by ID, and other columns are ignored. Empty input
    produces an empty result.
    """

    def encode_batches(
        codec: TreeCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        encoder = BlockEncoder(codec.encode)
        for block in iter_text_blocks(batches):
            encoded = pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "ids": list_array(*encoder.encode(block["text"])),
                }
            )
            yield (
                encoded.append_column("decoded", codec.decode_lists(encoded["ids"]))
                if verify
                else encoded
            )

    schema = "doc_id long, ids array<int>" + (", decoded binary" if verify else "")
    return _map_with_codec(
        select_document_texts(documents_df), ranks_path, encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and the `decoded` bytes.

    A null array decodes to empty bytes and null token IDs are skipped. An out-of-vocabulary ID fails the job.
    """

    def decode_batches(
        codec: TreeCodec, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode_lists(batch["ids"])}
            )

    token_ids_df = encoded_df.select(
        col("doc_id").cast("long"), array_compact("ids").alias("ids")
    )
    return _map_with_codec(
        token_ids_df, ranks_path, decode_batches, "doc_id long, decoded binary"
    )


def _map_with_codec(
    df: DataFrame, ranks_path: str, map_fn: Callable, schema: str
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    return df.mapInArrow(
        lambda batches: map_fn(TreeCodec(broadcast_ranks.value), batches), schema
    )


class TreeCodec:
    """BPE encoder and decoder based on tree reduction. Short nodes repeat often, so their encodings are cached."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._table = pa.array(self._tokens, pa.large_binary())
        self._sizes = pc.binary_length(self._table).to_numpy()
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        self._node = memoize_short_inputs(self._reduce, _NODE_CACHE_SIZE)
        self._window = memoize_short_inputs(self._merge, _NODE_CACHE_SIZE)

    def encode(self, text: str) -> TokenIds:
        """Encode each pre-token of `text` and concatenate the results, since merges never cross pre-tokens."""
        ids = []
        for pre_token in self._split(text):
            data = pre_token.encode()
            rank = self._ranks.get(data)
            ids += self._reduce(data) if rank is None else (rank,)
        return tuple(ids)

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two strings into the encoding of their concatenation."""
        if not left or not right or self._compatible(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            window = self._window(
                b"".join(
                    [
                        self._tokens[token_id]
                        for token_id in left[-n_left:] + right[:n_right]
                    ]
                )
            )
            left_compatible = n_left >= len(left) or self._compatible(
                left[-n_left - 1], window[0]
            )
            right_compatible = n_right >= len(right) or self._compatible(
                window[-1], right[n_right]
            )
            if left_compatible and right_compatible:
                return left[:-n_left] + window + right[n_right:]
            n_left, n_right = n_left if left_compatible else 2 * n_left, (
                n_right if right_compatible else 2 * n_right
            )

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Decode token IDs to bytes by table lookup, recursively halving large inputs and concatenating the results."""
        if len(ids) <= _IDS_PER_LEAF:
            return flatten_to_bytes(self._table.take(ids))[0]
        return np.concatenate([self.decode(half) for half in np.array_split(ids, 2)])

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return binary_array(
            self.decode(ids), lengths_to_offsets(self._sizes[ids])[list_offsets]
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize `text`, using the faster `regex` only for ASCII or printable text.

        `regex` recognizes newer Unicode letters that `tokenizers` treats as unassigned.
        """
        if text.isascii() or "".join(text.split()).isprintable():
            return self._pattern.findall(text)
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(text)]

    def _reduce(self, data: bytes) -> TokenIds:
        if len(data) == 1:
            return (self._ranks[data],)
        # Long runs merge in powers of two. Splitting them elsewhere would shift every token on the right.
        split_index = (
            len(data) // 2 if len(data) < 32 else 1 << (len(data) // 2).bit_length() - 1
        )
        return self.join(self._node(data[:split_index]), self._node(data[split_index:]))

    def _compatible(self, left_id: int, right_id: int) -> bool:
        return self._window(self._tokens[left_id] + self._tokens[right_id]) == (
            left_id,
            right_id,
        )

    def _merge(self, data: bytes) -> TokenIds:
        """Run standard BPE on a window: merge the lowest-rank adjacent pair, leftmost first, until none can merge."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 1, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if ends[start] == boundary and ends[boundary] == end:
                ends[start], ends[boundary], prev_starts[end] = end, -1, start
                for pair in ((prev_starts[start], start, end), (start, end, ends[end])):
                    if (
                        pair[0] >= 0
                        and pair[2] <= size
                        and (rank := get_rank(data[pair[0] : pair[2]])) is not None
                    ):
                        heapq.heappush(heap, (rank, *pair))
        return tuple(
            [
                get_rank(data[start : ends[start]])
                for start in range(size)
                if ends[start] > 0
            ]
        )

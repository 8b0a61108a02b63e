"""Exact substring deduplication across documents, using generalized suffix arrays.

Column-wise index construction takes one pass per symbol of the longest string, so it suits many short strings
rather than full documents. Since a match only needs to be `min_bytes` long, documents are split into short
overlapping substrings, called *reads*, such that every window of that size belongs to exactly one read:

1. A window's *anchor* is its minimizer: the minimum hash of its half-length substrings. Identical windows
   have the same anchor, and consecutive windows with the same anchor form a read.
2. Anchors are counted across the corpus. A read whose anchor appears in no other document cannot match.
   A read with a hot (very frequent) anchor is split into single windows, each keyed by its own hash.
3. Reads are shuffled by key and deduplicated, keeping the earliest document for each. They are then indexed
   in batches, and suffixes that share a prefix of `min_bytes` with an adjacent suffix mark the repeats.

Hashes are only used for partitioning. Matching compares the actual bytes, so the result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from shelfload.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_RATIO_64,
    binary_array,
    distinct_hashes,
    flatten_to_bytes,
    argsort_hashes,
    list_array,
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    run_start_mask,
    mix_hashes,
)
from shelfload.llm.collection_bwt import build_index, suffix_ranks
from shelfload.llm.corpus import StepStorage, select_document_texts, update_texts
from shelfload.llm.exchange import Arrays, BlockStore, add_up

_HOT_ANCHOR_READS = 10_000
_READS_PER_COLLECTION = 2048
_SCAN_CHUNK_BYTES = 1 << 15
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    hot_reads: int = _HOT_ANCHOR_READS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per `doc_id` with its UTF-8 size `n_bytes`, the maximal removed `spans` (`start`, exclusive
    `end`) and the `kept` bytes. Matches are computed on the original input and never cross document boundaries.
    Repeats within a single document and the first of several copies are kept, and null, empty and short texts
    are unaffected. With `whole_characters`, spans are extended so that `kept` is valid UTF-8. An anchor with
    more than `hot_reads` reads is treated as a hot key; neither `hot_reads` nor `block_bytes` affects the result.

    Rows with a null id are dropped, duplicate ids count once, other columns are ignored, and empty input
    returns no rows.
    """
    steps = StepStorage(documents.sparkSession)
    return _run_repeat_removal(
        documents,
        _WindowConfig(min_bytes, hot_reads),
        whole_characters,
        block_bytes,
        steps,
    )


def drop_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return all documents with text deduplicated as in `remove_repeats`. Fully duplicated texts become empty."""
    with StepStorage(documents.sparkSession) as steps:
        changed_docs = _run_repeat_removal(
            documents,
            _WindowConfig(min_bytes, _HOT_ANCHOR_READS),
            True,
            BLOCK_BYTES,
            steps,
        ).filter("size(spans) > 0")
        return update_texts(
            documents, changed_docs.selectExpr("doc_id", "string(kept) AS text")
        )


def _run_repeat_removal(
    documents: DataFrame,
    shape: _WindowConfig,
    whole_characters: bool,
    block_bytes: int,
    steps: StepStorage,
) -> DataFrame:
    if shape.window < 1:
        raise ValueError("a passage must have at least one byte")
    blocks = BlockStore(
        steps, select_document_texts(documents), _block_to_bytes, block_bytes
    )
    anchor_flags = blocks.ask(
        partial(_count_anchors, shape), partial(_classify_anchors, shape)
    )
    repeat_masks = blocks.ask(
        partial(_emit_distinct_reads, shape),
        partial(_find_repeats, shape),
        anchor_flags,
    )
    return blocks.finish(
        partial(_remove_repeated_spans, shape, whole_characters),
        _RESULT_SCHEMA,
        anchor_flags,
        repeat_masks,
    )


@dataclass(frozen=True)
class _WindowConfig:
    window: int
    hot_reads: int

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    @property
    def windows_per_read(self) -> int:
        """Maximum number of windows that can share one anchor occurrence, capped to fit a 32-bit mask."""
        return min(self.window - self.anchor + 1, 32)


def _block_to_bytes(block: pa.RecordBatch) -> Arrays:
    return block["doc_id"].to_numpy(), *flatten_to_bytes(block["text"])


def _hash_substrings(
    data: np.ndarray, length: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Hash the substrings of `length` bytes at `starts`, reading eight bytes at a time."""
    words = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    if isinstance(starts, slice):
        # An aligned copy is eight times the size of the data, so it is only worthwhile for a short, dense scan.
        words = words.copy()
    hashes = words[max(length - 8, 0) :][starts] & np.uint64(
        (1 << 8 * min(length, 8)) - 1
    )
    hashes *= GOLDEN_RATIO_64
    for offset in range(0, length - 8, 8):
        hashes ^= hashes >> 32
        hashes += words[offset:][starts]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _find_anchor_runs(
    shape: _WindowConfig, data: np.ndarray, offsets: np.ndarray
) -> Arrays:
    """Return the anchor, text index, start offset and length of each run of windows that share an anchor.

    Only one anchor per run is retained from each chunk. Storing one per window would take eight times the block size.
    """
    hashes_per_window = shape.window - shape.anchor + 1
    num_windows = max(len(data) - shape.window + 1, 0)
    # Runs also break at the start of each text, and where a window would extend past the end of the text.
    limits = np.maximum(offsets[1:] - shape.window + 1, offsets[:-1])
    is_boundary = np.zeros(num_windows + 1, bool)
    is_boundary[np.minimum(offsets, num_windows)] = is_boundary[
        np.minimum(limits, num_windows)
    ] = True
    anchors = [np.empty(0, np.uint64)]
    prev_hash = np.uint64(0)
    for start in range(0, num_windows, _SCAN_CHUNK_BYTES):
        chunk = data[start : start + _SCAN_CHUNK_BYTES + shape.window - 1]
        hashes = _hash_substrings(
            chunk, shape.anchor, slice(len(chunk) - shape.anchor + 1)
        )
        covered = 1
        while step := min(covered, hashes_per_window - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        is_run_start = is_boundary[start : start + len(hashes)]
        is_run_start |= hashes != np.append(prev_hash, hashes[:-1])
        anchors.append(mix_hashes(hashes[is_run_start]))
        prev_hash = hashes[-1]

    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    return (
        np.concatenate(anchors),
        text_idx,
        boundaries[:-1],
        np.diff(boundaries) * (boundaries[:-1] < limits[text_idx]),
    )


def _extract_anchored_reads(
    shape: _WindowConfig, data: np.ndarray, offsets: np.ndarray
) -> Arrays:
    """Return the anchor, text index, start offset and window count of each read in a block."""
    anchors, text_idx, starts, window_counts = _find_anchor_runs(shape, data, offsets)
    run_idx, starts, window_counts = _split(
        starts, window_counts, shape.windows_per_read
    )
    return anchors[run_idx], text_idx[run_idx], starts, window_counts


def _split(
    starts: np.ndarray, lengths: np.ndarray, max_length: np.ndarray | int
) -> Arrays:
    """Split runs into chunks of at most `max_length`, and return each chunk's run index, start and length."""
    chunk_offsets = lengths_to_offsets(-(-lengths // max_length))
    run_idx = segment_ids(chunk_offsets)
    max_length = np.broadcast_to(max_length, len(starts))[run_idx]
    offset_in_run = positions_in_segment(chunk_offsets) * max_length
    return (
        run_idx,
        starts[run_idx] + offset_in_run,
        np.minimum(lengths[run_idx] - offset_in_run, max_length),
    )


def _count_anchors(shape: _WindowConfig, block: Arrays) -> Arrays:
    """Return the block's distinct anchors with their document counts (capped at 2) and read counts."""
    anchors, text_idx, _, _ = _extract_anchored_reads(shape, *block[1:])
    keys, first_idx, inverse = distinct_hashes(anchors)
    doc_counts = np.ones(len(keys), np.uint8)
    doc_counts[inverse[text_idx != text_idx[first_idx][inverse]]] = 2
    return keys, doc_counts, np.bincount(inverse)


def _classify_anchors(shape: _WindowConfig, *counts: np.ndarray) -> Arrays:
    _, doc_counts, read_counts = add_up(*counts)
    return doc_counts > 1, read_counts > shape.hot_reads


class _CandidateReads:
    """A block's candidate reads for matching, along with the deduplicated reads sorted by key."""

    def __init__(self, shape: _WindowConfig, block: Arrays, census: Arrays) -> None:
        doc_ids, data, offsets = block
        anchors, text_idx, starts, window_counts = _extract_anchored_reads(
            shape, data, offsets
        )
        inverse = distinct_hashes(anchors).at
        is_shared, is_hot = (flags[inverse] for flags in census)
        run_idx, self.starts, self.windows = _split(
            starts,
            window_counts * is_shared,
            np.where(is_hot, 1, shape.windows_per_read),
        )
        keys = anchors[run_idx]
        is_hot = is_hot[run_idx]
        self.text = text_idx[run_idx]
        if is_hot.any():
            keys[is_hot] = mix_hashes(
                _hash_substrings(data, shape.window, self.starts[is_hot])
            )

        # Each row holds a read's zero-padded bytes, with its window count in the last column.
        width = shape.window + shape.windows_per_read
        rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
            self.starts
        ]
        rows[:, shape.window :] *= (
            np.arange(1, shape.windows_per_read + 1) < self.windows[:, None]
        )
        rows[:, -1] = self.windows
        self.doc_ids = doc_ids[self.text]
        self.distinct, self.at = _deduplicate_reads(keys, self.doc_ids, rows)


def _deduplicate_reads(
    keys: np.ndarray, doc_ids: np.ndarray, rows: np.ndarray
) -> tuple[Arrays, np.ndarray]:
    """Return the distinct reads as (keys, minimum doc ids, rows) sorted by key, and the inverse indices."""
    encoded = binary_array(
        rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    source_idx = np.empty(num_distinct, np.int64)
    ranks = np.empty(num_distinct, np.int64)
    min_doc_ids = np.full(num_distinct, np.iinfo(np.int64).max)
    source_idx[codes] = np.arange(len(codes))
    np.minimum.at(min_doc_ids, codes, doc_ids)
    order = argsort_hashes(keys[source_idx])
    ranks[order] = np.arange(num_distinct)
    return (
        keys[source_idx[order]],
        min_doc_ids[order],
        rows[source_idx[order]],
    ), ranks[codes]


def _emit_distinct_reads(shape: _WindowConfig, block: Arrays, census: Arrays) -> Arrays:
    return _CandidateReads(shape, block, census).distinct


def _propagate_repeat_masks(
    masks: np.ndarray, min_doc_ids: np.ndarray, inverse: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Apply each read's mask in its earliest document, and mark all of its windows as repeats in later ones."""
    return np.where(
        doc_ids > min_doc_ids[inverse], np.uint32(0xFFFFFFFF), masks[inverse]
    )


def _find_repeats(
    shape: _WindowConfig, keys: np.ndarray, doc_ids: np.ndarray, rows: np.ndarray
) -> Arrays:
    """For each read in a key range, return a bitmask of the windows that occur in an earlier document."""
    (keys, min_doc_ids, rows), inverse = _deduplicate_reads(keys, doc_ids, rows)
    is_key_start = run_start_mask(keys)
    shared_key_idx = np.flatnonzero(~(is_key_start & np.append(is_key_start[1:], True)))
    group_starts = np.flatnonzero(is_key_start[shared_key_idx])
    masks = np.zeros(len(keys), np.uint32)
    for start, stop in pairwise(
        [
            *group_starts[run_start_mask(group_starts // _READS_PER_COLLECTION)],
            len(shared_key_idx),
        ]
    ):
        read_idx = shared_key_idx[start:stop]
        read_idx = read_idx[np.argsort(rows[read_idx, -1])[::-1]]
        masks[read_idx] = _find_repeated_windows(
            shape.window, rows[read_idx], min_doc_ids[read_idx]
        )
    return [_propagate_repeat_masks(masks, min_doc_ids, inverse, doc_ids)]


def _find_repeated_windows(
    window_size: int, rows: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Compute each read's repeat mask from LCP intervals, which group the suffixes that start with the same window."""
    lengths = rows[:, -1].astype(np.int64) + window_size - 1
    index = build_index(rows[:, :-1], lengths)
    intervals = np.cumsum(index.lcp < window_size)[
        suffix_ranks(index, lengths)[:, : rows[0, -1]]
    ]
    min_doc_ids = np.full(len(index.lcp) + 1, np.iinfo(np.int64).max)
    np.minimum.at(
        min_doc_ids, intervals.ravel(), np.repeat(doc_ids, intervals.shape[1])
    )
    return (min_doc_ids[intervals] < doc_ids[:, None]) @ (
        1 << np.arange(intervals.shape[1])
    )


def _remove_repeated_spans(
    shape: _WindowConfig,
    whole_characters: bool,
    block: Arrays,
    census: Arrays,
    repeats: Arrays,
) -> pa.Table:
    doc_ids, data, offsets = block
    reads = _CandidateReads(shape, block, census)
    masks = (
        _propagate_repeat_masks(repeats[0], reads.distinct[1], reads.at, reads.doc_ids)
        & (1 << reads.windows) - 1
    )
    # Runs of repeated windows start and end where a mask bit differs from the next lower bit.
    transitions = np.flatnonzero(
        np.unpackbits(
            (masks ^ masks << 1).astype("<u8").view(np.uint8), bitorder="little"
        )
    )
    read_idx = transitions[::2] >> 6
    bounds = reads.starts[transitions >> 6] + (transitions & 63)
    text_idx = reads.text[read_idx]
    starts = bounds[::2]
    ends = bounds[1::2] + shape.window - 1
    for _ in range(3 if whole_characters else 0):
        starts = starts - (
            _is_utf8_continuation(data, starts) & (starts > offsets[text_idx])
        )
        ends = ends + (
            _is_utf8_continuation(data, ends) & (ends < offsets[text_idx + 1])
        )

    is_span_start = run_start_mask(text_idx)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    text_idx = text_idx[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    segment_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_idx], ends - offsets[text_idx]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_bytes": np.diff(offsets),
            "spans": list_array(spans, span_offsets),
            "kept": binary_array(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ),
        }
    )


def _is_utf8_continuation(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the byte at each position is a UTF-8 continuation byte."""
    return data.take(positions, mode="clip") & 0xC0 == 0x80

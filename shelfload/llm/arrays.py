"""Vectorized NumPy and Arrow helpers for processing blocks of text within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 4 << 20

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class SplitTexts(NamedTuple):
    """Texts split into dictionary-encoded parts. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class UniqueKeys(NamedTuple):
    """An array's sorted distinct `keys`, their first-occurrence indices (`first`) and the inverse indices (`at`)."""

    keys: np.ndarray
    first: np.ndarray
    at: np.ndarray


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_bytes: int = BLOCK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about `block_bytes` in `column` to bound task memory."""
    for batch in batches:
        if batch.num_rows:
            row_ends = np.cumsum(
                pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
            )
            split_points = np.linspace(
                0, row_ends[-1], -(-row_ends[-1] // block_bytes) + 1
            )
            for start, stop in pairwise(
                np.unique(np.searchsorted(row_ends, split_points, "right"))
            ):
                yield batch.slice(start, stop - start)
                release_arrow_memory()


def release_arrow_memory() -> None:
    """Release unused Arrow pool memory. NumPy cannot use it otherwise, and workers are reused across tasks."""
    pa.default_memory_pool().release_unused()


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and their start offsets followed by the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array, the inverse of `flatten_to_bytes`. Offsets are measured in elements of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, where consecutive offsets delimit a segment."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def split_words(texts: pa.Array) -> SplitTexts:
    """Split texts into non-empty words on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().cast(pa.binary())
    non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(non_empty).dictionary_encode()
    return SplitTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()],
    )


def split_before_spaces(texts: pa.Array) -> SplitTexts:
    """Split before each space that follows a visible character. No token spans such a boundary.

    Skipping a split is safe, so characters are classified by their lead byte only. This excludes every
    UTF-8 range that contains whitespace or the SentencePiece space marker.
    """
    data, offsets = flatten_to_bytes(texts)
    space_indices = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data[np.maximum(space_indices - lag, 0)] for lag in (1, 2, 3)
    )
    follows_visible = (
        (prev1 > 0x20) & (prev1 < 0x7F)
        | (prev2 >= 0xC3) & (prev2 <= 0xDF)
        | (prev3 == 0xE0)
    )
    follows_visible |= (prev3 >= 0xE4) & (prev3 <= 0xED)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_indices[follows_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return SplitTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> 32)) * _MIX_MULTIPLIER
    return mixed ^ (mixed >> 29)


def extend_hash(prefix_hashes: np.ndarray, element_hashes: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last element."""
    return mix_hashes(prefix_hashes * GOLDEN_RATIO_64 + element_hashes)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort. For speed, presort by the high bits with the indices packed into the low bits."""
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & np.uint64((1 << index_bits) - 1)).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct_hashes(hashes: np.ndarray) -> UniqueKeys:
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return UniqueKeys(sorted_hashes[is_run_start], order[is_run_start], inverse)

"""Load byte-level BPE vocabularies and encode blocks of texts, tokenizing each distinct pre-token once."""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from shelfload.llm.arrays import flatten_to_bytes, split_before_spaces

# Pre-tokenization regex that GPT-2-style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PART_CACHE_SIZE = 1 << 18
_MAX_CACHED_INPUT_BYTES = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer_json(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read ranks and special tokens from a `tokenizers` file. Raises if its merges cannot be expressed as ranks."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if model.get("type") != "BPE" or spec["normalizer"] or not is_plain_byte_level:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError(f"the ids in {path} are not in the order of its merges")

    # The file stores printable bytes as themselves and maps the rest to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    regular_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in regular_tokens
    }, special_tokens


def memoize_short_inputs[T](
    func: Callable[[bytes], T], max_entries: int
) -> Callable[[bytes], T]:
    """Wrap `func` in an LRU cache. Long inputs bypass the cache to keep its memory use bounded."""
    cached_func = lru_cache(max_entries)(func)
    return lambda data: (
        cached_func(data) if len(data) <= _MAX_CACHED_INPUT_BYTES else func(data)
    )


class BlockEncoder:
    """Encodes blocks of texts, calling `encode_pre_token` only for pre-tokens that are not cached."""

    def __init__(self, encode_pre_token: Callable[[str], Iterable[int]]) -> None:
        def encode_to_bytes(pre_token: bytes) -> bytes:
            return array(
                "i", encode_pre_token(pre_token.decode(errors="replace"))
            ).tobytes()

        self._packed_ids = memoize_short_inputs(encode_to_bytes, _PART_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with per-text offsets."""
        pre_tokens = split_before_spaces(texts)
        encoded = list(
            map(self._packed_ids, pre_tokens.distinct.to_numpy(zero_copy_only=False))
        )
        data, offsets = flatten_to_bytes(
            pa.array(encoded, pa.large_binary()).take(pre_tokens.codes)
        )
        return data.view(np.int32), offsets[pre_tokens.offsets] // 4

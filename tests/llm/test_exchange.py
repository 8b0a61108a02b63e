"""Tests for corpus-wide lookups. Block sizes vary widely to produce a mix of packed and plain rows."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra import numpy as arrays

from shelfload.llm.arrays import (
    distinct_hashes,
    argsort_hashes,
    hash_strings,
    list_array,
    split_words,
)
from shelfload.llm.corpus import StepStorage, select_document_texts
from shelfload.llm.exchange import (
    BlockStore,
    add_up,
    collect_totals,
    pack_arrays,
    unpack_arrays,
)
from tests.llm.corpora import (
    collect_column_by_id,
    make_documents,
    generate_text,
    words_of,
)

SHAPES = arrays.array_shapes(max_dims=2, min_side=0)


@given(
    st.lists(
        arrays.arrays(st.sampled_from(["?", "u1", "i4", "i8", "u8"]), SHAPES),
        min_size=1,
        max_size=3,
    )
)
def test_pack_arrays_round_trip(input_arrays):
    for restored, original in zip(
        unpack_arrays(pack_arrays(input_arrays)), input_arrays, strict=True
    ):
        np.testing.assert_array_equal(restored, original, strict=True)


@given(st.lists(st.integers(0, 40) | st.integers(2**64 - 40, 2**64 - 1)))
def test_argsort_is_stable_for_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_lookup_returns_corpus_wide_word_counts(spark):
    def prepare_block(block):
        words = split_words(block["text"])
        keys, _, inverse = distinct_hashes(hash_strings(words.distinct))
        return block["doc_id"].to_numpy(), words.offsets, keys, inverse[words.codes]

    def build_counts_table(block, sums):
        return pa.table(
            {"doc_id": block[0], "counts": list_array(sums[1][block[3]], block[1])}
        )

    texts = [
        " " * 900,
        *(generate_text(n, 5 * n) for n in range(30)),
        generate_text(30, 60_000),
        "the " * 70_000,
    ]
    blocks = BlockStore(
        StepStorage(spark),
        select_document_texts(make_documents(spark, texts)),
        prepare_block,
        block_bytes=800,
    )
    sums = blocks.ask(lambda block: (block[2], np.bincount(block[3])), add_up)

    word_counts = Counter(word for text in texts for word in words_of(text))
    assert collect_totals(sums, 1) == [len(word_counts), word_counts.total()]
    actual = collect_column_by_id(
        blocks.finish(build_counts_table, "doc_id long, counts array<long>", sums),
        "counts",
    )
    assert actual == {
        n: [word_counts[word] for word in words_of(text)]
        for n, text in enumerate(texts)
    }

"""Tests for the collection index against a naive suffix sort, and for passage removal against brute force."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfload.llm import equivalent_sql, queries
from shelfload.llm.collection_bwt import build_index, suffix_ranks
from shelfload.llm.repeated_passages import drop_repeated_passages, remove_repeats
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)


def brute_force(texts, window_size):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": kept_bytes,
        }
    return results


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes),
        min_size=1,
        max_size=8,
    )
)
def test_index_matches_naive_suffix_sort(strings):
    strings = sorted(strings, key=len, reverse=True)
    lengths = np.array([len(string) for string in strings])
    index = build_index(
        np.array([list(string.ljust(12, b"\0")) for string in strings], np.uint8),
        lengths,
    )
    suffixes = sorted(
        (string[offset:], n, offset)
        for n, string in enumerate(strings)
        for offset in range(len(string) + 1)
    )

    assert index.bwt.tolist() == [
        strings[n][offset - 1] if offset else 0 for _, n, offset in suffixes
    ]
    assert index.lcp.tolist() == [
        0,
        *(len(commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)),
    ]
    ranks = suffix_ranks(index, lengths)
    assert [ranks[n, offset] for _, n, offset in suffixes] == list(range(len(suffixes)))


@pytest.mark.parametrize(
    "size, hot_reads, block_bytes",
    [(50, 10_000, 1 << 20), (50, 3, 2000), (6, 50, 2000), (130, 9, 9000)],
)
def test_removal_matches_brute_force(spark, size, hot_reads, block_bytes):
    rng = random.Random(size)
    passage = generate_text(0, 200)
    excerpts = [
        passage[(start := rng.randrange(900)) : start + rng.randrange(30, 300)]
        for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            generate_text(n, 15) + excerpt + generate_text(-n, 15)
            for n, excerpt in enumerate(excerpts, 1)
        ),
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=400)) for _ in range(10)] + [
        generate_text(500, 12_000) + passage
    ]
    texts = dict(zip(rng.sample(range(-(2**60), 2**60), len(texts)), texts))
    result_df = remove_repeats(
        make_documents(spark, texts), size, hot_reads=hot_reads, block_bytes=block_bytes
    )
    assert collect_by_id(result_df) == brute_force(texts, size)


def test_match_requires_fifty_bytes_in_single_earlier_document(spark):
    passage = "".join(map(chr, range(48, 98)))
    texts = {
        1: passage[:25],
        2: passage[25:],
        3: passage + passage,
        4: passage[:49] + "!",
        5: "!" + passage + "!",
    }
    deduplicated = {
        doc_id: row["kept"].decode()
        for doc_id, row in collect_by_id(
            remove_repeats(make_documents(spark, texts))
        ).items()
    }
    assert deduplicated == {**texts, 5: "!!"}


def test_removal_leaves_no_partial_utf8_characters(spark):
    # The multi-byte characters next to the passage differ in only one byte, so the match boundaries fall inside them.
    passage = "x" * 60
    results = collect_by_id(
        drop_repeated_passages(
            make_documents(spark, [f"aé{passage}éa", f"bĩ{passage}èb", None, passage])
        )
    )
    assert [(results[n]["text"], results[n]["n_chars"]) for n in range(4)] == [
        (f"aé{passage}éa", 64),
        ("bb", 2),
        (None, None),
        ("", 0),
    ]


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    report = collect_by_id(queries.repeated_passages(spark, str(data_root / "sf0.01")))
    for doc_id, row in brute_force(read_sample_texts(data_root, "sf0.01"), 50).items():
        num_bytes = row["n_bytes"]
        kept_bytes = row["kept"]
        expected = [
            doc_id,
            num_bytes,
            num_bytes - len(kept_bytes),
            len(row["spans"]),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert list(report[doc_id].values()) == expected


def test_report_matches_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        queries.repeated_passages(spark, str(data_dir)),
        run_sql(equivalent_sql.REPEATED_PASSAGES_SQL, data_dir),
    )

"""Tests for byte-level BPE, token counts and sequence packing against the reference tokenizer libraries."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfload.llm import queries
from shelfload.llm.byte_bpe import TreeCodec, decode_documents, encode_documents
from shelfload.llm.packing import assemble_sequences, pack_documents
from shelfload.llm.token_counts import count_tokens
from shelfload.llm.vocabulary import (
    SPLIT_PATTERN,
    BlockEncoder,
    read_ranks,
    read_tokenizer_json,
    tokenizer_file,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    generate_text,
    read_sample_texts,
)

RANKS, BYTE_BPE, PIECES = map(
    tokenizer_file,
    ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
TEXTS = [*EDGE_CASE_TEXTS, generate_text(1), generate_text(1), generate_text(2, 30_000)]
EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(
        [*"aab ethn's  \n\t0.=", "\u00a0", "\u2003", "é", "漢", "🙂", "\x1c"]
    ),
    max_size=80,
)


def load_tiktoken_encoding(path):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(path),
        special_tokens={},
    )


@pytest.fixture(scope="module")
def library():
    return load_tiktoken_encoding(RANKS)


@pytest.fixture(scope="module")
def codec():
    return TreeCodec(read_ranks(RANKS))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=4))
def test_block_encoding_matches_tiktoken(codec, library, texts):
    ids, offsets = BlockEncoder(codec.encode).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.text("aeinstrh", max_size=25), min_size=3, max_size=3))
def test_join_is_associative_and_matches_encoded_concatenation(codec, library, parts):
    a, b, c = map(codec.encode, parts)
    expected = tuple(library.encode_ordinary("".join(parts)))
    assert (
        codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c)) == expected
    )


@pytest.mark.parametrize(
    "text", ["a" * 20_001, " " + "ab" * 5_000, "=" * 9_999, "0" * 10_003], ids=len
)
def test_long_run_encoding_matches_tiktoken(codec, library, text):
    assert list(codec.encode(text)) == library.encode_ordinary(text)


def test_splitting_matches_tiktoken_for_newer_unicode_letters(codec, library):
    for letter in "\u088f\ua7ce\U00011de0":
        assert list(codec.encode(f"a{letter}'s")) == library.encode_ordinary(
            f"a{letter}'s"
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_document_encoding_round_trip(spark, name):
    path = tokenizer_file(name)
    encoded_df = encode_documents(make_documents(spark, TEXTS), path)
    reference = load_tiktoken_encoding(path)
    assert collect_column_by_id(encoded_df, "ids") == {
        n: reference.encode_ordinary(text or "") for n, text in enumerate(TEXTS)
    }
    decoded = collect_column_by_id(decode_documents(encoded_df, path), "decoded")
    assert decoded == {n: (text or "").encode() for n, text in enumerate(TEXTS)}


def test_null_lists_and_null_ids_decode_to_empty_bytes(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [64, None, 65])], "doc_id long, ids array<int>"
    )
    assert collect_column_by_id(decode_documents(encoded_df, RANKS), "decoded") == {
        1: b"",
        2: b"ab",
    }


def test_round_trip_report(spark, data_root, library):
    report = collect_by_id(queries.bpe_round_trip(spark, str(data_root / "sf0.001")))
    for doc_id, text in read_sample_texts(data_root).items():
        ids = library.encode_ordinary(text)
        digests = [
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        ]
        assert list(report[doc_id].values()) == [doc_id, len(ids), *digests]


@pytest.mark.parametrize("common", [0, 20, 100_000])
def test_sentencepiece_counts_are_independent_of_broadcast_size(spark, common):
    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counts = collect_by_id(count_tokens(make_documents(spark, TEXTS), PIECES, common))
    expected = [
        [n, len((text or "").encode()), len(processor.encode(text or ""))]
        for n, text in enumerate(TEXTS)
    ]
    assert sorted(list(row.values()) for row in counts.values()) == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_match_hugging_face_tokenizers(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    counts = collect_column_by_id(
        count_tokens(make_documents(spark, TEXTS), tokenizer_file(name)), "n_tokens"
    )
    assert counts == {
        n: len(tokenizer.encode(text or "", add_special_tokens=False))
        for n, text in enumerate(TEXTS)
    }


def test_token_count_report(spark, data_root):
    processor = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    report = collect_by_id(queries.token_counts(spark, str(data_root / "sf0.001")))
    expected_counts = {
        doc_id: len(processor.encode(text))
        for doc_id, text in read_sample_texts(data_root).items()
    }
    assert {
        doc_id: (row["n_tokens"], row["over_limit"]) for doc_id, row in report.items()
    } == {doc_id: (count, count > 4096) for doc_id, count in expected_counts.items()}


@pytest.mark.parametrize("length", [7, 1024])
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(spark, length):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    texts = {(n - 5) * 2**40: text for n, text in enumerate(TEXTS)}
    pieces = (
        pack_documents(make_documents(spark, texts), BYTE_BPE, length)
        .toArrow()
        .to_pylist()
    )

    position = 0
    ids_by_doc = {doc_id: [] for doc_id in texts}
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, length)
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= length - piece["offset"]
        assert piece["start"] == len(ids_by_doc[piece["doc_id"]])
        ids_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
        position += piece["length"]
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    assert all(
        piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]]) for piece in pieces
    )


def test_only_last_sequence_is_padded(spark):
    pieces_df = pack_documents(
        make_documents(spark, {7: "a b c d e"}), BYTE_BPE, length=4, end_id=50256
    )
    sequences = collect_by_id(
        assemble_sequences(pieces_df, length=4, pad_id=9), "sequence_id"
    )
    ids_by_sequence = {
        sequence_id: np.frombuffer(row["ids"], "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    assert ids_by_sequence == {0: [64, 275, 269, 288], 1: [304, 50256, 9, 9]}
    assert sequences[1]["boundaries"] == [
        {"offset": 0, "doc_id": 7, "start": 4, "length": 2}
    ]


def test_packing_report_has_correct_piece_checksums(spark, data_root):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    texts = read_sample_texts(data_root)
    for piece in queries.packed_pieces(spark, str(data_root / "sf0.001")).collect():
        ids = np.array(
            [*tokenizer.encode(texts[piece.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )


def test_rejects_tokenizer_not_representable_as_bpe_ranks():
    assert read_tokenizer_json(BYTE_BPE) == (
        read_ranks(RANKS),
        {"<|endoftext|>": 50256},
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_file("word_bpe_49k.json"))

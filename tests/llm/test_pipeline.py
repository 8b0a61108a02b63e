"""End-to-end tests for the corpus pipeline, and checks that rule stages run no Python on the executors."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfload.llm import __main__ as command_line
from shelfload.llm.corpus import StepStorage
from shelfload.llm.vocabulary import tokenizer_file
from tests.llm.corpora import make_documents, generate_text


def test_packed_tokens_reflect_every_stage(spark, tmp_path):
    # The email address and card number are synthetic.
    passage = generate_text(10, 60)
    texts = {
        1: "too short, " + generate_text(2)[:80],
        2: generate_text(2),
        3: generate_text(2),
        4: generate_text(2) + " with a new ending",
        5: f"{generate_text(5)}1{passage}",
        6: f"{generate_text(6)}2{passage}",
        7: f"{generate_text(7)} mail kim@example.org or pay 4111 1111 1111 1111 now",
        8: "buy it now " * 40,
        9: None,
        10: generate_text(11, 3000),
    }
    expected_texts = {doc_id: texts[doc_id] for doc_id in (2, 5, 10)} | {
        6: f"{generate_text(6)}2",
        7: f"{generate_text(7)} mail [EMAIL] or pay [CARD] now",
    }
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in expected_texts.items()
    }
    assert sum(piece.length for piece in pieces) == sum(map(len, expected_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            expected_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )


def test_cli_runs_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    make_documents(spark, ["Hello world"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(
        ["token_counts", "--data", str(tmp_path), "--output", str(tmp_path / "counts")]
    )
    assert spark.read.parquet(str(tmp_path / "counts")).collect() == [(0, 11, 2, False)]


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.quality_rules, corpus_pipeline.personal_data]
)
def test_rule_stages_use_only_spark_expressions(
    spark, data_root, monkeypatch, capsys, stage
):
    original_store = StepStorage.store

    def explain_and_store(storage, df, *args):
        df.explain()
        return original_store(storage, df, *args)

    monkeypatch.setattr(StepStorage, "store", explain_and_store)
    stage(
        spark, spark.read.parquet(str(data_root / "sf0.001/documents.parquet")), ""
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 2
    assert not [
        node
        for node in ("Python", "Pandas", "Arrow", "RDD", "Cartesian", "NestedLoop")
        if node in plans
    ]

"""Tests that all operators and stages handle null ids, duplicate rows, column name collisions and empty tables."""

from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, length, lit

import corpus_pipeline
from shelfload.llm.byte_bpe import encode_documents
from shelfload.llm.corpus import StepStorage
from shelfload.llm.embedding_dedup import group_similar_vectors
from shelfload.llm.host_rules import judge_documents
from shelfload.llm.language_model import score_documents
from shelfload.llm.minhash import group_near_duplicates
from shelfload.llm.packing import pack_documents
from shelfload.llm.personal_data import find_personal_data
from shelfload.llm.quality_classifier import fit_quality_model
from shelfload.llm.repeated_passages import remove_repeats
from shelfload.llm.token_counts import count_tokens
from shelfload.llm.vocabulary import tokenizer_file
from shelfload.session import run_concurrently
from tests.compare import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents, generate_text


def classify(documents):
    labels_df = documents.sparkSession.range(8).selectExpr(
        "id AS doc_id", "id % 2 AS label", "1 AS draw", "'' AS text"
    )
    return fit_quality_model(documents, labels_df).score(documents)


def group_vectors(documents):
    embedding = array(length("text").cast("float"), lit(1).cast("float"))
    return group_similar_vectors(
        documents.withColumns({"vec_id": col("doc_id"), "embedding": embedding})
    )


OPERATORS = {
    "embeddings": group_vectors,
    "packing": lambda documents: pack_documents(
        documents, tokenizer_file("byte_bpe_50k.json")
    ),
    "language_model": lambda documents: score_documents(documents, col("doc_id") == 2),
    "byte_bpe": lambda documents: encode_documents(
        documents, tokenizer_file("byte_bpe_50k.tiktoken"), verify=True
    ),
    "repeated_passages": remove_repeats,
    "token_counts": lambda documents: count_tokens(
        documents, tokenizer_file("piece_bpe_32k.model")
    ),
    "personal_data": find_personal_data,
    "classifier": classify,
    "minhash": group_near_duplicates,
    "host_rules": judge_documents,
}


def run_on_edge_case_tables(spark, operator):
    """Run the operator on clean, dirty, null-text and empty inputs, in that order.

    The dirty input is the clean input plus null ids, duplicate ids and conflicting column names.
    """
    # The email address is synthetic.
    texts = [
        None,
        "",
        generate_text(1, 30),
        generate_text(1, 30),
        generate_text(2, 30) + " ask a@b.cd",
    ]
    clean_df = make_documents(spark, texts, [None, "a", "b", "b", None])
    duplicate_id_df = clean_df.filter("doc_id = 2").withColumn("text", lit(""))
    dirty_df = (
        clean_df.union(clean_df)
        .union(duplicate_id_df)
        .union(clean_df.withColumn("doc_id", lit(None)))
    )
    input_dfs = [
        clean_df,
        dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))),
        make_documents(spark, [None] * 3),
        clean_df.limit(0),
    ]
    return run_concurrently(
        spark, [partial(lambda df: operator(df).toArrow(), df) for df in input_dfs]
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_inputs(spark, name):
    clean, dirty, null_text, empty = run_on_edge_case_tables(spark, OPERATORS[name])
    assert_same_rows(dirty, clean)
    assert [table.num_rows for table in (clean, null_text, empty)] == [5, 3, 0]
    assert empty.column_names == dirty.column_names == clean.column_names


@pytest.mark.parametrize("name", ["packing", "language_model", "repeated_passages"])
def test_task_retries_are_idempotent(spark, monkeypatch, name):
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    documents = make_documents(spark, [generate_text(n % 7) for n in range(20)])
    original_store = StepStorage.store
    expected = OPERATORS[name](documents).toArrow()
    monkeypatch.setattr(
        StepStorage,
        "store",
        lambda storage, df: original_store(
            storage, df.mapInArrow(yield_then_fail_first_attempt, df.schema)
        ),
    )
    assert_same_rows(OPERATORS[name](documents), expected)


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_edge_case_inputs(spark, name, stage):
    clean, dirty, null_text, empty = run_on_edge_case_tables(
        spark, lambda documents: stage(spark, documents, "")
    )
    assert_same_rows(dirty.select(clean.column_names), clean)
    assert (null_text.num_rows, empty.num_rows) == (
        0 if name == "quality_rules" else 3,
        0,
    )
    assert empty.column_names == clean.column_names
    if name != "packing":
        assert dirty.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert {
            value
            for column in CONFLICTING_COLUMNS
            for value in dirty[column].to_pylist()
        } == {"extra"}

"""Predefined corpus jobs. Each applies one operator to a full table in a directory and returns a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfload.llm.byte_bpe import encode_documents
from shelfload.llm.embedding_dedup import group_similar_vectors
from shelfload.llm.host_rules import judge_documents
from shelfload.llm.language_model import score_documents
from shelfload.llm.minhash import group_near_duplicates
from shelfload.llm.packing import pack_documents
from shelfload.llm.personal_data import ENTITY_PATTERNS, find_personal_data
from shelfload.llm.quality_classifier import fit_quality_model
from shelfload.llm.repeated_passages import remove_repeats
from shelfload.llm.token_counts import count_tokens
from shelfload.llm.vocabulary import tokenizer_file
from shelfload.sources.tables import read_table

TOKEN_LIMIT = 4096
QUALITY_THRESHOLD = 0.3


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at a cosine similarity threshold of 0.9, its cluster, and whether it is kept."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 1024-token sequences."""
    return packing_report(_read_documents(spark, data_dir))


def packing_report(documents: DataFrame) -> DataFrame:
    """Pack documents and return their chunk boundaries, with the token ids replaced by a checksum."""
    chunks = pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), length=1024)
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(_read_documents(spark, data_dir), _is_held_out(folds=10))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    encoded = encode_documents(
        _read_documents(spark, data_dir),
        tokenizer_file("byte_bpe_50k.tiktoken"),
        verify=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates passages of 50+ bytes in earlier ones, with a digest of the rest."""
    return remove_repeats(_read_documents(spark, data_dir), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 4096-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's PII entities, and all spans that redaction would replace."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_PATTERNS
        ),
        sha2(format_spans(filter_spans(*ENTITY_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with 20% of the labels held out, and score every document."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_held_out(folds=5)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    scores = fit_quality_model(documents, labels).score(documents)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster at 75% five-word shingle similarity, and whether it is kept."""
    return group_near_duplicates(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality rule metrics, its host's filter result, and whether it is kept."""
    return judge_documents(_read_documents(spark, data_dir))


JOBS = {
    job.__name__: job
    for job in (
        quality_verdicts,
        quality_scores,
        language_model_scores,
        text_near_duplicates,
        embedding_near_duplicates,
        repeated_passages,
        personal_data_spans,
        bpe_round_trip,
        token_counts,
        packed_pieces,
    )
}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _is_held_out(folds: int) -> Column:
    """Flag holdout rows by the CRC32 of their id, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % folds == 0

"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns.
Every stage follows the `shelfload.llm` conventions for null, duplicate and empty input. The table directory
`sf_dir` is passed to each stage in case it needs another table; none of the current stages does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfload.llm.corpus import StepStorage
from shelfload.llm.host_rules import drop_low_quality
from shelfload.llm.minhash import drop_near_duplicates
from shelfload.llm.personal_data import redact_personal_data
from shelfload.llm.queries import packing_report
from shelfload.llm.repeated_passages import drop_repeated_passages
from shelfload.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, empty, short or repetitive text, and those that fail host-level quality rules."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more found in an earlier document. Other texts and nulls are unchanged."""
    return drop_repeated_passages(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal data and the words that reveal it. Other texts and nulls are unchanged."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences of length 1024. A null or empty text contributes only its end token."""
    return packing_report(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with StepStorage(spark) as intermediate_storage:
        for _, stage in STAGES[:-1]:
            docs = intermediate_storage.store(stage(spark, docs, sf_dir))
        return StepStorage(spark).store(STAGES[-1][1](spark, docs, sf_dir))

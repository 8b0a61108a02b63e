"""Tests for the backoff automaton against a recursive Kneser-Ney reference implementation."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from shelfload.llm import queries
from shelfload.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    split_lowercase_words,
    generate_text,
)


class KneserNey:
    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.counts = level_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for _ in range(order - 1):
            level_counts = Counter(ngram[1:] for ngram in level_counts)
            self.counts = self.counts + level_counts
        self.vocabulary = [ngram[0] for ngram in level_counts]
        self.totals = Counter()
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = [
            *["<begin >"] * (self.order - 1),
            *split_lowercase_words(text),
            "<end >",
        ]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        lower_order_prob = self.probability(ngram[1:])
        total = self.totals[ngram[:-1]]
        backoff_mass = self.discount * self.followers[ngram[:-1]] * lower_order_prob
        return (
            (max(self.counts[ngram] - self.discount, 0) + backoff_mass) / total
            if total
            else lower_order_prob
        )


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 1 << 20), (2, 3000), (3, 3000), (3, 1 << 20), (4, 3000)]
)
def test_scores_match_reference_model(spark, order, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 17, 20 + 9 * n) for n in range(40)),
        generate_text(99, 20_000),
    ]
    train_texts = [text for n, text in enumerate(texts) if n % 4]
    model = KneserNey(train_texts, order, 0.8)
    unigram_counts = Counter(
        ngram[-1] for text in train_texts for ngram in model.grams(text)
    )
    scores = collect_by_id(
        score_documents(
            make_documents(spark, texts),
            expr("doc_id % 4 = 0"),
            order,
            0.8,
            block_bytes,
        )
    )

    for doc_id, text in enumerate(texts):
        ngrams = model.grams(text)
        base_score = sum(
            math.log10(
                (unigram_counts[ngram[-1]] + 0.1)
                / (unigram_counts.total() + 0.1 * (len(unigram_counts) + 1))
            )
            for ngram in ngrams
        )
        assert scores[doc_id] == {
            "doc_id": doc_id,
            "held_out": doc_id % 4 == 0,
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1] in unigram_counts for ngram in ngrams),
            "train_tokens": unigram_counts.total(),
            "base_score": pytest.approx(base_score, rel=1e-9),
            "score": pytest.approx(
                sum(math.log10(model.probability(ngram)) for ngram in ngrams), rel=1e-9
            ),
        }


def test_reference_probabilities_sum_to_one():
    model = KneserNey([generate_text(n) for n in range(5)], 3, 0.9)
    for history in [
        ("the", "of"),
        ("<begin >", "<begin >"),
        ("unseen", "the"),
        ("un", "seen"),
    ]:
        assert sum(
            model.probability((*history, word))
            for word in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_both_scores_are_zero_without_training_data(spark):
    scores = collect_by_id(
        score_documents(make_documents(spark, ["a b", None]), lit(True))
    )
    assert sorted(list(row.values()) for row in scores.values()) == [
        [0, True, 3, 0, 0, 0, 0],
        [1, True, 1, 0, 0, 0, 0],
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    scores = collect_by_id(
        queries.language_model_scores(spark, str(data_root / "sf0.01"))
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 10 == 0)
        for doc_id, row in scores.items()
    )
    held_out = [row for row in scores.values() if row["held_out"]]
    assert sum(row["score"] > row["base_score"] for row in held_out) > 0.9 * len(
        held_out
    )

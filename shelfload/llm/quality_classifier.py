"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by two groups of hashed binary n-gram features. Word n-grams capture the topic.
Word shape n-grams (case, digits, punctuation, symbols, and whether the word repeats an earlier phrase) capture
style, and generalize to words and languages not seen in training. Each feature is scaled by its log-count
ratio between the two classes, and a linear model with hinge loss is fitted to the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, size, xxhash64

from shelfload.llm.arrays import (
    distinct_hashes,
    extend_hash,
    flatten_to_bytes,
    hash_strings,
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    split_words,
    iter_text_blocks,
)
from shelfload.llm.corpus import StepStorage, deduplicate_by_key, select_document_texts

_NUM_WORD_FEATURES = 1 << 20
_NUM_SHAPE_FEATURES = 1 << 16
_NUM_FEATURES = _NUM_WORD_FEATURES + _NUM_SHAPE_FEATURES
_NUM_FOLDS = 3

# Character classes that define a word shape. Any other ASCII character is treated as a symbol.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:!?'\"()-",
)


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size linear model with one weight per hashed feature and a bias, both in log odds."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        terms = self.weights[features] * _normalized_feature_values(features, offsets)
        return np.bincount(segment_ids(offsets), terms, len(offsets) - 1) + self.bias

    def score(self, documents: DataFrame) -> DataFrame:
        """Return the probability of label 1 as `score` for each `doc_id`, based only on its full text.

        Null or empty texts have no features and are scored by the bias alone. Identical texts get the same score.
        Rows with a null id are dropped, duplicate ids count once, and empty input returns no rows.
        """
        broadcast_params = documents.sparkSession.sparkContext.broadcast(
            (self.weights, self.bias)
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = QualityModel(*broadcast_params.value)
            for block in iter_text_blocks(batches):
                scores = _sigmoid(model.log_odds(*_extract_features(block["text"])))
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return select_document_texts(documents).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_indicators: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Fit the model to `labels` (`doc_id`, `label`). Labels other than 0 and 1, or without a document, are ignored.

    Training data is sampled by id hash, up to `sample_rows` full documents and `sample_indicators` features
    in total. `cost` is the SVM's C parameter, which trades off hinge loss against regularization. Probabilities
    are calibrated by Platt scaling on cross-validated margins. If a document has conflicting labels, 1 takes
    precedence. If either class is missing, every text is scored with the smoothed prior of label 1.
    """
    texts = select_document_texts(documents)
    valid_labels = deduplicate_by_key(
        labels.selectExpr("doc_id", "int(label) AS label").filter("label IN (0, 1)"),
        value="label",
    )
    candidates = valid_labels.join(texts, "doc_id", "left_semi").withColumn(
        "draw", xxhash64("doc_id")
    )
    sample = texts.join(
        broadcast(candidates.orderBy("draw").limit(sample_rows)), "doc_id"
    )
    with StepStorage(documents.sparkSession) as steps:
        examples = steps.store(
            sample.mapInArrow(
                _build_training_examples, "draw long, label int, features array<int>"
            )
        )
        feature_counts = (
            examples.select("draw", size("features").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        over_budget_hashes = feature_counts["draw"].to_numpy()[
            np.cumsum(feature_counts["size"].to_numpy()) > sample_indicators
        ]
        table = (
            examples.filter(col("draw") < int(over_budget_hashes[0]))
            if len(over_budget_hashes)
            else examples
        ).toArrow()

    table = table.sort_by("draw")
    features = pc.list_flatten(table["features"]).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(table["features"]).to_numpy())
    return _fit_calibrated(
        [features[start:end] for start, end in pairwise(offsets)],
        2.0 * table["label"].to_numpy() - 1,
        cost,
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield block.select(["draw", "label"]).append_column(
            "features", list_array(*_extract_features(block["text"]))
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as one flat array, along with per-text offsets."""
    words = split_words(texts)
    text_idx = segment_ids(words.offsets).view(np.uint64)
    is_text_start = run_start_mask(text_idx)

    def hash_ngrams(tokens: np.ndarray, max_order: int) -> list[np.ndarray]:
        ngrams = [tokens]
        while len(ngrams) < max_order:
            ngrams.append(
                extend_hash(
                    np.where(is_text_start, np.uint64(1), np.roll(ngrams[-1], 1)),
                    tokens,
                )
            )
        return ngrams

    *word_ngrams, trigrams = hash_ngrams(hash_strings(words.distinct)[words.codes], 3)
    is_repeat = np.ones(len(text_idx), np.uint64)
    is_repeat[distinct_hashes(extend_hash(trigrams, text_idx)).first] = 0
    shapes = extend_hash(
        _word_shape_masks(words.distinct)[words.codes] + np.uint64(1), is_repeat
    )
    # One extra shape feature per text encodes its repetition ratio in 10% buckets.
    repetition_buckets = (
        10
        * np.bincount(text_idx.view(np.int64), is_repeat, len(texts))
        // np.maximum(np.diff(words.offsets), 1)
    )

    pair_arrays = [text_idx << 32 | ngram % _NUM_WORD_FEATURES for ngram in word_ngrams]
    pair_arrays += [
        text_idx << 32 | ngram % _NUM_SHAPE_FEATURES + _NUM_WORD_FEATURES
        for ngram in hash_ngrams(shapes, 3)
    ]
    pair_arrays.append(
        text_idx[is_text_start] << 32
        | repetition_buckets[text_idx[is_text_start]].astype(np.uint64)
        + _NUM_WORD_FEATURES
    )
    packed_pairs = np.sort(np.concatenate(pair_arrays)).view(np.int64)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return packed_pairs.astype(np.int32), np.searchsorted(
        packed_pairs, np.arange(len(texts) + 1) << 32
    )


def _word_shape_masks(words: pa.Array) -> np.ndarray:
    """Return a bitmask of the ASCII character classes in each word."""
    class_bits = np.where(np.arange(256) < 128, 1, 0).astype(np.uint8)
    for bit, chars in enumerate(_CHARACTER_CLASSES, 1):
        class_bits[list(chars)] = 1 << bit
    data, offsets = flatten_to_bytes(words)
    return np.bitwise_or.reduceat(class_bits[data], offsets[:-1]).astype(np.uint64)


def _normalized_feature_values(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """L2-normalize each feature group per text, so that long texts and the many word features do not dominate."""
    group_ids = 2 * segment_ids(offsets) + (features >= _NUM_WORD_FEATURES)
    return 1 / np.sqrt(np.bincount(group_ids)[group_ids])


def _fit_calibrated(
    features: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    num_positive = np.count_nonzero(labels > 0)
    num_negative = np.count_nonzero(labels < 0)
    if not num_positive or not num_negative:
        return QualityModel(
            np.zeros(_NUM_FEATURES, np.float32),
            np.log((num_positive + 1) / (num_negative + 1)),
        )

    slope, intercept = 1.0, 0.0
    if min(num_positive, num_negative) >= _NUM_FOLDS:
        folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        margins = np.zeros(len(features))
        for fold in range(_NUM_FOLDS):
            model = _fit_nbsvm(
                [features[i] for i in np.flatnonzero(folds != fold)],
                labels[folds != fold],
                cost,
            )
            for i in np.flatnonzero(folds == fold):
                margins[i] = model.log_odds(
                    features[i], np.array([0, len(features[i])])
                )[0]
        targets = np.where(
            labels > 0, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        slope, intercept = _fit_platt_scaling(margins, targets)
    model = _fit_nbsvm(features, labels, cost)
    return QualityModel(
        (slope * model.weights).astype(np.float32), slope * model.bias + intercept
    )


def _fit_nbsvm(
    features: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(features, labels, _NUM_FEATURES)
    values = [
        (
            ratios[indices]
            * _normalized_feature_values(indices, np.array([0, len(indices)]))
        ).astype(np.float32)
        for indices in features
    ]
    weights, bias = dual_coordinate_descent(
        features, values, labels, _NUM_FEATURES, cost
    )
    return QualityModel(weights * ratios, bias)


def log_count_ratios(
    features: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in positive versus negative texts.

    Smoothing splits two pseudocounts between the classes in proportion to their size, so unseen features get 0.
    """
    counts = np.zeros((2, num_features))
    class_sizes = np.bincount(labels > 0, minlength=2)
    for indices, label in zip(features, labels):
        counts[int(label > 0), indices] += 1
    negative_freq, positive_freq = counts / class_sizes[:, None] + 2 / len(features)
    return np.log(positive_freq / negative_freq)


def dual_coordinate_descent(
    features: list[np.ndarray],
    values: list[np.ndarray],
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM to sparse rows with -1/+1 labels and return its weights and bias (Hsieh et al., 2008).

    Each step optimizes one row's dual variable. Rows held at a bound leave the active set (shrinking) until the
    rest converge. The solver stops when no row's projected gradient exceeds `tolerance`.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(labels))
    hessian_diag = [float(row @ row) + 1 for row in values]
    rng = np.random.default_rng(0)
    active = range(len(labels))
    while True:
        max_gradient, next_active = 0.0, []
        for i in rng.permutation(active):
            gradient = labels[i] * (weights[features[i]] @ values[i] + bias) - 1
            if (gradient >= 0 and alphas[i] == 0) or (
                gradient <= 0 and alphas[i] == cost
            ):
                continue
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            delta, alphas[i] = (new_alpha - alphas[i]) * labels[i], new_alpha
            weights[features[i]] += delta * values[i]
            bias += delta
            max_gradient = max(max_gradient, abs(gradient))
            next_active.append(i)
        if max_gradient <= tolerance and len(active) == len(labels):
            return weights, bias
        active = next_active if max_gradient > tolerance else range(len(labels))


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Steps use an upper bound on the Hessian, so each reduces the loss."""
    design = np.stack([margins, np.ones(len(margins))], axis=1)
    inv_hessian_bound = np.linalg.pinv(design.T @ design / 4)
    coefficients = np.zeros(2)
    while (
        np.abs(
            step := inv_hessian_bound
            @ (design.T @ (targets - _sigmoid(design @ coefficients)))
        ).max()
        > 1e-5
    ):
        coefficients += step
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

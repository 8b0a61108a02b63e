"""Score documents with an n-gram model trained on the corpus and represented as a weighted backoff automaton.

The model is interpolated Kneser-Ney over all n-grams in the training documents, without pruning. It is far
too large for one machine, so it is range-partitioned by n-gram hash. Each block of documents fetches the
statistics for its own n-grams and compiles them into the subset of the automaton that its documents can
reach: histories are states, n-grams are weighted arcs, and each state has a failure arc to its next shorter
history. A single left-to-right traversal then tracks the state and sums the weights.

Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from shelfload.llm.arrays import (
    BLOCK_BYTES,
    UniqueKeys,
    binary_array,
    distinct_hashes,
    extend_hash,
    flatten_to_bytes,
    hash_strings,
    lengths_to_offsets,
    segment_ids,
    split_words,
)
from shelfload.llm.corpus import StepStorage, select_document_texts
from shelfload.llm.exchange import Arrays, BlockStore, add_up, collect_totals

# Begin and end tokens. They contain whitespace, so they cannot collide with a word.
_BOUNDARY_TOKENS = [b" begin", b" end"]
_ROOT_STATE = 0
_LANE_TOKENS = 128
_BASE_PSEUDO_COUNT = 0.1
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    discount: float = 0.9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended; null or empty text
    has only the end token. Returns one row per `doc_id` with `held_out`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens`, `base_score` (log10 probability under a unigram model with add-0.1 smoothing)
    and `score` (log10 probability under the n-gram model). Out-of-vocabulary words are treated as a single
    unknown token. Duplicate texts are each counted. Without training documents, every token is unknown and
    both scores are 0.

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    produces an empty result.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be positive, and the discount above 0 and at most 1"
        )
    spark = documents.sparkSession
    flagged = documents.select(
        "doc_id", "text", coalesce(held_out, lit(False)).alias("held_out")
    )
    with StepStorage(spark) as steps:
        blocks = BlockStore(
            steps, select_document_texts(flagged, "held_out"), _tokenize, block_bytes
        )
        # Kneser-Ney continuation counts depend on the next higher order, so count the highest order first.
        counts = []
        for length in range(order, 0, -1):
            counts.insert(
                0, blocks.ask(partial(_count_ngrams, length), add_up, *counts[:1])
            )
        totals = _TrainingTotals(*collect_totals(counts[0], 2))
        return StepStorage(spark).store(
            blocks.finish(
                partial(_score_block, totals, discount), _SCORES_SCHEMA, *counts
            )
        )


@dataclass(frozen=True)
class _TrainingTotals:
    """Training set totals: vocabulary size, token count, and the sum of counts on the root's outgoing arcs."""

    distinct: int
    tokens: int
    root_count: int


@dataclass(frozen=True)
class _NgramCounts:
    """Corpus-wide counts for a block's n-grams of one order, as arcs and (below the highest order) as states."""

    elected: np.ndarray
    seen: np.ndarray
    count: np.ndarray
    count_out: np.ndarray | None = None
    arcs_out: np.ndarray | None = None


class _TokenStream:
    """A block's documents concatenated into one array of `labels`, each wrapped in begin and end tokens."""

    def __init__(self, block: Arrays) -> None:
        self.doc_ids, self.held_out, self.offsets, codes, word_bytes, lengths = block
        self.vocabulary, _, labels = distinct_hashes(
            hash_strings(binary_array(word_bytes, lengths_to_offsets(lengths)))
        )
        self.labels = labels[codes]
        self.begins = self.offsets[:-1]
        # Pad histories with the begin token so that they never cross a document boundary.
        self.previous = np.arange(-1, len(self.labels) - 1)
        self.previous[self.begins] = self.begins

    def grams(self, max_length: int, min_length: int = 1) -> list[UniqueKeys]:
        """Return the n-grams ending at each position, for each length from `min_length` to `max_length`."""
        ngrams = []
        if min_length == 1:
            label_positions = np.empty(len(self.vocabulary), np.int64)
            label_positions[self.labels] = np.arange(len(self.labels))
            ngrams.append(UniqueKeys(self.vocabulary, label_positions, self.labels))
        hashes = token_hashes = self.vocabulary[self.labels]
        for length in range(2, max_length + 1):
            hashes = extend_hash(hashes[self.previous], token_hashes)
            if length >= min_length:
                ngrams.append(distinct_hashes(hashes))
        return ngrams


def _tokenize(block: pa.RecordBatch) -> Arrays:
    """Tokenize a block, storing words as strings with codes in descending frequency order for best compression."""
    words = split_words(pc.ascii_lower(block["text"]))
    vocabulary = pa.concat_arrays([words.distinct, pa.array(_BOUNDARY_TOKENS)])
    offsets = words.offsets + 2 * np.arange(len(words.offsets))
    codes = np.empty(offsets[-1], np.int32)
    codes[offsets[:-1]], codes[offsets[1:] - 1] = (
        len(vocabulary) - 2,
        len(vocabulary) - 1,
    )
    codes[np.arange(len(words.codes)) + 2 * segment_ids(words.offsets) + 1] = (
        words.codes
    )
    by_frequency = np.argsort(-np.bincount(codes), kind="stable")
    ranks = np.empty(len(vocabulary), np.int32)
    ranks[by_frequency] = np.arange(len(vocabulary))
    held_out = block["held_out"].to_numpy(zero_copy_only=False)
    word_bytes, word_offsets = flatten_to_bytes(vocabulary.take(by_frequency))
    return (
        block["doc_id"].to_numpy(),
        held_out,
        offsets,
        ranks[codes],
        word_bytes,
        np.diff(word_offsets),
    )


def _count_ngrams(
    length: int, block: Arrays, longer_counts: Arrays | None = None
) -> Arrays:
    """Compute a block's partial `_NgramCounts`. Each longer n-gram is counted only by the block elected to own it."""
    tokens = _TokenStream(block)
    ngrams, *longer_ngrams = tokens.grams(length + (longer_counts is not None), length)
    train_mask = np.repeat(~tokens.held_out, np.diff(tokens.offsets))
    train_mask[tokens.begins] = False

    def count_by_ngram(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(ngrams.at[positions], weights, len(ngrams.keys)).astype(
            np.int64, copy=False
        )

    raw_counts = count_by_ngram(train_mask)
    if not longer_ngrams:
        return ngrams.keys, raw_counts, raw_counts
    counts = _NgramCounts(*longer_counts)
    ends = longer_ngrams[0].first[counts.elected]
    histories = tokens.previous[ends]
    return (
        ngrams.keys,
        raw_counts,
        count_by_ngram(ends),
        count_by_ngram(histories, counts.count[counts.elected]),
        count_by_ngram(histories),
    )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weighted automaton with arcs sorted by `state << 32 | label` and one failure arc per state.

    The root has an arc for every label.
    """

    first_arc: np.ndarray
    arcs: np.ndarray
    arc_weight: np.ndarray
    arc_target: np.ndarray
    failure_weight: np.ndarray
    failure_target: np.ndarray

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, backing off until an arc matches. Return the next states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            current_states = states[pending]
            arc_keys = current_states << 32 | labels[pending]
            arc = self.first_arc[current_states]
            has_multiple_arcs = self.first_arc[current_states + 1] > arc + 1
            arc[has_multiple_arcs] = np.searchsorted(
                self.arcs, arc_keys[has_multiple_arcs]
            )
            arc = np.minimum(arc, len(self.arcs) - 1)
            found = self.arcs[arc] == arc_keys
            weights[pending] += np.where(
                found, self.arc_weight[arc], self.failure_weight[current_states]
            )
            states[pending] = np.where(
                found, self.arc_target[arc], self.failure_target[current_states]
            )
            pending = pending[~found]
        return states, weights

    def traverse(self, labels: np.ndarray, memory: int) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        The state depends only on the last `memory` labels, so the traversal is vectorised across lanes.
        Each lane starts `memory` labels early to recover its initial state.
        """
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        weights = np.empty((memory + _LANE_TOKENS, len(starts)))
        states = np.full(len(starts), _ROOT_STATE)
        for step in range(len(weights)):
            states, weights[step] = self.step(
                states, labels.take(starts + step - memory, mode="clip")
            )
        return weights[memory:].T.ravel()[: len(labels)]


def _build_automaton(
    tokens: _TokenStream,
    counts: list[_NgramCounts],
    totals: _TrainingTotals,
    discount: float,
) -> BackoffAutomaton:
    """Build a block's automaton, numbering states by n-gram order: the root, then unigrams, bigrams, and so on."""
    ngrams = tokens.grams(len(counts))
    state_offsets = np.cumsum([1, *(len(level.keys) for level in ngrams[:-1])])
    count_out = np.concatenate(
        [[totals.root_count], *(level.count_out for level in counts[:-1])]
    )
    arcs_out = np.concatenate(
        [[totals.distinct], *(level.arcs_out for level in counts[:-1])]
    )
    inverse_count = 1 / np.maximum(count_out, 1)
    backoff_weight = np.where(arcs_out > 0, discount * arcs_out * inverse_count, 1.0)

    def get_state_ids(length: int, ends: np.ndarray) -> np.ndarray:
        return (
            state_offsets[length - 1] + ngrams[length - 1].at[ends]
            if length
            else np.full(len(ends), _ROOT_STATE)
        )

    arcs, failure_targets = [], [[_ROOT_STATE]]
    for history_length, (level, level_counts) in enumerate(zip(ngrams, counts)):
        ends = level.first
        source = get_state_ids(history_length, tokens.previous[ends])
        suffix = get_state_ids(history_length, ends)
        lower_order_prob = (
            probability[suffix - state_offsets[history_length - 1]]
            if history_length
            else 1 / (totals.distinct + 1)
        )
        probability = (
            np.maximum(level_counts.count - discount, 0) * inverse_count[source]
            + backoff_weight[source] * lower_order_prob
        )
        target, has_arc = suffix, level_counts.seen > 0
        if history_length + 1 < len(ngrams):
            target = np.where(
                has_arc,
                state_offsets[history_length] + np.arange(len(ends)),
                _ROOT_STATE,
            )
            failure_targets.append(suffix)
        if not history_length:
            target[tokens.labels[:1]], has_arc[:] = (
                get_state_ids(len(ngrams) - 1, tokens.begins[:1]),
                True,
            )
        arc_keys = source << 32 | tokens.labels[ends]
        sort_order = np.flatnonzero(has_arc)[np.argsort(arc_keys[has_arc])]
        arcs.append(
            (
                arc_keys[sort_order],
                np.log10(probability[sort_order]),
                target[sort_order].astype(np.int32),
            )
        )

    arc_keys, weights, targets = map(np.concatenate, zip(*arcs))
    arcs.clear()
    first_arc = lengths_to_offsets(
        np.bincount(arc_keys >> 32, minlength=len(backoff_weight))
    ).astype(np.int32)
    return BackoffAutomaton(
        first_arc,
        arc_keys,
        weights,
        targets,
        np.log10(backoff_weight),
        np.concatenate(failure_targets),
    )


def _score_block(
    totals: _TrainingTotals, discount: float, block: Arrays, *answers: Arrays
) -> pa.Table:
    tokens = _TokenStream(block)
    counts = [_NgramCounts(*answer) for answer in answers]
    weights = _build_automaton(tokens, counts, totals, discount).traverse(
        tokens.labels, memory=len(counts) - 1
    )
    unigram_counts = counts[0].seen
    base_log_probs = np.log10(
        (unigram_counts + _BASE_PSEUDO_COUNT)
        / (totals.tokens + _BASE_PSEUDO_COUNT * (totals.distinct + 1))
    )

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        values[tokens.begins] = 0
        return np.add.reduceat(values, tokens.begins)

    return pa.table(
        {
            "doc_id": tokens.doc_ids,
            "held_out": tokens.held_out,
            "n_tokens": np.diff(tokens.offsets) - 1,
            "n_known": sum_by_document(np.sign(unigram_counts)[tokens.labels]),
            "train_tokens": np.full(len(tokens.doc_ids), totals.tokens),
            "base_score": sum_by_document(base_log_probs[tokens.labels]),
            "score": sum_by_document(weights),
        }
    )

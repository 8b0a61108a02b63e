"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the column-wise algorithm of Bauer, Cox, Rosone and Sciortino (2012), which never compares
suffixes. Each pass reads one more symbol from every string, right to left, and merges the new suffixes
into the partial BWT and LCP array in a single sequential scan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class CollectionIndex(NamedTuple):
    """Index of all suffixes in sorted order, with empty suffixes first and ties broken by string order.

    `bwt` holds the symbol preceding each suffix, except where `whole` marks the suffix as an entire string.
    `lcp` holds the length of its longest common prefix with the previous suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    whole: np.ndarray


def build_index(strings: np.ndarray, lengths: np.ndarray) -> CollectionIndex:
    """Index the rows of a byte matrix, each up to its length. Rows must be sorted by descending length."""
    columns = np.ascontiguousarray(strings.T)
    bwt = np.zeros(0, np.uint8)
    lcp = np.zeros(1, np.min_scalar_type(len(columns)))
    is_new = np.zeros(0, bool)
    string_id_by_rank = np.zeros(0, np.int32)
    num_active = 0
    for column in range(int(lengths[0]), -1, -1):
        # A stable sort of the BWT gives the order of the suffixes once each is extended by its preceding symbol.
        bwt_order = np.argsort(bwt, kind="stable")
        new_ranks = np.flatnonzero(is_new[bwt_order])
        # A string becomes active, starting with its empty suffix, when the scan reaches its end position.
        activated_ids = np.arange(
            num_active, num_active := np.count_nonzero(lengths >= column)
        )
        insert_positions = np.concatenate([activated_ids, num_active + new_ranks])
        string_ids = np.concatenate(
            [activated_ids, string_id_by_rank[bwt_order[new_ranks]]]
        )
        changed_ranks, lcp_updates = _compute_lcp_updates(
            bwt, lcp, bwt_order, new_ranks
        )

        is_new = np.zeros(num_active + len(bwt), bool)
        is_new[insert_positions] = True
        is_existing = ~is_new
        next_bwt = np.zeros(len(is_new), np.uint8)
        next_lcp = np.zeros(len(is_new) + 1, lcp.dtype)
        next_bwt[is_existing], next_lcp[:-1][is_existing] = bwt, lcp[:-1]
        next_bwt[insert_positions] = columns[column - 1][string_ids] if column else 0
        next_lcp[num_active + changed_ranks] = lcp_updates
        bwt = next_bwt
        lcp = next_lcp
        string_id_by_rank = np.empty(len(is_new), np.int32)
        string_id_by_rank[insert_positions] = string_ids
    return CollectionIndex(bwt, lcp[:-1], is_new)


def _compute_lcp_updates(
    bwt: np.ndarray, lcp: np.ndarray, bwt_order: np.ndarray, new_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks whose predecessor changes (new suffixes and their successors) and their updated LCP values.

    If adjacent suffixes start with the same symbol, their LCP is one more than the LCP of their tails, which
    is the range minimum of the LCP array between the tails' positions.
    """
    changed_ranks = np.stack([new_ranks, new_ranks + 1], axis=1).ravel()
    changed_ranks = changed_ranks[
        (np.diff(changed_ranks, prepend=0) > 0) & (changed_ranks < len(bwt))
    ][::-1]
    if not len(changed_ranks):
        return changed_ranks, changed_ranks
    prev_tail_ranks = bwt_order[changed_ranks - 1]
    tail_ranks = bwt_order[changed_ranks]
    # In descending order, the gaps between consecutive ranges are empty, so `reduceat` does not scan them.
    range_min = np.minimum.reduceat(
        lcp, np.stack([prev_tail_ranks + 1, tail_ranks + 1], axis=1).ravel()
    )[::2]
    return changed_ranks, np.where(
        bwt[prev_tail_ranks] == bwt[tail_ranks], range_min + 1, 0
    )


def suffix_ranks(index: CollectionIndex, lengths: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array by string and offset. Offsets past the end get the empty suffix's rank."""
    tail_ranks = np.flatnonzero(~index.whole)
    lf_mapping = np.zeros(len(index.bwt), np.int32)
    lf_mapping[tail_ranks[np.argsort(index.bwt[tail_ranks], kind="stable")]] = (
        np.arange(len(lengths), len(index.bwt))
    )
    ranks = np.tile(np.arange(len(lengths), dtype=np.int32), (int(lengths[0]) + 1, 1))
    for column in range(int(lengths[0]) - 1, -1, -1):
        num_active = np.count_nonzero(lengths > column)
        ranks[column, :num_active] = lf_mapping[ranks[column + 1, :num_active]]
    return ranks.T

"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

Buckets are never expanded into all pairs. Each member gets one edge to the bucket's centre, the document
with the lowest id, and the edges of one centre form a star. A task verifies them against the full shingle
sets, which resolves a group of duplicates of any size. Two members can match each other without matching
the centre, so the task keeps choosing new centres while a star spans multiple connected components.

Large stars are split into parts, and a second pass finds links across parts: members outside the star's
largest component are compared against every part. Members that share too few shingles with other components
to match, such as those sharing only boilerplate, are pruned first. No link within a bucket is lost. Shingles
are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    zeroifnull,
)

from shelfload.llm.arrays import (
    BLOCK_BYTES,
    distinct_hashes,
    extend_hash,
    hash_strings,
    list_array,
    lengths_to_offsets,
    segment_ids,
    positions_in_segment,
    run_start_mask,
    split_words,
    iter_text_blocks,
)
from shelfload.llm.corpus import (
    StepStorage,
    broadcast_if_small,
    assign_component_ids,
    select_document_texts,
    exclude_documents,
)
from shelfload.llm.exchange import Arrays, BlockStore
from shelfload.operators.lookup import lookup_join


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Texts are linked if the Jaccard similarity of their shingle sets is at least `percent`.

    With the default bands, the false negative rate is 1 in 50,000 for pairs at exactly 75% similarity and
    1 in 8 million at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5

    def matches[T](self, overlap: T, size: T, other_size: T) -> T:
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def group_near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    part_shingles: int = 500_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the component's lowest id) and a `kept` flag.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size becomes a
    single shingle. Null, empty or blank text has no shingles and matches nothing. Each task compares about
    `part_shingles` shingles at a time, which bounds its memory use.

    Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    produces an empty result.
    """
    spark = documents.sparkSession
    texts = select_document_texts(documents)
    with StepStorage(spark) as steps:
        verify_links = partial(
            _verify_candidate_links,
            similarity=similarity,
            part_shingles=part_shingles,
            steps=steps,
        )
        schema = "doc_id long, n_shingles long, buckets array<long>"
        signatures = steps.store(
            texts.mapInArrow(partial(_compute_signature_batches, similarity), schema)
        )
        stars = steps.store(_assign_bucket_centres(signatures))
        candidates = stars.selectExpr(
            "*", "doc_id = centre AS visits", "doc_id != centre AS hosts"
        )
        components = steps.store(
            assign_component_ids(
                verify_links(
                    candidates.withColumn("component_id", col("doc_id")), texts
                )
            )
        )

        large_stars = (
            stars.groupBy("centre")
            .sum("n_shingles")
            .filter(col("sum(n_shingles)") > part_shingles)
        )
        members = _with_component_ids(
            lookup_join(stars, large_stars, ["centre"], "left_semi"), components
        )
        members, unresolved_count = steps.store_measuring(
            _filter_multi_component_stars(members), count_if("visits")
        )
        if unresolved_count:
            labels = steps.store_for_join(
                members.select("doc_id", "component_id").distinct()
            )
            texts = steps.store(texts.join(labels, "doc_id"))
            remaining_candidates = steps.store(
                _prune_candidates(members, texts, similarity, steps)
            )
            links, link_count = steps.store_measuring(
                verify_links(remaining_candidates, texts.drop("component_id"))
            )
            if link_count:
                components = assign_component_ids(links.union(components))

        grouped = _with_component_ids(signatures.drop("buckets"), components)
        return StepStorage(spark).store(
            grouped.withColumn("kept", expr("doc_id = component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group from `group_near_duplicates`."""
    return exclude_documents(
        documents, group_near_duplicates(documents, similarity).filter("NOT kept")
    )


def _assign_bucket_centres(signatures: DataFrame) -> DataFrame:
    """Pair each document with the `centre` of each of its non-singleton buckets, including self-pairs."""
    entries = signatures.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), count("*").alias("size")
    )
    members = lookup_join(
        entries, buckets.filter("size > 1").drop("size"), ["bucket"], "inner"
    )
    return members.select("centre", "doc_id", "n_shingles").distinct()


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _filter_multi_component_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span multiple components.

    `visits` flags members outside the largest component, which are compared against every part of the star.
    """
    component_sizes = members.groupBy("centre", "component_id").agg(
        count("*").alias("size"), F.min("n_shingles").alias("least")
    )
    stars = component_sizes.groupBy("centre").agg(
        expr("max(struct(size, component_id)).component_id AS largest"),
        F.min("least").alias("fewest_shingles"),
        count("*").alias("components"),
    )
    candidates = lookup_join(
        members, stars.filter("components > 1"), ["centre"], "inner"
    )
    return candidates.selectExpr(
        *members.columns,
        "fewest_shingles",
        "component_id != largest AS visits",
        "true AS hosts",
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig, steps: StepStorage
) -> DataFrame:
    """Drop members that share too few shingles with other components to match even the shortest text in their star."""

    def shingle_block(block: pa.RecordBatch) -> Arrays:
        hashes, offsets = shingle_hashes(block["text"], similarity.shingle_words)
        keys, _, inverse = distinct_hashes(hashes)
        return (
            block["doc_id"].to_numpy(),
            block["component_id"].to_numpy(),
            offsets,
            keys,
            inverse,
        )

    def map_shingle_components(block: Arrays) -> Arrays:
        _, components, offsets, keys, inverse = block
        return keys, *_get_shingle_components(
            inverse, components[segment_ids(offsets)], len(keys)
        )

    def reduce_shared_flags(
        keys: np.ndarray, components: np.ndarray, is_shared_in_block: np.ndarray
    ) -> Arrays:
        distinct_keys, _, inverse = distinct_hashes(keys)
        _, is_shared = _get_shingle_components(inverse, components, len(distinct_keys))
        is_shared[inverse[is_shared_in_block]] = True
        return [is_shared[inverse]]

    def count_shared_shingles(block: Arrays, shared_flags: Arrays) -> pa.Table:
        doc_ids, _, offsets, _, inverse = block
        return pa.table(
            {
                "doc_id": doc_ids,
                "shared": np.diff(
                    lengths_to_offsets(shared_flags[0][inverse])[offsets]
                ),
            }
        )

    blocks = BlockStore(steps, texts, shingle_block, BLOCK_BYTES)
    shared_counts = steps.store_for_join(
        blocks.finish(
            count_shared_shingles,
            "doc_id long, shared long",
            blocks.ask(map_shingle_components, reduce_shared_flags),
        )
    )
    best_match_size = greatest("fewest_shingles", "shared")
    return members.join(shared_counts, "doc_id").filter(
        similarity.matches(col("shared"), col("n_shingles"), best_match_size)
    )


def _get_shingle_components(
    shingles: np.ndarray, components: np.ndarray, n_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each shingle, one component containing it and whether it occurs in multiple components."""
    component_by_shingle = np.zeros(n_shingles, np.int64)
    is_shared = np.zeros(n_shingles, bool)
    component_by_shingle[shingles] = components
    is_shared[shingles[components != component_by_shingle[shingles]]] = True
    return component_by_shingle, is_shared


def _verify_candidate_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    part_shingles: int,
    steps: StepStorage,
) -> DataFrame:
    """Return verified links between components.

    Within each star, every part of the `visits` rows is compared with every part of the `hosts` rows.
    Each pair of parts forms a comparison group, keyed by `meeting`.
    """
    part_counts = members.groupBy("centre").agg(
        expr(
            f"ceil(sum(IF(visits, n_shingles, 0)) / {part_shingles}) AS visitor_parts"
        ),
        expr(f"ceil(sum(IF(hosts, n_shingles, 0)) / {part_shingles}) AS host_parts"),
    )
    with_part_counts = lookup_join(
        members, part_counts.filter("visitor_parts > 0"), ["centre"], "inner"
    )
    left_keys_sql = "transform(sequence(1, host_parts), n -> xxhash64(centre, pmod(hash(doc_id), visitor_parts) + 1, n))"
    right_keys_sql = "transform(sequence(1, visitor_parts), n -> xxhash64(centre, n, pmod(hash(doc_id), host_parts) + 1))"
    group_keys_sql = f"explode(array_union(IF(visits, {left_keys_sql}, array()), IF(hosts, {right_keys_sql}, array()))) AS meeting"
    assignments = with_part_counts.selectExpr(
        "doc_id", "component_id", "n_shingles", group_keys_sql
    )
    assignments, (row_count, total_shingles) = steps.store_measuring(
        assignments, struct(count("*"), zeroifnull(F.sum("n_shingles")))
    )

    # Most comparison groups have only two or three members, so bundle many into each UDF call.
    bundle_key = pmod("meeting", lit(total_shingles // part_shingles + 1))
    bundles = texts.join(broadcast_if_small(assignments, row_count), "doc_id").groupBy(
        bundle_key
    )
    return bundles.applyInArrow(
        lambda table: _link_bundle(similarity, table), "source long, target long"
    )


def _link_bundle(similarity: MinHashConfig, table: pa.Table) -> pa.Table:
    table = table.sort_by([("meeting", "ascending"), ("doc_id", "ascending")])
    texts = table["text"].combine_chunks().dictionary_encode()
    hashes, offsets = shingle_hashes(texts.dictionary, similarity.shingle_words)
    shingle_sets = [
        hashes[offsets[code] : offsets[code + 1]] for code in texts.indices.to_numpy()
    ]
    original_ids = table["component_id"].to_numpy()
    group_bounds = pairwise(
        [*np.flatnonzero(run_start_mask(table["meeting"].to_numpy())), len(table)]
    )
    merged_ids = np.concatenate(
        [
            merge_matching_components(
                similarity, shingle_sets[start:end], original_ids[start:end]
            )
            for start, end in group_bounds
        ]
    )
    return pa.table({"source": original_ids, "target": merged_ids}).filter(
        original_ids != merged_ids
    )


def merge_matching_components(
    similarity: MinHashConfig, shingle_sets: list[np.ndarray], components: np.ndarray
) -> np.ndarray:
    """Return the lowest component id that each shingle set reaches through transitive matches.

    Centres are chosen from the smallest components first, and each is compared with all active sets. A set
    becomes inactive once it has been a centre or overlaps too little with the active sets of other components.
    """
    keys, _, shingles = distinct_hashes(np.concatenate(shingle_sets))
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    set_ids = np.repeat(np.arange(len(shingle_sets)), sizes)
    components = components.copy()
    is_active = np.ones(len(shingle_sets), bool)
    batch_size = 1
    while True:
        active_ids = np.flatnonzero(is_active)
        _, inverse, component_sizes = np.unique(
            components[active_ids], return_inverse=True, return_counts=True
        )
        if len(component_sizes) < 2:
            return components
        for centre in active_ids[
            np.argsort(component_sizes[inverse], kind="stable")[:batch_size]
        ]:
            in_centre = np.zeros(len(keys), bool)
            in_centre[np.searchsorted(keys, shingle_sets[centre])] = True
            overlap = np.bincount(
                set_ids[in_centre[shingles]], minlength=len(shingle_sets)
            )
            linked = np.append(
                components[similarity.matches(overlap, sizes[centre], sizes)],
                components[centre],
            )
            components[np.isin(components, linked)], is_active[centre] = (
                linked.min(),
                False,
            )

        shingles = shingles[is_active[set_ids]]
        set_ids = set_ids[is_active[set_ids]]
        is_shared = _get_shingle_components(shingles, components[set_ids], len(keys))[
            1
        ][shingles]
        shingles = shingles[is_shared]
        set_ids = set_ids[is_shared]
        batch_size = 2 * batch_size
        shared_counts = np.bincount(set_ids, minlength=len(shingle_sets))
        is_active &= similarity.matches(
            shared_counts, sizes, np.maximum(shared_counts, sizes[active_ids].min())
        )


def shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that a short text still fills one shingle.
    padded = np.zeros(len(words.codes) + shingle_words * len(texts), np.uint64)
    padded_positions = np.arange(len(words.codes)) + shingle_words * segment_ids(
        words.offsets
    )
    padded[padded_positions] = hash_strings(words.distinct)[words.codes]
    hashes = padded
    for shift in range(1, shingle_words):
        hashes = extend_hash(hashes[:-1], padded[shift:])

    offsets = lengths_to_offsets(np.maximum(lengths - shingle_words + 1, lengths > 0))
    text_indices = segment_ids(offsets)
    hashes = hashes[
        words.offsets[text_indices]
        + shingle_words * text_indices
        + positions_in_segment(offsets)
    ]
    is_first = np.zeros(len(hashes), bool)
    is_first[
        distinct_hashes(extend_hash(hashes, text_indices.view(np.uint64))).first
    ] = True
    return hashes[is_first], lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return the minimum hash per bin for each non-empty set, with optimal densification (Shrivastava, 2017).

    An empty bin copies the first filled bin in its own random probe sequence, which is the same for all sets.
    """
    offsets = np.unique(offsets)
    cells = segment_ids(offsets) * bins + ((hashes >> 32) * np.uint64(bins) >> 32).view(
        np.int64
    )
    min_hashes = np.full((len(offsets) - 1) * bins, np.iinfo(np.uint64).max)
    np.minimum.at(min_hashes, cells, hashes)
    filled = np.zeros(len(min_hashes), bool)
    filled[cells] = True

    # A probe key packs a source bin's rank in the target's probe sequence, then its index. A bin probes itself first.
    bin_numbers = np.arange(1, bins + 1, dtype=np.uint64)
    probe_ranks = (
        np.argsort(
            extend_hash(extend_hash(bin_numbers[:, None], bin_numbers), bin_numbers),
            axis=0,
        )
        + 1
    )
    np.fill_diagonal(probe_ranks, 0)
    probe_keys = (probe_ranks * bins + np.arange(bins)[:, None]).astype(
        np.min_scalar_type(bins * (bins + 1))
    )
    signatures = min_hashes.reshape(-1, bins)
    for signature, filled_bins in zip(signatures, filled.reshape(-1, bins)):
        signature[:] = signature[probe_keys[filled_bins].min(axis=0) % bins]
    return signatures


def _compute_signature_batches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        hashes, offsets = shingle_hashes(block["text"], similarity.shingle_words)
        signatures = compute_signatures(
            hashes, offsets, similarity.bands * similarity.band_rows
        )
        buckets = np.arange(similarity.bands, dtype=np.uint64)
        for band_row in np.hsplit(signatures, similarity.band_rows):
            buckets = extend_hash(buckets, band_row)
        sizes = np.diff(offsets)
        buckets = list_array(
            buckets.ravel().view(np.int64),
            lengths_to_offsets(similarity.bands * (sizes > 0)),
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_shingles": sizes, "buckets": buckets}
        )

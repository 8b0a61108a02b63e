"""Near-duplicate embedding detection using an exact pigeonhole similarity join over subspaces.

Two unit vectors have cosine similarity of at least t if and only if their squared distance is at most 2 - 2t.
If the dimensions are split into equal blocks, such a pair is within the proportional share of that threshold
in at least one block. A random rotation first spreads each vector evenly across the blocks. Each block is then
range-joined on a grid, and its candidate pairs are verified against the full vectors. A pair found in several
blocks is counted only in the first, so no shuffle is needed to deduplicate pairs. Within large clusters of
near-duplicates, pairs are verified and counted by matrix multiplication without being enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    size,
    struct,
)

from shelfload.llm.arrays import list_array, lengths_to_offsets
from shelfload.llm.corpus import StepStorage, assign_component_ids, deduplicate_by_key
from shelfload.operators.lookup import lookup_join

# Well above the float32 rounding error of a per-block distance, so rounding cannot drop a candidate.
_TOLERANCE = 1e-5
_MAX_VALUES_PER_CHUNK = 1 << 20
_VALUES_PER_TILE = 1 << 19
_PROBES_PER_BUILD_ROW = 4
# Above this fraction of candidate pairs, matrix multiplication is cheaper than gathering each pair's vectors.
_DENSITY_THRESHOLD = 1 / 16
_CELL_PROBE_SCHEMA = "struct<block: int, cell: long, at_home: boolean>"


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_dims: int = 8,
    tile_rows: int | None = None,
) -> DataFrame:
    """Cluster similar vectors, returning `vec_id`, `n_links`, `component_id` (the cluster's minimum id) and `kept`.

    Vectors in `embedding` are linked if their double-precision cosine similarity is at least `min_cosine`;
    every such pair is found. Vectors that are null, empty or zero, or contain a null or non-finite element,
    never match, and neither do vectors of different lengths. Identical vectors are deduplicated before the
    join and weighted by their count. Skewed grid cells are split into tiles of about `tile_rows` build-side
    rows (a few megabytes by default). Each tile returns link counts and a spanning forest instead of pairs.
    Neither `tile_rows` nor `block_dims` affects the result; a `block_dims` of about one eighth of the
    embedding dimension performs best.

    Rows with a null id are dropped, duplicate ids count once, and other columns are ignored. Empty input
    produces an empty result.
    """
    if not -1 < min_cosine <= 1 or block_dims < 1 or block_dims & (block_dims - 1):
        raise ValueError(
            "min_cosine must be above -1 and at most 1, and block_dims a power of two"
        )
    spark = vectors.sparkSession
    rows = deduplicate_by_key(
        vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding"),
        "vec_id",
        "embedding",
    )
    valid = rows.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    with StepStorage(spark) as steps:
        embedding_counts = valid.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        distinct, (num_vectors, dims) = steps.store_measuring(
            embedding_counts, struct(count("*"), F.max(size("embedding")))
        )
        tile_rows = tile_rows or max(_VALUES_PER_TILE // max(dims or 0, 64), 1)
        axes = min(
            max(math.ceil(math.log2(max(num_vectors, 1) / tile_rows)), 1), block_dims, 8
        )
        grid = _Grid(min_cosine, block_dims, axes)
        schema = f"{distinct.schema.toDDL()}, visits array<{_CELL_PROBE_SCHEMA}>"
        with_cells = steps.store(
            distinct.mapInArrow(partial(_assign_cells, grid), schema)
        )

        tiles = _build_tiles(with_cells, tile_rows, steps).groupBy(
            "block", "cell", "resident_part", "probe_part"
        )
        matches = steps.store(
            tiles.applyInArrow(
                lambda tile: _join_tile(grid, tile), "node long, root long, links long"
            )
        )
        components = assign_component_ids(
            matches.selectExpr("node AS source", "root AS target").distinct()
        )
        link_counts = (
            matches.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(components, "node")
        )
        members = lookup_join(rows, distinct, ["embedding"]).withColumn(
            "node", coalesce("node", "vec_id")
        )
        clustered = lookup_join(members, link_counts, ["node"]).selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
        return StepStorage(spark).store(
            clustered.withColumn("kept", expr("vec_id = component_id"))
        )


@dataclass(frozen=True)
class _Grid:
    """Grid over the first `axes` dimensions of each block, with a cell width of twice the block's search radius."""

    min_cosine: float
    block_dims: int
    axes: int

    def budget(self, num_blocks: int) -> float:
        return (2 - 2 * self.min_cosine) / num_blocks + _TOLERANCE

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and apply a randomized Walsh-Hadamard transform, returning axes (vector, block, coordinate).

        The transform uses only element-wise sums and differences, so the result is deterministic across tasks.
        """
        num_vectors, dims = vectors.shape
        padded_dims = max(1 << (dims - 1).bit_length(), self.block_dims)
        rotated = np.zeros((padded_dims, num_vectors))
        signs = np.random.default_rng(dims).choice([-1.0, 1.0], dims)
        rotated[:dims] = (vectors * signs).T / np.sqrt(
            padded_dims * (vectors * vectors).sum(axis=1)
        )
        for level in range(padded_dims.bit_length() - 1):
            pairs = rotated.reshape(1 << level, 2, -1)
            pairs[:, 0], pairs[:, 1] = (
                pairs[:, 0] + pairs[:, 1],
                pairs[:, 0] - pairs[:, 1],
            )
        return np.ascontiguousarray(rotated.T).reshape(num_vectors, -1, self.block_dims)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64. Scaling each by a power of two prevents overflow and preserves cosines."""
    values = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _assign_cells(
    grid: _Grid, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for dims in np.unique(lengths).tolist():
            same_length = batch.filter(lengths == dims)
            chunk_size = max(_MAX_VALUES_PER_CHUNK // (dims << grid.axes), 1)
            for start in range(0, same_length.num_rows, chunk_size):
                chunk = same_length.slice(start, chunk_size)
                yield chunk.append_column(
                    "visits",
                    _get_probe_cells(grid, _to_scaled_matrix(chunk["embedding"])),
                )


def _get_probe_cells(grid: _Grid, vectors: np.ndarray) -> pa.Array:
    """Return, for each vector and block, its own cell and any cells with a higher id within the search radius."""
    points = grid.rotate(vectors)[:, :, : grid.axes]
    squared_radius = grid.budget(points.shape[1]) + _TOLERANCE
    width = 2 * math.sqrt(squared_radius)
    cell_coords, offsets = np.divmod(points, width)
    boundary_distances = np.minimum(offsets, width - offsets)
    directions = np.where(2 * offsets < width, -1, 1)

    neighbor_masks = (np.arange(1 << grid.axes) >> np.arange(grid.axes)[:, None]) & 1
    *strides, origin = np.random.default_rng(vectors.shape[1]).integers(
        1 << 62, size=grid.axes + 1
    )
    cell_ids = (cell_coords.astype(np.int64) @ strides + origin)[:, :, None] + (
        directions * strides
    ) @ neighbor_masks
    should_probe = (boundary_distances**2 @ neighbor_masks <= squared_radius) & (
        cell_ids >= cell_ids[:, :, :1]
    )
    _, block_idx, neighbor_idx = np.nonzero(should_probe)
    fields = [block_idx.astype(np.int32), cell_ids[should_probe], neighbor_idx == 0]
    probes = pa.StructArray.from_arrays(fields, ["block", "cell", "at_home"])
    return list_array(probes, lengths_to_offsets(should_probe.sum(axis=(1, 2))))


def _build_tiles(
    with_cells: DataFrame, tile_rows: int, steps: StepStorage
) -> DataFrame:
    """Replicate rows across tiles so that each probe/build pair in a cell appears in exactly one tile.

    A vector is on the probe side of every cell it probes, and also on the build side of its own cell.
    """
    probes = with_cells.select("node", "copies", "embedding", inline("visits"))
    partition_counts = probes.groupBy("block", "cell").agg(
        ceil(count_if("at_home") / tile_rows).alias("resident_parts"),
        ceil(count("*") / (tile_rows * _PROBES_PER_BUILD_ROW)).alias("probe_parts"),
    )
    with_counts = probes.join(
        steps.store_for_join(partition_counts.filter("resident_parts > 0")),
        ["block", "cell"],
    )
    format_tile = "struct({} AS resides, {} AS resident_part, {} AS probe_part)".format
    probe_tiles = f"transform(sequence(0, resident_parts - 1), n -> {format_tile('false', 'n', 'pmod(hash(node), probe_parts)')})"
    build_tiles = f"transform(sequence(0, probe_parts - 1), n -> {format_tile('true', 'pmod(hash(node), resident_parts)', 'n')})"
    tiles_expr = f"inline(concat({probe_tiles}, IF(at_home, {build_tiles}, array())))"
    return with_counts.selectExpr(
        "block", "cell", "node", "copies", "embedding", "at_home", tiles_expr
    )


def _join_tile(grid: _Grid, rows: pa.Table) -> pa.Table:
    """Return each matched row of a tile with its weighted link count (`links`) and its union-find `root`."""
    tile = _Tile(grid, rows)
    for probe_idx in _iter_chunks(tile.probes, len(tile.residents)):
        candidates = tile.excess(probe_idx, tile.block) <= _TOLERANCE
        if _is_dense(candidates):
            candidates = tile.settle_in_bulk(probe_idx, candidates)
        for pairs in _iter_chunks(np.flatnonzero(candidates), tile.dims):
            row, column = np.divmod(pairs, len(tile.residents))
            tile.settle_pairs(probe_idx[row], tile.residents[column])
    return pa.table(
        {"node": tile.node, "root": tile.node[tile.roots], "links": tile.links}
    ).filter(tile.links > 0)


class _Tile:
    """Join state for one partition of a grid cell: probe rows, build rows (`residents`) and links verified so far."""

    def __init__(self, grid: _Grid, rows: pa.Table) -> None:
        self.node, self._copies, self._at_home, is_build_side = (
            rows[name].to_numpy() for name in ("node", "copies", "at_home", "resides")
        )
        self.probes = np.flatnonzero(~is_build_side)
        self.residents = np.flatnonzero(is_build_side)
        self.links = np.zeros(len(rows), np.int64)
        self.roots = np.arange(len(rows))
        self._vectors = _to_scaled_matrix(rows["embedding"])
        self.block, self.dims = rows["block"][0].as_py(), self._vectors.shape[1]
        self._rotated, self._norms = grid.rotate(self._vectors), np.sqrt(
            np.square(self._vectors).sum(axis=1)
        )
        self._min_cosine, self._budget = grid.min_cosine, grid.budget(
            self._rotated.shape[1]
        )
        self._factors: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def excess(self, probe_idx: np.ndarray, block: int) -> np.ndarray:
        """Return each probe/build pair's squared distance in `block` minus the threshold, accurate to `_TOLERANCE`."""
        if block not in self._factors:
            # |p - b|^2 - threshold is the dot product of (p, |p|^2 - threshold, 1) and (-2b, 1, |b|^2).
            points = self._rotated[:, block]
            squared_norms = np.square(points).sum(axis=1, keepdims=True)
            left = np.hstack(
                [points, squared_norms - self._budget, np.ones_like(squared_norms)],
                dtype=np.float32,
            )
            right = np.hstack(
                [-2 * points, np.ones_like(squared_norms), squared_norms],
                dtype=np.float32,
            )
            self._factors[block] = left, np.ascontiguousarray(right[self.residents].T)
        left, right = self._factors[block]
        return left[probe_idx] @ right

    def settle_pairs(self, probe_idx: np.ndarray, build_idx: np.ndarray) -> None:
        """Verify individual candidate pairs, counting those for which this is the first block within the threshold."""
        is_canonical = self._counts_once(probe_idx, build_idx)
        probe_idx = probe_idx[is_canonical]
        build_idx = build_idx[is_canonical]
        dot_products = np.vecdot(self._vectors[probe_idx], self._vectors[build_idx])
        is_similar = (
            dot_products / (self._norms[probe_idx] * self._norms[build_idx])
            >= self._min_cosine
        )
        probe_idx = probe_idx[is_similar]
        build_idx = build_idx[is_similar]
        within_threshold = (
            np.square(self._rotated[probe_idx] - self._rotated[build_idx]).sum(axis=2)
            <= self._budget
        )
        is_first_block = within_threshold.argmax(axis=1) == self.block
        probe_idx = probe_idx[is_first_block]
        build_idx = build_idx[is_first_block]
        np.add.at(self.links, probe_idx, self._copies[build_idx])
        np.add.at(self.links, build_idx, self._copies[probe_idx])
        self.roots = _union_roots(self.roots, probe_idx, build_idx)

    def settle_in_bulk(
        self, probe_idx: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Verify a dense candidate matrix in bulk and return the candidates left for `settle_pairs`.

        The remaining candidates are either sparse or within rounding error of a threshold.
        """
        candidates = candidates & self._counts_once(probe_idx[:, None], self.residents)
        confirmed = self.excess(probe_idx, self.block) < -_TOLERANCE
        for previous_block in range(self.block):
            excess = self.excess(probe_idx, previous_block)
            candidates &= excess >= -_TOLERANCE
            confirmed &= excess > _TOLERANCE
            if not _is_dense(candidates):
                return candidates
        cosines = self._units(probe_idx) @ self._units(self.residents).T
        candidates &= cosines >= self._min_cosine - _TOLERANCE
        confirmed &= candidates & (cosines > self._min_cosine + _TOLERANCE)

        self.links[probe_idx] += confirmed @ self._copies[self.residents]
        self.links[self.residents] += (confirmed * self._copies[probe_idx, None]).sum(
            axis=0
        )
        # One union per probe row merges most components, leaving few links to enumerate.
        has_match = confirmed.any(axis=1)
        self.roots = _union_roots(
            self.roots,
            probe_idx[has_match],
            self.residents[confirmed.argmax(axis=1)[has_match]],
        )
        row, column = np.nonzero(
            confirmed & (self.roots[probe_idx, None] != self.roots[self.residents])
        )
        self.roots = _union_roots(self.roots, probe_idx[row], self.residents[column])
        return candidates & ~confirmed

    def _counts_once(self, probe_idx: np.ndarray, build_idx: np.ndarray) -> np.ndarray:
        """Return a mask that deduplicates same-cell pairs, which appear as both (a, b) and (b, a)."""
        return ~self._at_home[probe_idx] | (self.node[probe_idx] < self.node[build_idx])

    def _units(self, rows: np.ndarray) -> np.ndarray:
        return self._vectors[rows] / self._norms[rows, None]


def _is_dense(candidates: np.ndarray) -> bool:
    return np.count_nonzero(candidates) > _DENSITY_THRESHOLD * candidates.size


def _iter_chunks(items: np.ndarray, values_per_item: int) -> Iterator[np.ndarray]:
    """Split `items` into chunks that each expand to a bounded number of values."""
    chunk_size = max(_MAX_VALUES_PER_CHUNK // max(values_per_item, 1), 1)
    return (
        items[start : start + chunk_size] for start in range(0, len(items), chunk_size)
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (`left`, `right`) pair of rows and return the updated union-find root of every row."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots

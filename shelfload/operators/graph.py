"""Iterative graph algorithms over a DataFrame of links (an edge list with `source` and `target`).

Each iteration is checkpointed to shared storage, which truncates lineage and limits recomputation after
an executor loss to one iteration. Neighbours are always reduced by partial aggregation, never collected
into lists. Links of high-degree nodes are spread across tasks by adaptive query execution or by salting.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from shelfload.operators.lookup import lookup_join
from shelfload.storage import ScratchSpace, cached, materialize

_FRAMES_PER_UNION = 64


def add_reverse_links(links: DataFrame) -> DataFrame:
    """Return every link in both directions."""
    return links.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked `node` with its `component`, which is identified by an arbitrary member node.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the minimum hash until no links remain. The graph shrinks by a constant factor per
    iteration, so even long chains need only O(log n) iterations.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(links)
        mappings = []
        for iteration in count():
            representatives = scratch.store(_min_hash_neighbours(links, seed=iteration))
            mappings.append(
                scratch.store(_compose_merges(representatives, representatives))
            )
            links, link_count = scratch.store_measuring(
                _contract_links(links, mappings[-1])
            )
            if not link_count:
                break

        components = mappings.pop()
        for mapping in reversed(mappings):
            components = _compose_merges(mapping, scratch.store(components))
        return materialize(components)


def component_summary(components: DataFrame) -> DataFrame:
    """Add the component's minimum node (`least_node`) and `size` to each (`node`, `component`) row."""
    summary = components.groupBy("component").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return lookup_join(components, summary, ["component"])


def _min_hash_neighbours(links: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the node with the minimum hash among itself and its neighbours."""
    source_rank, target_rank = (
        f"struct(xxhash64({endpoint}, {seed}) AS rank, {endpoint} AS node)"
        for endpoint in ("source", "target")
    )
    return (
        add_reverse_links(links)
        .groupBy("source")
        .agg(expr(f"least({source_rank}, min({target_rank})).node"))
        .toDF("node", "component")
    )


def _compose_merges(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings. Components missing from `second` are left unchanged."""
    lookup_df = second.selectExpr("node AS component", "component AS onward")
    return first.join(lookup_df, "component", "left").selectExpr(
        "node", "coalesce(onward, component) AS component"
    )


def _contract_links(links: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_links = links.join(mapping.toDF("source", "a"), "source").join(
        mapping.toDF("target", "b"), "target"
    )
    return (
        mapped_links.filter("a != b")
        .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
        .distinct()
    )


def page_rank(
    nodes: DataFrame,
    links: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_part: int = 10_000,
) -> DataFrame:
    """Return `node`, `in_links`, `out_links` and PageRank `score` for the given nodes and all link endpoints.

    `links` must be distinct. Dangling nodes distribute their score across all nodes, so scores sum to 1.
    Each score is a uniform base plus the inflow from incoming links; only the inflow is stored.
    Links are shuffled once, salted into groups of about `links_per_part` per source, and each iteration
    shuffles the inflows to match that partitioning.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        links = scratch.store(links)
        # These IDs are stable once materialized, and are cheaper to shuffle and compare than node names.
        indexed_nodes = _compute_degrees(nodes, links).withColumn(
            "id", monotonically_increasing_id()
        )
        vertices, vertex_count = scratch.store_measuring(indexed_nodes)
        weighted_links = scratch.store(
            _partition_weighted_links(links, vertices, damping, links_per_part)
        )

        base_score = 1 / max(vertex_count, 1)
        inflow = vertices.selectExpr("id", "0 AS parts", "0D AS inflow").filter("false")
        links_by_source = weighted_links.repartition(
            max(weighted_links.rdd.getNumPartitions(), 2), "source", "part"
        )
        with cached(
            links_by_source.sortWithinPartitions("source", "part")
        ) as sorted_links:
            for _ in range(iterations):
                inflow, total_inflow = scratch.store_measuring(
                    _propagate_scores(sorted_links, inflow, base_score), F.sum("inflow")
                )
                base_score = (1 - (total_inflow or 0.0)) / max(vertex_count, 1)

        score = (base_score + zeroifnull("inflow")).alias("score")
        return materialize(
            vertices.join(inflow, "id", "left").select(
                "node", "in_links", "out_links", score
            )
        )


def _compute_degrees(nodes: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = links.selectExpr(
        "stack(2, source, 0L, 1L, target, 1L, 0L) AS (node, in_links, out_links)"
    )
    degrees = (
        endpoints.union(nodes.selectExpr("node", "0L", "0L"))
        .groupBy("node")
        .sum("in_links", "out_links")
    )
    return degrees.toDF("node", "in_links", "out_links")


def _partition_weighted_links(
    links: DataFrame, vertices: DataFrame, damping: float, links_per_part: int
) -> DataFrame:
    """Map links to vertex IDs and add a `weight`, a source salt (`part`) and the target's salt count (`parts`)."""
    vertices_with_parts = vertices.withColumn(
        "parts", expr(f"int(out_links div {links_per_part}) + 1")
    )
    sources = vertices_with_parts.selectExpr(
        "node AS source", "id AS source_id", "parts AS source_parts", "out_links"
    )
    targets = vertices_with_parts.selectExpr(
        "node AS target", "id AS target_id", "parts"
    )
    return (
        links.join(sources, "source")
        .join(targets, "target")
        .selectExpr(
            "source_id AS source",
            "pmod(hash(target_id), source_parts) AS part",
            "target_id AS target",
            "parts",
            f"{damping!r}D / out_links AS weight",
        )
    )


def _propagate_scores(
    sorted_links: DataFrame, inflow: DataFrame, base_score: float
) -> DataFrame:
    """Compute each node's inflow for one iteration. The sort-merge join reuses the ordering of `sorted_links`."""
    salted_inflow = inflow.selectExpr(
        "id AS source", "explode(sequence(0, parts - 1)) AS part", "inflow"
    )
    inflow_expr = expr(
        f"{base_score!r}D * sum(weight) + sum(weight * coalesce(inflow, 0D))"
    )
    next_inflow = (
        sorted_links.join(salted_inflow.hint("merge"), ["source", "part"], "left")
        .groupBy("target", "parts")
        .agg(inflow_expr)
    )
    return next_inflow.toDF("id", "parts", "inflow")


def nearest_labels(links: DataFrame, labelled_nodes: DataFrame) -> DataFrame:
    """Return the nearest `label` and its distance in `hops` for each unlabelled node that can reach one.

    `labelled_nodes` has `node` and `label` columns. Links are treated as undirected, and ties go to the
    smallest label. Labels propagate to direct neighbours first, then among unlabelled nodes until
    convergence. Each iteration also adds shortcuts of twice the length along chains (pointer jumping), so a
    chain needs O(log n) iterations. A node sends messages only after an update or along a new shortcut.

    After n iterations, all nodes within n hops have converged. Nodes too far behind the frontier to receive
    messages leave the working set, so an iteration rewrites only the frontier instead of every visited node.
    """
    with ScratchSpace(links.sparkSession) as scratch:
        links_to_unlabelled = (
            add_reverse_links(links)
            .distinct()
            .join(labelled_nodes.selectExpr("node AS target"), "target", "left_anti")
        )
        links_with_labels = scratch.store(
            links_to_unlabelled.join(
                labelled_nodes.selectExpr("node AS source", "label"), "source", "left"
            )
        )
        routes = links_with_labels.filter("label IS NULL").selectExpr(
            "source", "target", "1 AS length"
        )
        shortcuts = _chain_shortcuts(routes, scratch)

        candidates = links_with_labels.filter("label IS NOT NULL").selectExpr(
            "target AS node", "1 AS hops", "label", "true AS is_new"
        )
        converged_dfs, max_route_length = [], 1
        for iteration in count(1):
            best_labels = candidates.groupBy("node").agg(
                expr("min(struct(hops, label, is_new)) AS offer")
            )
            best_labels, updated_count = scratch.store_measuring(
                best_labels.select("node", "offer.*"), count_if("is_new")
            )
            if not updated_count:
                return materialize(
                    reduce(DataFrame.union, converged_dfs, best_labels).drop("is_new")
                )
            candidates = _offers(best_labels.filter("is_new"), routes)
            # While route lengths keep doubling they exceed the iteration count, so no node is finalized too early.
            if (new_routes := next(shortcuts, None)) is not None:
                candidates, routes = candidates.union(
                    _offers(best_labels, new_routes)
                ), routes.union(new_routes)
                max_route_length *= 2
            if (min_active_hops := iteration - max_route_length) > 1:
                converged_dfs.append(best_labels.filter(col("hops") < min_active_hops))
                best_labels = best_labels.filter(col("hops") >= min_active_hops)
            if len(converged_dfs) == _FRAMES_PER_UNION:
                converged_dfs = [scratch.store(reduce(DataFrame.union, converged_dfs))]
            candidates = best_labels.withColumn("is_new", lit(False)).union(candidates)


def _offers(senders: DataFrame, routes: DataFrame) -> DataFrame:
    messages = routes.join(senders.withColumnRenamed("node", "source"), "source")
    return messages.selectExpr("target", "hops + length", "label", "true")


def _chain_shortcuts(steps: DataFrame, scratch: ScratchSpace) -> Iterator[DataFrame]:
    """Yield the walks of length 2, 4, 8 and so on whose intermediate nodes all have degree 2.

    Each walk is determined by its first link, so no length has more walks than there are rows in `steps`.
    The `onward` column holds the walk's next node, or null if it cannot be extended.
    """
    neighbours = steps.groupBy(col("source").alias("target")).agg(
        F.count("*").alias("degree"),
        F.min("target").alias("one"),
        F.max("target").alias("other"),
    )
    walks, link_count = scratch.store_measuring(
        lookup_join(steps, neighbours.filter("degree = 2"), ["target"]).selectExpr(
            "source",
            "target AS first_step",
            "target",
            "IF(one = source, other, one) AS onward",
            "length",
        )
    )
    # Cap the iterations: walks in a cycle never end, and a shortest path cannot be longer than the link count.
    for _ in range(link_count.bit_length() - 1):
        extensions = walks.toDF(
            "target", "onward", "far_target", "far_onward", "far_length"
        )
        doubled_walks = walks.join(extensions, ["target", "onward"]).selectExpr(
            "source",
            "first_step",
            "far_target AS target",
            "far_onward AS onward",
            "length + far_length AS length",
        )
        walks, walk_count = scratch.store_measuring(doubled_walks)
        if not walk_count:
            return
        yield walks.select("source", "target", "length")

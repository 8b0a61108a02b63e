"""Compare the graph jobs with brute-force implementations on the sample catalog and edge-case graphs."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from shelfload.analytics.links import (
    product_centrality,
    product_groups,
    suggest_categories,
)
from shelfload.operators import graph
from shelfload.sources.tables import read_catalog
from shelfload.storage import ScratchSpace
from tests.compare import assert_same_rows
from tests.inputs import catalog, day


def make_edge_case_products():
    chain = [f"chain{n:02}" for n in range(14)]
    return [
        *({"parent_asin": a, "bought_together": [b]} for a, b in pairwise(chain)),
        *(
            {
                "parent_asin": f"long{n:03}",
                "main_cat": "Toys",
                "bought_together": [f"long{n + 1:03}"],
            }
            for n in range(300)
        ),
        *(
            {
                "parent_asin": f"fan{n}",
                "main_cat": ["", "b", "a"][n % 3],
                "bought_together": ["hub"],
            }
            for n in range(40)
        ),
        {"parent_asin": chain[0], "main_cat": "Old"},
        {"parent_asin": chain[0], "main_cat": "New", "at": day(1)},
        {"parent_asin": chain[0], "main_cat": "", "at": day(2)},
        {"parent_asin": "self", "bought_together": ["self", None, ""]},
        {"parent_asin": "�", "bought_together": ["\U0001f381", "\U0001f381"]},
        {"parent_asin": "\U0001f381", "bought_together": ["�"]},
        {
            "parent_asin": "",
            "main_cat": "Toys",
            "bought_together": ["hub", "never listed"],
        },
        {"bought_together": ["self"]},
    ]


def make_chained_products():
    """Build unlabelled chains of varying length that connect a few junction nodes and may form cycles."""
    rng = random.Random(3)
    junctions = [f"junction{n}" for n in range(9)]
    products = [
        {"parent_asin": asin, "main_cat": label}
        for asin, label in zip(junctions, "cba")
    ]
    for n in range(16):
        chain = [
            rng.choice(junctions),
            *(f"{n}-{step}" for step in range(n * 3)),
            rng.choice(junctions),
        ]
        products += [
            {"parent_asin": a, "bought_together": [b]} for a, b in pairwise(chain)
        ]
    return products + [
        {"parent_asin": f"ring{n}", "bought_together": [f"ring{(n + 1) % 4}"]}
        for n in range(4)
    ]


@pytest.fixture(params=["sample", "awkward", "tangled", "unlinked"])
def products(request, spark, data_root):
    if request.param == "sample":
        return read_catalog(spark, str(data_root / "sf0.01"))
    synthetic_products = {
        "awkward": make_edge_case_products(),
        "tangled": make_chained_products(),
        "unlinked": [{"parent_asin": "A"}, {}],
    }
    return catalog(spark, synthetic_products[request.param])


def build_graph(products_df):
    records = [row for row in products_df.toArrow().to_pylist() if row["parent_asin"]]
    edges = {
        (row["parent_asin"], asin)
        for row in records
        for asin in row["bought_together"] or []
        if asin
    }
    edges = {(source, target) for source, target in edges if source != target}
    neighbours = defaultdict(set, {row["parent_asin"]: set() for row in records})
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return records, edges, neighbours


def iter_bfs_levels(start, neighbours):
    visited, frontier = set(), {start}
    while frontier:
        yield frontier
        visited |= frontier
        frontier = set().union(*(neighbours[node] for node in frontier)) - visited


def test_product_groups_match_connected_components(products):
    _, _, neighbours = build_graph(products)
    components = {
        node: set().union(*iter_bfs_levels(node, neighbours)) for node in neighbours
    }
    assert_same_rows(
        product_groups(products),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_centrality_matches_reference_page_rank(products):
    _, edges, nodes = build_graph(products)
    out_degree = Counter(source for source, _ in edges)
    in_degree = Counter(target for _, target in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(
        product_centrality(products),
        [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes],
    )


def test_suggested_categories_match_nearest_label(products):
    records, _, neighbours = build_graph(products)
    labelled = sorted(
        (row["ingestion_timestamp"], row["main_cat"], row["parent_asin"])
        for row in records
        if row["main_cat"]
    )
    labels = {asin: label for _, label, asin in labelled}

    def find_nearest_label(asin):
        for hops, frontier in enumerate(iter_bfs_levels(asin, neighbours)):
            if frontier & labels.keys():
                return hops, min(labels[node] for node in frontier & labels.keys())
        return None, None

    expected = [
        (asin, *find_nearest_label(asin))
        for asin in {row["parent_asin"] for row in records} - labels.keys()
    ]
    assert_same_rows(suggest_categories(products), expected)


def test_label_propagates_along_long_chain_with_few_materializations(
    spark, monkeypatch
):
    stored_dfs = []
    original_store = ScratchSpace.store
    monkeypatch.setattr(
        ScratchSpace,
        "store",
        lambda scratch, df: stored_dfs.append(df) or original_store(scratch, df),
    )
    chain_df = spark.range(1000).selectExpr("id AS source", "id + 1 AS target")
    nearest_df = graph.nearest_labels(
        chain_df, spark.sql("SELECT 0L AS node, 'Toys' AS label")
    )
    assert_same_rows(nearest_df, [(n, n, "Toys") for n in range(1, 1001)])
    assert len(stored_dfs) < 30


def test_only_updated_nodes_propagate_labels_in_ladder_graph(spark, monkeypatch):
    sender_counts, original_offers = [], graph._offers
    monkeypatch.setattr(
        graph,
        "_offers",
        lambda nodes, routes: sender_counts.append(nodes.count())
        or original_offers(nodes, routes),
    )
    ladder_df = spark.range(12).selectExpr(
        "id AS source", "explode(array(id + 2, id | 1)) AS target"
    )
    nearest_df = graph.nearest_labels(
        ladder_df.filter("source != target"),
        spark.sql("SELECT 0L AS node, 'Toys' AS label"),
    )
    assert_same_rows(nearest_df, [(n, n // 2 + n % 2, "Toys") for n in range(1, 14)])
    assert max(sender_counts) == 2


def test_only_recently_reached_nodes_are_rewritten_in_ladder_graph(spark, monkeypatch):
    row_counts = []
    original_store = ScratchSpace.store_measuring

    def store_and_count_rows(scratch, *args):
        stored_df, metric = original_store(scratch, *args)
        row_counts.append(stored_df.count() if "hops" in stored_df.columns else 0)
        return stored_df, metric

    monkeypatch.setattr(ScratchSpace, "store_measuring", store_and_count_rows)
    monkeypatch.setattr(graph, "_FRAMES_PER_UNION", 3)
    ladder_df = spark.range(20).selectExpr(
        "id AS source", "explode(array(id + 2, id | 1)) AS target"
    )
    nearest_df = graph.nearest_labels(
        ladder_df.filter("source != target"),
        spark.sql("SELECT 0L AS node, 'Toys' AS label"),
    )
    assert_same_rows(nearest_df, [(n, n // 2 + n % 2, "Toys") for n in range(1, 22)])
    assert max(row_counts) == 8


def test_splitting_hub_edges_preserves_page_rank_scores(spark):
    edges_df = graph.add_reverse_links(
        spark.range(1, 40).selectExpr(
            "IF(id < 30, 0, id - 1) AS source", "id AS target"
        )
    )
    nodes_df = spark.range(45).toDF("node")
    assert_same_rows(
        graph.page_rank(nodes_df, edges_df, 3, links_per_part=2),
        graph.page_rank(nodes_df, edges_df, 3),
    )

"""Reports on the product co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, greatest, isnotnull, least, lit

from shelfload.functions.text import is_non_empty
from shelfload.operators import graph
from shelfload.operators.latest import get_latest_stored
from shelfload.operators.lookup import lookup_join
from shelfload.spec import LOADED_AT, PRODUCT_CODE
from shelfload.storage import materialize


def listed_links(catalog: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) edge per reference to another product across all loads, including duplicates."""
    edges = catalog.filter(is_non_empty(PRODUCT_CODE)).selectExpr(
        f"{PRODUCT_CODE} AS source", "explode(bought_together) AS target"
    )
    return edges.filter("target != '' AND target != source")


def _product_nodes(catalog: DataFrame) -> DataFrame:
    return catalog.filter(is_non_empty(PRODUCT_CODE)).selectExpr(
        f"{PRODUCT_CODE} AS node"
    )


def links_between_categories(catalog: DataFrame) -> DataFrame:
    """Count distinct and reciprocal edges by source and target category.

    An edge whose target is not in the catalog is counted with `target_known` set to false.
    """
    # Group by the unordered pair to deduplicate edges and detect reciprocal ones in a single shuffle.
    pairs = (
        listed_links(catalog)
        .groupBy(
            least("source", "target").alias("low"),
            greatest("source", "target").alias("high"),
        )
        .agg(
            expr("bool_or(source < target) AS up"),
            expr("bool_or(source > target) AS down"),
        )
    )
    edges = pairs.selectExpr(
        "up AND down AS mutual",
        "stack(2, low, high, up, high, low, down) AS (source, target, listed)",
    ).filter("listed")
    categories = get_latest_stored(catalog, "main_cat")
    enriched = lookup_join(edges, categories.toDF("source", "from_cat"), ["source"])
    enriched = lookup_join(
        enriched,
        categories.toDF("target", "to_cat").withColumn("known", lit(True)),
        ["target"],
    )
    return enriched.groupBy(
        "from_cat", "to_cat", isnotnull("known").alias("target_known")
    ).agg(count("*").alias("link_count"), count_if("mutual").alias("mutual_links"))


def product_groups(catalog: DataFrame) -> DataFrame:
    """Label each product or referenced code with the smallest code and the size of its connected component."""
    components = graph.connected_components(listed_links(catalog).distinct())
    isolated = _product_nodes(catalog).distinct().join(components, "node", "left_anti")
    groups = graph.component_summary(components).select("node", "least_node", "size")
    return groups.union(isolated.selectExpr("node", "node", "1L")).toDF(
        "product_code", "group_code", "group_size"
    )


def product_centrality(catalog: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank score and edge counts for each product or referenced code."""
    scores = graph.page_rank(
        _product_nodes(catalog), listed_links(catalog).distinct(), iterations
    )
    return scores.withColumnRenamed("node", "product_code")


def suggest_categories(catalog: DataFrame) -> DataFrame:
    """Suggest the nearest categorized product's category for each product that has none in any load."""
    latest_label = expr(
        f"max_by(main_cat, struct({LOADED_AT}, main_cat)) FILTER (WHERE main_cat != '')"
    )
    products = materialize(
        catalog.filter(is_non_empty(PRODUCT_CODE))
        .groupBy(PRODUCT_CODE)
        .agg(latest_label)
        .toDF("node", "label")
    )
    nearest = graph.nearest_labels(
        listed_links(catalog), products.filter("label IS NOT NULL")
    )
    unlabelled = products.filter("label IS NULL").select("node")
    return unlabelled.join(nearest, "node", "left").selectExpr(
        f"node AS {PRODUCT_CODE}", "hops", "label AS suggested_cat"
    )

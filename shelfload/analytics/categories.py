"""Category reports. Unless noted otherwise, each uses only the latest record for each product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
)

from shelfload.functions.numbers import exact_sum
from shelfload.functions.text import is_non_empty, parse_price
from shelfload.operators.latest import get_latest_stored
from shelfload.operators.lookup import lookup_join
from shelfload.operators.median import middle_values
from shelfload.operators.typed import union_by_name
from shelfload.spec import LOAD_DAY, PRODUCT_CODE
from shelfload.storage import materialize

PATH_SEPARATOR = " > "


def get_store_rows(
    catalog: DataFrame, main_cat: str, store: str, start_date: date, end_date: date
) -> DataFrame:
    """Return all rows for a category and store within an inclusive range of load dates.

    On a declared table, this benefits from partition pruning and statistics-based row group skipping.
    """
    in_range = col(LOAD_DAY).between(start_date, end_date)
    return catalog.filter(
        in_range & (col("main_cat") == main_cat) & (col("store") == store)
    )


def rating_rollup(catalog: DataFrame) -> DataFrame:
    """Roll up product counts and vote-weighted ratings by category and store, by category, and overall.

    A product counts as rated if its rating is between 1 and 5 and it has at least one vote.
    """
    products = get_latest_stored(
        catalog, "main_cat", "store", "average_rating", "rating_number"
    )
    is_rated = "average_rating BETWEEN 1 AND 5 AND rating_number > 0"
    per_store = products.groupBy("main_cat", "store").agg(
        expr("count(*) AS products"),
        expr(f"count_if({is_rated}) AS rated"),
        expr(
            f"sum(CAST(rating_number AS DECIMAL(38, 0))) FILTER (WHERE {is_rated}) AS votes"
        ),
        expr(
            f"sum(average_rating * rating_number) FILTER (WHERE {is_rated}) AS points"
        ),
    )
    aggs = [
        expr("coalesce(sum(products), 0) AS product_count"),
        expr("coalesce(sum(rated), 0) AS rated_products"),
        expr(f"{exact_sum('votes')} AS rating_total"),
        expr("sum(points) / double(sum(votes)) AS weighted_rating"),
    ]
    grains = {"store": ["main_cat", "store"], "category": ["main_cat"], "all": []}
    return union_by_name(
        per_store.groupBy(*keys).agg(*aggs).select(lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )


def most_rated(catalog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products with the most ratings in each category.

    Spark applies a rank limit of up to 1000 before the shuffle, so each task shuffles only its local top rows.
    """
    products = get_latest_stored(catalog, "main_cat", "rating_number", "title").filter(
        "rating_number IS NOT NULL"
    )
    rank = row_number().over(
        Window.partitionBy("main_cat").orderBy(desc("rating_number"), PRODUCT_CODE)
    )
    ranked = products.select(
        "main_cat", rank.alias("rank_no"), PRODUCT_CODE, "title", "rating_number"
    )
    return ranked.filter(col("rank_no") <= top_n)


def price_statistics(catalog: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and exact median of parseable prices per category."""
    products = get_latest_stored(catalog, "main_cat", "price")
    prices = materialize(
        products.select(
            "main_cat",
            isnull("price").alias("absent"),
            parse_price("price").alias("amount"),
        )
    )
    summary = prices.groupBy("main_cat").agg(
        expr("count(amount) AS priced"),
        expr("count_if(amount IS NULL AND NOT absent) AS unreadable"),
        expr("count_if(absent) AS unpriced"),
        expr("min(amount) AS min_price"),
        expr("avg(amount) AS mean_price"),
        expr("max(amount) AS max_price"),
    )
    return lookup_join(
        summary, middle_values(prices, ["main_cat"], "amount"), ["main_cat"]
    ).selectExpr(
        "main_cat",
        "priced",
        "unreadable",
        "unpriced",
        "min_price",
        "(low_middle + high_middle) / 2 AS median_price",
        "mean_price",
        "max_price",
    )


def category_tree(catalog: DataFrame) -> DataFrame:
    """Count distinct products in each category node's subtree and directly at the node, across all loads."""
    paths = catalog.filter(is_non_empty(PRODUCT_CODE)).selectExpr(
        PRODUCT_CODE, "filter(categories, name -> name != '') AS path"
    )
    node_sql = (
        f"struct(i + 1 AS depth, array_join(slice(path, 1, i + 1), '{PATH_SEPARATOR}') AS node_path,"
        " i + 1 = size(path) AS ends)"
    )
    path_nodes = paths.selectExpr(
        PRODUCT_CODE, f"inline(transform(path, (name, i) -> {node_sql}))"
    )
    per_product = path_nodes.groupBy("depth", "node_path", PRODUCT_CODE).agg(
        bool_or("ends").alias("ends")
    )
    return per_product.groupBy("depth", "node_path").agg(
        count("*").alias("product_count"), count_if("ends").alias("ending_products")
    )

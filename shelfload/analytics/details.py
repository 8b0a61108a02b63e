"""Parse the free-form `details` JSON in each product's latest record."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode_outer,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    to_json,
    trim,
    try_variant_get,
    when,
)

from shelfload.functions import measures
from shelfload.functions.documents import is_string, get_json_entries
from shelfload.functions.sql import quote_text
from shelfload.operators.latest import get_latest_stored
from shelfload.operators.normalize import (
    DOCUMENT_COL,
    filter_json_objects,
    with_parsed_document,
)
from shelfload.operators.typed import union_by_name
from shelfload.spec import PRODUCT_CODE
from shelfload.storage import ScratchSpace

# Regex patterns for the names sellers use for each attribute, in priority order. They match normalized keys:
# lowercased, with punctuation replaced by spaces and any parenthesized unit removed.
ATTRIBUTE_NAMES = {
    "brand": ("brand", "brand name", "manufacturer", "maker"),
    "model": ("model", "(item )?model (name|number|no)"),
    "material": ("materials?", "material type", "fabric( type)?"),
    "color": ("colou?r", "colou?r name"),
    "style": ("style", ".+ style"),
    "weight": ("weight", "(item|net|product|unit) weight"),
    "size": ("((item|product) )?dimensions", "((max|item|product) )?size"),
    "pack_size": (
        "pack size",
        "(item )?package quantity",
        "number of (items|pieces)",
        "unit count",
    ),
    "discontinued": ("(is )?discontinued( by manufacturer)?",),
}

_PRODUCT_COLUMNS = [PRODUCT_CODE, "main_cat", "details_state"]
_LEVELS_PER_PASS = 4


def attribute_usage(catalog: DataFrame) -> DataFrame:
    """Return the product count, distinct string count and most common string per category and top-level attribute."""
    products = filter_json_objects(
        get_latest_stored(catalog, "main_cat", "details"), "details"
    )
    entries = products.selectExpr(
        "main_cat", f"explode({get_json_entries(DOCUMENT_COL)}) AS (attribute, value)"
    )
    text = expr(f"IF({is_string('value')}, CAST(value AS STRING), NULL) AS text")
    value_counts = entries.groupBy("main_cat", "attribute", text).count()
    return value_counts.groupBy("main_cat", "attribute").agg(
        expr("sum(count) AS product_count"),
        expr("count(text) AS text_values"),
        expr(
            "min_by(text, struct(-count, text)) FILTER (WHERE text IS NOT NULL) AS top_value"
        ),
    )


def typed_attributes(
    catalog: DataFrame, name_patterns: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Extract `details` into typed columns, one row per product, with measurements in grams and centimetres.

    Attributes are matched by any synonym at any depth; `name_patterns` overrides entries of `ATTRIBUTE_NAMES`.
    The shallowest match takes precedence, since deeper ones usually describe a component, such as a battery.
    Entries that are unmapped, fail conversion or are outranked by another match are preserved in
    `other_attributes`, keyed by path. `details_state` is 'parsed', 'absent' or 'unreadable'.
    """
    products = with_parsed_document(
        get_latest_stored(catalog, "main_cat", "details"), "details"
    )
    state = (
        when(isnull("details"), "absent")
        .when(isnull(DOCUMENT_COL), "unreadable")
        .otherwise("parsed")
    )
    entries = _flatten_details(products.withColumn("details_state", state))
    matched = entries.withColumn(
        "match", _match_attribute({**ATTRIBUTE_NAMES, **(name_patterns or {})})
    )

    conversions = _attribute_conversions()
    per_product = matched.groupBy(*_PRODUCT_COLUMNS).agg(
        *(
            _best_entry_agg(attribute, value).alias(attribute)
            for attribute, value in conversions.items()
        ),
        sort_array(collect_list(when(isnotnull("text"), struct("path", "text")))).alias(
            "entries"
        ),
    )
    used_paths = array(*(f"{attribute}.path" for attribute in conversions))
    unused_entries = F.filter(
        "entries", lambda entry: array_position(used_paths, entry.path) == 0
    )
    return per_product.withColumn("unused", unused_entries).select(
        *_PRODUCT_COLUMNS,
        *(
            col(f"{name}.value").alias(name)
            for name in ("brand", "model", "material", "color", "style")
        ),
        col("weight.value").alias("weight_g"),
        *(
            get("size.value", i).alias(f"{dim}_cm")
            for i, dim in enumerate(("length", "width", "height"))
        ),
        *(col(f"{name}.value").alias(name) for name in ("pack_size", "discontinued")),
        when(
            col("details_state") == "parsed", to_json(map_from_entries("unused"))
        ).alias("other_attributes"),
    )


def _flatten_details(products: DataFrame) -> DataFrame:
    """Flatten each document to one row per leaf, with its JSON Pointer, depth, normalized name, unit and text.

    A product with no leaves gets a single placeholder row of nulls.
    """
    nodes = products.selectExpr(
        *_PRODUCT_COLUMNS,
        f"explode_outer({get_json_entries(DOCUMENT_COL)}) AS (key, value)",
    )
    nodes = nodes.withColumn("path", _json_pointer_segment("key"))
    children = try_variant_get("value", "$", "map<string,variant>")
    scratch = ScratchSpace(products.sparkSession)
    leaf_dfs = []
    pending_nodes = True
    while pending_nodes:
        for _ in range(_LEVELS_PER_PASS):
            nodes = nodes.select(
                "*", explode_outer(children).alias("child_key", "child_value")
            ).select(
                *_PRODUCT_COLUMNS,
                coalesce("child_key", "key").alias("key"),
                coalesce("child_value", "value").alias("value"),
                concat_ws("", "path", _json_pointer_segment("child_key")).alias("path"),
            )
        flagged = nodes.withColumn("is_leaf", coalesce(size(children) <= 0, lit(True)))
        materialized, pending_nodes = scratch.store_measuring(
            flagged, count_if(~col("is_leaf"))
        )
        leaf_dfs.append(materialized.filter("is_leaf"))
        nodes = materialized.filter("NOT is_leaf")
    return union_by_name(leaf_dfs).select(
        *_PRODUCT_COLUMNS,
        "path",
        regexp_count("path", lit("/")).alias("depth"),
        trim(regexp_replace(lower("key"), r"(\([^)]*\)|[^\p{L}\p{N}])++", " ")).alias(
            "name"
        ),
        regexp_extract(lower("key"), r"\(\s*([a-z]+)", 1).alias("unit"),
        col("value").cast("string").alias("text"),
    )


def _json_pointer_segment(key_col: str) -> Column:
    return expr(f"'/' || replace(replace({key_col}, '~', '~0'), '/', '~1')")


def _match_attribute(name_patterns: Mapping[str, Sequence[str]]) -> Column:
    """Map an entry's name to its canonical `attribute` and the priority `rank` of the matching synonym."""
    cases = " ".join(
        f"WHEN name RLIKE {quote_text(f'^({pattern})$')} THEN ({quote_text(attribute)} AS attribute, {rank} AS rank)"
        for attribute, patterns in name_patterns.items()
        for rank, pattern in enumerate(patterns)
    )
    return expr(f"CASE {cases} END")


def _attribute_conversions() -> dict[str, Column]:
    """Map each attribute to an expression that converts an entry's text, yielding null on failure."""
    text = nullif(btrim("text", lit(string.whitespace)), lit(""))
    lower_text = lower(text)
    return {
        "brand": text,
        "model": text,
        "material": lower_text,
        "color": lower_text,
        "style": lower_text,
        "weight": measures.grams(lower("text"), col("unit")),
        "size": measures.parse_dimensions_cm(lower("text"), col("unit")),
        "pack_size": measures.parse_item_count(lower_text),
        "discontinued": text.try_cast("boolean"),
    }


def _best_entry_agg(attribute: str, value: Column) -> Column:
    """Build an aggregate that picks the attribute's shallowest valid entry, breaking ties by synonym priority."""
    is_candidate = (col("match.attribute") == attribute) & value.isNotNull()
    return F.min(
        when(is_candidate, struct("depth", "match.rank", "path", value.alias("value")))
    )

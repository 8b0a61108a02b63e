"""Data quality checks on loaded rows, beyond the validation applied at load time."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, inline

from shelfload.functions.instants import utc_day
from shelfload.functions.sql import quote_name, quote_text
from shelfload.functions.text import is_non_empty, normalize_case_and_whitespace
from shelfload.operators.lookup import lookup_join
from shelfload.operators.normalize import DOCUMENT_COL, with_parsed_document
from shelfload.spec import (
    LOAD_DAY,
    LOADED_AT,
    PRODUCT_CODE,
    PRODUCTS,
    TEXT,
    TEXT_LIST,
    Field,
    TableSpec,
)


def product_rules() -> dict[str, Column]:
    """Return the default rules as a mapping from rule name to failure condition."""
    return {
        "missing_code": expr(f"coalesce(trim({PRODUCT_CODE}), '') = ''"),
        "missing_title": expr("coalesce(trim(title), '') = ''"),
        "rating_off_scale": expr("average_rating NOT BETWEEN 1 AND 5"),
        "negative_count": expr("rating_number < 0"),
        "stamp_mismatch": col(LOAD_DAY) != utc_day(LOADED_AT),
        "details_not_object": expr(f"details IS NOT NULL AND {DOCUMENT_COL} IS NULL"),
    }


def check_rules(
    catalog: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count checked and failed rows per load day and rule in a single pass."""
    rules = rules or product_rules()
    failure_aggs = [
        count_if(condition).alias(name) for name, condition in rules.items()
    ]
    per_day = (
        with_parsed_document(catalog, "details")
        .groupBy(LOAD_DAY)
        .agg(count("*").alias("checked_rows"), *failure_aggs)
    )
    results = per_day.unpivot(
        [LOAD_DAY, "checked_rows"], None, "rule_name", "failed_rows"
    )
    return results.select(LOAD_DAY, "rule_name", "checked_rows", "failed_rows")


def field_completeness(catalog: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Count null, empty and populated values per category and field in a single pass."""
    counts_sql = ", ".join(
        _completeness_counts_sql(field) for field in spec.record_fields
    )
    per_category = catalog.groupBy("main_cat").agg(
        expr("count(*) AS total"), expr(f"array({counts_sql}) AS fields")
    )
    per_field = per_category.select("main_cat", "total", inline("fields"))
    return per_field.selectExpr(
        "* EXCEPT (total)",
        "total - null_rows - empty_rows AS filled_rows",
        "(total - null_rows - empty_rows) / total AS filled_share",
    )


def _completeness_counts_sql(field: Field) -> str:
    quoted_name = quote_name(field.name)
    is_empty = {TEXT: f"{quoted_name} = ''", TEXT_LIST: f"size({quoted_name}) = 0"}.get(
        field.data_type, "false"
    )
    return (
        f"struct({quote_text(field.name)} AS field, count_if({quoted_name} IS NULL) AS null_rows,"
        f" count_if({is_empty}) AS empty_rows)"
    )


def store_spellings(catalog: DataFrame) -> DataFrame:
    """Map each store name to its most common spelling among variants that differ only in case or whitespace."""
    stores = catalog.groupBy("store").agg(count("*").alias("row_count"))
    normalized = stores.select(
        "store", normalize_case_and_whitespace("store").alias("store_key"), "row_count"
    ).filter(is_non_empty("store_key"))
    canonical_names = normalized.groupBy("store_key").agg(
        expr("count(*) AS spellings"),
        expr("min_by(store, struct(-row_count, store)) AS main_spelling"),
    )
    return lookup_join(normalized, canonical_names, ["store_key"])

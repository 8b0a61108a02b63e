"""Validate and clean JSON lines stored as strings in a `raw` column."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shelfload.functions import json_rules
from shelfload.functions.documents import (
    is_single_json_object,
    get_json_field,
    get_json_entries,
    parse_document,
)
from shelfload.functions.instants import timestamp_literal, utc_day, utc_now
from shelfload.functions.sql import quote_name, quote_text
from shelfload.spec import (
    DOUBLE,
    LOAD_DAY,
    LOADED_AT,
    LONG,
    PRODUCTS,
    TEXT,
    TEXT_LIST,
    Field,
    TableSpec,
)

NOT_AN_OBJECT = "not_an_object"
DOCUMENT_COL = "_document"
UNDECLARED_COL = "_undeclared"

_TEXTS_COL = "_texts"
_NUMBER_RULES = {DOUBLE: json_rules.clean_double, LONG: json_rules.clean_long}


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot do that
    with the output of a generator, even one that always yields a single row.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_parsed_document(df: DataFrame, json_col: str = "raw") -> DataFrame:
    """Parse `json_col` into `DOCUMENT_COL`, which is null unless the input is exactly one JSON object."""
    parsed_df = with_column_evaluated_once(df, "_parsed", parse_document(json_col))
    document_expr = (
        f"CASE WHEN {is_single_json_object('_parsed', json_col)} THEN _parsed END"
    )
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)", f"{document_expr} AS {DOCUMENT_COL}"
    )


def filter_json_objects(df: DataFrame, json_col: str = "raw") -> DataFrame:
    """Return the rows where `json_col` is exactly one JSON object, with `DOCUMENT_COL` added."""
    return with_parsed_document(df, json_col).filter(f"{DOCUMENT_COL} IS NOT NULL")


def validate_lines(lines: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Add the parsed document, the numeric fields and `reason`, which is null for a valid line.

    The reason is 'not_an_object', or 'bad_<field>' for the first numeric field that fails conversion.
    """
    numeric_fields = [
        field for field in spec.record_fields if field.data_type in _NUMBER_RULES
    ]
    converted_df = with_parsed_document(lines).selectExpr(
        "*",
        *(
            f"{_NUMBER_RULES[field.data_type](DOCUMENT_COL, field.name)} AS {quote_name(field.name)}"
            for field in numeric_fields
        ),
    )
    reason_clauses = " ".join(
        f"WHEN {quote_name(field.name)} IS NULL AND {json_rules.has_value(DOCUMENT_COL, field.name)}"
        f" THEN {quote_text(f'bad_{field.name}')}"
        for field in numeric_fields
    )
    return with_column_evaluated_once(
        converted_df,
        "reason",
        f"CASE WHEN {DOCUMENT_COL} IS NULL THEN '{NOT_AN_OBJECT}' {reason_clauses} END",
    )


def rejected_lines(lines: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Return the invalid lines with their original columns and a rejection `reason`."""
    return (
        validate_lines(lines, spec)
        .filter("reason IS NOT NULL")
        .select(*lines.columns, "reason")
    )


def clean_lines(
    lines: DataFrame,
    spec: TableSpec = PRODUCTS,
    keep: Sequence[str] = ("seq",),
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the valid lines as typed rows: the input's `keep` columns followed by the cleaned fields.

    Pass `fields` to extract only a subset. This does not affect validation.
    """
    selected_fields = [
        field for field in spec.record_fields if fields is None or field.name in fields
    ]
    return select_fields(
        validate_lines(lines, spec).filter("reason IS NULL"), selected_fields, keep
    )


def check_lines(
    lines: DataFrame,
    spec: TableSpec = PRODUCTS,
    keep: Sequence[str] = ("seq",),
    keep_undeclared: bool = False,
) -> DataFrame:
    """Return all lines with `keep`, `raw`, `reason` and the cleaned fields, for routing to a table or quarantine.

    With `keep_undeclared`, `UNDECLARED_COL` maps every other top-level key to its cleaned string value.
    """
    return clean_validated_lines(
        validate_lines(lines, spec), spec, keep, keep_undeclared
    )


def clean_validated_lines(
    validated_df: DataFrame, spec: TableSpec, keep: Sequence[str], keep_undeclared: bool
) -> DataFrame:
    """Apply the cleaning step of `check_lines` to the output of `validate_lines`."""
    if not keep_undeclared:
        return select_fields(validated_df, spec.record_fields, [*keep, "raw", "reason"])
    # Only the lines that have undeclared keys are parsed again.
    df = with_column_evaluated_once(validated_df, "_keys", undeclared_keys_sql(spec))
    df = with_column_evaluated_once(
        df, "_values", f"IF(size(_keys) > 0, {get_json_entries(DOCUMENT_COL)}, NULL)"
    )
    undeclared_expr = "map_filter(from_json(raw, 'map<string,string>'), (key, text) -> array_contains(_keys, key))"
    cleaned_expr = f"transform_values({undeclared_expr}, (key, text) -> {json_rules.clean_text('text', '_values[key]')})"
    df = with_column_evaluated_once(
        df, UNDECLARED_COL, f"IF(size(_keys) > 0, {cleaned_expr}, NULL)"
    )
    return select_fields(
        df, spec.record_fields, [*keep, "raw", "reason", UNDECLARED_COL]
    )


def select_fields(
    validated_df: DataFrame, fields: Sequence[Field], leading_exprs: Sequence[str]
) -> DataFrame:
    """Select `leading_exprs` followed by the cleaned `fields` from the output of `validate_lines`."""
    text_spec = TableSpec(
        tuple(field for field in fields if field.data_type not in _NUMBER_RULES)
    )
    value_exprs = [
        f"{_clean_value_sql(field)} AS {quote_name(field.name)}" for field in fields
    ]
    if text_spec.fields:
        parse_expr = (
            f"from_json(IF(reason IS NULL, raw, NULL), {quote_text(text_spec.schema)})"
        )
        validated_df = with_column_evaluated_once(validated_df, _TEXTS_COL, parse_expr)
    return validated_df.selectExpr(*leading_exprs, *value_exprs)


def _clean_value_sql(field: Field) -> str:
    quoted_name = quote_name(field.name)
    if field.data_type in _NUMBER_RULES:
        return quoted_name
    if field.data_type == TEXT_LIST:
        return json_rules.clean_list(
            f"{_TEXTS_COL}.{quoted_name}", DOCUMENT_COL, field.name
        )
    if field.data_type == TEXT:
        return json_rules.clean_text(
            f"{_TEXTS_COL}.{quoted_name}", get_json_field(DOCUMENT_COL, field.name)
        )
    raise ValueError(
        f"there is no cleaning rule for {field.name} of type {field.data_type}"
    )


def undeclared_keys_sql(spec: TableSpec = PRODUCTS) -> str:
    """Return SQL for a line's top-level keys that are not declared in `spec`. It yields null for invalid lines."""
    declared_keys = ", ".join(map(quote_text, spec.names))
    return f"array_except(json_object_keys(IF(reason IS NULL, raw, NULL)), array({declared_keys}))"


def reject_where(validated_df: DataFrame, condition: str, reason: str) -> DataFrame:
    """Mark rows that match a job-specific `condition` as rejected. An existing `reason` takes precedence."""
    return validated_df.withColumn(
        "reason", expr(f"coalesce(reason, IF({condition}, {quote_text(reason)}, NULL))")
    )


def stamp(df: DataFrame, loaded_at: datetime | Column | None = None) -> DataFrame:
    """Set `LOADED_AT` and `LOAD_DAY` from one timestamp (default: now) to keep them consistent around midnight."""
    timestamp = (
        loaded_at
        if isinstance(loaded_at, Column)
        else timestamp_literal(loaded_at or utc_now())
    )
    return df.withColumn(LOADED_AT, timestamp).withColumn(LOAD_DAY, utc_day(LOADED_AT))

"""Validate and clean sources that already have a schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from shelfload.functions import typed_rules
from shelfload.functions.sql import to_catalog_identifier, quote_name, quote_text
from shelfload.operators.normalize import UNDECLARED_COL
from shelfload.spec import DOUBLE, LONG, PRODUCTS, TEXT, TEXT_LIST, Field, TableSpec

_CLEANERS_BY_TYPE = {
    TEXT: typed_rules.clean_text,
    TEXT_LIST: typed_rules.clean_list,
    DOUBLE: typed_rules.clean_double,
    LONG: typed_rules.clean_long,
}

# Temporary aliases for source fields whose names collide with internal columns during validation.
RESERVED_NAMES = {name: f"_field_{name}" for name in ("seq", "raw", "reason")}


def spec_for_records(
    records: DataFrame, id_column: str, spec: TableSpec = PRODUCTS
) -> TableSpec:
    """Extend `spec` with the source's ID column and a string field for each undeclared column."""
    return spec.with_fields(
        Field(id_column, LONG),
        *_get_undeclared_fields(records, id_column, spec).values(),
    )


def check_records(
    records: DataFrame, id_column: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Conform all records to the `spec_for_records` schema, adding `seq` (the ID), `raw` and `reason`.

    Each column's cleaning rule depends on its declared type and its source type. Declared columns
    missing from the source are null. `raw` holds a rejected record as JSON, for the quarantine.
    """
    fields = {
        field.name: field for field in (*spec.record_fields, Field(id_column, LONG))
    }
    value_exprs, reason_expr = _build_cleaning_exprs(
        records, fields | _get_undeclared_fields(records, id_column, spec)
    )
    return records.selectExpr(
        f"try_cast({quote_name(id_column)} AS BIGINT) AS seq",
        f"IF({reason_expr} IS NULL, NULL, to_json(struct(*))) AS raw",
        f"{reason_expr} AS reason",
        *(
            f"{expr} AS {quote_name(RESERVED_NAMES.get(name.lower(), name))}"
            for name, expr in value_exprs.items()
        ),
    )


def restore_reserved_names(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Restore the original names of aliased fields, dropping the internal columns they collide with."""
    names_by_alias = {RESERVED_NAMES.get(name.lower()): name for name in spec.names}
    renames = {
        alias: name
        for alias, name in names_by_alias.items()
        if alias in validated_df.columns
    }
    return validated_df.drop(*renames.values()).withColumnsRenamed(renames)


def clean_records(
    records: DataFrame, id_column: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Return only the valid records, cleaned and without the quarantine columns."""
    extended_spec = spec_for_records(records, id_column, spec)
    valid_df = restore_reserved_names(
        check_records(records, id_column, spec).filter("reason IS NULL"), extended_spec
    )
    return valid_df.selectExpr(
        *(quote_name(field.name) for field in extended_spec.record_fields)
    )


def records_as_lines(
    records: DataFrame, id_column: str, spec: TableSpec = PRODUCTS
) -> DataFrame:
    """Convert typed records to the `check_lines` output format, including `UNDECLARED_COL`, for a batched load.

    The ID is used only for ordering. `raw` is JSON that gets the same validation result on replay: the
    cleaned values for a valid record, or the original values for an invalid one.
    """
    undeclared_fields = {
        name: Field(name) for name in _get_undeclared_fields(records, id_column, spec)
    }
    value_exprs, reason_expr = _build_cleaning_exprs(
        records, {field.name: field for field in spec.record_fields} | undeclared_fields
    )

    def build_key_value_args(names: Iterable[str]) -> str:
        return ", ".join(f"{quote_text(name)}, {value_exprs[name]}" for name in names)

    cleaned_struct = f"named_struct({build_key_value_args(name for name in value_exprs if name in records.columns)})"
    return records.selectExpr(
        f"try_cast({quote_name(id_column)} AS BIGINT) AS seq",
        f"IF({reason_expr} IS NULL, to_json({cleaned_struct}, map('ignoreNullFields', 'false')), to_json(struct(*))) AS raw",
        f"{reason_expr} AS reason",
        f"CAST(map({build_key_value_args(undeclared_fields)}) AS MAP<STRING, STRING>) AS {UNDECLARED_COL}",
        *(
            f"{value_exprs[field.name]} AS {quote_name(field.name)}"
            for field in spec.record_fields
        ),
    )


def _get_undeclared_fields(
    records: DataFrame, id_column: str, spec: TableSpec
) -> dict[str, Field]:
    """Map undeclared source columns to string fields, renaming any that differ from a declared name only in case."""
    declared_names = {name.lower() for name in spec.names}
    undeclared_names = (
        name for name in records.columns if name != id_column and name not in spec.names
    )
    return {
        name: Field(
            f"x_{to_catalog_identifier(name)}"
            if name.lower() in declared_names
            else name
        )
        for name in undeclared_names
    }


def _build_cleaning_exprs(
    records: DataFrame, fields: Mapping[str, Field]
) -> tuple[dict[str, str], str]:
    """Build SQL for each field's cleaned value and for the rejection reason. `fields` is keyed by source column."""
    source_types = {field.name: field.dataType for field in records.schema}
    value_exprs, reason_clauses = {}, []
    for source_col, field in fields.items():
        quoted_name = quote_name(source_col)
        source_type = source_types.get(source_col)
        if source_type is None:
            value_exprs[field.name] = f"CAST(NULL AS {field.data_type})"
            continue
        value_exprs[field.name] = _CLEANERS_BY_TYPE[field.data_type](
            quoted_name, source_type
        )
        if field.data_type in (DOUBLE, LONG):
            conversion_failed = f"({value_exprs[field.name]}) IS NULL AND {typed_rules.has_value(quoted_name, source_type)}"
            reason_clauses.append(
                f"WHEN {conversion_failed} THEN {quote_text(f'bad_{field.name}')}"
            )
    return value_exprs, (
        f"CASE {' '.join(reason_clauses)} END"
        if reason_clauses
        else "CAST(NULL AS STRING)"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Cleaning rules for typed columns, as SQL expressions selected by the source data type."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfload.functions.numbers import double_to_long, text_to_double, text_to_long

_COLLECTION_TYPES = (ArrayType, MapType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


def _to_json_sql(column: str) -> str:
    return f"to_json({column}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"


def has_value(column: str, source_type: DataType) -> str:
    """Check that the value is neither null nor an empty collection."""
    return (
        f"size({column}) > 0"
        if isinstance(source_type, _COLLECTION_TYPES)
        else f"{column} IS NOT NULL"
    )


def clean_text(column: str, source_type: DataType) -> str:
    """Cast to string. Nested values become JSON, empty collections become null and booleans are capitalized."""
    if isinstance(source_type, _NESTED_TYPES):
        return f"CASE WHEN {has_value(column, source_type)} THEN {_to_json_sql(column)} END"
    if isinstance(source_type, BooleanType):
        return f"CASE WHEN {column} THEN 'True' WHEN NOT {column} THEN 'False' END"
    return f"CAST({column} AS STRING)"


def clean_list(column: str, source_type: DataType) -> str:
    """Convert array elements to strings. Nulls and non-array columns become []."""
    if not isinstance(source_type, ArrayType):
        return "CAST(array() AS ARRAY<STRING>)"
    if isinstance(source_type.elementType, _NESTED_TYPES):
        return f"coalesce(transform({column}, element -> {_to_json_sql('element')}), array())"
    return f"coalesce(CAST({column} AS ARRAY<STRING>), array())"


def clean_double(column: str, source_type: DataType) -> str:
    """Cast numbers, numeric strings and booleans to double. All other values become null."""
    if isinstance(source_type, StringType):
        return text_to_double(column)
    if isinstance(source_type, (NumericType, BooleanType)):
        return f"CAST({column} AS DOUBLE)"
    return "CAST(NULL AS DOUBLE)"


def clean_long(column: str, source_type: DataType) -> str:
    """Cast to long. Like `clean_double`, but numbers are truncated toward zero and strings must be integers."""
    if isinstance(source_type, StringType):
        return text_to_long(column)
    if isinstance(source_type, (DoubleType, FloatType)):
        return double_to_long(column)
    if isinstance(source_type, (NumericType, BooleanType)):
        return f"try_cast({column} AS BIGINT)"
    return "CAST(NULL AS BIGINT)"

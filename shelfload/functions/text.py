"""Expressions for parsing and normalizing free text in products and logs."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collate,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

# An optional dollar sign, digits with optional thousands separators, and at most two decimal places.
_PRICE_PATTERN = r"\A *\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})++)(\.[0-9]{1,2})? *\z"
_WHITESPACE_PATTERN = r"[ \t\n\r\xA0]+"
_WORD_PATTERN = r"\p{IsHan}|[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"


def is_non_empty(column: str) -> Column:
    """Check that a string is neither null nor empty. Supports predicate pushdown."""
    return col(column) != ""


def null_if_empty(column: str) -> Column:
    return when(is_non_empty(column), col(column))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_price(column: str) -> Column:
    """Parse a price string as a double. Ranges, non-dollar currencies and words yield null."""
    return when(
        col(column).rlike(_PRICE_PATTERN),
        translate(column, "$, ", "").try_cast("double"),
    )


def normalize_case_and_whitespace(column: str) -> Column:
    """Lowercase the text, and collapse and trim its whitespace.

    Lowercasing under the UNICODE collation keeps the result independent of the JVM's locale.
    """
    collapsed = trim(regexp_replace(column, _WHITESPACE_PATTERN, " "))
    return lower(collate(collapsed, "UNICODE")).cast("string")


def error_signature(column: str) -> Column:
    """Return an error's first line, lowercased and with numbers masked, so that similar errors group together."""
    first_line = trim(substring_index(column, "\n", 1))
    return nullif(regexp_replace(ascii_lower(first_line), "[0-9]+", "#"), lit(""))


def distinct_words(column: str) -> Column:
    """Extract distinct words after ASCII lowercasing. Null input yields an empty array."""
    text = ascii_lower(coalesce(column, lit("")))
    return array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))

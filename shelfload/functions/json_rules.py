"""Cleaning rules for JSON field values, as SQL expressions.

Each record is parsed in two ways. `from_json` returns values as strings and preserves key order, but
cannot distinguish `true` from `"true"` or a missing key from a null. The VARIANT document can, and is
used only for the few values whose string form is ambiguous.
"""

from shelfload.functions.documents import (
    has_surrogate_escape,
    is_string,
    get_json_field,
    unescape_surrogates,
)
from shelfload.functions.numbers import double_to_long, text_to_double, text_to_long


def clean_text(text: str, variant: str) -> str:
    """Keep strings, capitalize booleans, and convert arrays and objects to compact JSON, or null if empty."""
    return f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN {text} NOT IN ('true', 'false', '[]', '{{}}') AND NOT {has_surrogate_escape(text)} THEN {text}
        WHEN {is_string(variant)} THEN {text}
        WHEN {text} = 'true' THEN 'True'
        WHEN {text} = 'false' THEN 'False'
        WHEN {text} NOT IN ('[]', '{{}}') THEN {unescape_surrogates(text)}
    END"""


def clean_list(texts: str, document: str, key: str) -> str:
    """Convert array elements to strings. A non-array value becomes [], and a missing key becomes null."""
    element_sql = f"IF({is_string('value')}, text, {unescape_surrogates('text')})"
    return f"""CASE
        WHEN {texts} IS NULL THEN IF({get_json_field(document, key)} IS NULL, NULL, array())
        WHEN {has_surrogate_escape(f"concat_ws('', {texts})")}
            THEN zip_with({texts}, {get_json_field(document, key, "array<variant>")}, (text, value) -> {element_sql})
        ELSE {texts}
    END"""


def clean_double(document: str, key: str) -> str:
    """Cast numbers, numeric strings and booleans to double. All other values become null."""
    return f"""CASE
        WHEN {is_string(get_json_field(document, key))} THEN {text_to_double(get_json_field(document, key, "string"))}
        ELSE {get_json_field(document, key, "double")}
    END"""


def clean_long(document: str, key: str) -> str:
    """Cast to long. Like `clean_double`, but numbers are truncated toward zero and strings must be integers."""
    return f"""CASE schema_of_variant({get_json_field(document, key)})
        WHEN 'STRING' THEN {text_to_long(get_json_field(document, key, "string"))}
        WHEN 'DOUBLE' THEN {double_to_long(get_json_field(document, key, "double"))}
        ELSE {get_json_field(document, key, "bigint")}
    END"""


def has_value(document: str, key: str) -> str:
    """Check that the field is not null, an empty array or an empty object."""
    return f"to_json({get_json_field(document, key)}) NOT IN ('null', '[]', '{{}}')"

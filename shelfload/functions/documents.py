"""SQL expressions for strict JSON parsing.

A *document* is a VARIANT holding a two-element array: the parsed JSON value and a hash of its source text.
Spark's parser stops after the first complete value and ignores trailing content. Inside an array, trailing
content either causes a parse error or shifts the hash out of the second position.
"""

from shelfload.functions.sql import quote_text

# Matches an escaped surrogate pair (group 1) or the backslashes of any other escape sequence (group 2).
_ESCAPE_PATTERN = r"(\\uD[89AB]..\\uD[C-F]..)|(\\\\|\\)"


def parse_document(text: str) -> str:
    """Parse `text` into a document, or null on a syntax error, an unquoted NaN or a duplicate key."""
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_single_json_object(document: str, text: str) -> str:
    """Check that the source text of `document` is a single JSON object with no trailing content."""
    return rf"try_variant_get({document}, '$[1]', 'bigint') = xxhash64({text}) AND {text} RLIKE r'\A\s*\{{'"


def get_json_field(document: str, key: str, target_type: str = "variant") -> str:
    """Extract a top-level field. When read as a VARIANT, it is SQL null only if the key is missing."""
    quote = "'" if '"' in key else '"'
    return f"try_variant_get({document}, {quote_text(f'$[0][{quote}{key}{quote}]')}, '{target_type}')"


def get_json_entries(document: str) -> str:
    """Extract all top-level fields as a map of keys to VARIANT values."""
    return f"try_variant_get({document}, '$[0]', 'map<string,variant>')"


def is_string(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def get_json_type(value: str) -> str:
    """Return the JSON type of a VARIANT. Objects and arrays are checked first to avoid slow schema inference."""
    return f"""CASE
        WHEN is_variant_null({value}) THEN 'null'
        WHEN try_variant_get({value}, '$', 'struct<>') IS NOT NULL THEN 'object'
        WHEN try_variant_get({value}, '$', 'array<struct<>>') IS NOT NULL THEN 'array'
        WHEN {is_string(value)} THEN 'string'
        WHEN schema_of_variant({value}) = 'BOOLEAN' THEN 'boolean'
        WHEN {value} IS NOT NULL THEN 'number'
    END"""


def has_fraction(number: str) -> str:
    """Check if a numeric VARIANT has a fractional part. The decimal scale catches fractions a double would lose."""
    return f"(schema_of_variant({number}) RLIKE '^DECIMAL.*,[1-9]' OR try_cast({number} AS DOUBLE) % 1 != 0)"


def has_surrogate_escape(json_text: str) -> str:
    """Cheaply check whether `unescape_surrogates` could change the input."""
    return rf"contains({json_text}, r'\uD')"


def unescape_surrogates(json_text: str) -> str:
    """Decode the surrogate pairs in `json_text`, such as emoji, that Spark's JSON writer escapes.

    All remaining backslashes are doubled and the result is parsed as a single JSON string, which restores
    the backslashes and decodes the pairs.
    """
    escaped = rf"""replace(regexp_replace({json_text}, r'{_ESCAPE_PATTERN}', '$1$2$2'), '"', r'\"')"""
    return f"""CAST(parse_json(concat('"', {escaped}, '"')) AS STRING)"""

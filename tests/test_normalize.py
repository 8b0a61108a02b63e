"""Tests for JSON line validation and type coercion. The malformed lines are synthetic."""

import json
import math
import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfload import (
    PRODUCTS,
    Field,
    TableSpec,
    check_lines,
    clean_lines,
    rejected_lines,
    stamp,
)
from tests.compare import assert_same_rows, rows
from tests.inputs import make_feed

# Each case is (field name, raw JSON value, expected coerced value).
COERCION_CASES = [
    ("features", '["a", "b"]', ["a", "b"]),
    ("features", "null", []),
    ("features", '""', []),
    ("images", '"a.jpg"', []),
    ("images", '{"k": [1]}', []),
    (
        "images",
        '["a", 1, null, true, 10.0, [], {"z": 1, "a": null}]',
        ["a", "1", None, "true", "10.0", "[]", '{"z":1,"a":null}'],
    ),
    ("images", r'["\\uD83C", {"k": "🎁"}]', ["\\uD83C", '{"k":"\U0001f381"}']),
    ("details", "{ }", None),
    ("details", '"{}"', "{}"),
    (
        "details",
        '{"z": 1.50, "a": null, "m": {"é": "\\/"}}',
        '{"z":1.5,"a":null,"m":{"é":"/"}}',
    ),
    (
        "details",
        r'{"🎁": "\\uD83C\\uDF81 \"\n"}',
        '{"\U0001f381":"\\\\uD83C\\\\uDF81 \\"\\n"}',
    ),
    ("title", "true", "True"),
    ("title", '"true"', "true"),
    ("title", '"null"', "null"),
    ("title", '"  padded\\t"', "  padded\t"),
    ("title", "7", "7"),
    ("title", "10.0", "10.0"),
    ("title", "1" * 45, "1" * 45),
    ("price", "12.50", "12.5"),
    ("average_rating", '"4.5"', 4.5),
    ("average_rating", '" +4. "', 4.0),
    ("average_rating", '"45e-1"', 4.5),
    ("average_rating", '"-Inf"', -math.inf),
    ("average_rating", '"+nan"', math.nan),
    ("average_rating", "true", 1.0),
    ("average_rating", "[]", None),
    ("rating_number", '"150"', 150),
    ("rating_number", '"\\u000b+0150\\n"', 150),
    ("rating_number", "4.7", 4),
    ("rating_number", "-4.7", -4),
    ("rating_number", "1e3", 1000),
    ("rating_number", "false", 0),
    ("rating_number", "{}", None),
    ("rating_number", str(2**63 - 1), 2**63 - 1),
    ("rating_number", str(-(2**63)), -(2**63)),
]

INVALID_LINES_BY_REASON = {
    "not_an_object": [
        *[
            "",
            "null",
            "[1]",
            '[{"a":1}]',
            "{bad",
            "{'a':1}",
            '{"a":NaN}',
            '{"a":1,}',
            '{"a":01}',
            '{"a":"\t"}',
        ],
        *[
            '{"a":1,"a":1}',
            '{"a":[{"b":1,"b":2}]}',
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},0]",
            "\xa0{}",
            "\ufeff{}",
        ],
    ],
    "bad_average_rating": [
        f'{{"average_rating": {value}, "rating_number": "x"}}'
        for value in [
            '""',
            '"4,5"',
            '"4.5d"',
            '"1_000"',
            '"0x1p3"',
            '"\\u00a04"',
            '"[]"',
            "[1]",
            '{"a":1}',
        ]
    ],
    "bad_rating_number": [
        f'{{"rating_number": {value}}}'
        for value in [
            '""',
            '"4.7"',
            '"150.0"',
            '"1e3"',
            '"１２"',
            '"true"',
            "[null]",
            2**63,
            "9.223372036854775808e18",
            "1e999",
        ]
    ],
}


def test_coerces_values_to_declared_types(spark):
    lines_df = make_feed(
        spark, [f'{{"{field}": {value}}}' for field, value, _ in COERCION_CASES]
    )
    cleaned_by_seq = {
        row["seq"]: row for row in clean_lines(lines_df).toArrow().to_pylist()
    }
    assert_same_rows(
        [
            (field, value, cleaned_by_seq[n][field])
            for n, (field, value, _) in enumerate(COERCION_CASES)
        ],
        COERCION_CASES,
    )


def test_invalid_lines_report_first_rejection_reason(spark):
    expected = [
        (line, reason)
        for reason, lines in INVALID_LINES_BY_REASON.items()
        for line in lines
    ]
    rejected_df = rejected_lines(
        make_feed(spark, [line for line, _ in expected] + ["{}", " {}", ' {"a": 1}\t'])
    )
    assert_same_rows(rejected_df.select("raw", "reason"), expected)


def test_missing_and_wrong_case_keys_yield_null_even_for_array_columns(spark):
    cleaned_df = clean_lines(
        make_feed(spark, ["{}", {"Title": "x", "FEATURES": [], "Rating_Number": "x"}]),
        keep=(),
    )
    assert rows(cleaned_df) == [(None,) * 16] * 2
    assert cleaned_df.dtypes == [
        (column.name, column.data_type) for column in PRODUCTS.record_fields
    ]


def test_ingestion_columns_use_one_utc_timestamp_and_override_source_values(spark):
    midnight = datetime(2025, 5, 2, 0, 0, 0, 1, tzinfo=timezone.utc)
    cleaned_df = clean_lines(
        make_feed(spark, [{"ingestion_date": "1999-01-01", "ingestion_timestamp": 5}])
    )
    assert rows(
        stamp(cleaned_df, midnight), "ingestion_timestamp", "ingestion_date"
    ) == [(midnight, date(2025, 5, 2))]


def test_cleaning_rules_follow_custom_table_spec(spark):
    spec = TableSpec(
        (
            Field("ship.weight", "double"),
            Field("seller's tags", "array<string>"),
            Field("price", "bigint"),
        )
    )
    lines_df = make_feed(
        spark,
        [
            {"ship.weight": "2", "seller's tags": "x", "average_rating": "?"},
            {"price": "1.5"},
        ],
    )
    assert rows(clean_lines(lines_df, spec)) == [(0, 2.0, [], None)]
    assert rows(rejected_lines(lines_df, spec), "reason") == [("bad_price",)]


def test_unsupported_type_raises_value_error(spark):
    with pytest.raises(ValueError, match="no cleaning rule"):
        clean_lines(make_feed(spark, []), TableSpec((Field("flag", "boolean"),)))


def test_random_lines_match_reference_parser(spark):
    text = st.text(max_size=6) | st.sampled_from(
        ["4.5", " 12 ", "true", "[]", "{}", "\\uD83C", "\U0001f381", "-inf"]
    )
    # Exclude control characters whose escape sequences differ in letter case between Python and Spark.
    text = text.filter(lambda value: not re.search("[\x0b\x0e\x0f\x1a-\x1f]", value))
    scalars = (
        st.none() | st.booleans() | st.integers() | st.floats(0.001, 9999999) | text
    )
    values = st.recursive(
        scalars,
        lambda inner: st.lists(inner, max_size=3)
        | st.dictionaries(text, inner, max_size=3),
        max_leaves=4,
    )
    lines = []

    @settings(
        max_examples=1500,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.dictionaries(st.sampled_from(PRODUCTS.names), values, max_size=6),
        st.booleans(),
        st.integers(0, 200),
    )
    def gather(record, escaped, cut):
        line = json.dumps(record, ensure_ascii=escaped)
        lines.extend([line, line[:cut], line + line[cut:]])

    gather()
    checked_table = check_lines(make_feed(spark, lines)).drop("raw").toArrow()
    actual = [row if row[1] is None else row[:2] for row in rows(checked_table)]
    assert_same_rows(
        actual, [(n, *_reference_parse_line(line)) for n, line in enumerate(lines)]
    )


def _reference_parse_line(line):
    """Return `(reason,)` for an invalid line, or `(None, *cleaned_values)` for a valid one."""
    try:
        record = json.loads(line)
    except ValueError:
        return ("not_an_object",)
    cleaned_values = []
    for column in PRODUCTS.record_fields:
        try:
            cleaned_values.append(
                _REFERENCE_RULES[column.data_type](record[column.name])
                if column.name in record
                else None
            )
        except (ValueError, TypeError):
            return (f"bad_{column.name}",)
    return (None, *cleaned_values)


def _to_compact_json(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, ensure_ascii=False, separators=",:")
    )


def _reference_parse_number(numeric_type, value):
    if value in (None, [], {}):
        return None
    if isinstance(value, str) and (not value.isascii() or "_" in value):
        raise ValueError(value)
    number = numeric_type(value)
    if numeric_type is int and not -(2**63) <= number < 2**63:
        raise ValueError(value)
    return number


_REFERENCE_RULES = {
    "string": lambda value: (
        str(value)
        if isinstance(value, bool)
        else None if value in ([], {}) else _to_compact_json(value)
    ),
    "array<string>": lambda value: (
        list(map(_to_compact_json, value)) if isinstance(value, list) else []
    ),
    "double": lambda value: _reference_parse_number(float, value),
    "bigint": lambda value: _reference_parse_number(int, value),
}


def test_lines_exceeding_parser_limits_are_quarantined_intact(spark):
    oversized_exprs = [
        """'{"a":' || repeat('[', 1001) || repeat(']', 1001) || '}'""",
        """'{"a":' || repeat('1', 1001) || '}'""",
        """'{"a":"' || repeat('x', 20000001) || '"}'""",
        """'{"' || repeat('k', 60000) || '":1}'""",
    ]
    lines_df = spark.range(4).selectExpr(
        f"elt(int(id) + 1, {', '.join(oversized_exprs)}) AS raw"
    )
    rejected_df = rejected_lines(lines_df).selectExpr("md5(raw)", "reason")
    assert rows(rejected_df) == rows(lines_df.selectExpr("md5(raw)", "'not_an_object'"))

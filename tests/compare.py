"""Helpers for comparing results regardless of row order and querying a data directory with DuckDB."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def rows(result, *columns):
    """Convert a DataFrame or Arrow table to sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_to_utc(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, and NaN equals NaN."""
    actual, expected = (
        (
            rows(result)
            if isinstance(result, (DataFrame, pa.Table))
            else sorted(result, key=_sort_key)
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n  got    {actual_row}\n  wanted {expected_row}"
    assert len(actual) == len(expected)


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.8e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

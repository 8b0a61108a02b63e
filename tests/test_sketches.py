"""Tests comparing approximate distinct counts and quantiles with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from shelfload.analytics.sketches import (
    distinct_estimates,
    distinct_summaries,
    rating_count_quantiles,
)
from shelfload.queries.catalog import (
    approx_distinct_products,
    approx_rating_count_quantiles,
)
from shelfload.sources.tables import read_catalog
from tests.compare import rows
from tests.inputs import NOON, catalog, day


def test_distinct_counts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    groups = defaultdict(list)
    catalog_df = read_catalog(spark, data_dir).select(
        "ingestion_date", "main_cat", "parent_asin", "store"
    )
    for ingestion_date, main_cat, *values in rows(catalog_df):
        for key in [
            ("day", ingestion_date, None),
            ("category", None, main_cat),
            ("all", None, None),
        ]:
            groups[key].append(values)

    estimates = rows(approx_distinct_products(spark, data_dir))
    assert len(estimates) == len(groups)
    for *key, row_count, product_count, store_count in estimates:
        group = groups[tuple(key)]
        assert row_count == len(group)
        for estimate, values in zip((product_count, store_count), zip(*group)):
            assert estimate == pytest.approx(
                len(set(values) - {None, ""}), rel=0.05, abs=2
            )


def test_merged_sketches_count_each_product_once_and_ignore_empty_keys(spark):
    first_df = catalog(spark, [{"parent_asin": "A", "store": ""}, {"parent_asin": ""}])
    second_df = catalog(
        spark, [{"parent_asin": "A", "at": day(1)}, {"parent_asin": "a", "at": day(1)}]
    )
    assert rows(
        distinct_estimates(
            distinct_summaries(first_df).union(distinct_summaries(second_df))
        )
    ) == [
        ("all", None, None, 4, 2, 0),
        ("category", None, None, 4, 2, 0),
        ("day", NOON.date(), None, 2, 1, 0),
        ("day", day(1).date(), None, 2, 2, 0),
    ]


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    groups = defaultdict(list)
    rating_counts_df = (
        read_catalog(spark, data_dir)
        .select("main_cat", "rating_number")
        .dropna(subset="rating_number")
    )
    for main_cat, value in rows(rating_counts_df):
        groups[main_cat].append(value)

    estimates = rows(approx_rating_count_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(groups)
    for main_cat, pct, size, estimate in estimates:
        values = sorted(groups[main_cat])
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert size == len(values)
        assert any(abs(rank - size * pct / 100) <= 0.005 * size + 1 for rank in ranks)


def test_quantiles_preserve_counts_beyond_double_precision(spark):
    counts = {"max": 2**63 - 1, "odd": 2**53 + 1, None: -(2**60) - 1, "none": None}
    catalog_df = catalog(
        spark,
        [{"main_cat": name, "rating_number": value} for name, value in counts.items()],
    )
    assert set(
        rows(rating_count_quantiles(catalog_df), "main_cat", "estimate")
    ) == counts.items() - {("none", None)}

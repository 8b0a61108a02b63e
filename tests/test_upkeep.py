"""Tests for operations that modify existing tables: rollback, full refresh, upsert, backfill and routing."""

from dataclasses import replace
from datetime import timedelta

import pytest

from shelfload import PRODUCTS, Field, WriteOutcome, roll_back
from shelfload.plans.backfill import backfill_days
from shelfload.plans.refresh import refresh_table
from shelfload.plans.routing import UNROUTED_SCHEMA, load_routed
from shelfload.plans.upsert import upsert_lines
from tests.compare import assert_same_rows, rows
from tests.inputs import (
    MALFORMED_LINE,
    NOON,
    FailingTarget,
    catalog,
    day,
    make_feed,
    read_rows_by_file,
)


def test_rollback_deletes_by_timestamp_and_preserves_unaffected_partitions(
    spark, workspace
):
    table = workspace.table("products")
    timestamps = {
        "before": day(-1),
        "start": NOON,
        "same day": NOON - timedelta(microseconds=1),
        "end": day(2),
    }
    products = [
        {"title": title, "at": timestamp} for title, timestamp in timestamps.items()
    ] * 2
    table.append(
        catalog(
            spark,
            [
                *products,
                {"title": "misfiled", "at": day(1), "ingestion_date": "2025-06-01"},
            ],
        )
    )
    unaffected_files = {
        path: file_rows
        for path, file_rows in read_rows_by_file(workspace, "title").items()
        if file_rows[0][0] in ("before", "end")
    }

    assert roll_back(table, NOON, day(2)) == {("2025-05-01",): 2, ("2025-06-01",): 1}
    assert_same_rows(
        table.read().select("title"), [("before",), ("same day",), ("end",)] * 2
    )
    remaining_files = read_rows_by_file(workspace, "title")
    assert roll_back(table, NOON, day(2)) == {}
    assert (
        unaffected_files.items()
        <= remaining_files.items()
        == read_rows_by_file(workspace, "title").items()
    )


def test_refresh_reports_whether_rows_were_replaced(spark, workspace):
    table = workspace.table("products")
    quarantine = workspace.quarantine()
    table.append(catalog(spark, [{"title": "old"}]))
    lines = make_feed(spark, [{"title": "new"}, MALFORMED_LINE])

    assert not refresh_table(
        lines, FailingTarget(table, failing_writes=[1]), quarantine
    ).succeeded
    assert rows(table.read(), "title") == [("old",)] and not quarantine.exists()
    assert refresh_table(lines, table, quarantine, day(3)) == WriteOutcome(
        rows_written=1
    )
    assert rows(table.read(), "title") == [("new",)] and rows(
        quarantine.read(), "seq"
    ) == [(1,)]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, workspace):
    table = workspace.table("products")
    table.append(
        catalog(
            spark,
            [
                {"parent_asin": "A", "price": "1"},
                {"parent_asin": "B", "price": "2", "at": day(1)},
            ],
        )
    )
    unaffected_files = {
        path: file_rows
        for path, file_rows in read_rows_by_file(workspace, "parent_asin").items()
        if file_rows == [("B",)]
    }
    records = [
        {"parent_asin": "A", "title": "new"},
        {"parent_asin": "A", "title": "undated"},
        {"parent_asin": "C"},
        {},
        MALFORMED_LINE,
    ]
    lines = make_feed(spark, records, fetched_at=[NOON, None, None, None, None])

    actions = upsert_lines(lines, table, workspace.quarantine(), day(5))
    assert rows(actions) == [("A", "updated"), ("C", "inserted")]
    assert rows(workspace.quarantine().read(), "raw", "reason") == [
        (MALFORMED_LINE, "not_an_object"),
        ("{}", "no_product_code"),
    ]
    expected = [
        ("A", "new", None, day(5)),
        ("B", None, "2", day(1)),
        ("C", None, None, day(5)),
    ]
    assert (
        rows(table.read(), "parent_asin", "title", "price", "ingestion_timestamp")
        == expected
    )

    upsert_lines(lines, table, workspace.quarantine(), day(5))
    assert (
        rows(table.read(), "parent_asin", "title", "price", "ingestion_timestamp")
        == expected
    )
    assert (
        unaffected_files.items() <= read_rows_by_file(workspace, "parent_asin").items()
    )


def test_failed_upsert_preserves_existing_rows(spark, workspace):
    narrowed_fields = tuple(
        Field("rating_number", "int") if column.name == "rating_number" else column
        for column in PRODUCTS.fields
    )
    table = workspace.table("products", replace(PRODUCTS, fields=narrowed_fields))
    table.append(catalog(spark, [{"parent_asin": "A", "rating_number": 1}]))
    with pytest.raises(Exception, match="OVERFLOW"):
        upsert_lines(
            make_feed(spark, [{"parent_asin": "A", "rating_number": 2**40}]),
            table,
            workspace.quarantine(),
            NOON,
        )
    assert rows(table.read(), "parent_asin", "rating_number") == [("A", 1)]


def test_backfill_overwrites_only_affected_partitions(spark, workspace):
    table = workspace.table("products")
    table.append(catalog(spark, [{"title": "kept"}, {"title": "stale", "at": day(1)}]))
    unaffected_files = {
        path: file_rows
        for path, file_rows in read_rows_by_file(workspace, "title").items()
        if file_rows == [("kept",)]
    }
    lines = make_feed(
        spark,
        [{"title": "fresh"}, {"title": "new day"}, {}, MALFORMED_LINE],
        fetched_at=[day(1), day(2), None, NOON],
    )
    for attempt in ("first", "second"):
        backfilled_dates, _ = backfill_days(lines, table, workspace.quarantine(attempt))
        assert backfilled_dates == [day(1).date(), day(2).date()]
        assert rows(table.read(), "title", "ingestion_timestamp") == [
            ("fresh", day(1)),
            ("kept", NOON),
            ("new day", day(2)),
        ]
        assert rows(workspace.quarantine(attempt).read(), "seq", "reason") == [
            (2, "no_fetch_time"),
            (3, "not_an_object"),
        ]
    assert unaffected_files.items() <= read_rows_by_file(workspace, "title").items()


def test_routes_lines_to_target_quarantine_or_unrouted_folder(spark, workspace):
    routes = spark.sql(
        "VALUES ('a', 'shed'), ('b', 'shed'), ('c', 'attic') AS t(config_name, target_table)"
    )
    lines = make_feed(
        spark,
        [{"title": "1"}, {"title": "2"}, MALFORMED_LINE, MALFORMED_LINE],
        config_name=["a", "b", "b", "unlisted"],
    )
    load_routed(lines, routes, workspace, NOON)
    assert rows(workspace.table("shed").read(), "title") == [("1",), ("2",)]
    assert spark.catalog.tableExists(f"{workspace.database}.attic")
    assert rows(workspace.quarantine().read(), "seq") == [(2,)]
    assert rows(workspace.folder("held", UNROUTED_SCHEMA).read()) == [
        (3, "unlisted", MALFORMED_LINE)
    ]

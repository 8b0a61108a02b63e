"""End-to-end tests for ingest runs: statistics, batch limits and batch failure isolation."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from shelfload.plans.load import LoadCounts, ReconciliationError, load_lines
from shelfload.plans.run import RunReport, run_ingest
from shelfload.spec import Field, TableSpec
from tests.compare import rows
from tests.inputs import (
    MALFORMED_LINE,
    NOON,
    FailingTarget,
    make_feed,
    make_titled_records,
)

# With a batch size of 2: ok, empty, rejected by a strict target, ok with one rejected record, ok but partial.
MIXED_RECORDS = [
    *make_titled_records(2),
    MALFORMED_LINE,
    "null",
    {"title": "a"},
    {"warranty": None},
    {"title": "b"},
    {"x": 1, "rating_number": "?"},
    {},
]


def test_load_splits_input_between_table_and_quarantine(spark, workspace):
    table = workspace.table("products")
    counts = load_lines(
        make_feed(spark, [{"title": "a"}, "null", {"title": "a"}]),
        table,
        workspace.quarantine(),
        NOON,
    )
    assert counts == LoadCounts(records_read=3, records_written=2, records_rejected=1)
    assert rows(table.read(), "title", "ingestion_timestamp") == [("a", NOON)] * 2
    assert rows(workspace.quarantine().read()) == [(1, "null", "not_an_object")]


def test_mismatched_counts_raise_reconciliation_error():
    with pytest.raises(ReconciliationError):
        LoadCounts(3, 1, 1)


def test_report_counts_rejected_lines_and_uses_injected_clock(spark, workspace):
    lines_df = make_feed(spark, [*make_titled_records(23), "null", {"invalid": "data"}])
    report = run_ingest(
        lines_df,
        "my-shop",
        "raw",
        "items",
        10,
        3,
        workspace=workspace,
        clock=iter([0, 100]).__next__,
    )
    assert report == RunReport("my-shop.raw.items", 25, 3, 0, 24, 1, 100.0, 0.25)
    assert report.success_pct == 100 and workspace.table("items").read().count() == 24


def test_ingest_supports_custom_table_spec(spark, workspace):
    spec = TableSpec((Field("text"), Field("stars", "bigint")), cluster_by=("stars",))
    lines_df = make_feed(spark, [{"text": "Fine", "stars": "4"}, {"stars": "many"}])
    assert (
        run_ingest(
            lines_df, "shop", table_id="notes", workspace=workspace, spec=spec
        ).records_rejected
        == 1
    )
    assert rows(workspace.table("notes").read().drop("load_id")) == [("Fine", 4, 0)]


def test_empty_run_reports_zeros(spark, workspace):
    report = run_ingest(
        make_feed(spark, []), "shop", workspace=workspace, clock=lambda: 5
    )
    assert (
        report == RunReport("shop.catalog.products", 0, 0, 0, 0, 0, 0.0, 0.0)
        and report.success_pct is None
    )


def test_run_returns_report_when_all_writes_fail(spark, workspace):
    target = FailingTarget(workspace.table("products"), failing_writes=range(99))
    report = run_ingest(
        make_feed(spark, make_titled_records(5)),
        "shop",
        workspace=workspace,
        target=target,
    )
    assert (
        report.total_records,
        report.total_batches,
        report.failed_batches,
        report.success_pct,
    ) == (0, 0, 1, 0)
    assert report.execution_time > 0


def test_source_error_propagates_without_writing_rows(spark, workspace):
    lines_df = make_feed(spark, make_titled_records(3)).withColumn(
        "raw", expr("IF(seq = 2, raise_error('source is gone'), raw)")
    )
    with pytest.raises(Exception, match="source is gone"):
        run_ingest(lines_df, "shop", workspace=workspace)
    with pytest.raises(Exception, match="source is gone"):
        load_lines(lines_df, workspace.table("products"), workspace.quarantine())
    assert workspace.table("products").read().isEmpty()


@pytest.mark.parametrize(
    "settings",
    [
        {"batch_size": 0},
        {"max_batches": -1},
        {"batches_per_write": 0},
        {"project_id": ""},
    ],
)
def test_invalid_settings_raise_value_error(spark, settings):
    with pytest.raises(ValueError):
        run_ingest(make_feed(spark, []), **{"project_id": "shop", **settings})


def test_run_does_not_parse_lines_far_beyond_max_batches(spark, workspace):
    lines_df = spark.range(5000).selectExpr(
        "id AS seq", "IF(id < 100, '{}', raise_error('read too far')) AS raw"
    )
    report = run_ingest(
        lines_df, "shop", batch_size=2, max_batches=2, workspace=workspace
    )
    assert (report.total_batches, report.records_written) == (2, 4)

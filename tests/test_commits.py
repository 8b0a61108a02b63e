"""Tests for `run_ingest` commits: progress, failed writes, crash recovery, unreadable files and typed sources."""

import gzip
import json
from dataclasses import replace

import pytest

from shelfload import (
    LoadCounts,
    records_of,
    replay_dead_letters,
    run_ingest,
)
from tests.compare import assert_same_rows, rows
from tests.inputs import (
    MALFORMED_LINE,
    NOON,
    InjectedCrash,
    FailingTarget,
    catalog,
    day,
    make_feed,
    read_rows_by_file,
    make_titled_records,
)


def read_stored_seqs(workspace):
    return sorted(seq for (seq,) in rows(workspace.table("products").read(), "seq"))


def test_failed_write_does_not_count_toward_max_batches(spark, workspace):
    target = FailingTarget(workspace.traced_table("products"), [1])
    report = run_ingest(
        make_feed(spark, make_titled_records(9)),
        "shop",
        batch_size=2,
        max_batches=1,
        workspace=workspace,
        target=target,
    )
    assert (
        report.total_batches,
        report.failed_batches,
        read_stored_seqs(workspace),
    ) == (1, 1, [2, 3])


def test_crashed_run_resumes_on_later_date_with_different_commit_size(spark, workspace):
    def run(**overrides):
        lines_df = make_feed(
            spark, [*make_titled_records(4), MALFORMED_LINE, *make_titled_records(4)]
        )
        return run_ingest(
            lines_df,
            "shop",
            **{"batch_size": 2, "load_name": "May feed", "workspace": workspace}
            | overrides
        )

    crashing_target = FailingTarget(
        workspace.traced_table("products"), [2], after_storing=True, error=InjectedCrash
    )
    with pytest.raises(InjectedCrash):
        run(batches_per_write=2, target=crashing_target, loaded_at=NOON)
    files_after_crash = read_rows_by_file(workspace, "seq")
    with pytest.raises(ValueError, match="batch size"):
        run(batch_size=3)

    assert run(batches_per_write=1, loaded_at=day(1)).total_batches == 3
    load_records = records_of(workspace, "May feed")
    assert read_stored_seqs(workspace) == [0, 1, 2, 3, 5, 6, 7, 8] and rows(
        load_records.quarantine.read(), "seq"
    ) == [(4,)]
    assert rows(load_records.ledger.read(), "batch_id", "records_written") == list(
        enumerate([2, 2, 1, 2, 1])
    )
    files_after_resume = read_rows_by_file(workspace, "seq")
    assert (
        run().commits == 0
        and files_after_crash.items()
        <= files_after_resume.items()
        == read_rows_by_file(workspace, "seq").items()
    )


def make_typed_records(spark):
    return spark.sql(
        """VALUES (30, 1.50BD, 4.7D, 'gift', true), (10, 2.00BD, double('NaN'), 'odd', NULL),
                  (20, NULL, NULL, NULL, NULL), (40, 9.00BD, 1D, 'late', false)
           AS t(record_id, price, rating_number, reason, Title)"""
    )


def test_replayed_typed_dead_letters_match_direct_load(spark, workspace):
    settings = {"workspace": workspace, "id_column": "record_id", "loaded_at": NOON}
    run_ingest(make_typed_records(spark), "shop", table_id="direct", **settings)
    table = workspace.traced_table("replayed")
    report = run_ingest(
        make_typed_records(spark), "shop", target=FailingTarget(table, [1]), **settings
    )
    assert replay_dead_letters(
        records_of(workspace, report.load_name), table
    ) == LoadCounts(4, 3, 1)
    assert_same_rows(
        *(
            workspace.table(name).read().drop("load_id")
            for name in ("replayed", "direct")
        )
    )

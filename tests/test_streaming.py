"""Streaming tests for restarts, crash recovery, sink outages, and late or duplicate rows."""

import json
import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from shelfload.sources.arrivals import read_file_stream, replay_as_stream
from shelfload.sources.tables import BATCH_LOG_SCHEMA, FEED_SCHEMA
from shelfload.spec import PRODUCTS_WITH_LINEAGE
from shelfload.streaming.deduplicate import deduplicate_within_batches
from shelfload.streaming.feed import (
    append_new_deliveries,
    track_hourly_health,
    track_latest_products,
)
from shelfload.streaming.live_table import LiveTable
from shelfload.streaming.load import IncrementalLoad
from shelfload.streaming.runner import process_available_batches
from shelfload.streaming.runs import ActivitySessions, track_run_statuses
from tests.compare import rows
from tests.inputs import (
    MALFORMED_LINE,
    NOON,
    InjectedCrash,
    FailingTarget,
    batch_log,
    day,
    make_feed,
    make_titled_records,
)


class StreamInputFolder:
    """A file stream source that delivers each added DataFrame as one micro-batch."""

    def __init__(self, workspace, schema, *pieces):
        self.folder = workspace.folder("arrivals", schema)
        self.add(*pieces)
        self.stream = read_file_stream(
            workspace.spark, self.folder.path, schema, files_per_piece=1
        )

    def add(self, *pieces):
        for batch_df in pieces:
            self.folder.write(batch_df)


@pytest.fixture
def three_pieces(spark, workspace):
    batches = [
        make_feed(
            spark, [*make_titled_records(2, 10 * n), MALFORMED_LINE], first_seq=10 * n
        )
        for n in range(3)
    ]
    return StreamInputFolder(workspace, FEED_SCHEMA, *batches).stream


def assert_loaded_once(load):
    assert sorted(rows(load.target.read(), "seq")) == [
        (0,),
        (1,),
        (10,),
        (11,),
        (20,),
        (21,),
    ]
    assert sorted(rows(load.quarantine.read(), "seq")) == [(2,), (12,), (22,)]


@pytest.mark.parametrize("size", [1, 3, 4, 500])
def test_replay_delivers_all_rows_in_at_least_three_batches_when_possible(
    spark, workspace, size
):
    batches = []
    stream = replay_as_stream(
        spark.range(size, numPartitions=1), workspace.path("arrivals")
    )
    process_available_batches(
        stream,
        lambda batch_df, _: batches.append(rows(batch_df)),
        workspace.path("checkpoint"),
    )
    assert len(batches) >= min(size, 3)
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(size)
    ]


def test_deduplicates_within_partitions_before_shuffle(spark):
    lines = spark.range(9000, numPartitions=3).selectExpr(
        "IF(id % 1000 = 0, id, NULL) AS key", "id"
    )
    deduplicated_df = deduplicate_within_batches(lines, ["key"])
    assert rows(deduplicated_df.filter("key IS NULL"), "id") == [(1,), (3001,), (6001,)]
    assert deduplicated_df.filter("key = id").count() == 9


def test_load_stops_at_batch_limit_and_resumes(workspace, three_pieces):
    load = IncrementalLoad(
        workspace,
        workspace.table("products", PRODUCTS_WITH_LINEAGE),
        clock=map(day, count()).__next__,
    )
    assert load.run(three_pieces, max_pieces=1) == 1 and load.target.read().count() == 2
    assert (load.run(three_pieces), load.run(three_pieces)) == (2, 0)
    assert_loaded_once(load)
    completed_batches = rows(
        load.journal().filter("status = 'ok'"),
        "piece_id",
        "loaded_at",
        "records_written",
        "records_rejected",
    )
    assert completed_batches == [(n, day(n), 2, 1) for n in range(3)]


def test_batch_replay_after_crash_is_idempotent(workspace, three_pieces):
    table = workspace.table("products", PRODUCTS_WITH_LINEAGE)
    failing_target = FailingTarget(
        table, failing_writes=[2], after_storing=True, error=InjectedCrash
    )
    with pytest.raises(StreamingQueryException):
        IncrementalLoad(workspace, failing_target, clock=lambda: NOON).run(three_pieces)
    load = IncrementalLoad(workspace, table, clock=lambda: day(1))
    load.run(three_pieces)
    assert_loaded_once(load)
    assert rows(table.read().groupBy("ingestion_timestamp").count()) == [
        (NOON, 4),
        (day(1), 2),
    ]


def test_target_without_lineage_columns_is_rejected(workspace):
    with pytest.raises(ValueError, match="load_id.*seq"):
        IncrementalLoad(workspace, workspace.table("products"))


@pytest.mark.parametrize("after_storing", [False, True])
def test_failed_batch_is_saved_and_replayed(workspace, three_pieces, after_storing):
    table = workspace.table("products", PRODUCTS_WITH_LINEAGE)
    load = IncrementalLoad(
        workspace,
        FailingTarget(table, failing_writes=[2, 4], after_storing=after_storing),
    )
    assert load.run(three_pieces) == 3
    assert rows(load.saved_pieces.read(), "seq") == [(10,), (11,), (12,)]
    assert rows(
        load.journal().filter("error IS NOT NULL"), "piece_id", "status", "error"
    ) == [(1, "write_failed", "OSError: connection reset")]
    assert [load.replay_saved() for _ in range(3)] == [0, 1, 0]
    assert_loaded_once(load)


def test_live_table_is_correct_after_each_batch_and_across_snapshots(
    spark, workspace, configure
):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    batches = [
        make_feed(spark, ["{}"] * len(configs), config_name=configs)
        for configs in ("ab", "a", "c", "a")
    ]
    counts = (
        StreamInputFolder(workspace, FEED_SCHEMA, *batches)
        .stream.groupBy("config_name")
        .count()
    )
    table = LiveTable(counts, ["config_name"], workspace, "counts", snapshot_every=2)
    assert rows(table.read()) == []
    for expected in (
        {"a": 1, "b": 1},
        {"a": 2, "b": 1},
        {"a": 2, "b": 1, "c": 1},
        {"a": 3, "b": 1, "c": 1},
    ):
        table.refresh(max_pieces=1)
        assert dict(rows(table.read())) == expected


def test_late_older_record_does_not_overwrite_latest(spark, workspace):
    source = StreamInputFolder(
        workspace,
        FEED_SCHEMA,
        make_feed(spark, [{"parent_asin": "A"}], fetched_at=[day(9)]),
    )
    track_latest_products(source.stream, workspace).refresh()
    source.add(
        make_feed(
            spark,
            [{"parent_asin": "A", "title": "old"}] * 2,
            first_seq=5,
            fetched_at=[NOON, None],
        )
    )
    restarted_table = track_latest_products(source.stream, workspace)
    restarted_table.refresh()
    assert rows(restarted_table.read(), "title", "seq", "lines_seen") == [(None, 0, 3)]


def test_very_late_record_is_counted_in_its_event_time_hour(spark, workspace):
    batches = [
        make_feed(spark, [line], fetched_at=[event_time])
        for line, event_time in [
            ("{}", NOON),
            ("{}", day(400)),
            (MALFORMED_LINE, NOON + timedelta(minutes=59)),
        ]
    ]
    health = track_hourly_health(
        StreamInputFolder(workspace, FEED_SCHEMA, *batches).stream, workspace
    )
    health.refresh()
    assert rows(health.read(), "hour_start", "line_count", "reject_share") == [
        (NOON, 2, 0.5),
        (day(400), 1, 0.0),
    ]


def test_redeliveries_are_deduplicated_after_restart(spark, workspace):
    source = StreamInputFolder(
        workspace, FEED_SCHEMA, make_feed(spark, ["{}", "{}", ""])
    )
    append_new_deliveries(source.stream, workspace)
    source.add(
        make_feed(
            spark, ["{}", "{ }", "{}"], first_seq=9, fetched_at=[None, None, NOON]
        )
    )
    deduplicated_df = append_new_deliveries(source.stream, workspace).read()
    assert rows(deduplicated_df, "raw", "fetched_at") == [
        ("", None),
        ("{ }", None),
        ("{}", None),
        ("{}", NOON),
    ]


def test_duplicate_log_entry_after_restart_is_counted_once(spark, workspace):
    runs = spark.sql("SELECT 1L AS run_id, 'shed' AS target_table, 2L AS max_batches")
    source = StreamInputFolder(
        workspace,
        BATCH_LOG_SCHEMA,
        batch_log(spark, [(1, 2, "error", 0), (1, 1, "ok", 0)]),
    )
    statuses = track_run_statuses(source.stream, runs, workspace)
    statuses.refresh()
    assert rows(statuses.read()) == [(1, "shed", 1, 1, 10, 2, "error", False)]
    source.add(batch_log(spark, [(1, 1, "ok", 0), (1, 0, "ok", 0)]))
    statuses.refresh()
    assert rows(statuses.read()) == [(1, "shed", 2, 1, 20, 2, "error", True)]


def test_late_log_entry_merges_two_sessions(spark, workspace):
    source = StreamInputFolder(
        workspace,
        BATCH_LOG_SCHEMA,
        batch_log(spark, [(1, 0, "ok", 0), (1, 2, "ok", 600)]),
    )
    sessions = ActivitySessions(source.stream, workspace)
    sessions.refresh()
    assert sessions.read().count() == 2
    source.add(batch_log(spark, [(1, 1, "empty", 300)]))
    sessions.refresh()
    assert rows(sessions.read()) == [(1, NOON, NOON + timedelta(seconds=600), 3, 1, 20)]

"""Tests that loads avoid redundant source scans without changing the results for edge-case input."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, udf

from shelfload import LoadCounts, load_lines, records_of, run_ingest
from shelfload.operators.batching import assign_batches, build_batch_ranges
from shelfload.plans.load import stage_lines
from shelfload.queries import loads
from tests.compare import assert_same_rows, rows
from tests.inputs import MALFORMED_LINE, day, make_feed, make_titled_records


def with_scan_counter(df, column, scan_counter):
    """Return `df` instrumented to increment the `scan_counter` accumulator for each row scanned."""
    return df.filter(udf(lambda _: scan_counter.add(1) or True, "boolean")(column))


def write_lines(path, lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        )
    )


def test_rejected_batches_are_dead_lettered_without_rescanning_source(spark, workspace):
    scan_counter = spark.sparkContext.accumulator(0)
    # Synthetic input: one batch contains only malformed lines.
    lines = with_scan_counter(
        make_feed(
            spark,
            [*make_titled_records(2), MALFORMED_LINE, "", *make_titled_records(2)],
        ),
        "raw",
        scan_counter,
    )
    run_ingest(lines, "shop", batch_size=2, load_name="feed", workspace=workspace)
    # Two scans: one to count the lines and one to parse them.
    assert scan_counter.value == 2 * 6
    assert rows(records_of(workspace, "feed").dead_letters.read(), "seq", "raw") == [
        (2, MALFORMED_LINE),
        (3, ""),
    ]


# Synthetic input: null, blank and malformed lines, plus null and duplicate seq values.
@pytest.mark.parametrize(
    "lines, written, saved",
    [
        (
            [
                (None, "{}"),
                (0, "{}"),
                (1, None),
                (2, None),
                (3, ""),
                (4, "{}"),
                (4, "{}"),
            ],
            4,
            [(2, None), (3, "")],
        ),
        (
            [(0, MALFORMED_LINE), (1, MALFORMED_LINE), (1, "{}"), (2, "{}")],
            2,
            [(0, MALFORMED_LINE), (1, MALFORMED_LINE), (1, "{}")],
        ),
        ([], 0, []),
    ],
)
def test_dead_letters_include_all_lines_in_failed_batch_range(
    spark, workspace, lines, written, saved
):
    source = make_feed(
        spark,
        [""] * len(lines),
        seq=[seq for seq, _ in lines],
        raw=[raw for _, raw in lines],
    )
    assert (
        run_ingest(
            source, "shop", batch_size=2, load_name="feed", workspace=workspace
        ).records_written
        == written
    )
    records = records_of(workspace, "feed")
    for folder in (records.dead_letters, records.samples):
        assert_same_rows(folder.read().select("seq", "raw"), saved)


def test_known_bounds_and_ledger_avoid_batch_planning_scans(spark):
    scan_counter = spark.sparkContext.accumulator(0)
    lines = spark.range(-300, 300).selectExpr(
        "id * id * id AS seq", "(id + 300) div 2 AS expected"
    )
    batched_df = assign_batches(
        with_scan_counter(lines, "expected", scan_counter),
        2,
        bounds=(-(300**3), 299**3),
    )
    ledger = lines.groupBy("expected").agg(
        F.min("seq").alias("first_seq"), count("*").alias("records_read")
    )
    ranges = build_batch_ranges(batched_df, 2, ledger=ledger)
    assert scan_counter.value == 0
    assert_same_rows(ranges.join(lines).select("seq", "batch_id"), lines)
    assert ranges.rows.groupBy("_span").count().agg(F.max("count")).first()[0] <= 65


def test_rerun_appends_twice_from_single_feed_scan(spark, data_root, monkeypatch):
    scan_counter = spark.sparkContext.accumulator(0)
    lines = with_scan_counter(
        make_feed(spark, [{"main_cat": "Rerun"}] * 3), "raw", scan_counter
    )
    monkeypatch.setattr(loads, "read_feed", lambda *_: lines)
    counts = loads.ingest_append_rerun(spark, str(data_root / "sf0.001"))
    assert rows(counts.filter("main_cat = 'Rerun'"), "row_count") == [(6,)]
    assert scan_counter.value == 3


# Synthetic input: null, blank, malformed and duplicate lines, plus null and duplicate seq values.
@pytest.mark.parametrize(
    "seqs, texts, counts",
    [
        (
            [None, 1, 1, 2, 2, None],
            ["{}", "{}", "{}", None, "", MALFORMED_LINE],
            (6, 3, 3),
        ),
        ([], [], (0, 0, 0)),
    ],
)
def test_staged_and_unstaged_lines_load_identically(
    spark, workspace, seqs, texts, counts
):
    lines = make_feed(spark, [""] * len(seqs), seq=seqs, raw=texts)
    with stage_lines(lines) as staged:
        for name, source in (("plain", lines), ("staged", staged)):
            table, quarantine = workspace.table(name), workspace.quarantine(name)
            assert [load_lines(source, table, quarantine, day(n)) for n in (0, 1)] == [
                LoadCounts(*counts)
            ] * 2
    for get_sink in (workspace.table, workspace.quarantine):
        assert_same_rows(get_sink("staged").read(), get_sink("plain").read())

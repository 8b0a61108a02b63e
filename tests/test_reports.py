"""Tests for run, feed and catalog reports, using inputs small enough to verify by hand."""

from datetime import timedelta

from shelfload.analytics import categories, history, incidents, products, runs
from shelfload.analytics import feed as feed_reports
from tests.compare import assert_same_rows, rows
from tests.inputs import MALFORMED_LINE, NOON, batch_log, catalog, day, make_feed


def make_run_log(spark, statuses):
    """Build a log for run 1 with one batch per second and every entry duplicated. A None status omits the entry."""
    return batch_log(
        spark, [(1, n, status, n) for n, status in enumerate(statuses) if status] * 2
    )


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def test_progress_is_reported_at_zero_successes_and_repeated_after_failure(spark):
    settings = spark.sql("SELECT 1L AS run_id, 10L AS batch_size")
    reports = runs.progress_reports(
        make_run_log(spark, ["error", "ok", "ok", "empty", "ok"]), settings, every=2
    )
    assert rows(reports, "batch_no", "ok_batches", "total_records") == [
        (0, 0, 0),
        (2, 2, 20),
        (3, 2, 20),
    ]


def test_success_rates_round_half_away_from_zero_and_are_null_without_batches(spark):
    rates = runs.success_rates(
        make_run_log(spark, ["ok"] + ["error"] * 15), spark.sql("SELECT 2L AS run_id")
    )
    assert rows(rates) == [(1, 1, 15, 6.3, -1400.0), (2, 0, 0, None, None)]


def test_outage_spans_failure_types_but_ends_at_log_gap(spark):
    outages = incidents.outages(
        make_run_log(spark, ["error", "empty", None, "error", "ok", "error"])
    )
    assert rows(outages, "first_batch_no", "last_batch_no", "recovered") == [
        (0, 1, True),
        (3, 3, True),
        (5, 5, False),
    ]


def test_batch_duration_requires_previous_batch_in_log(spark):
    durations = runs.batch_durations(
        make_run_log(spark, ["ok", "error", None, "ok", "ok"]), "status"
    )
    assert rows(durations) == [(1, 1, "error", 1_000_000), (1, 4, "ok", 1_000_000)]


def test_reject_streak_ends_only_at_valid_line_from_same_source(spark):
    lines = make_feed(
        spark,
        [MALFORMED_LINE, "{}", {"rating_number": "?"}, "{}", MALFORMED_LINE],
        config_name="abaaa",
    )
    assert rows(feed_reports.bad_stretches(lines, min_lines=2)) == [
        ("a", "full", 0, 2, 2, 1)
    ]


def test_rejects_differing_only_in_digits_share_a_cause(spark):
    # The HTML error page is synthetic test data.
    lines = make_feed(
        spark,
        [
            {"average_rating": "4,5"},
            {"average_rating": "3,25"},
            "<h1>Busy</h1>",
            MALFORMED_LINE,
            "{}",
        ],
    )
    assert rows(
        feed_reports.rejects_by_cause(lines), "cause", "pattern", "line_count"
    ) == [
        ("markup", None, 1),
        ("no_closing_brace", None, 1),
        ("string", "#,#", 2),
    ]


def test_version_history_tracks_changes_and_reverts_within_and_across_minutes(spark):
    prices = {0: "1", 10: "1", 20: "2", 30: "1", 70: "1", 130: "1", 140: None, 200: "1"}
    catalog_df = catalog(
        spark,
        [
            {"parent_asin": "A", "price": price, "at": after(seconds)}
            for seconds, price in prices.items()
        ],
    )
    assert rows(
        history.version_history(catalog_df),
        "version_no",
        "price",
        "valid_from",
        "valid_to",
        "observations",
    ) == [
        (1, "1", after(0), after(20), 2),
        (2, "2", after(20), after(30), 1),
        (3, "1", after(30), after(140), 3),
        (4, None, after(140), after(200), 1),
        (5, "1", after(200), None, 1),
    ]


def test_daily_growth_carries_total_forward_on_days_without_loads(spark):
    catalog_df = catalog(
        spark,
        [
            {"parent_asin": asin, "at": day(n)}
            for asin, n in [("A", 0), ("A", 2), ("B", 2), ("", 2)]
        ],
    )
    expected = [
        (day(0).date(), 1, 1, 1, 1),
        (day(1).date(), 0, 0, 0, 1),
        (day(2).date(), 3, 2, 1, 2),
    ]
    assert_same_rows(products.daily_growth(catalog_df), expected)


def test_price_statistics_use_only_parseable_amounts(spark):
    raw_prices = ["0", " $1,299.00 ", "12.5", "7.5", "$1 - $2", "9,99", "", None]
    catalog_df = catalog(
        spark,
        [{"parent_asin": str(n), "price": price} for n, price in enumerate(raw_prices)],
    )
    assert_same_rows(
        categories.price_statistics(catalog_df),
        [(None, 4, 3, 1, 0.0, 10.0, 329.75, 1299.0)],
    )

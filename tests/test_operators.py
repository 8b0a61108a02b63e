"""Compare the skew-resistant operators with brute-force implementations."""

import random
from collections import Counter, defaultdict

import pytest

from shelfload.operators.batching import (
    assign_batches,
    build_batch_ranges,
    limit_batches,
)
from shelfload.operators.lookup import lookup_join
from shelfload.operators.median import middle_values
from shelfload.operators.running import add_running_sums
from shelfload.sinks.folder import create_literal_df
from tests.compare import assert_same_rows, rows


@pytest.mark.parametrize(
    ("partitions", "bits"), [(1, 64), (7, 64), (3, 40), (3, 20), (2, 14)]
)
def test_running_sums_handle_gaps_negatives_and_null_keys(spark, partitions, bits):
    rng = random.Random(1)
    boundary_positions = {
        sign * boundary + offset
        for boundary in (0, 2**14, 2**28, 2**42)
        for sign in (1, -1)
        for offset in range(-3, 3)
    }
    random_positions = {rng.getrandbits(rng.choice([15, 40, 62])) for _ in range(400)}
    positions = sorted(
        n
        for n in {-(2**63), 2**63 - 1, *boundary_positions, *random_positions}
        if abs(n) < 2**bits
    )
    keys = ["a", "a", "b", None]
    amounts = [None, -2, 5]
    data = [
        {"key": rng.choice(keys), "place": n, "amount": rng.choice(amounts)}
        for n in positions
    ]

    totals, expected = Counter(), []
    for row in data:
        totals[row["key"]] += row["amount"] or 0
        expected.append((*row.values(), totals[row["key"]]))
    df = create_literal_df(
        spark, "key string, place bigint, amount int", data
    ).repartition(partitions)
    assert_same_rows(
        add_running_sums(df, ["key"], "place", {"total": "amount"}), expected
    )


def test_last_batch_can_be_partial(spark):
    batched_df = assign_batches(spark.range(25).selectExpr("id * id * 1000 AS seq"), 10)
    assert rows(batched_df.groupBy("batch_id").count()) == [(0, 10), (1, 10), (2, 5)]


@pytest.mark.parametrize(
    ("seq", "most_ranges"),
    [
        ("id * 3 - 1000", 130),
        ("(id - 500) * abs(id - 500)", 130),
        ("id << 22", 130),
        ("id + (id div 999 << 60)", 130),
    ],
)
def test_range_join_recovers_batch_ids(spark, seq, most_ranges):
    lines_df = spark.range(1000).selectExpr(f"{seq} AS seq")
    batched_df = assign_batches(lines_df, 10)
    ranges = build_batch_ranges(batched_df, 10)
    assert ranges.rows.count() <= most_ranges
    assert ranges.rows.groupBy("_span").count().filter("count > 65").isEmpty()
    assert_same_rows(ranges.join(lines_df), batched_df.select("seq", "batch_id"))


@pytest.mark.parametrize(
    ("limit", "attempted"), [(1, 1), (2, 3), (3, 4), (0, 5), (9, 5)]
)
def test_failed_batches_do_not_count_toward_limit(spark, limit, attempted):
    ledger_df = spark.sql(
        "SELECT posexplode(array('ok', 'empty', 'ok', 'ok', 'error')) AS (batch_id, status)"
    )
    assert rows(limit_batches(ledger_df, limit), "batch_id") == [
        (n,) for n in range(attempted)
    ]


def test_middle_values_are_exact_for_large_small_and_tied_groups(spark):
    values_df = spark.range(200_000, numPartitions=9).selectExpr(
        "CASE WHEN id < 55 THEN int(sqrt(2 * id)) WHEN id % 3 > 0 THEN -1 WHEN id % 2 = 0 THEN -2 END AS key",
        "CASE WHEN id % 97 = 96 THEN NULL WHEN id % 6 = 0 THEN id % 4 ELSE xxhash64(id) END AS value",
    )
    groups = defaultdict(list)
    for row in values_df.filter("value IS NOT NULL").toArrow().to_pylist():
        groups[row["key"]].append(row["value"])
    expected = [
        (key, sorted(group)[(len(group) - 1) // 2], sorted(group)[len(group) // 2])
        for key, group in groups.items()
    ]
    assert_same_rows(middle_values(values_df, ["key"], "value"), expected)


def test_lookup_join_to_own_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, NULL) AS key", "id"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        45_000: 45_000,
        1: 5_000,
    }
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()

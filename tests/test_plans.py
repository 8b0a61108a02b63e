"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from shelfload.queries import catalog, cleaning, enrichment, feed, runs, tables


@pytest.fixture
def plan_of(spark, data_root, capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "2000",
        }
    )

    def explain(job):
        job(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "extractions"),
    [
        (cleaning.reject_invalid, 0),
        (cleaning.normalize_records, 1),
        (feed.feed_catalog_diff, 1),
        (feed.coercion_losses, 0),
    ],
)
def test_lines_are_parsed_once_without_python_udfs(plan_of, job, extractions):
    plan = plan_of(job)
    assert plan.count("parseJson(concat([, raw") == 1
    assert plan.count("from_json(") == extractions
    assert "Python" not in plan


@pytest.mark.parametrize(
    "job",
    [
        runs.progress_checkpoints,
        runs.slow_batches,
        runs.failure_streaks,
        enrichment.bought_together_categories,
    ],
)
def test_jobs_do_not_force_broadcast_or_cartesian_joins(plan_of, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search("Broadcast|Cartesian", plan_of(job))


def test_running_totals_pushes_down_status_filter(plan_of):
    assert "EqualTo(status,ok)" in plan_of(runs.running_totals)


def test_top_products_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(catalog.top_products_by_category)
    )


def test_store_lookup_prunes_date_partitions_and_pushes_down_filters(plan_of):
    plan = plan_of(tables.store_recent_loads)
    assert re.search(r"PartitionFilters: \[[^\]]*ingestion_date#\d+ >=", plan)
    assert "EqualTo(main_cat," in plan and "EqualTo(store," in plan

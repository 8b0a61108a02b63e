"""Tests for table specs, column defaults, write modes, file layout and compaction."""

from collections import defaultdict
from datetime import datetime, timezone
from itertools import pairwise

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from shelfload import (
    PRODUCTS,
    Field,
    ReconciliationError,
    Table,
    TableSpec,
    Workspace,
    load_lines,
    try_write,
)
from shelfload.plans import compaction
from shelfload.sinks.layout import check_key_contiguity
from shelfload.storage import ScratchSpace
from shelfload.workspace import to_catalog_identifier
from tests.compare import assert_same_rows, rows
from tests.inputs import NOON, catalog, day, make_feed, read_rows_by_file


def make_mixed_products(count, days=3):
    return [
        {
            "main_cat": [None, "b", "a", "é", "a"][n % 5],
            "store": [None, "z", "Z"][n % 7 % 3],
            "at": day(n % days),
        }
        for n in range(count)
    ]


def assert_clustered(rows_by_file):
    """Assert files are sorted by key (nulls first) and key ranges within a partition overlap only at boundaries."""
    ranges_by_partition = defaultdict(list)
    for path, file_rows in rows_by_file.items():
        keys = [tuple((value is not None, value) for value in row) for row in file_rows]
        assert keys == sorted(keys)
        ranges_by_partition[path.split("/")[0]].append((keys[0], keys[-1]))
    assert all(
        left[1] <= right[0]
        for ranges in ranges_by_partition.values()
        for left, right in pairwise(sorted(ranges))
    )


def test_creating_existing_table_preserves_rows_and_original_spec(spark, workspace):
    workspace.table("products").append(catalog(spark, [{"title": "Saw"}]))
    reopened_table = workspace.table("products", TableSpec((Field("other"),)))
    assert reopened_table.spec == PRODUCTS
    assert rows(reopened_table.read(), "title") == [("Saw",)]


def test_cluster_keys_are_preserved_regardless_of_column_names_order_or_additions(
    workspace,
):
    spec = TableSpec(
        (Field("day"), Field("store"), Field("url")),
        partition_by=("day",),
        cluster_by=("url", "store"),
    )
    assert workspace.table("pages", spec).add_columns(
        [Field("title")]
    ).spec.cluster_by == ("url", "store")


def test_append_fills_missing_ingestion_columns_and_clusters_rows(spark, workspace):
    table = workspace.table("products")
    started_at = datetime.now(timezone.utc)
    table.append(catalog(spark, make_mixed_products(60)).select("store", "main_cat"))
    ((ingested_at, ingestion_date),) = set(
        rows(table.read(), "ingestion_timestamp", "ingestion_date")
    )
    assert (
        started_at <= ingested_at <= datetime.now(timezone.utc)
        and ingestion_date == ingested_at.date()
    )
    assert_clustered(read_rows_by_file(workspace, "main_cat", "store"))


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_load_with_constant_ingestion_timestamp_is_clustered(spark, workspace, mode):
    lines = make_feed(
        spark, [{**product, "at": None} for product in make_mixed_products(60)]
    )
    load_lines(lines, workspace.table("products"), workspace.quarantine(), NOON, mode)
    rows_by_file = read_rows_by_file(workspace, "main_cat", "store")
    assert sum(map(len, rows_by_file.values())) == 60
    assert_clustered(rows_by_file)


def test_default_write_appends_by_column_name_and_keeps_duplicates(spark, workspace):
    table = workspace.table("products")
    products = catalog(spark, [{"title": "Saw", "store": "Acme"}])
    assert (
        table.write(products)
        == table.write(products.select(products.columns[::-1]))
        == 1
    )
    assert rows(table.read(), "title", "store") == [("Saw", "Acme")] * 2


def test_unknown_columns_and_write_modes_are_rejected(spark, workspace):
    table = workspace.table("products")
    with pytest.raises(AnalysisException):
        table.append(catalog(spark, [{}]).withColumnRenamed("author", "warranty"))
    with pytest.raises(ValueError, match="write mode"):
        table.write(catalog(spark, [{}]), "ignore")


@pytest.mark.parametrize("external", [False, True])
def test_overwrite_replaces_all_partitions_and_preserves_spec(
    spark, workspace, external
):
    table = workspace.table("products")
    if external:
        table = Table.create(
            spark, f"{workspace.database}.outside", PRODUCTS, workspace.path("outside")
        )
    table.append(catalog(spark, make_mixed_products(9)))
    table.overwrite(catalog(spark, [{"title": "new", "at": day(1)}]))
    table.append(catalog(spark, [{"title": "later", "at": day(2)}]))
    assert rows(table.read(), "title") == [("later",), ("new",)]
    assert Table.open(spark, table.name).spec == PRODUCTS
    assert table.overwrite(catalog(spark, [])) == table.read().count() == 0


def test_failed_overwrite_preserves_existing_rows(spark, workspace):
    table = workspace.table("products")
    table.append(catalog(spark, make_mixed_products(9)))
    original_files = read_rows_by_file(workspace, "store")
    # rating_number overflows only when cast to the table's column type, inside the write tasks.
    outcome = try_write(
        table,
        catalog(spark, [{"average_rating": 1e30}]).withColumn(
            "rating_number", col("average_rating")
        ),
        "overwrite",
    )
    assert "OVERFLOW" in outcome.error
    assert (
        read_rows_by_file(workspace, "store") == original_files
        and table.read().count() == 9
    )


def test_unpartitioned_table_can_be_overwritten_from_itself(spark, workspace):
    published_df = workspace.publish("plain", spark.range(5))
    assert rows(workspace.publish("plain", published_df.filter("id > 2"))) == [
        (3,),
        (4,),
    ]


def test_table_recovers_files_from_previous_session(spark, workspace):
    workspace.table("products").append(catalog(spark, make_mixed_products(9)))
    assert (
        Workspace(spark, workspace.root, f"{workspace.database}_later")
        .table("products")
        .read()
        .count()
        == 9
    )


def test_append_clusters_files_and_splits_skewed_keys_across_tasks(
    spark, workspace, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    products = catalog(
        spark, make_mixed_products(400) + [{"main_cat": "a", "store": "hot"}] * 400
    ).repartition(16)
    table = workspace.table("products")
    assert table.append(products) == 800
    rows_by_file = read_rows_by_file(workspace, "main_cat", "store")
    assert_clustered(rows_by_file)
    assert max(map(len, rows_by_file.values())) < 200
    assert_same_rows(table.read(), products)


def test_non_contiguous_keys_are_reported(spark, workspace):
    catalog(spark, [{"store": store} for store in "abba"]).write.parquet(
        workspace.path("plain")
    )
    assert rows(
        check_key_contiguity(spark.read.parquet(workspace.path("plain")), ["store"])
    ) == [
        ("a", 2, False),
        ("b", 2, True),
    ]


def test_compaction_minimizes_files_per_partition(spark, workspace, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = workspace.table("products")
    products = catalog(
        spark, make_mixed_products(100, days=2) + [{"store": "hot"}] * 51
    )
    products.repartition(6).write.insertInto(table.name)
    assert compaction.compact(table, rows_per_file=25) == 151
    rows_by_file = read_rows_by_file(workspace, "main_cat", "store")
    assert sorted(map(len, rows_by_file.values())) == [1] + [25] * 6
    assert_clustered(rows_by_file)
    assert_same_rows(table.read(), products)


def test_compaction_can_be_filtered_only_by_partition_columns(spark, workspace):
    table = workspace.table("products")
    catalog(spark, make_mixed_products(40, days=2)).repartition(3).write.insertInto(
        table.name
    )
    unaffected_paths = {
        path for path in read_rows_by_file(workspace, "store") if "05-02" in path
    }
    compaction.compact(table, partitions=col("ingestion_date") == NOON.date())
    assert len(set(read_rows_by_file(workspace, "store")) - unaffected_paths) == 1
    with pytest.raises(AnalysisException):
        compaction.compact(table, partitions=col("store") == "z")
    assert table.read().count() == 40


def test_compaction_preserves_original_files_on_row_count_mismatch(
    spark, workspace, monkeypatch
):
    table = workspace.table("products")
    table.append(catalog(spark, make_mixed_products(9)))
    original_files = read_rows_by_file(workspace, "store")
    monkeypatch.setattr(ScratchSpace, "store", lambda _, df: df.filter("store IS NULL"))
    with pytest.raises(ReconciliationError):
        compaction.compact(table)
    assert read_rows_by_file(workspace, "store") == original_files


def test_sanitized_catalog_identifiers_do_not_collide():
    names = [
        to_catalog_identifier(text)
        for text in ("shed", "Shed", "sh-ed", "sh_ed", "../shed", "", "棚")
    ]
    assert names[0] == "shed" and len(set(names)) == len(names)
    assert all(name.replace("_", "").isalnum() and name.isascii() for name in names)


@pytest.mark.parametrize(
    "settings",
    [
        {"fields": (Field("a"), Field("A"))},
        {"fields": (Field("a"),), "cluster_by": ("b",)},
    ],
)
def test_invalid_table_spec_is_rejected(settings):
    with pytest.raises(ValueError):
        TableSpec(**settings)

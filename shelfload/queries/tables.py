"""Queries that exercise sources, sinks and table layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from shelfload.analytics.categories import get_store_rows
from shelfload.analytics.products import latest_rows, load_counts
from shelfload.functions.instants import timestamp_literal, utc_now
from shelfload.operators.typed import union_by_name
from shelfload.plans.compaction import DEFAULT_ROWS_PER_FILE, compact
from shelfload.plans.load import load_lines
from shelfload.plans.rollback import roll_back
from shelfload.queries.common import RUN_TIMESTAMP, create_catalog_table
from shelfload.sinks.connector import MICROSECOND_TIMESTAMPS, Connector, WarehouseTable
from shelfload.sinks.folder import create_literal_df
from shelfload.sinks.layout import count_files_per_key, check_key_contiguity
from shelfload.sinks.target import APPEND, OVERWRITE, try_write
from shelfload.sources.json_lines import scan_split, write_dataset
from shelfload.sources.tables import read_catalog, read_feed, scan_feed
from shelfload.spec import (
    LOAD_DAY,
    LOADED_AT,
    PRODUCT_CODE,
    PRODUCT_FIELDS,
    PRODUCTS,
    INGESTION_COLUMNS,
)
from shelfload.workspace import Workspace


def scan_dataset(spark: SparkSession, data_dir: str, split: str = "full") -> DataFrame:
    """Export the feed as a JSON Lines dataset, and read one split of every configuration back in order."""
    dataset_path = Workspace.fresh(spark, "dataset").path("lines")
    write_dataset(scan_feed(spark, data_dir), dataset_path)
    return scan_split(spark, dataset_path, split)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the product table, repeat the idempotent create, and return its column metadata."""
    workspace = Workspace.fresh(spark, "declared")
    create_catalog_table(workspace, data_dir)
    table = workspace.table("products")
    return table.describe().withColumn(
        "table_rows", lit(table.read().count()).cast("bigint")
    )


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the catalog with and without its ingestion columns, and count the rows that got column defaults."""
    table = create_catalog_table(Workspace.fresh(spark, "defaults"), data_dir)
    start_time = utc_now()
    table.append(read_catalog(spark, data_dir).select(*PRODUCT_FIELDS))
    end_time = utc_now()

    in_write_window = col(LOADED_AT).between(
        timestamp_literal(start_time), timestamp_literal(end_time)
    )
    is_defaulted = coalesce(
        in_write_window & col(LOAD_DAY).between(start_time.date(), end_time.date()),
        lit(False),
    )
    return (
        table.read()
        .groupBy("main_cat")
        .agg(
            count_if(is_defaulted).alias("defaulted_rows"),
            count_if(~is_defaulted).alias("kept_rows"),
            F.max(when(~is_defaulted, col(LOADED_AT))).alias("last_kept_at"),
            count_if(isnull(LOADED_AT) | isnull(LOAD_DAY)).alias("null_stamp_rows"),
        )
    )


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog partitioned by load day and return the row count of each partition directory."""
    table_df = create_catalog_table(
        Workspace.fresh(spark, "partitioned"), data_dir
    ).read()
    partition_dir = F.expr("split_part(_metadata.file_path, '/', -2) AS folder")
    return table_df.groupBy(LOAD_DAY, partition_dir).agg(count("*").alias("row_count"))


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and check that the rows for each category and store are contiguous within each file."""
    table_df = create_catalog_table(
        Workspace.fresh(spark, "clustered"), data_dir
    ).read()
    return check_key_contiguity(
        table_df, [*PRODUCTS.partition_by, *PRODUCTS.cluster_by]
    )


def write_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog a second time, doubling the row count but not the distinct product count."""
    table = create_catalog_table(Workspace.fresh(spark, "append"), data_dir)
    table.write(read_catalog(spark, data_dir))
    return load_counts(table.read(), [LOAD_DAY])


def write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalog table with its latest record per product and return the counts by load day."""
    table = create_catalog_table(Workspace.fresh(spark, "overwrite"), data_dir)
    table.write(latest_rows(table.read()).select(*PRODUCTS.names), OVERWRITE)
    return load_counts(table.read(), [LOAD_DAY])


def write_create_if_needed(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Write the catalog, then the cleaned feed, to one table. The first write creates it and the second reuses it."""
    workspace = Workspace.fresh(spark, "created")
    workspace.table("products").append(read_catalog(spark, data_dir))
    table = workspace.table("products")
    load_lines(read_feed(spark, data_dir), table, workspace.quarantine(), loaded_at)
    return load_counts(table.read(), [LOAD_DAY])


def write_connector(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[str] = ("parquet", "no_such_format", "orc", "json"),
    options: Mapping[str, str] = MICROSECOND_TIMESTAMPS,
    mode: str = APPEND,
) -> DataFrame:
    """Write the catalog in each format and report round-trip metrics. A failed write does not stop the others."""
    workspace = Workspace.fresh(spark, "connectors")
    catalog_df = read_catalog(spark, data_dir)
    metrics = {
        "row_count": "count(*)",
        "null_titles": "count_if(title IS NULL)",
        "feature_elements": "coalesce(sum(array_size(features)), 0)",
        "last_loaded_at": f"max({LOADED_AT})",
    }
    report_dfs = []
    for index, format_name in enumerate(formats):
        sink = Connector(
            format_name, {**options, "path": workspace.path(f"target_{index}")}
        )
        outcome = try_write(sink, catalog_df, mode)
        written_df = (
            sink.read(spark, PRODUCTS.schema)
            if outcome.succeeded
            else catalog_df.filter("false")
        )
        report_dfs.append(
            written_df.select(
                lit(format_name).alias("format_name"),
                lit(outcome.succeeded).alias("succeeded"),
                lit(bool(outcome.error)).alias("has_error"),
                *(
                    F.expr(f"IF({outcome.succeeded}, {expr}, NULL) AS {column}")
                    for column, expr in metrics.items()
                ),
            )
        )
    return union_by_name(report_dfs)


def warehouse_direct_write(
    spark: SparkSession, data_dir: str, target: WarehouseTable | None = None
) -> DataFrame:
    """Publish the catalog to a warehouse table: overwrite it with the earlier days, then append the latest day.

    Without a `target`, the same calls go to Spark's Parquet source in a fresh workspace as a dry run.
    """
    if target is None:
        path = Workspace.fresh(spark, "warehouse").path("products")
        target = WarehouseTable(
            spark, "parquet", "shop.catalog.products", options={"path": path}
        )
    catalog_df = read_catalog(spark, data_dir)
    is_last_day = col(LOAD_DAY) == catalog_df.agg(F.max(LOAD_DAY)).first()[0]
    target.write(catalog_df.filter(~is_last_day), OVERWRITE)
    target.write(catalog_df.filter(is_last_day))
    return load_counts(target.read(), [LOAD_DAY, "main_cat"])


def compact_catalog(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    num_appends: int = 4,
) -> DataFrame:
    """Simulate the small files left by `num_appends` unclustered appends, compact them, and count files per day."""
    table = Workspace.fresh(spark, "compact").table("products")
    catalog_df = read_catalog(spark, data_dir)
    catalog_df.repartition(
        max(num_appends, catalog_df.rdd.getNumPartitions())
    ).write.insertInto(table.name)
    compact(table, rows_per_file)
    table_df = table.read()
    return (
        load_counts(table_df, [LOAD_DAY])
        .drop("last_loaded_at")
        .join(count_files_per_key(table_df, [LOAD_DAY]), LOAD_DAY)
    )


def rollback_load(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 20, 12),
    end: datetime = datetime(2025, 3, 22),
) -> DataFrame:
    """Write the catalog, roll back the loads in a UTC time range, and count removed and remaining rows per day."""
    table = create_catalog_table(Workspace.fresh(spark, "rollback"), data_dir)
    partitions = table.partitions()
    removed_counts = roll_back(table, start, end)
    removals = [
        {LOAD_DAY: partition[0], "rows_removed": removed_counts.get(partition, 0)}
        for partition in partitions
    ]
    remaining_df = load_counts(table.read(), [LOAD_DAY])
    return (
        create_literal_df(spark, f"{LOAD_DAY} date, rows_removed bigint", removals)
        .join(remaining_df, LOAD_DAY, "left")
        .fillna(0)
    )


def store_recent_loads(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Write the catalog and return its last `days` days of rows for the most frequent category and store pair."""
    table = create_catalog_table(Workspace.fresh(spark, "lookup"), data_dir)
    counts_df = (
        read_catalog(spark, data_dir)
        .dropna(subset=["main_cat", "store"])
        .groupBy("main_cat", "store")
        .count()
    )
    top_pair = counts_df.orderBy(desc("count"), "main_cat", "store").first()
    recent_df = table.read().filter("false")
    if top_pair:
        last_day = max(
            datetime.fromisoformat(day).date() for (day,) in table.partitions()
        )
        recent_df = get_store_rows(
            table.read(),
            top_pair.main_cat,
            top_pair.store,
            last_day - timedelta(days - 1),
            last_day,
        )
    return recent_df.select(
        "main_cat",
        "store",
        PRODUCT_CODE,
        "title",
        "price",
        "rating_number",
        *INGESTION_COLUMNS,
    )

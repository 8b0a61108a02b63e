"""Load the feed and typed exports into managed schemas. Results are read back from the target tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfload.analytics.products import category_contents, latest_rows, load_counts
from shelfload.operators.typed import spec_for_records
from shelfload.plans.backfill import backfill_days
from shelfload.plans.combining import load_combined
from shelfload.plans.load import load_lines, load_records, stage_lines
from shelfload.plans.refresh import refresh_table
from shelfload.plans.routing import load_routed
from shelfload.plans.upsert import upsert_lines
from shelfload.plans.widening import load_widening
from shelfload.queries.common import RUN_TIMESTAMP, create_catalog_table
from shelfload.sources.tables import read_catalog, read_feed, read_routes, read_table
from shelfload.spec import (
    LOAD_DAY,
    PRODUCT_CODE,
    PRODUCT_FIELDS,
    PRODUCTS,
    INGESTION_COLUMNS,
)
from shelfload.workspace import Workspace


def ingest_catalog(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load the whole feed into a new partitioned, clustered table, quarantining invalid lines."""
    workspace = Workspace.fresh(spark, "ingest")
    table = workspace.table("products")
    load_lines(read_feed(spark, data_dir), table, workspace.quarantine(), loaded_at)
    return table.read()


def load_report_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and summarize the loaded rows by category."""
    return category_contents(ingest_catalog(spark, data_dir))


def ingest_append_rerun(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Append the feed to the catalog twice, with load timestamps twelve hours apart and no deduplication."""
    workspace = Workspace.fresh(spark, "rerun")
    table = create_catalog_table(workspace, data_dir)
    feed_df = read_feed(spark, data_dir)
    with stage_lines(feed_df) as staged_df:
        for load_timestamp in (loaded_at, loaded_at + timedelta(hours=12)):
            load_lines(staged_df, table, workspace.quarantine(), load_timestamp)
    return load_counts(table.read(), [LOAD_DAY, "main_cat"])


def ingest_full_refresh(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Overwrite the existing catalog with the feed, preserving the table definition."""
    workspace = Workspace.fresh(spark, "refresh")
    table = create_catalog_table(workspace, data_dir)
    outcome = refresh_table(
        read_feed(spark, data_dir), table, workspace.quarantine(), loaded_at
    )
    if not outcome.succeeded:
        raise RuntimeError(
            f"the refresh failed, and {table.name} keeps its earlier rows: {outcome.error}"
        )
    return load_counts(table.read(), [LOAD_DAY, "main_cat", "store"]).drop(
        "last_loaded_at"
    )


def ingest_typed_records(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load the typed, nested records, preserving their IDs and any fields outside the product schema."""
    loaded_df = _load_typed_export(
        spark, data_dir, "product_records", "record_id", loaded_at
    )
    return loaded_df.select(
        "record_id", *PRODUCT_FIELDS, "metadata", "in_stock", *INGESTION_COLUMNS
    )


def ingest_flat_listings(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load the flat export, which has numeric strings, a scalar in an array field and missing columns."""
    return _load_typed_export(
        spark, data_dir, "flat_listings", "listing_id", loaded_at
    ).select(
        "listing_id",
        PRODUCT_CODE,
        "title",
        "main_cat",
        "store",
        "average_rating",
        "rating_number",
        "price",
        "features",
        "categories",
        "details",
        "discontinued",
        *INGESTION_COLUMNS,
    )


def _load_typed_export(
    spark: SparkSession, data_dir: str, name: str, id_column: str, loaded_at: datetime
) -> DataFrame:
    source_df = read_table(spark, data_dir, name)
    workspace = Workspace.fresh(spark, name)
    table = workspace.table("products", spec_for_records(source_df, id_column))
    load_records(source_df, id_column, table, workspace.quarantine(), loaded_at)
    return table.read()


def unify_typed_sources(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Union both typed exports by column name into one cleaned table."""
    sources = {
        "product_records": (
            read_table(spark, data_dir, "product_records"),
            "record_id",
        ),
        "flat_listings": (read_table(spark, data_dir, "flat_listings"), "listing_id"),
    }
    table = load_combined(
        sources, Workspace.fresh(spark, "combined"), loaded_at=loaded_at
    )
    return table.read().select(
        "source_table",
        "source_id",
        PRODUCT_CODE,
        "average_rating",
        "rating_number",
        "price",
        "features",
        "categories",
        "details",
        "in_stock",
        "discontinued",
    )


def unify_schema(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load the feed with schema evolution, adding a column per undeclared key, and profile the new columns."""
    return load_widening(
        read_feed(spark, data_dir),
        Workspace.fresh(spark, "widened"),
        loaded_at=loaded_at,
    ).profile()


def ingest_all_configs(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Route each configuration to its target, store unrouted ones separately, and reconcile row counts."""
    routes = read_routes(spark, data_dir)
    return load_routed(
        read_feed(spark, data_dir), routes, Workspace.fresh(spark, "routed"), loaded_at
    )


def upsert_catalog(
    spark: SparkSession, data_dir: str, loaded_at: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Upsert the feed into a table of the latest catalog records and return each product with its merge action."""
    workspace = Workspace.fresh(spark, "upsert")
    table = workspace.table("products")
    table.append(latest_rows(read_catalog(spark, data_dir)).select(*PRODUCTS.names))
    actions_df = upsert_lines(
        read_feed(spark, data_dir), table, workspace.quarantine(), loaded_at
    )
    merged_df = table.read().join(actions_df, PRODUCT_CODE, "left")
    return merged_df.selectExpr(
        *PRODUCTS.names, "coalesce(merge_action, 'kept') AS merge_action"
    )


def backfill_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the catalog partitions for the feed's fetch dates, leaving other partitions unchanged."""
    workspace = Workspace.fresh(spark, "backfill")
    table = create_catalog_table(workspace, data_dir)
    backfilled_days, _ = backfill_days(
        read_feed(spark, data_dir), table, workspace.quarantine()
    )
    counts_df = load_counts(table.read(), [LOAD_DAY])
    return counts_df.select(
        LOAD_DAY,
        col(LOAD_DAY).isin(backfilled_days).alias("replaced"),
        *counts_df.columns[1:],
    )

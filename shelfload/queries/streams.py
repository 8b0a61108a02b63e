"""Streaming jobs that run on a stored table replayed as micro-batches.

Each job is restarted or hits a simulated outage mid-stream to exercise its recovery logic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfload.queries.common import RUN_TIMESTAMP, SimulatedOutageTarget
from shelfload.sources.arrivals import replay_as_stream
from shelfload.sources.tables import read_batch_log, read_runs, scan_feed
from shelfload.spec import PRODUCT_CODE, PRODUCTS, PRODUCTS_WITH_LINEAGE
from shelfload.streaming.feed import (
    append_new_deliveries,
    track_hourly_health,
    track_latest_products,
)
from shelfload.streaming.live_table import LiveTable
from shelfload.streaming.load import IncrementalLoad
from shelfload.streaming.runs import ActivitySessions, track_run_statuses
from shelfload.workspace import Workspace


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    stop_after: int = 2,
    loaded_at: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Load the feed in micro-batches, stop, resume from the checkpoint, and return the final table."""
    workspace = Workspace.fresh(spark, "incremental")
    feed_stream = replay_as_stream(
        scan_feed(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    table = workspace.table("products", PRODUCTS_WITH_LINEAGE)
    for max_batches in (stop_after, None):
        IncrementalLoad(workspace, table, clock=lambda: loaded_at).run(
            feed_stream, max_batches
        )
    return table.read().select("seq", *PRODUCTS.names)


def stream_isolating_failures(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    failing_batch: int = 2,
    loaded_at: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Stream the feed through a target outage, replay the failed micro-batch, and return each line's outcome."""
    workspace = Workspace.fresh(spark, "outage")
    table = workspace.table("products", PRODUCTS_WITH_LINEAGE)
    loader = IncrementalLoad(
        workspace, SimulatedOutageTarget(table, failing_batch), clock=lambda: loaded_at
    )
    loader.run(
        replay_as_stream(
            scan_feed(spark, data_dir), workspace.path("arrivals"), num_batches
        )
    )
    loader.replay_saved()
    written_df = table.read().selectExpr("seq", "'written' AS outcome", PRODUCT_CODE)
    return written_df.union(
        loader.quarantine.read().selectExpr("seq", "reason", "NULL")
    )


def stream_upsert_products(
    spark: SparkSession, data_dir: str, num_batches: int = 3, stop_after: int = 2
) -> DataFrame:
    """Upsert the feed stream and return the latest record for each product."""
    workspace = Workspace.fresh(spark, "newest")
    feed_stream = replay_as_stream(
        scan_feed(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    return _run_and_read_view(track_latest_products(feed_stream, workspace), stop_after)


def stream_feed_health(
    spark: SparkSession, data_dir: str, num_batches: int = 3, stop_after: int = 2
) -> DataFrame:
    """Compute the hourly volume and reject rate per configuration from the feed stream."""
    workspace = Workspace.fresh(spark, "health")
    feed_stream = replay_as_stream(
        scan_feed(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    return _run_and_read_view(track_hourly_health(feed_stream, workspace), stop_after)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, num_batches: int = 3, stop_after: int = 2
) -> DataFrame:
    """Deduplicate the feed stream by dropping lines that the source redelivers."""
    workspace = Workspace.fresh(spark, "deliveries")
    feed_stream = replay_as_stream(
        scan_feed(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    append_new_deliveries(feed_stream, workspace, max_pieces=stop_after)
    return append_new_deliveries(feed_stream, workspace).read()


def stream_run_progress(
    spark: SparkSession, data_dir: str, num_batches: int = 3, stop_after: int = 2
) -> DataFrame:
    """Track the current status of each run from the batch log stream."""
    workspace = Workspace.fresh(spark, "progress")
    log_stream = replay_as_stream(
        read_batch_log(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    return _run_and_read_view(
        track_run_statuses(log_stream, read_runs(spark, data_dir), workspace),
        stop_after,
    )


def stream_run_activity(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: float = 300,
    num_batches: int = 3,
    stop_after: int = 2,
) -> DataFrame:
    """Sessionize the batch log stream by run, so that stalls appear as gaps between sessions."""
    workspace = Workspace.fresh(spark, "activity")
    log_stream = replay_as_stream(
        read_batch_log(spark, data_dir), workspace.path("arrivals"), num_batches
    )
    return _run_and_read_view(
        ActivitySessions(log_stream, workspace, gap_seconds=gap_seconds), stop_after
    )


def _run_and_read_view(
    view: LiveTable | ActivitySessions, stop_after: int
) -> DataFrame:
    view.refresh(stop_after)
    view.refresh()
    return view.read()

"""Streaming views of the product feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shelfload.functions.instants import utc_hour
from shelfload.operators.latest import get_latest_fetched
from shelfload.operators.normalize import NOT_AN_OBJECT, clean_lines, validate_lines
from shelfload.sinks.folder import Folder
from shelfload.sinks.target import OVERWRITE
from shelfload.spec import PRODUCT_CODE, PRODUCT_FIELDS
from shelfload.streaming.deduplicate import deduplicate_stream
from shelfload.streaming.live_table import LiveTable
from shelfload.streaming.runner import process_available_batches
from shelfload.workspace import Workspace

_DELIVERY_SCHEMA = (
    "config_name string, split_name string, fetched_at timestamp, raw string"
)


def track_latest_products(
    lines: DataFrame, workspace: Workspace, name: str = "newest_products"
) -> LiveTable:
    """Track each product's latest valid line by fetch time, regardless of arrival order, and its valid line count."""
    latest_df = get_latest_fetched(
        clean_lines(lines, keep=("seq", "fetched_at")), [count("*").alias("lines_seen")]
    )
    return LiveTable(
        latest_df.select(*PRODUCT_FIELDS, "seq", "fetched_at", "lines_seen"),
        [PRODUCT_CODE],
        workspace,
        name,
    )


def track_hourly_health(
    lines: DataFrame, workspace: Workspace, name: str = "feed_health"
) -> LiveTable:
    """Track line and reject counts per configuration and UTC fetch hour. Late lines count toward their fetch hour."""
    counts_df = (
        validate_lines(lines)
        .groupBy("config_name", utc_hour("fetched_at").alias("hour_start"))
        .agg(
            expr("count(*) AS line_count"),
            expr(f"count_if(reason = '{NOT_AN_OBJECT}') AS not_objects"),
            expr("count_if(reason = 'bad_average_rating') AS bad_ratings"),
            expr("count_if(reason = 'bad_rating_number') AS bad_counts"),
            expr("count(reason) / count(*) AS reject_share"),
        )
    )
    return LiveTable(counts_df, ["config_name", "hour_start"], workspace, name)


def append_new_deliveries(
    lines: DataFrame,
    workspace: Workspace,
    name: str = "deliveries",
    max_pieces: int | None = None,
) -> Folder:
    """Append lines to a directory, deduplicated by source, fetch time and raw text.

    The deduplication key is a SHA-256 digest, so each state key takes 32 bytes regardless of line length.
    """
    key_expr = "to_json(struct(config_name, split_name, unix_micros(fetched_at) AS fetched_us, raw))"
    deduped_df = deduplicate_stream(
        lines.selectExpr("*", f"unhex(sha2({key_expr}, 256)) AS digest"), ["digest"]
    )
    output = workspace.folder(f"{name}/lines", _DELIVERY_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output.part(f"piece_{batch_id}").write(batch_df, OVERWRITE)

    process_available_batches(
        deduped_df, write_batch, workspace.path(f"{name}/checkpoint"), max_pieces
    )
    return output

"""Upsert a feed into a table with one row per product."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from shelfload.functions.instants import as_utc, utc_now
from shelfload.operators.latest import get_latest_fetched
from shelfload.operators.normalize import check_lines, reject_where, stamp
from shelfload.plans.load import parsed_once, get_rejected_rows
from shelfload.sinks.table import Table
from shelfload.sinks.target import Target
from shelfload.spec import LOAD_DAY, PRODUCT_CODE, PRODUCTS
from shelfload.storage import ScratchSpace, materialize

NO_PRODUCT_CODE = "no_product_code"


def upsert_lines(
    lines: DataFrame,
    table: Table,
    quarantine: Target,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Upsert the latest line for each product, replacing any existing row in full.

    Only the affected date partitions are rewritten, and their old files are kept until the new ones
    are complete. Upserting the same lines again produces the same rows. Returns the product code and
    `merge_action` ('inserted' or 'updated') for each product in the feed.
    """
    loaded_at = as_utc(loaded_at or utc_now())
    validated_df = check_lines(lines, keep=("seq", "fetched_at"))
    validated_df = reject_where(
        validated_df, f"coalesce({PRODUCT_CODE}, '') = ''", NO_PRODUCT_CODE
    )
    with ScratchSpace(table.spark) as scratch:
        with parsed_once(validated_df) as parsed_df:
            latest_df = get_latest_fetched(
                parsed_df.filter("reason IS NULL").drop("raw", "reason")
            )
            updates_df = scratch.store(
                stamp(latest_df, loaded_at).select(*PRODUCTS.names)
            )
            quarantine.write(get_rejected_rows(parsed_df))
        return _merge(updates_df, table, loaded_at.date())


def _merge(updates_df: DataFrame, table: Table, load_day: date) -> DataFrame:
    target_df = table.read()
    target_keys_df = target_df.select(PRODUCT_CODE, LOAD_DAY)
    merge_keys_df = materialize(
        updates_df.select(PRODUCT_CODE).join(target_keys_df, PRODUCT_CODE, "left")
    )
    affected_days = {load_day, *merge_keys_df.agg(collect_set(LOAD_DAY)).first()[0]}
    unchanged_df = target_df.filter(col(LOAD_DAY).isin(affected_days)).join(
        merge_keys_df.select(PRODUCT_CODE), PRODUCT_CODE, "left_anti"
    )
    table.replace_partitions(
        unchanged_df.unionByName(updates_df),
        also=[(str(day),) for day in affected_days],
    )
    return merge_keys_df.selectExpr(
        PRODUCT_CODE, f"IF({LOAD_DAY} IS NULL, 'inserted', 'updated') AS merge_action"
    )

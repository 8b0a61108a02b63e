"""Backfill historical daily partitions from the feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, isnull, when

from shelfload.functions.instants import utc_day
from shelfload.operators.normalize import check_lines, reject_where
from shelfload.plans.load import (
    LoadCounts,
    get_valid_rows,
    parsed_once,
    get_rejected_rows,
)
from shelfload.sinks.table import Table
from shelfload.sinks.target import Target

NO_FETCH_TIME = "no_fetch_time"


def backfill_days(
    lines: DataFrame, table: Table, quarantine: Target
) -> tuple[list[date], LoadCounts]:
    """Overwrite each daily partition that has valid input lines, using `fetched_at` as the load timestamp.

    Other partitions are left untouched, and the overwrite is idempotent. Returns the overwritten
    days and the load counts.
    """
    validated_df = reject_where(
        check_lines(lines, keep=("seq", "fetched_at")),
        "fetched_at IS NULL",
        NO_FETCH_TIME,
    )
    with parsed_once(validated_df) as parsed_df:
        partition_day = when(isnull("reason"), utc_day("fetched_at"))
        read_count, days = parsed_df.agg(count("*"), collect_set(partition_day)).first()
        written_count = table.replace_partitions(
            get_valid_rows(parsed_df, table.spec, col("fetched_at"))
        )
        rejected_count = quarantine.write(get_rejected_rows(parsed_df))
    return sorted(days), LoadCounts(read_count, written_count, rejected_count)

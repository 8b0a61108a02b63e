"""Recover valid records from failed batches without rereading the source."""

from __future__ import annotations

from pyspark.sql.functions import col, collect_set, count

from shelfload.functions.instants import utc_day
from shelfload.operators.normalize import check_lines
from shelfload.plans.load import (
    LoadCounts,
    get_valid_rows,
    parsed_once,
    get_rejected_rows,
)
from shelfload.plans.records import RunRecords
from shelfload.plans.widening import widen
from shelfload.sinks.once import AppendOnce
from shelfload.sinks.table import Table
from shelfload.spec import LOAD_ID, PRODUCTS, TableSpec


def replay_dead_letters(
    run_records: RunRecords,
    table: Table,
    spec: TableSpec = PRODUCTS,
    keep_undeclared: bool = False,
) -> LoadCounts:
    """Replay a run's dead letters into a table with lineage columns, dropping undeclared keys by default.

    Each line keeps the load timestamp of the commit it failed in. The replay is idempotent: lines already
    in the table or the quarantine are skipped, and those in the table are counted as `records_present`.
    """
    lineage_cols = [LOAD_ID, *run_records.per]
    validated_df = check_lines(
        run_records.dead_letters.read(),
        spec,
        [*lineage_cols, "seq", "loaded_at"],
        keep_undeclared,
    )
    with parsed_once(validated_df) as parsed_df:
        read_count, load_days = parsed_df.agg(
            count("*"), collect_set(utc_day("loaded_at"))
        ).first()
        if keep_undeclared:
            table, parsed_df = widen(table, parsed_df)
        written_count, existing_count = AppendOnce(
            table, run_records.per, load_days
        ).add(get_valid_rows(parsed_df, table.spec, col("loaded_at")))
        rejected_count = AppendOnce(run_records.quarantine, run_records.per).write(
            get_rejected_rows(parsed_df, lineage_cols)
        )
    return LoadCounts(read_count, written_count, rejected_count, existing_count)

"""Full refresh: overwrite a table's contents with a new load."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from shelfload.operators.normalize import check_lines
from shelfload.plans.load import (
    LoadCounts,
    get_valid_rows,
    parsed_once,
    get_rejected_rows,
)
from shelfload.sinks.target import (
    OVERWRITE,
    DeclaredTarget,
    Target,
    WriteOutcome,
    try_write,
)
from shelfload.spec import PRODUCTS, TableSpec

logger = logging.getLogger(__name__)


def refresh_table(
    lines: DataFrame,
    target: DeclaredTarget,
    quarantine: Target,
    loaded_at: datetime | None = None,
    spec: TableSpec = PRODUCTS,
) -> WriteOutcome:
    """Overwrite `target` with the valid lines and return the write outcome.

    The table definition is preserved, as are the existing rows if the write fails. An unreadable
    source raises before anything is modified.
    """
    with parsed_once(check_lines(lines, spec)) as parsed_df:
        read_count = parsed_df.count()
        outcome = try_write(
            target, get_valid_rows(parsed_df, target.spec, loaded_at), OVERWRITE
        )
        if outcome.succeeded:
            counts = LoadCounts(
                read_count,
                outcome.rows_written,
                quarantine.write(get_rejected_rows(parsed_df)),
            )
            logger.info("Refresh succeeded: %s", counts)
    return outcome

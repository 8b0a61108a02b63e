"""Roll back loads by load timestamp range."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col

from shelfload.functions.instants import timestamp_literal
from shelfload.sinks.table import Partition, Table
from shelfload.spec import LOADED_AT


def roll_back(table: Table, start: datetime, end: datetime) -> dict[Partition, int]:
    """Delete rows with a load timestamp in [`start`, `end`) and return the deleted row count per partition.

    Rows are matched by timestamp, regardless of their date partition. The operation is idempotent.
    """
    return table.delete_where(
        (col(LOADED_AT) >= timestamp_literal(start))
        & (col(LOADED_AT) < timestamp_literal(end))
    )

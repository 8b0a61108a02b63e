"""Load messy product feeds into typed, partitioned, clustered tables with Spark."""

from shelfload.operators.normalize import (
    check_lines,
    clean_lines,
    rejected_lines,
    stamp,
)
from shelfload.operators.typed import check_records, clean_records
from shelfload.plans.load import (
    LoadCounts,
    ReconciliationError,
    load_lines,
    load_records,
)
from shelfload.plans.retry import replay_dead_letters
from shelfload.plans.rollback import roll_back
from shelfload.plans.run import RunReport, records_of, run_ingest
from shelfload.session import build_session
from shelfload.sinks.connector import Connector, WarehouseTable
from shelfload.sinks.table import Table
from shelfload.sinks.target import WriteOutcome, try_write
from shelfload.spec import PRODUCTS, Field, TableSpec
from shelfload.workspace import Workspace

__all__ = [
    "PRODUCTS",
    "Connector",
    "Field",
    "LoadCounts",
    "ReconciliationError",
    "RunReport",
    "Table",
    "TableSpec",
    "WarehouseTable",
    "Workspace",
    "WriteOutcome",
    "build_session",
    "check_lines",
    "check_records",
    "clean_lines",
    "clean_records",
    "load_lines",
    "load_records",
    "records_of",
    "rejected_lines",
    "replay_dead_letters",
    "roll_back",
    "run_ingest",
    "stamp",
    "try_write",
]

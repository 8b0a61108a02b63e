"""Small test inputs. All data, including the malformed lines, is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from shelfload import PRODUCTS
from shelfload.sinks.folder import create_literal_df
from shelfload.sources.tables import BATCH_LOG_SCHEMA, FEED_SCHEMA

NOON = datetime(2025, 5, 1, 12, tzinfo=timezone.utc)
MALFORMED_LINE = '{"title": "cut'


def day(n):
    return NOON + timedelta(days=n)


def make_feed(spark, records, first_seq=0, **columns):
    """Build a feed DataFrame from records or raw strings. Each entry in `columns` holds one value per line."""
    lines = [
        {
            "seq": first_seq + n,
            "config_name": "tools",
            "split_name": "full",
            "raw": record if isinstance(record, str) else json.dumps(record),
            **{name: values[n] for name, values in columns.items()},
        }
        for n, record in enumerate(records)
    ]
    return create_literal_df(spark, FEED_SCHEMA, lines)


def make_titled_records(count, start=0):
    return [{"title": f"Product {n}"} for n in range(start, start + count)]


def catalog(spark, products):
    """Build a catalog DataFrame from partial records. A record's `at` key sets its ingestion timestamp."""
    records = [
        {
            "ingestion_timestamp": product.get("at", NOON),
            "ingestion_date": str(product.get("at", NOON).date()),
            **product,
        }
        for product in products
    ]
    return create_literal_df(spark, PRODUCTS.schema, records)


def batch_log(spark, batches):
    """Build a batch log DataFrame from (run_id, batch_no, status, seconds after noon) tuples."""
    entries = [
        {
            "run_id": run_id,
            "batch_no": batch_no,
            "status": status,
            "records_read": 10,
            "logged_at": NOON + timedelta(seconds=offset),
        }
        for run_id, batch_no, status, offset in batches
    ]
    return create_literal_df(spark, BATCH_LOG_SCHEMA, entries)


def read_rows_by_file(workspace, *columns, table="products"):
    """Return each data file's rows in stored order, keyed by path relative to the table directory."""
    root = Path(workspace.path(f"tables/{table}"))
    return {
        str(path.relative_to(root)): [
            tuple(row.values())
            for row in pq.ParquetFile(path).read(columns).to_pylist()
        ]
        for path in sorted(root.rglob("*.parquet"))
    }


class InjectedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that no handler treats it as a failed write."""


class FailingTarget:
    """A target that raises `error` on the given writes (1-based), either instead of or after storing the rows."""

    def __init__(self, table, failing_writes, after_storing=False, error=OSError):
        self.table = table
        self.spec = table.spec
        self.read = table.read
        self.failing_writes = failing_writes
        self.after_storing = after_storing
        self.error = error
        self.writes = 0

    def write(self, df, mode="append"):
        self.writes += 1
        if self.writes not in self.failing_writes:
            return self.table.write(df, mode)
        if self.after_storing:
            self.table.write(df, mode)
        raise self.error("connection reset")

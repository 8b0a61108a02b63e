"""Shared helpers for the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from shelfload.sinks.table import Table
from shelfload.sinks.target import APPEND, ReadableTarget
from shelfload.sources.tables import read_catalog
from shelfload.spec import TableSpec
from shelfload.workspace import Workspace

# Default load timestamp for the built-in jobs. It is fixed so that their results are reproducible.
RUN_TIMESTAMP = datetime(2025, 5, 1, 6, tzinfo=timezone.utc)


def create_catalog_table(workspace: Workspace, data_dir: str) -> Table:
    """Copy the existing catalog into a table with the declared schema in `workspace`."""
    table = workspace.table("products")
    table.append(read_catalog(workspace.spark, data_dir))
    return table


@dataclass
class SimulatedOutageTarget:
    """A target that fails its n-th write to simulate an outage."""

    target: ReadableTarget
    refused_write: int
    writes: int = 0

    @property
    def spec(self) -> TableSpec:
        return self.target.spec

    def read(self) -> DataFrame:
        return self.target.read()

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        self.writes += 1
        if self.writes == self.refused_write:
            raise ConnectionError("planned outage")
        return self.target.write(df, mode)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends BaseException so that handlers do not catch it as a failed write."""


@dataclass
class SimulatedCrashTarget:
    """A target that completes its n-th write and then raises `SimulatedCrash`."""

    target: ReadableTarget
    after_write: int
    writes: int = 0

    @property
    def spec(self) -> TableSpec:
        return self.target.spec

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        written_count = self.target.write(df, mode)
        self.writes += 1
        if self.writes == self.after_write:
            raise SimulatedCrash
        return written_count

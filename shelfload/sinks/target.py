"""Protocols for load targets and shared write helpers."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from shelfload.spec import TableSpec

APPEND = "append"
OVERWRITE = "overwrite"

logger = logging.getLogger(__name__)


class Target(Protocol):
    """A writable sink, such as a table, folder or connector."""

    def write(self, df: DataFrame, mode: str = APPEND) -> int:
        """Write `df` and return the row count. Raise on failure."""


class DeclaredTarget(Target, Protocol):
    """A target that exposes its schema as a `TableSpec`."""

    @property
    def spec(self) -> TableSpec: ...


class ReadableTarget(DeclaredTarget, Protocol):
    """A `DeclaredTarget` that can also be read, as required for replays."""

    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class WriteOutcome:
    """The result of a write: the row count on success or the error message on failure."""

    rows_written: int = 0
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def validate_write_mode(mode: str) -> None:
    if mode not in (APPEND, OVERWRITE):
        raise ValueError(
            f"write mode must be {APPEND!r} or {OVERWRITE!r}, not {mode!r}"
        )


def try_write(target: Target, df: DataFrame, mode: str = APPEND) -> WriteOutcome:
    """Write `df`, capturing any failure in the outcome. An invalid mode is a caller error and still raises."""
    validate_write_mode(mode)
    try:
        return WriteOutcome(rows_written=target.write(df, mode))
    except Exception as exc:
        message = f"{type(exc).__name__}: {exc}".split("\n\tat ")[0]
        logger.warning("Write failed: %s", message)
        return WriteOutcome(error=message)


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call `write_fn` on `df` and return the row count, computed in the same pass."""
    observation = Observation()
    write_fn(df.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]

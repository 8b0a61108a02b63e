"""Basic load: write valid rows to the target, quarantine rejected rows, and reconcile the counts."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, expr

from shelfload.operators.normalize import check_lines, stamp
from shelfload.operators.typed import check_records, restore_reserved_names
from shelfload.sinks.target import APPEND, DeclaredTarget, Target, validate_write_mode
from shelfload.spec import PRODUCTS, TableSpec
from shelfload.storage import ScratchSpace

logger = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a job's row counts do not reconcile."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a load, reconciled on construction. `records_present` counts rows a replay found already loaded."""

    records_read: int
    records_written: int
    records_rejected: int
    records_present: int = 0

    def __post_init__(self) -> None:
        if (
            self.records_written + self.records_rejected + self.records_present
            != self.records_read
        ):
            raise ReconciliationError(f"rows were lost or doubled: {self}")


@dataclass(frozen=True)
class StagedInput:
    """Validated input staged on shared storage, with its row count."""

    rows: DataFrame
    size: int


def stage_lines(
    lines: DataFrame, spec: TableSpec = PRODUCTS
) -> AbstractContextManager[StagedInput]:
    """Read and parse JSON lines once, for reuse across `load_lines` calls within a `with` block."""
    return _stage_input(check_lines(lines, spec))


def load_lines(
    lines: DataFrame | StagedInput,
    target: DeclaredTarget,
    quarantine: Target,
    loaded_at: datetime | None = None,
    mode: str = APPEND,
    spec: TableSpec = PRODUCTS,
) -> LoadCounts:
    """Load JSON lines (`seq`, `raw`) without deduplicating. Keys not declared in `spec` are dropped.

    Input from `stage_lines` has already been validated against the spec passed to that function.
    """
    validated_input = (
        lines if isinstance(lines, StagedInput) else check_lines(lines, spec)
    )
    return load_validated(validated_input, target, quarantine, loaded_at, mode)


def load_records(
    records: DataFrame,
    id_column: str,
    target: DeclaredTarget,
    quarantine: Target,
    loaded_at: datetime | None = None,
    mode: str = APPEND,
    spec: TableSpec = PRODUCTS,
) -> LoadCounts:
    """Load typed records into a target whose schema matches `spec_for_records`."""
    return load_validated(
        check_records(records, id_column, spec), target, quarantine, loaded_at, mode
    )


def load_validated(
    checked: DataFrame | StagedInput,
    target: DeclaredTarget,
    quarantine: Target,
    loaded_at: datetime | Column | None = None,
    mode: str = APPEND,
) -> LoadCounts:
    """Write valid rows to the target and rejected rows to the quarantine.

    The source is read and parsed once, in full, before the first write, so an unreadable source
    aborts the load without writing anything.
    """
    validate_write_mode(mode)
    staging_context = (
        nullcontext(checked)
        if isinstance(checked, StagedInput)
        else _stage_input(checked)
    )
    with staging_context as staged:
        written_count = target.write(
            get_valid_rows(staged.rows, target.spec, loaded_at), mode
        )
        rejected_count = quarantine.write(get_rejected_rows(staged.rows))
    counts = LoadCounts(staged.size, written_count, rejected_count)
    logger.log(
        logging.WARNING if rejected_count else logging.INFO, "Load finished: %s", counts
    )
    return counts


@contextmanager
def _stage_input(checked: DataFrame) -> Iterator[StagedInput]:
    """Stage the input with `parsed_once` and count its rows in the same pass."""
    observation = Observation()
    with parsed_once(
        checked.observe(observation, count("*").alias("rows"))
    ) as parsed_df:
        yield StagedInput(parsed_df, observation.get["rows"])


@contextmanager
def parsed_once(checked: DataFrame) -> Iterator[DataFrame]:
    """Stage validated input for the duration of a `with` block, so it is parsed once for all outputs.

    The data is written to shared storage as compressed Parquet rather than cached on the executors.
    """
    with ScratchSpace(checked.sparkSession) as scratch:
        yield scratch.store(nullify_valid_raw(checked))


def nullify_valid_raw(checked: DataFrame) -> DataFrame:
    """Set `raw` to null on valid rows. Only the quarantine needs it, and this halves the staged data."""
    return checked.withColumn("raw", expr("IF(reason IS NULL, NULL, raw)"))


def get_valid_rows(
    checked: DataFrame, spec: TableSpec, loaded_at: datetime | Column | None
) -> DataFrame:
    """Return the valid rows with the load timestamp added, keeping only the columns in `spec`."""
    valid_df = stamp(
        restore_reserved_names(checked.filter("reason IS NULL"), spec), loaded_at
    )
    return valid_df.drop(*(name for name in valid_df.columns if name not in spec.names))


def get_rejected_rows(checked: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return the invalid rows with `extra_cols` and the quarantine columns."""
    return checked.filter("reason IS NOT NULL").select(
        *extra_cols, "seq", "raw", "reason"
    )

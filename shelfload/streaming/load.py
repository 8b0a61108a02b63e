"""Incremental loading of the feed in micro-batches, with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, max_by, struct

from shelfload.functions.instants import from_micros, utc_now
from shelfload.operators.batching import EMPTY, OK, WRITE_FAILED
from shelfload.operators.normalize import check_lines
from shelfload.plans.load import (
    LoadCounts,
    get_valid_rows,
    parsed_once,
    get_rejected_rows,
)
from shelfload.sinks.once import AppendOnce, require_trace
from shelfload.sinks.target import OVERWRITE, DeclaredTarget, ReadableTarget, try_write
from shelfload.sources.json_lines import LineFiles
from shelfload.sources.loaded_files import LoadedFiles, complete_files
from shelfload.spec import LOAD_ID, PRODUCTS, TableSpec
from shelfload.storage import ScratchSpace
from shelfload.streaming.runner import MicroBatchHandler, process_available_batches
from shelfload.workspace import QUARANTINE_SCHEMA, Workspace

STARTED = "started"

_JOURNAL_SCHEMA = (
    "piece_id bigint, entry_no bigint, status string, loaded_at timestamp, records_read bigint,"
    " records_written bigint, records_rejected bigint, error string, logged_at timestamp"
)
_SAVED_LINES_SCHEMA = "seq bigint, raw string"


class IncrementalLoad:
    """A streaming load into a target with lineage columns. All state is stored in the workspace.

    A journal entry is recorded before and after each micro-batch write. On replay, a completed batch is
    skipped; an interrupted one keeps its original ingestion timestamp and appends only its missing rows.
    If the target write fails, the whole batch is saved for retry and the stream continues. `per` names
    the string columns that identify a source when each source has its own sequence numbers.
    """

    def __init__(
        self,
        workspace: Workspace,
        target: ReadableTarget,
        name: str = "load",
        clock: Callable[[], datetime] = utc_now,
        spec: TableSpec = PRODUCTS,
        per: Sequence[str] = (),
    ) -> None:
        require_trace(target.spec.names, per)
        source_keys_ddl = "".join(f"{key} string, " for key in per)
        self.target = target
        self.load_id = f"{workspace.database}/{name}"
        self.quarantine = workspace.folder(
            f"{name}/quarantine", source_keys_ddl + QUARANTINE_SCHEMA
        )
        self.saved_pieces = workspace.folder(
            f"{name}/saved_pieces", source_keys_ddl + _SAVED_LINES_SCHEMA
        )
        self._journal = workspace.folder(f"{name}/journal", _JOURNAL_SCHEMA)
        self._checkpoint = workspace.path(f"{name}/checkpoint")
        self._clock = clock
        self._spec = spec
        self._per = per

    def run(self, lines: DataFrame, max_pieces: int | None = None) -> int:
        """Load the available data, up to `max_pieces` micro-batches, and return the number of batches processed."""
        return process_available_batches(
            lines.select(*self._per, "seq", "raw"),
            self._handler(),
            self._checkpoint,
            max_pieces,
        )

    def run_files(
        self,
        files: LineFiles,
        loaded_files: LoadedFiles,
        files_per_batch: int = 1000,
        max_pieces: int | None = None,
    ) -> int:
        """Like `run`, for the lines of `files` not yet in the table. Sequence numbers continue from earlier loads.

        The stream carries only file names, so bulk-loaded files are not reopened. Spark discovers files by
        modification time, so to preserve source order a batch also includes pending files whose names sort earlier.
        """
        if tuple(files.source_keys) not in ((), tuple(self._per)):
            raise ValueError(
                f"{files.root} has several sources, so the load needs per={files.source_keys}"
            )
        handler = self._handler()
        completed_files = complete_files(loaded_files.read())
        pending = [
            entry for entry in files.listing() if entry.file not in completed_files
        ]

        def process_file_batch(batch_df: DataFrame, piece_id: int) -> None:
            discovered = sorted(batch_df.collect())
            last_by_folder = dict(discovered)
            eligible_files = {
                entry.file
                for entry in (*pending, *discovered)
                if entry.file <= last_by_folder.get(entry.folder, "")
            }
            # A replayed batch must read the same files so that it gets the same sequence numbers.
            batch_files = (
                complete_files(loaded_files.of_step(self.load_id, piece_id))
                or eligible_files - completed_files
            )
            if not batch_files:
                return
            prior_files_df = loaded_files.read().filter(
                (col(LOAD_ID) != self.load_id) | (col("step") < piece_id)
            )
            with ScratchSpace(files.spark) as scratch:
                numbered = files.read(sorted(batch_files), scratch, prior_files_df)
                loaded_files.note(self.load_id, piece_id, numbered.files)
                handler(numbered.lines.withColumnRenamed("line_no", "seq"), piece_id)
            completed_files.update(batch_files)

        return process_available_batches(
            files.arrivals(files_per_batch),
            process_file_batch,
            self._checkpoint,
            max_pieces,
        )

    def replay_saved(self) -> int:
        """Retry each micro-batch saved after a failed write, and return how many succeeded. Idempotent."""
        success_count = 0
        for entry in (
            self._latest_entries()
            .filter(col("status") == WRITE_FAILED)
            .orderBy("piece_id")
            .collect()
        ):
            lines = self.saved_pieces.part(f"piece_{entry.piece_id}").read()
            loaded_at = from_micros(entry.loaded_us)
            result = self._deliver(
                lines, entry.piece_id, self._once(loaded_at), loaded_at
            )
            self._note(entry.piece_id, entry.entry_no + 1, loaded_at, **result)
            success_count += result["status"] != WRITE_FAILED
        return success_count

    def journal(self) -> DataFrame:
        """Return all journal entries: each micro-batch's start, then the status, counts and error of each attempt."""
        return self._journal.read()

    def pieces(self) -> DataFrame:
        """Return the latest journal entry for each micro-batch."""
        latest_df = (
            self.journal()
            .groupBy("piece_id")
            .agg(max_by(struct("*"), "entry_no").alias("entry"))
        )
        return latest_df.select("entry.*")

    def _once(self, loaded_at: datetime) -> AppendOnce:
        return AppendOnce(self.target, self._per, [loaded_at.date()])

    def _latest_entries(self) -> DataFrame:
        return self.pieces().selectExpr(
            "piece_id", "entry_no", "status", "unix_micros(loaded_at) AS loaded_us"
        )

    def _handler(self) -> MicroBatchHandler:
        """Build a micro-batch handler that resumes from the journal's state at stream startup."""
        last_entry = (
            self._latest_entries().orderBy(desc("piece_id")).first()
            if self._journal.exists()
            else None
        )

        def process_batch(batch_df: DataFrame, piece_id: int) -> None:
            if last_entry is None or piece_id > last_entry.piece_id:
                loaded_at = self._clock()
                self._note(piece_id, 0, loaded_at, status=STARTED)
                self._take(batch_df, piece_id, self.target, loaded_at)
            elif piece_id < last_entry.piece_id:
                raise RuntimeError(
                    f"the checkpoint {self._checkpoint} is older than the load's journal"
                )
            elif last_entry.status == STARTED:
                loaded_at = from_micros(last_entry.loaded_us)
                self._take(batch_df, piece_id, self._once(loaded_at), loaded_at)

        return process_batch

    def _take(
        self,
        batch_df: DataFrame,
        piece_id: int,
        target: DeclaredTarget,
        loaded_at: datetime,
    ) -> None:
        """Write a micro-batch, or save it for retry on failure, before marking it as processed in the journal."""
        result = self._deliver(batch_df, piece_id, target, loaded_at)
        if result["status"] == WRITE_FAILED:
            self.saved_pieces.part(f"piece_{piece_id}").write(batch_df, OVERWRITE)
        self._note(piece_id, 1, loaded_at, **result)

    def _deliver(
        self,
        lines: DataFrame,
        piece_id: int,
        target: DeclaredTarget,
        loaded_at: datetime,
    ) -> dict:
        """Try to write the valid lines to the target, and return the status, counts and error for the journal."""
        checked_df = check_lines(lines, self._spec, [*self._per, "seq"]).withColumn(
            LOAD_ID, lit(self.load_id)
        )
        with parsed_once(checked_df) as parsed_df:
            # Parse everything first, so a source read error fails the stream and is not mistaken for a target outage.
            read_count, rejected_count = parsed_df.agg(
                count("*"), count("reason")
            ).first()
            outcome = try_write(
                target, get_valid_rows(parsed_df, target.spec, loaded_at)
            )
            if not outcome.succeeded:
                counts = {
                    "records_read": read_count,
                    "records_written": 0,
                    "records_rejected": rejected_count,
                }
                return {"status": WRITE_FAILED, "error": outcome.error, **counts}
            self.quarantine.part(f"piece_{piece_id}").write(
                get_rejected_rows(parsed_df, self._per), OVERWRITE
            )
        counts = asdict(LoadCounts(read_count, outcome.rows_written, rejected_count))
        return {"status": OK if outcome.rows_written else EMPTY, **counts}

    def _note(
        self, piece_id: int, entry_no: int, loaded_at: datetime, **fields: object
    ) -> None:
        self._journal.record(
            piece_id=piece_id,
            entry_no=entry_no,
            loaded_at=loaded_at,
            logged_at=utc_now(),
            **fields,
        )

"""Load product feeds into typed tables, and report on the feeds, the loads and the catalog."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from itertools import groupby

from pyspark.sql import SparkSession

from shelfload.functions.sql import to_catalog_identifier
from shelfload.operators.batching import DEFAULT_BATCH_SIZE, WRITE_FAILED
from shelfload.plans.load import LoadCounts
from shelfload.plans.retry import replay_dead_letters
from shelfload.plans.run import (
    DEFAULT_DATASET,
    DEFAULT_TABLE,
    RunReport,
    qualified_name,
    records_of,
    run_ingest,
)
from shelfload.queries import jobs
from shelfload.session import build_session
from shelfload.sinks.connector import WarehouseTable
from shelfload.sources.json_lines import LineFiles
from shelfload.sources.loaded_files import LoadedFiles
from shelfload.spec import PRODUCTS, PRODUCTS_WITH_LINEAGE
from shelfload.storage import qualify_path
from shelfload.streaming.load import IncrementalLoad
from shelfload.workspace import Workspace


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="shelfload", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    _add_load_options(
        commands.add_parser(
            "load", help="load one source of JSON lines or typed records"
        )
    )
    _add_replay_options(
        commands.add_parser(
            "replay", help="load the saved lines of a load's failed batches"
        )
    )
    _add_follow_options(
        commands.add_parser(
            "follow", help="load the JSON Lines files that are new in a folder"
        )
    )
    _add_job_options(
        commands.add_parser(
            "run", help="run a ready-made job over a folder of the standard tables"
        )
    )
    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser.parse_args(argv)


def _add_target_options(parser: argparse.ArgumentParser) -> None:
    target = parser.add_argument_group("target")
    target.add_argument(
        "--project-id", required=True, help="first part of the target's name"
    )
    target.add_argument(
        "--dataset-id",
        default=DEFAULT_DATASET,
        help="second part (default: %(default)s)",
    )
    target.add_argument(
        "--table-id", default=DEFAULT_TABLE, help="third part (default: %(default)s)"
    )


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_argument_group("source")
    source.add_argument(
        "--source",
        required=True,
        help="root of a dataset, a plain folder, or a typed table",
    )
    source.add_argument("--config", help="configuration of the dataset to load")
    source.add_argument(
        "--split", default="full", help="its split (default: %(default)s)"
    )
    source.add_argument(
        "--id-column",
        help="read typed records, in the order of this unique integer column",
    )
    source.add_argument(
        "--format",
        default="parquet",
        help="format of the typed records (default: %(default)s)",
    )

    _add_target_options(parser)
    _add_schema_evolution_option(parser)
    parser.add_argument(
        "--load-name",
        help="continue the load of this name, or start it (default: a new load)",
    )
    warehouse = parser.add_argument_group("remote warehouse")
    warehouse.add_argument(
        "--connector",
        help="write through this warehouse connector instead of the session's catalog",
    )
    warehouse.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="an option of the connector",
    )

    batches = parser.add_argument_group("batches")
    batches.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="lines each (default: %(default)s)",
    )
    batches.add_argument(
        "--max-batches", type=int, help="stop after this many have succeeded"
    )
    batches.add_argument(
        "--batches-per-write",
        type=int,
        help="commit this many at a time (default: growing commits)",
    )


def _add_schema_evolution_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-undeclared",
        action="store_true",
        help="add a column for each undeclared field",
    )


def _add_replay_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-name", required=True, help="the name that the load printed or was given"
    )
    _add_target_options(parser)
    _add_schema_evolution_option(parser)


def _add_follow_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--folder", required=True, help="folder that complete files are moved into"
    )
    parser.add_argument(
        "--files-per-piece",
        type=int,
        default=1000,
        help="files per commit (default: %(default)s)",
    )
    parser.add_argument("--max-pieces", type=int, help="stop after this many commits")
    _add_target_options(parser)


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="a name from `shelfload jobs`"
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables that the job reads"
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, its first rows are shown",
    )


def load(spark: SparkSession, options: argparse.Namespace) -> RunReport:
    """Run the `load` command. In the run metadata, `seq` is the source line number or the record ID."""
    target_ids = (options.project_id, options.dataset_id, options.table_id)
    target = None
    if options.connector:
        spec = PRODUCTS_WITH_LINEAGE if options.load_name else PRODUCTS
        target = WarehouseTable(
            spark,
            options.connector,
            qualified_name(*target_ids),
            spec,
            dict(options.option),
        )
    if options.id_column:
        source = spark.read.load(options.source, options.format)
    else:
        source = LineFiles(
            spark,
            options.source,
            options.split if options.config else None,
            options.config,
        )
    return run_ingest(
        source,
        *target_ids,
        options.batch_size,
        options.max_batches,
        id_column=options.id_column,
        keep_undeclared=options.keep_undeclared,
        batches_per_write=options.batches_per_write,
        load_name=options.load_name,
        config=options.config,
        target=target,
    )


def replay(spark: SparkSession, options: argparse.Namespace) -> LoadCounts:
    """Run the `replay` command, which reprocesses a load's dead-letter records."""
    workspace = Workspace.for_dataset(spark, options.project_id, options.dataset_id)
    run_records = records_of(workspace, options.load_name)
    if not run_records.commits.exists():
        raise FileNotFoundError(
            f"{workspace.root} has no load named {options.load_name!r}"
        )
    table = workspace.traced_table(options.table_id)
    return replay_dead_letters(
        run_records, table, keep_undeclared=options.keep_undeclared
    )


def follow(spark: SparkSession, options: argparse.Namespace) -> dict[str, int]:
    """Run `follow`: load new files, retry saved micro-batches and return the folder's totals across all runs."""
    files = LineFiles(spark, qualify_path(spark, options.folder))
    workspace = Workspace.for_dataset(spark, options.project_id, options.dataset_id)
    table = workspace.traced_table(options.table_id, per=files.source_keys)
    stream_name = f"streams/{to_catalog_identifier(options.table_id)}/{to_catalog_identifier(files.root)}"
    stream = IncrementalLoad(workspace, table, stream_name, per=files.source_keys)
    stream.run_files(
        files,
        LoadedFiles(workspace, options.table_id),
        options.files_per_piece,
        options.max_pieces,
    )
    stream.replay_saved()
    totals_df = stream.pieces().selectExpr(
        "count(*) AS pieces",
        f"count_if(status = '{WRITE_FAILED}') AS failed_pieces",
        "coalesce(sum(records_written), 0) AS records_written",
        "coalesce(sum(records_rejected), 0) AS records_rejected",
    )
    return totals_df.first().asDict()


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job selected by the `run` command, and write or show its result."""
    result_df = jobs()[options.job](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def describe_jobs() -> str:
    """Format the `jobs` command output: each job's name and summary, grouped under its module's summary."""
    lines = []
    for module, entries in groupby(
        jobs().items(), key=lambda entry: inspect.getmodule(entry[1])
    ):
        lines += [
            _get_doc_summary(module),
            *(f"  {name:31}{_get_doc_summary(job)}" for name, job in entries),
            "",
        ]
    return "\n".join(lines)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. `load` and `follow` print a JSON report and exit with status 1 if any batch failed."""
    options = parse_options(argv)
    if options.command == "jobs":
        print(describe_jobs())
        return 0

    logging.basicConfig()
    logging.getLogger("shelfload").setLevel(logging.INFO)
    failures = 0
    with build_session() as spark:
        if options.command == "load":
            report = load(spark, options)
            print(json.dumps({**asdict(report), "success_pct": report.success_pct}))
            failures = report.failed_batches
        elif options.command == "replay":
            print(json.dumps(asdict(replay(spark, options))))
        elif options.command == "follow":
            totals = follow(spark, options)
            print(json.dumps(totals))
            failures = totals["failed_pieces"]
        else:
            run_job(spark, options)
    return 1 if failures else 0

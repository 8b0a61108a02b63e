"""Load every configuration of a dataset in one job, routing each to its own target table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from shelfload.functions.instants import utc_now
from shelfload.operators.lookup import lookup_join
from shelfload.operators.normalize import check_lines
from shelfload.plans.load import get_valid_rows, get_rejected_rows, nullify_valid_raw
from shelfload.session import run_concurrently
from shelfload.sinks.folder import create_literal_df
from shelfload.storage import ScratchSpace, materialize
from shelfload.workspace import Workspace

UNROUTED_SCHEMA = "seq bigint, config_name string, raw string"


def load_routed(
    lines: DataFrame,
    routes: DataFrame,
    workspace: Workspace,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Route each line to the `target_table` that `routes` maps its `config_name` to.

    Missing target tables are created. Invalid lines go to the workspace's quarantine, and lines with
    no route go to its `held` folder without validation. Returns one row of counts per configuration.
    """
    spark = lines.sparkSession
    loaded_at = loaded_at or utc_now()
    routed_df = lines.join(routes.select("config_name", "target_table"), "config_name")
    validated_df = nullify_valid_raw(
        check_lines(routed_df, keep=("seq", "config_name", "target_table"))
    )
    with ScratchSpace(spark) as scratch:
        # Parse the feed once and partition it by target, so each target's load reads only its own partition.
        staged = scratch.store(
            validated_df.withColumn("route", xxhash64("target_table")),
            partition_by=["route"],
        )
        table_names = [
            row.target_table
            for row in routes.select("target_table").distinct().collect()
        ]
        target_counts = run_concurrently(
            spark,
            [
                partial(_load_target, staged, workspace, name, loaded_at)
                for name in table_names
            ],
        )
        workspace.quarantine().write(get_rejected_rows(staged))
        workspace.folder("held", UNROUTED_SCHEMA).write(
            lines.join(routes, "config_name", "left_anti")
        )
        return materialize(_reconcile_counts(lines, routes, staged, target_counts))


def _load_target(
    staged: DataFrame, workspace: Workspace, name: str, loaded_at: datetime
) -> dict[str, object]:
    routed_df = staged.filter(
        (col("route") == xxhash64(lit(name))) & (col("target_table") == name)
    )
    table = workspace.table(name)
    table.append(get_valid_rows(routed_df, table.spec, loaded_at))
    return {"target_table": name, "target_rows": table.read().count()}


def _reconcile_counts(
    lines: DataFrame,
    routes: DataFrame,
    staged: DataFrame,
    target_counts: list[dict[str, object]],
) -> DataFrame:
    read_counts_df = lines.groupBy("config_name").agg(expr("count(*) AS records_read"))
    validation_counts_df = staged.groupBy("config_name").agg(
        expr("count_if(reason IS NULL) AS records_written"),
        expr("count(reason) AS records_rejected"),
    )
    target_counts_df = create_literal_df(
        lines.sparkSession, "target_table string, target_rows bigint", target_counts
    )
    counts_df = (
        routes.join(read_counts_df, "config_name", "full")
        .join(validation_counts_df, "config_name", "left")
        .fillna(0)
    )
    return lookup_join(counts_df, target_counts_df, ["target_table"]).selectExpr(
        "config_name",
        "target_table",
        "records_read",
        "records_written",
        "records_rejected",
        "IF(target_table IS NULL, records_read, 0) AS records_held",
        "target_rows",
    )

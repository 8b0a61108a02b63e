"""Load multiple typed sources with different schemas into one table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfload.operators.typed import check_records, spec_for_records, union_by_name
from shelfload.plans.load import load_validated
from shelfload.sinks.table import Table
from shelfload.spec import PRODUCTS, TableSpec
from shelfload.workspace import Workspace


def load_combined(
    sources: Mapping[str, tuple[DataFrame, str]],
    workspace: Workspace,
    table_name: str = "products",
    loaded_at: datetime | None = None,
    spec: TableSpec = PRODUCTS,
) -> Table:
    """Clean each source according to its own schema and append them all to a table with the merged schema.

    `sources` maps a source name to its records and ID column. The name is stored as `source_table` and the
    ID as `source_id`. Columns missing from a source are filled with null.
    """
    tagged_dfs = [
        records.withColumnRenamed(id_column, "source_id").withColumn(
            "source_table", lit(name)
        )
        for name, (records, id_column) in sorted(sources.items())
    ]
    validated_df = union_by_name(
        check_records(records, "source_id", spec) for records in tagged_dfs
    )
    source_specs = (
        spec_for_records(records, "source_id", spec) for records in tagged_dfs
    )
    merged_fields = dict.fromkeys(
        field for source_spec in source_specs for field in source_spec.fields
    )
    table = workspace.table(
        table_name,
        spec.with_fields(
            *(field for field in merged_fields if field not in spec.fields)
        ),
    )
    load_validated(validated_df, table, workspace.quarantine(), loaded_at)
    return table

"""Tests for sinks selected by format name and for the JSON Lines source."""

import gzip
import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from shelfload import PRODUCTS, Connector, WarehouseTable, try_write
from shelfload.queries.tables import scan_dataset
from shelfload.sinks.connector import MICROSECOND_TIMESTAMPS
from tests.compare import assert_same_rows
from tests.inputs import NOON, catalog, make_titled_records


@pytest.mark.parametrize("format_name", ["parquet", "orc", "json"])
def test_round_trip_preserves_all_values(spark, workspace, format_name):
    products_df = catalog(
        spark,
        [
            {},
            {"title": "", "features": [], "average_rating": float("nan")},
            {
                "title": 'é\n"\U0001f381',
                "features": [None, ""],
                "rating_number": 2**62 + 1,
                "at": NOON + timedelta(microseconds=7),
            },
        ],
    )
    sink = Connector(
        format_name, {"path": workspace.path("out"), **MICROSECOND_TIMESTAMPS}
    )
    assert try_write(sink, products_df).rows_written == 3
    assert_same_rows(sink.read(spark, PRODUCTS.schema), products_df)


def test_try_write_returns_failure_instead_of_raising(spark):
    result = try_write(Connector("no_such_format", {}), catalog(spark, [{}]))
    assert (
        not result.succeeded
        and "no_such_format" in result.error
        and result.rows_written == 0
    )


def test_warehouse_connector_receives_write_options(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, request):
            self.request = request

        def write(self, iterator):
            list(iterator)
            return WriterCommitMessage()

        def commit(self, messages):
            Path(self.request["log"]).write_text(json.dumps(self.request))

    class RecordingWarehouse(DataSource):
        def writer(self, schema, overwrite):
            return RecordingWriter(
                {**self.options, "columns": schema.names, "overwrite": overwrite}
            )

    spark.dataSource.register(RecordingWarehouse)
    log_path = tmp_path / "request.json"
    target = WarehouseTable(
        spark,
        "RecordingWarehouse",
        "shop.catalog.products",
        options={"log": str(log_path)},
    )
    for mode, disposition in [
        ("append", "WRITE_APPEND"),
        ("overwrite", "WRITE_TRUNCATE"),
    ]:
        assert (
            target.write(catalog(spark, make_titled_records(2)).select("title"), mode)
            == 2
        )
        assert json.loads(log_path.read_text()) == {
            "table": "shop.catalog.products",
            "writemethod": "direct",
            "createdisposition": "CREATE_IF_NEEDED",
            "writedisposition": disposition,
            "partitionfield": "ingestion_date",
            "clusteredfields": "main_cat,store",
            "log": str(log_path),
            "columns": PRODUCTS.names,
            "overwrite": mode == "overwrite",
        }


def test_scan_dataset_raises_on_missing_split(spark, data_root):
    with pytest.raises(FileNotFoundError):
        scan_dataset(spark, str(data_root / "sf0.001"), split="nope")

"""Tests for the CLI: loading files into a table and reporting on the resulting runs."""

from pathlib import Path

import pytest

from shelfload import Table, cli
from tests.compare import rows
from tests.inputs import MALFORMED_LINE


def test_follow_loads_each_file_once_across_equivalent_folder_paths(
    spark, workspace, tmp_path
):
    def run_follow(folder):
        return cli.follow(
            spark,
            cli.parse_options(
                ["follow", "--folder", folder, "--project-id", workspace.database]
            ),
        )

    (tmp_path / "b.jsonl").write_text(f"{{}}\n{MALFORMED_LINE}\n")
    assert run_follow(str(tmp_path)) == {
        "pieces": 1,
        "failed_pieces": 0,
        "records_written": 1,
        "records_rejected": 1,
    }
    (tmp_path / "a.jsonl").write_text("{}\n{}")
    assert run_follow(f"file:{tmp_path}/") == {
        "pieces": 2,
        "failed_pieces": 0,
        "records_written": 3,
        "records_rejected": 1,
    }


def test_typed_records_are_loaded_with_undeclared_fields(spark, workspace):
    spark.sql("SELECT 1 AS key, true AS in_stock").write.orc(workspace.path("export"))
    source_args = [
        "--source",
        workspace.path("export"),
        "--format",
        "orc",
        "--id-column",
        "key",
        "--keep-undeclared",
    ]
    cli.load(
        spark,
        cli.parse_options(["load", *source_args, "--project-id", workspace.database]),
    )
    assert rows(
        spark.table(f"{workspace.database}__catalog.products"), "seq", "x_in_stock"
    ) == [(1, "True")]


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["run", "no_such_job", "--data", "x"],
        ["load", "--source", "x", "--config", "y"],
    ],
)
def test_parse_options_exits_on_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        cli.parse_options(argv)

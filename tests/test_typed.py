"""Tests for cleaning, validating and loading sources that already have a schema."""

import json

from shelfload import check_records, clean_records, load_records
from shelfload.operators.typed import spec_for_records
from shelfload.plans.combining import load_combined
from tests.compare import rows
from tests.inputs import NOON


def test_cleaning_rules_depend_on_source_column_type(spark):
    records = spark.sql(
        """SELECT 1 AS id, 7 AS title, true AS average_rating, 4.70BD AS rating_number, array(1, NULL) AS features,
                  'a.jpg' AS images, CAST(NULL AS ARRAY<STRING>) AS videos, map() AS author, false AS `on sale`,
                  named_struct('brand', 'Zoë', 'specs', named_struct('weight', string(NULL))) AS details"""
    )
    (row,) = clean_records(records, "id").collect()
    assert (row.title, row.average_rating, row.rating_number, row["on sale"]) == (
        "7",
        1.0,
        4,
        "False",
    )
    assert (row.features, row.images, row.videos, row.categories, row.author) == (
        ["1", None],
        [],
        [],
        None,
        None,
    )
    assert row.details == '{"brand":"Zoë","specs":{"weight":null}}'


def test_rejected_record_is_preserved_in_full_as_json(spark):
    records = spark.sql(
        "VALUES (1, array(4), 'x'), (2, array(), 'x'), (3, NULL, ' 5') AS t(id, average_rating, rating_number)"
    )
    validation_results = rows(check_records(records, "id"), "seq", "reason", "raw")
    assert [row[:2] for row in validation_results] == [
        (1, "bad_average_rating"),
        (2, "bad_rating_number"),
        (3, None),
    ]
    assert json.loads(validation_results[0][2]) == {
        "id": 1,
        "average_rating": [4],
        "rating_number": "x",
    }


def test_source_fields_can_share_names_with_internal_columns(spark, workspace):
    records = spark.sql(
        "VALUES (1, 'gift', 'wood', 7, 'T', '4'), (2, NULL, 'x', 8, 'U', '?')"
        " AS t(id, reason, Raw, seq, Title, rating_number)"
    )
    table = workspace.table("products", spec_for_records(records, "id"))
    load_records(records, "id", table, workspace.quarantine())
    (renamed_column,) = (
        name for name in table.spec.names if name.startswith("x_title")
    )
    assert rows(
        table.read(), "id", "reason", "Raw", "seq", renamed_column, "title"
    ) == [(1, "gift", "wood", "7", "T", None)]
    assert rows(workspace.quarantine().read(), "seq", "reason") == [
        (2, "bad_rating_number")
    ]


def test_load_combined_is_independent_of_source_and_column_order(spark, workspace):
    new_df = spark.sql("SELECT 1 AS id, array('a') AS features, true AS in_stock")
    old_df = spark.sql(
        "VALUES ('4.5', 'x', 9), ('?', 'y', 9) AS t(average_rating, note, key)"
    )
    first_table = load_combined(
        {"new": (new_df, "id"), "old": (old_df, "key")}, workspace, "first", NOON
    )
    second_table = load_combined(
        {
            "old": (old_df.select("key", "note", "average_rating"), "key"),
            "new": (new_df, "id"),
        },
        workspace,
        "second",
        NOON,
    )
    columns = (
        "source_table",
        "source_id",
        "average_rating",
        "features",
        "in_stock",
        "note",
    )
    expected = [("new", 1, None, ["a"], "True", None), ("old", 9, 4.5, None, None, "x")]
    assert (
        rows(first_table.read(), *columns)
        == rows(second_table.read(), *columns)
        == expected
    )
    assert (
        rows(workspace.quarantine().read(), "seq", "reason")
        == [(9, "bad_average_rating")] * 2
    )

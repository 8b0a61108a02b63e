"""Tests for parsing free-form details into typed columns. The malformed details are synthetic."""

import json

import pytest

from shelfload.analytics.details import typed_attributes
from shelfload.queries.catalog import harmonize_details
from tests.compare import rows
from tests.inputs import catalog

# Each case is (input details, expected populated columns).
CASES = [
    (
        {"Brand": " Acme ", "Material ": "Oak", "Item model number": 7},
        {"brand": "Acme", "material": "oak", "model": "7"},
    ),
    (
        {"specs": {"weight": "26kg", "more": {"Colour": "Teal"}}},
        {"weight_g": 26000, "color": "teal"},
    ),
    ({"weight": "2 Ounces"}, {"weight_g": 56.69904625}),
    ({"Item Weight": "1,200.5 g"}, {"weight_g": 1200.5}),
    ({"weight (lb)": 2}, {"weight_g": 907.18474}),
    ({"max. size (cm)": [45, 28.5]}, {"length_cm": 45, "width_cm": 28.5}),
    (
        {"Product Dimensions": "10 x 2 X .5 inches"},
        {"length_cm": 25.4, "width_cm": 5.08, "height_cm": 1.27},
    ),
    (
        {"Unit Count": "12.0 Count", "Is Discontinued By Manufacturer": "No"},
        {"pack_size": 12, "discontinued": False},
    ),
    (
        {"pack_size": 6, "discontinued": True, "Pans style": "Rustic"},
        {"pack_size": 6, "discontinued": True, "style": "rustic"},
    ),
    (
        {"Manufacturer": "Works", "brand": "Acme"},
        {"brand": "Acme", "other_attributes": '{"/Manufacturer":"Works"}'},
    ),
    ({"maker": "Works", "brand": None}, {"brand": "Works"}),
    (
        {"weight": "heavy", "net weight": "1 kg"},
        {"weight_g": 1000, "other_attributes": '{"/weight":"heavy"}'},
    ),
    ({"weight": 3, "size": "XL"}, {"other_attributes": '{"/size":"XL","/weight":"3"}'}),
    ({"a/b": 1, "a": {"b": 2}}, {"other_attributes": '{"/a/b":"2","/a~1b":"1"}'}),
    ({}, {}),
    ({"a": {"b": {"c": {"d": {"e": {"weight": "2 kg"}}}}}}, {"weight_g": 2000}),
    (json.loads('{"a":' * 14 + '{"brand":"Deep"}' + "}" * 14), {"brand": "Deep"}),
    (
        {
            "net weight": "2 kg",
            "brand": "Acme",
            "battery": {"weight": "20 g", "brand": "Cell"},
        },
        {
            "weight_g": 2000,
            "brand": "Acme",
            "other_attributes": '{"/battery/brand":"Cell","/battery/weight":"20 g"}',
        },
    ),
]


def test_merges_synonyms_converts_units_and_keeps_unmapped_attributes(spark):
    products = [
        {"parent_asin": f"{n:02}", "details": json.dumps(details)}
        for n, (details, _) in enumerate(CASES)
    ]
    typed_df = (
        typed_attributes(catalog(spark, products))
        .orderBy("parent_asin")
        .drop("parent_asin", "details_state")
    )
    for row, (_, expected) in zip(typed_df.collect(), CASES, strict=True):
        populated = {
            name: value
            for name, value in row.asDict().items()
            if value not in (None, "{}")
        }
        assert populated == pytest.approx(expected)


def test_keeps_products_with_missing_or_malformed_details(spark):
    raw_details = [None, "", '{"brand": "cut', '["loose"]', '{"a":1,"a":2}', "{}"]
    typed_df = typed_attributes(
        catalog(
            spark,
            [
                {"parent_asin": str(n), "details": text}
                for n, text in enumerate(raw_details)
            ],
        )
    )
    assert [state for _, state in rows(typed_df, "parent_asin", "details_state")] == [
        "absent",
        *["unreadable"] * 4,
        "parsed",
    ]


def test_accepts_custom_attribute_synonyms(spark):
    products_df = catalog(
        spark, [{"parent_asin": "A", "details": '{"Gewicht": "2 kg"}'}]
    )
    assert rows(typed_attributes(products_df, {"weight": ["gewicht"]}), "weight_g") == [
        (2000.0,)
    ]


def test_sample_catalog_has_no_unmapped_attributes(spark, data_root):
    typed_df = harmonize_details(spark, str(data_root / "sf0.01")).filter(
        "details_state = 'parsed'"
    )
    assert set(rows(typed_df, "other_attributes")) == {("{}",)}

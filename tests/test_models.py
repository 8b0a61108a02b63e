"""Tests for the category and price models: held-out accuracy and edge-case inputs."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from shelfload.models import category, price
from shelfload.queries.enrichment import estimate_missing_price, predict_main_cat
from tests.compare import assert_same_rows, rows
from tests.inputs import catalog


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.55), ("sf0.1", 0.80)]
)
def test_category_model_meets_minimum_accuracy(spark, data_root, scale, least_accuracy):
    predictions_df = predict_main_cat(spark, str(data_root / scale))
    held_out = rows(predictions_df.filter("fold = 'test'"), "main_cat", "predicted_cat")
    accuracy = statistics.fmean(actual == predicted for actual, predicted in held_out)
    assert accuracy >= least_accuracy
    assert_same_rows(
        category.held_out_accuracy(predictions_df), [(len(held_out), accuracy)]
    )


def test_category_model_fits_on_training_titles_only(spark, workspace):
    products = [
        ("A2", "Tools", "Red saw"),
        ("A3", "Tools", None),
        ("A4", "Toys", "red kite 凧"),
        ("A0", "Held out", "KITE"),
        ("A1", "Held out", "unseen words"),
        ("A5", "", None),
        ("A6", None, "大凧"),
    ]
    catalog_df = catalog(
        spark,
        [
            dict(zip(("parent_asin", "main_cat", "title"), product))
            for product in products
        ],
    )
    predictions_df = category.train_and_predict(catalog_df, workspace.path("model"))
    assert rows(predictions_df, "parent_asin", "fold", "predicted_cat") == [
        ("A0", "test", "Toys"),
        ("A1", "test", "Tools"),
        ("A2", "train", "Tools"),
        ("A3", "train", "Tools"),
        ("A4", "train", "Toys"),
        ("A5", "unlabelled", "Tools"),
        ("A6", "unlabelled", "Toys"),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_model_beats_median_baseline(spark, data_root, scale):
    estimates_df = estimate_missing_price(spark, str(data_root / scale))
    products = rows(estimates_df, "fold", "known_price", "estimated_price")
    assert all(0 < estimate < math.inf for _, _, estimate in products)
    median = statistics.median(
        actual for fold, actual, _ in products if fold == "train"
    )
    held_out = [
        (actual, estimate) for fold, actual, estimate in products if fold == "test"
    ]
    model_error = statistics.fmean(
        abs(math.log(estimate / actual)) for actual, estimate in held_out
    )
    baseline_error = statistics.fmean(
        abs(math.log(median / actual)) for actual, _ in held_out
    )
    assert model_error <= 0.75 * baseline_error
    assert_same_rows(
        price.held_out_error(estimates_df),
        [(len(held_out), model_error, baseline_error)],
    )


def test_price_model_fit_respects_convergence_tolerance(spark):
    train_df = spark.range(400).selectExpr(
        "concat_ws(' ', 'a' || id % 7, 'b' || int(sqrt(id)), 'c' || id % 90) AS title",
        "'Toys' AS main_cat",
        "string(id % 3) AS store",
        "double(1 + pmod(hash(id), 50)) AS known_price",
    )
    loose_summary, tight_summary = (
        price.PriceModel.fit(train_df, 512, 0.01, tolerance).regression.summary
        for tolerance in (1e-1, 1e-9)
    )
    assert loose_summary.totalIterations < tight_summary.totalIterations > 15


def test_price_model_trains_on_single_price_and_predicts_after_reload(spark, workspace):
    prices = {"A2": " $1,200.00", "A0": "5", "A3": "0", "A4": "see offer", "A5": None}
    catalog_df = catalog(
        spark, [{"parent_asin": asin, "price": text} for asin, text in prices.items()]
    )
    estimates_df = price.train_and_estimate(catalog_df, workspace.path("model"))
    unlabelled = [(asin, None, "unlabelled", 1200.0) for asin in ("A3", "A4", "A5")]
    assert_same_rows(
        estimates_df,
        [("A2", 1200.0, "train", 1200.0), ("A0", 5.0, "test", 1200.0), *unlabelled],
    )
    new_estimates_df = price.PriceModel.load(workspace.path("model")).predict(
        catalog(spark, [{"title": "Saw"}])
    )
    assert rows(new_estimates_df.select(F.round("estimated_price", 6))) == [(1200.0,)]


def test_predictions_are_null_without_training_data(spark, workspace):
    catalog_df = catalog(
        spark, [{"parent_asin": "A1", "main_cat": "Toys", "price": "5"}]
    )
    assert rows(
        category.train_and_predict(catalog_df, workspace.path("categories")),
        "predicted_cat",
    ) == [(None,)]
    assert rows(
        price.train_and_estimate(catalog_df, workspace.path("prices")),
        "estimated_price",
    ) == [(None,)]

"""Estimate a product's price from its title, category and store using ridge regression on the log price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    ln,
)

from shelfload.functions.text import distinct_words, parse_price
from shelfload.models.folds import TEST, TRAIN, assign_fold
from shelfload.operators.latest import get_latest_stored
from shelfload.operators.median import middle_values
from shelfload.spec import PRODUCT_CODE
from shelfload.storage import ScratchSpace

# Clamp log predictions to this magnitude so that exp() stays positive and finite.
_LOG_LIMIT = 700
# Avoid a collision with the existing `features` product column.
_FEATURES_COL = "_term_vector"
_NO_STEP_LIMIT = 2**31 - 1


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression price model. Feature hashing keeps its size independent of the catalog size."""

    regression: LinearRegressionModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        num_features: int = 2**17,
        shrinkage: float = 3.0,
        tolerance: float = 1e-4,
    ) -> PriceModel:
        """Fit the model on products with a positive `known_price`.

        `shrinkage` is the number of products at which regularization halves a term's coefficient. The
        optimizer iterates until the relative improvement in loss falls below `tolerance`.
        """
        examples = _with_features(train_df, num_features).select(
            _FEATURES_COL, ln("known_price").alias("label")
        )
        reg_param = shrinkage / train_df.count()
        estimator = LinearRegression(
            featuresCol=_FEATURES_COL,
            regParam=reg_param,
            standardization=False,
            solver="l-bfgs",
            tol=tolerance,
        )
        return cls(estimator.setMaxIter(_NO_STEP_LIMIT).fit(examples))

    @classmethod
    def load(cls, path: str) -> PriceModel:
        return cls(LinearRegressionModel.load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `estimated_price` to rows with `title`, `main_cat` and `store`, any of which may be null."""
        predictions = self.regression.transform(
            _with_features(products, self.regression.numFeatures)
        )
        price_expr = f"exp(least(greatest(prediction, -{_LOG_LIMIT}), {_LOG_LIMIT})) AS estimated_price"
        return predictions.selectExpr(*products.columns, price_expr)


def _with_features(products: DataFrame, num_features: int) -> DataFrame:
    categorical_terms = expr(
        "array_compact(array('category=' || main_cat, 'store=' || store))"
    )
    terms_df = products.withColumn(
        "_terms", concat(distinct_words("title"), categorical_terms)
    )
    return HashingTF(
        inputCol="_terms",
        outputCol=_FEATURES_COL,
        numFeatures=num_features,
        binary=True,
    ).transform(terms_df)


def train_and_estimate(catalog: DataFrame, model_path: str) -> DataFrame:
    """Train on the catalog's train fold, save the model, and estimate every product's price.

    If the train fold is empty, no model is saved and the estimates are null.
    """
    latest_df = get_latest_stored(
        catalog, "price", "main_cat", "store", "title"
    ).withColumn("amount", parse_price("price"))
    prices_df = latest_df.selectExpr(
        "* EXCEPT (price, amount)",
        "IF(amount > 0 AND amount < double('Infinity'), amount, NULL) AS known_price",
    )
    is_train = col("fold") == TRAIN
    folds_df = prices_df.withColumn("fold", assign_fold(isnotnull("known_price")))
    products, train_count = ScratchSpace(catalog.sparkSession).store_measuring(
        folds_df, count_if(is_train)
    )
    if train_count:
        model = PriceModel.fit(products.filter(is_train))
        model.save(model_path)
        estimates = model.predict(products)
    else:
        estimates = products.selectExpr("*", "double(NULL) AS estimated_price")
    return estimates.select(PRODUCT_CODE, "known_price", "fold", "estimated_price")


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the test fold's mean absolute log error for the model and for a train-median baseline."""
    median_row = middle_values(
        estimates.filter(col("fold") == TRAIN), ["fold"], "known_price"
    ).first()
    median = lit(
        (median_row.low_middle + median_row.high_middle) / 2 if median_row else None
    ).cast("double")
    return estimates.filter(col("fold") == TEST).agg(
        count("*").alias("test_products"),
        expr("avg(abs(ln(estimated_price / known_price))) AS model_error"),
        avg(F.abs(ln(median / col("known_price")))).alias("median_error"),
    )

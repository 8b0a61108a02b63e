"""Predict a product's main category from its title by weighted voting.

A word's weight for a category is the squared fraction of products with that word that belong to the category,
so one category-specific word outweighs many generic ones. The model is stored as a table, and training and
prediction use only joins and aggregations, so there is no limit on vocabulary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, expr, lit

from shelfload.functions.text import distinct_words, is_non_empty
from shelfload.models.folds import TEST, TRAIN, assign_fold
from shelfload.operators.latest import get_latest_stored
from shelfload.operators.lookup import lookup_join
from shelfload.sinks.folder import Folder
from shelfload.spec import PRODUCT_CODE
from shelfload.storage import materialize

_VOTES_SCHEMA = "word string, category string, weight bigint"
_FALLBACK_SCHEMA = "category string"
# Weights are scaled to integers so that near ties do not depend on summation order.
_WEIGHT_SCALE = 10**12


@dataclass(frozen=True)
class CategoryModel:
    """`votes` has a row per word and category. Titles with no votes get `fallback`, the most frequent category."""

    votes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, labelled: DataFrame, min_share: float = 0.1) -> CategoryModel:
        """Fit the model on the `title` and `main_cat` columns.

        Word-category pairs with a share below `min_share` are dropped, so a word has at most 1 / `min_share` votes.
        """
        counts = (
            _explode_title_words(labelled, "main_cat AS category")
            .groupBy("word", "category")
            .count()
        )
        totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
        # Smooth by adding one to the denominator, so a word seen only once is not treated as certain.
        share = col("count") / (col("total") + 1)
        weight = (share * share * _WEIGHT_SCALE).cast("bigint").alias("weight")
        votes = (
            lookup_join(counts, totals, ["word"])
            .filter(share >= min_share)
            .select("word", "category", weight)
        )
        most_frequent = (
            labelled.groupBy("main_cat")
            .count()
            .orderBy(desc("count"), "main_cat")
            .first()
        )
        return cls(votes, most_frequent.main_cat if most_frequent else None)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryModel:
        fallback = (
            spark.read.schema(_FALLBACK_SCHEMA)
            .parquet(f"{path}/fallback")
            .first()
            .category
        )
        return cls(spark.read.schema(_VOTES_SCHEMA).parquet(f"{path}/votes"), fallback)

    def save(self, path: str) -> None:
        self.votes.write.parquet(f"{path}/votes")
        Folder(self.votes.sparkSession, f"{path}/fallback", _FALLBACK_SCHEMA).record(
            category=self.fallback
        )

    def predict(self, products: DataFrame, key: str = PRODUCT_CODE) -> DataFrame:
        """Add `predicted_cat` to rows with a `title` and a unique `key`; null only for an untrained model."""
        matched_votes = _explode_title_words(products, key).join(self.votes, "word")
        scores = matched_votes.groupBy(key, "category").agg(
            F.sum("weight").alias("score")
        )
        top_categories = scores.groupBy(key).agg(
            expr("min_by(category, struct(-score, category)) AS predicted_cat")
        )
        predictions = products.join(top_categories, key, "left")
        return predictions.withColumn(
            "predicted_cat", coalesce("predicted_cat", lit(self.fallback))
        )


def _explode_title_words(products: DataFrame, passthrough_expr: str) -> DataFrame:
    return products.select(
        expr(passthrough_expr), explode(distinct_words("title")).alias("word")
    )


def train_and_predict(catalog: DataFrame, model_path: str) -> DataFrame:
    """Train on the catalog's train fold, save the model, and predict every product with the saved model."""
    products = materialize(
        get_latest_stored(catalog, "main_cat", "title").withColumn(
            "fold", assign_fold(is_non_empty("main_cat"))
        )
    )
    CategoryModel.fit(products.filter(col("fold") == TRAIN)).save(model_path)
    return (
        CategoryModel.load(catalog.sparkSession, model_path)
        .predict(products)
        .drop("title")
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the product count and accuracy of the test fold."""
    return predictions.filter(col("fold") == TEST).selectExpr(
        "count(*) AS test_products", "avg(int(predicted_cat <=> main_cat)) AS accuracy"
    )

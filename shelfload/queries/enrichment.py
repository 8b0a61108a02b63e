"""Jobs that enrich products using the catalog's bought-together graph and text fields."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfload.analytics import links
from shelfload.models import category, price
from shelfload.sources.tables import read_catalog
from shelfload.workspace import Workspace

logger = logging.getLogger(__name__)


def bought_together_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories are bought together and the number of dangling links."""
    return links.links_between_categories(read_catalog(spark, data_dir))


def bought_together_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bought-together graph."""
    return links.product_groups(read_catalog(spark, data_dir))


def bought_together_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute each product's centrality in the bought-together graph."""
    return links.product_centrality(read_catalog(spark, data_dir), iterations)


def category_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each uncategorized product from its nearest neighbors in the bought-together graph."""
    return links.suggest_categories(read_catalog(spark, data_dir))


def predict_main_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a category classifier on titles. Save the model, its predictions and its held-out accuracy."""
    workspace = Workspace.fresh(spark, "category_model")
    predictions_df = category.train_and_predict(
        read_catalog(spark, data_dir), workspace.path("model")
    )
    published_df = workspace.publish("predictions", predictions_df)
    _publish_evaluation(workspace, category.held_out_accuracy(published_df))
    return published_df


def estimate_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on title, category and store. Save the model, its estimates and its held-out error."""
    workspace = Workspace.fresh(spark, "price_model")
    estimates_df = price.train_and_estimate(
        read_catalog(spark, data_dir), workspace.path("model")
    )
    published_df = workspace.publish("estimates", estimates_df)
    _publish_evaluation(workspace, price.held_out_error(published_df))
    return published_df


def _publish_evaluation(workspace: Workspace, metrics_df: DataFrame) -> None:
    logger.info(
        "Model in %s: %s",
        workspace.root,
        workspace.publish("evaluation", metrics_df).first().asDict(),
    )

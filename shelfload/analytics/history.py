"""Product version history with validity periods (SCD Type 2).

A window partitioned only by product would be skewed, sending all rows of a frequently reloaded product to
one task. Instead, changes are detected within one-minute buckets. The per-product window sees only one
summary row per minute, and resolves whatever depends on neighbouring buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
)

from shelfload.functions.instants import MICROS_PER_MINUTE, epoch_bucket
from shelfload.functions.text import is_non_empty
from shelfload.spec import LOADED_AT, PRODUCT_CODE

_PRODUCT_MINUTE_KEYS = [PRODUCT_CODE, "minute"]


def version_history(
    catalog: DataFrame, tracked_cols: Sequence[str] = ("price", "store")
) -> DataFrame:
    """Return one row per period in which a product's `tracked_cols` were unchanged.

    Rows with the same load timestamp are deduplicated to one observation, keeping the greatest values.
    Reverting to earlier values creates a new version. `valid_to` is null for the current version.
    """
    observations = _build_observations(catalog, tracked_cols)
    boundaries = _get_minute_boundaries(observations)
    version_starts = (
        observations.filter("place = 1 OR changed")
        .join(boundaries, _PRODUCT_MINUTE_KEYS)
        .filter("changed OR opens_version")
        .withColumn("start", expr("struct(observations_before + place AS place, at)"))
    )
    minute_window = Window.partitionBy(*_PRODUCT_MINUTE_KEYS).orderBy("at")
    versions = version_starts.withColumns(
        {
            "version_no": col("versions_before") + row_number().over(minute_window),
            "next_start": coalesce(lead("start").over(minute_window), "later_start"),
        }
    )
    return versions.selectExpr(
        PRODUCT_CODE,
        "version_no",
        "value.*",
        "at AS valid_from",
        "next_start.at AS valid_to",
        "coalesce(next_start.place, observations_in_all + 1) - start.place AS observations",
    )


def _build_observations(catalog: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Return each observation with its row number (`place`) and `changed` flag within its minute bucket."""
    observations = (
        catalog.filter(is_non_empty(PRODUCT_CODE))
        .groupBy(PRODUCT_CODE, col(LOADED_AT).alias("at"))
        .agg(F.max(struct(*tracked_cols)).alias("value"))
        .withColumn("minute", epoch_bucket("at", MICROS_PER_MINUTE))
    )
    minute_window = Window.partitionBy(*_PRODUCT_MINUTE_KEYS).orderBy("at")
    has_changed = coalesce(col("value") != lag("value").over(minute_window), lit(False))
    return observations.withColumns(
        {"place": row_number().over(minute_window), "changed": has_changed}
    )


def _get_minute_boundaries(observations: DataFrame) -> DataFrame:
    """Compute the offsets and version boundaries that link each product's minute bucket to earlier and later ones."""
    per_minute = observations.groupBy(*_PRODUCT_MINUTE_KEYS).agg(
        expr("count(*) AS size"),
        expr("count_if(changed) AS changes"),
        expr("min(at) AS first_at"),
        expr("min_by(value, at) AS first_value"),
        expr("max_by(value, at) AS last_value"),
        expr("min(place) FILTER (WHERE changed) AS change_place"),
        expr("min(at) FILTER (WHERE changed) AS change_at"),
    )
    product_window = Window.partitionBy(PRODUCT_CODE)
    ordered_window = product_window.orderBy("minute")
    lookahead_window = product_window.orderBy(desc("minute")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_offsets = per_minute.withColumns(
        {
            "opens_version": ~col("first_value").eqNullSafe(
                lag("last_value").over(ordered_window)
            ),
            "observations_before": F.sum("size").over(ordered_window) - col("size"),
            "observations_in_all": F.sum("size").over(product_window),
        }
    )
    version_count = expr("changes + int(opens_version)")
    first_start = expr("""CASE
            WHEN opens_version THEN struct(observations_before + 1 AS place, first_at AS at)
            WHEN changes > 0 THEN struct(observations_before + change_place AS place, change_at AS at)
        END""")
    return with_offsets.select(
        *_PRODUCT_MINUTE_KEYS,
        "opens_version",
        "observations_before",
        "observations_in_all",
        (F.sum(version_count).over(ordered_window) - version_count).alias(
            "versions_before"
        ),
        last(first_start, ignorenulls=True).over(lookahead_window).alias("later_start"),
    )

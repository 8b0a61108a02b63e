"""Lookup joins that tolerate heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    also: str = "true",
) -> DataFrame:
    """Join each row to its single match in `lookup_df` on null-safe `join_keys` and the extra SQL condition `also`.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only if each side of the join has its own shuffle, which is not the case when
    `lookup_df` was just aggregated by the same keys. Null-safe keys are hashed differently from
    plain keys, which forces that shuffle on both sides.
    """
    aliases = {key: f"_key_{key}" for key in join_keys}
    condition = " AND ".join(
        [*(f"{key} <=> {alias}" for key, alias in aliases.items()), f"({also})"]
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )

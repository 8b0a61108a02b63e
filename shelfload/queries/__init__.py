"""Built-in jobs that run on a directory of the standard tables.

Each job takes a SparkSession and that directory, and returns a DataFrame. Jobs that write output use a new
workspace under `spark.checkpoint.dir` and never modify their input.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfload.queries import (
    catalog,
    cleaning,
    enrichment,
    feed,
    loads,
    runs,
    streams,
    tables,
)

Job = Callable[[SparkSession, str], DataFrame]

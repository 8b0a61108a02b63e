"""Storage for intermediate results that survive executor loss."""

from __future__ import annotations

import secrets
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import count
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfload.session import is_local, session_defaults

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfload-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, grouped by application so old paths can expire together."""
    return f"{get_shared_folder(spark)}/shelfload/{spark.sparkContext.applicationId}/{label}_{uuid.uuid4().hex[:16]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def isolated_staging_options() -> dict[str, str]:
    """Return write options that give a job its own staging directory.

    By default all jobs writing to a path share one, so an append would commit files left by a killed job.
    """
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))}


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """List the names directly under `path` that start with `prefix`. A missing directory gives an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    names = (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [name for name in names if name.startswith(prefix)]


def file_starts_with(spark: SparkSession, path: str, prefix: bytes) -> bool:
    """Return whether a file's raw bytes start with `prefix`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return all(stream.read() == byte for byte in prefix)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path, which support any storage that Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchSpace:
    """A temporary directory on shared storage for one job's intermediate results.

    Besides truncating lineage, materializing a result gives the planner its actual size, so later joins
    broadcast it only if it really is small. Used as a context manager, it deletes the directory on
    success and keeps the files for debugging on failure.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._root = new_folder_path(spark, "scratch")
        self._steps = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type in (None, GeneratorExit):
            fs, hadoop_path = _get_fs_and_path(self._spark, self._root)
            fs.delete(hadoop_path, True)

    def store(
        self, frame: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Write `frame` to Parquet and read it back."""
        path = f"{self._root}/step_{next(self._steps)}"
        frame.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(frame.schema).parquet(path)

    def store_measuring(
        self, frame: DataFrame, metric: Column | None = None
    ) -> tuple[DataFrame, Any]:
        """Like `store`, but also return a metric (the row count by default) observed during the write."""
        observation = Observation()
        metric = F.count("*") if metric is None else metric
        stored_df = self.store(frame.observe(observation, metric.alias("value")))
        return stored_df, observation.get["value"]


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize `frame` with `ScratchSpace.store`, keeping the files so the caller can read it later."""
    return ScratchSpace(frame.sparkSession).store(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for reuse within a `with` block. Lost cache blocks are recomputed from its lineage.

    The first action should scan it only once, since concurrent scans would each compute it.
    """
    # The cache's dictionary encoding saves little on free text and slows a load by about 20%.
    with session_defaults(
        frame.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield frame.persist()
        finally:
            frame.unpersist()

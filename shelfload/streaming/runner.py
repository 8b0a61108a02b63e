"""Run a streaming query over the currently available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shelfload.session import is_local, session_defaults

MicroBatchHandler = Callable[[DataFrame, int], None]

# State never expires, so it needs a disk-backed store with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost a lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# State cannot be repartitioned later, and a cluster may not have all of its executors yet when a stream first starts.
_MIN_CLUSTER_PARTITIONS = 200


class MicroBatchLimitReached(Exception):
    """Stops a stream at its batch limit. Spark logs an error, but `process_available_batches` returns normally."""


def process_available_batches(
    stream: DataFrame,
    handler: MicroBatchHandler,
    checkpoint: str,
    max_pieces: int | None = None,
    mode: str = "append",
) -> int:
    """Call `handler` on each available micro-batch, committing it before the next, and return the batch count.

    `max_pieces` caps the number of batches (None or 0 means no limit); a later call with the same
    checkpoint resumes from there. After a crash, the last batch is replayed with the same batch ID.
    """
    if max_pieces is not None and max_pieces < 0:
        raise ValueError(f"max_pieces must not be negative, not {max_pieces}")
    batch_count = 0
    limit_reached = False

    def process_within_limit(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal batch_count, limit_reached
        if max_pieces and batch_count >= max_pieces:
            # Returning would commit this batch unprocessed, and stop() would race with the previous commit.
            limit_reached = True
            raise MicroBatchLimitReached(
                f"stopping after {batch_count} pieces, as asked"
            )
        try:
            handler(batch_df, batch_id)
        except Exception:
            raise
        except BaseException as exc:
            # Py4J only propagates Exception subclasses. SystemExit and the like would hang the stream.
            raise RuntimeError(f"piece {batch_id} was interrupted by {exc!r}") from exc
        batch_count += 1

    writer = (
        stream.writeStream.foreachBatch(process_within_limit)
        .outputMode(mode)
        .trigger(availableNow=True)
    )
    with session_defaults(
        stream.sparkSession, _get_stream_defaults(stream.sparkSession)
    ):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not limit_reached:
            raise
    finally:
        query.stop()
    return batch_count


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store settings, aiming for one partition per core since every batch opens and commits each one."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)
    return {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(num_partitions),
    }

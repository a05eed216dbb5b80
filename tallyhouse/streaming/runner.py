"""Helpers for starting streaming queries whose micro-batches update stored tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Keep state on the executors' local disks, and checkpoint only each micro-batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()
_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def create_trigger_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per trigger, for jobs that poll for their own input."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )


@contextmanager
def adaptive_execution(batch: DataFrame) -> Iterator[None]:
    """Temporarily enable adaptive query execution (AQE) to split and coalesce partitions in micro-batch queries.

    A stateful stream disables AQE in its own session because state partitioning is fixed. Those partitions are
    planned before the micro-batch reaches ``foreachBatch``, so enabling AQE here does not affect them.
    """
    conf = batch.sparkSession.conf
    previous_value = conf.get(_AQE_ENABLED_CONF)
    conf.set(_AQE_ENABLED_CONF, "true")
    try:
        yield
    finally:
        conf.set(_AQE_ENABLED_CONF, previous_value)


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that triggers at an interval such as '1 hour', or once over available data if ``every`` is None.

    Progress and state are checkpointed to ``path/checkpoint``, alongside the output tables, and a restarted query
    resumes from there. Aggregations emit only the rows updated by each micro-batch. Their state never expires,
    so it is kept in RocksDB unless the session configures another state store.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/checkpoint"
    )
    writer = writer.foreachBatch(write_batch).trigger(**trigger)
    conf = df.sparkSession.conf
    # A query copies the session config when it starts, so these defaults can be unset right afterwards.
    with _START_LOCK:
        missing_keys = [
            key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None
        ]
        for key in missing_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                conf.unset(key)

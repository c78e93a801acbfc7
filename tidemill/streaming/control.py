"""Central helpers for starting and awaiting streaming queries."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemill.folders import Folder
from tidemill.plans.parallelism import compute_heavy_partitions
from tidemill.session import session_settings

# A trigger is one of these two, or an interval such as "30 seconds".
AVAILABLE_NOW = "available-now"
UNTIL_STOPPED = "0 seconds"

NO_IDLE_TRIGGERS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Tracking the state row count costs a read before every write, so it is disabled by default.
_STATE_ROWS_SETTING = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
COUNT_STATE_ROWS = {_STATE_ROWS_SETTING: "true"}

# RocksDB keeps state off-heap and on disk. Changelog checkpointing uploads only each micro-batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    _STATE_ROWS_SETTING: "false",
}

# Hadoop already checksums local files, and its default rename implementation spawns a process per file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
POLL_SECONDS = 0.02


@dataclass(frozen=True)
class StreamJob:
    """A started query and a reader for its output so far. As a context manager, it stops the query on exit."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, *failure) -> None:
        self.query.stop()

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result, or raise its exception if it failed."""
        await_termination(self.query)
        return self.read()

    def viewed_as(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a job for the same query that applies ``transform`` whenever its result is read."""
        return StreamJob(self.query, lambda: transform(self.read()))


def _unset_defaults(spark: SparkSession, output: str) -> dict[str, str]:
    """Return defaults for state configs the session has not set. The partition count is fixed once checkpointed."""
    defaults = {
        **STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(compute_heavy_partitions(spark)),
    }
    if Folder(spark, output).is_on_local_disk():
        defaults |= LOCAL_DISK_DEFAULTS
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start_query(
    stream_df: DataFrame,
    sink: Callable[[DataStreamWriter], DataStreamWriter],
    output: str,
    mode: str,
    trigger: str = AVAILABLE_NOW,
    name: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint under ``output``.

    ``trigger`` is ``AVAILABLE_NOW``, ``UNTIL_STOPPED`` or an interval; ``settings`` apply to this query only.

    The results and checkpoint share a directory because batch IDs are only meaningful with their
    checkpoint. Spark rejects an output ``mode`` that the query or the sink does not support.
    """
    spark = stream_df.sparkSession
    writer = sink(
        stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", f"{output}/_checkpoint"
        )
    )
    writer = (
        writer.trigger(availableNow=True)
        if trigger == AVAILABLE_NOW
        else writer.trigger(processingTime=trigger)
    )
    with session_settings(
        spark, {**_unset_defaults(spark, output), **(settings or {})}
    ):
        return writer.start(queryName=name)


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate and raise its exception, if any. A keyboard interrupt stops the query."""
    try:
        # Poll in Python instead of blocking in the JVM so that an interrupt does not break the Py4J connection.
        while query.isActive:
            time.sleep(POLL_SECONDS)
    except KeyboardInterrupt:
        query.stop()
        raise
    query.awaitTermination()


def run_one_trigger(start_fn: Callable[[str], StreamingQuery]) -> None:
    """Start a query with ``start_fn(trigger)`` and stop it after one trigger, respecting source rate limits."""
    # The first trigger fires immediately, regardless of the interval.
    query = start_fn("365 days")
    try:
        while query.isActive and not query.lastProgress:
            time.sleep(POLL_SECONDS)
    finally:
        query.stop()
    query.awaitTermination()

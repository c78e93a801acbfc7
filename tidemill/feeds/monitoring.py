"""Count lines from multiple feeds concurrently and record streaming query progress."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.replay import Replay
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.streaming.outputs import publish_snapshots
from tidemill.streaming.progress import ProgressLog


def start_line_count(lines: DataFrame, output: str, **options) -> StreamJob:
    """Maintain a running line count, reporting it and the latest ``drop_no`` as observed metrics on each trigger."""
    line_count = lines.observe("delivery", F.max("drop_no").alias("drop_no")).agg(
        F.count("*").alias("total_rows")
    )
    return publish_snapshots(
        line_count.observe("total", F.max("total_rows").alias("total_rows")),
        output,
        **options,
    )


def replay_concurrently(
    spark: SparkSession, replays: Mapping[str, Replay], output: str
) -> DataFrame:
    """Run one line count query per replay concurrently, each named after its key, and return their progress events.

    If a query fails, its exception is propagated. All queries are stopped on both success and failure.
    """
    with ProgressLog(
        spark, f"{output}/progress", replays
    ) as progress_log, ExitStack() as stack:
        queries = []
        for name, replay in replays.items():
            job = start_line_count(
                replay.stream,
                f"{output}/counts/{name}",
                name=name,
                trigger=UNTIL_STOPPED,
            )
            stack.callback(job.query.stop)
            queries.append(job.query)
        while any(replay.waiting for replay in replays.values()):
            for replay in replays.values():
                replay.release()
            for query in queries:
                query.processAllAvailable()
    return progress_log.read()


def get_nonempty_triggers(events: DataFrame) -> DataFrame:
    """Return one row per trigger that had input, given the progress events of :func:`start_line_count` queries."""
    return events.filter(F.col("input_rows") > 0).select(
        "query_name",
        F.col("observed.drop_no").cast("int").alias("drop_no"),
        "input_rows",
        F.col("observed.total_rows").cast("bigint").alias("total_rows"),
        "duration_ms",
    )

"""Partition sizing and concurrent job submission to make full use of the available cores."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidemill.folders import Folder
from tidemill.session import is_local, move_to, clone_session

SPLIT_BYTES = 128 << 20
CONCURRENT_JOBS = 8

# Task size bounds for iterative jobs: startup overhead dominates smaller tasks, and larger ones may run out of memory.
LEAST_ROWS_PER_TASK = 25_000
MOST_ROWS_PER_TASK = 4_000_000


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_heavy_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that precedes compute-intensive work.

    Without an explicit count, adaptive query execution would coalesce these partitions because they are small.
    """
    return (
        cores(spark)
        if is_local(spark)
        else max(cores(spark), shuffle_partitions(spark))
    )


def max_useful_tasks(row_count: int) -> int:
    """Return the maximum number of tasks worth launching for repeated scans of ``row_count`` rows."""
    return max(1, row_count // LEAST_ROWS_PER_TASK)


def loop_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a loop that shuffles ``row_count`` rows per iteration.

    Every task reports metrics for its entire plan, so each iteration is limited to a single wave
    of tasks as long as memory allows.
    """
    return max(
        min(max_useful_tasks(row_count), cores(spark)),
        math.ceil(row_count / MOST_ROWS_PER_TASK),
    )


def without_adaptive_execution(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Bind ``rows`` to a session with AQE disabled, so many similar stages run as one job without replanning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    return move_to(clone_session(rows.sparkSession, settings), rows)


def repartition_if_small(
    rows: DataFrame, *key: str, stored: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores by a unique key, ahead of expensive per-row work.

    Input with at least one file or full split per core is returned unchanged, so large tables avoid
    this shuffle. For a stream, the files of its backing table ``stored`` are checked instead.
    """
    spark = rows.sparkSession
    files = (rows if stored is None else stored).inputFiles()
    num_tasks = cores(spark)
    if not files or len(files) >= num_tasks:
        return rows
    if (
        sum(Folder(spark, unquote(file)).size() for file in files)
        >= num_tasks * SPLIT_BYTES
    ):
        return rows
    return rows.repartition(num_tasks, *key)


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small jobs use the cores that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)

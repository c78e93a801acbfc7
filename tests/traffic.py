"""Measure the data transferred by Spark jobs, using stage metrics from the status store."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield metrics populated on exit: bytes ``collected`` and ``shuffled``, and max tasks per stage (``most_tasks``)."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                collected=stage.resultSize(), shuffled=stage.shuffleWriteBytes()
            )
            metrics["most_tasks"] = max(metrics["most_tasks"], stage.numCompleteTasks())

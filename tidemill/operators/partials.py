"""Reduce a DataFrame to a single NumPy array of bounded size."""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.plans.broadcasts import DEFAULT_LIMIT

FAN_IN = 16
MAX_COLLECT_BYTES = 12 << 20


def reduce_partitions(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    merge_fn: np.ufunc = np.add,
    identity: float = 0.0,
) -> np.ndarray:
    """Aggregate each partition of a materialized DataFrame into an array of doubles, and merge the results.

    With many partitions, a tree reduction runs on the executors first, so that no process receives more
    than ``FAN_IN`` large arrays. Iterative algorithms call this at every step, so the reduction
    continues until one array remains or the remaining arrays together fit in ``MAX_COLLECT_BYTES``.
    """

    def serialize(array: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"partial": [np.asarray(array, np.float64).tobytes()]})

    def merge_partials(buffers: Iterator[bytes]) -> np.ndarray:
        return reduce(
            merge_fn,
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.full(shape, identity),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(aggregate_fn(batches))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(
            merge_partials(
                partial.as_py() for batch in batches for partial in batch["partial"]
            )
        )

    array_bytes = max(8 * int(np.prod(shape)), 1)
    fan_in = max(FAN_IN, DEFAULT_LIMIT // array_bytes)
    partials_df, num_partitions = (
        rows.mapInArrow(aggregate_partition, "partial binary"),
        rows.rdd.getNumPartitions(),
    )
    while num_partitions > min(fan_in, MAX_COLLECT_BYTES // array_bytes or 1):
        num_partitions = -(-num_partitions // fan_in)
        parent_id = (F.spark_partition_id() / fan_in).cast("int").alias("parent")
        shuffled_df = partials_df.select("partial", parent_id).repartitionById(
            num_partitions, "parent"
        )
        partials_df = shuffled_df.mapInArrow(merge_partition, "partial binary")
    return merge_partials(row.partial for row in partials_df.collect())


def sum_partials(
    rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Apply ``partial`` to every batch of a materialized DataFrame and sum the results."""
    return reduce_partitions(
        rows, lambda batches: sum(map(partial, batches), zero), zero.shape
    )

"""Map-side deduplication before a stateful streaming shuffle, since Spark only combines map-side for aggregations."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemill.functions.matrices import coalesce_batches

DEDUP_CHUNK_ROWS = 1 << 17


def deduplicate_within_chunks(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each chunk of a partition, without state or a shuffle.

    Every distinct row is emitted at least once, so the downstream step must still deduplicate. This
    keeps a heavily redelivered row from overloading the single task that holds its state.
    """

    def deduplicate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, DEDUP_CHUNK_ROWS):
            deduped = chunk.group_by(chunk.column_names, use_threads=False).aggregate(
                []
            )
            yield from deduped.cast(chunk.schema).to_batches()

    return df.mapInArrow(deduplicate_partition, df.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    Keys are kept in the on-disk state store, so each trigger costs one lookup per row and scans no history.
    """
    return deduplicate_within_chunks(stream).dropDuplicates([key])

"""Lineage truncation using shared storage, so that losing an executor only reruns its in-flight tasks."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidemill.folders import Folder, create_scratch_folder, get_shared_root


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, giving downstream plans pruning and size statistics."""
    return _write_and_read(
        rows, f"{create_scratch_folder(rows.sparkSession, 'table')}/rows", partition_by
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint, which preserves its partitions."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationMaterializer:
    """Materializes the state of an iterative algorithm, keeping only the latest iteration."""

    def __init__(self) -> None:
        self._previous: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and delete the previous one, which must not be read again."""
        folder = Folder(
            rows.sparkSession, create_scratch_folder(rows.sparkSession, "iteration")
        )
        materialized_df = _write_and_read(rows, f"{folder.path}/rows")
        self._replace_by(folder)
        return materialized_df

    def advance_in_place(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`advance`, but use a checkpoint to avoid reshuffling the state in the next iteration."""
        checkpointed_df = checkpoint(rows)
        checkpoint_path = (
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._replace_by(Folder(rows.sparkSession, checkpoint_path))
        return checkpointed_df

    def _replace_by(self, folder: Folder) -> None:
        if self._previous:
            self._previous.remove()
        self._previous = folder

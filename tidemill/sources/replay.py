"""Replay stored rows through a streaming job, one batch per trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tidemill.folders import Folder, create_scratch_folder
from tidemill.functions.times import epoch_micros, utc_time
from tidemill.session import session_settings
from tidemill.sources.tables import read_table, stream_table
from tidemill.streaming.control import (
    AVAILABLE_NOW,
    NO_IDLE_TRIGGERS,
    UNTIL_STOPPED,
    StreamJob,
    run_one_trigger,
)

DEFAULT_REPLAY_BATCHES = 3
StartJob = Callable[..., StreamJob]


def period_number(time_col: str, boundaries: Sequence[str]) -> Column:
    """Bucket a timestamp by ascending ``boundaries``: 1 before the first, 2 before the second, and so on."""
    return sum(
        (
            (F.col(time_col) >= utc_time(boundary)).cast("int")
            for boundary in boundaries
        ),
        F.lit(1),
    )


class Replay:
    """Splits stored rows into numbered batches that appear in :attr:`stream` only when released.

    Each batch is a directory of files written in parallel. It is released with a single atomic
    rename, so a trigger never sees a partial batch.
    """

    def __init__(self, rows: DataFrame, batch_id: Column):
        self._spark = rows.sparkSession
        self._root = create_scratch_folder(self._spark, "replay")
        rows.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
            f"{self._root}/waiting"
        )
        self.waiting = self._folder("waiting").numbered("delivery")
        input_dir = self._folder("inbox")
        input_dir.create()
        self.stream = self._spark.readStream.schema(rows.schema).parquet(
            input_dir.path, recursiveFileLookup=True
        )

    @classmethod
    def by_arrival(
        cls,
        rows: DataFrame,
        arrival_col: str,
        num_batches: int = DEFAULT_REPLAY_BATCHES,
    ) -> "Replay":
        """Split rows into equal-width ranges of a non-null arrival timestamp or sequence number."""
        is_timestamp = isinstance(rows.schema[arrival_col].dataType, TimestampNTZType)
        arrival = (
            epoch_micros(F.col(arrival_col)) if is_timestamp else F.col(arrival_col)
        ).cast("double")
        min_arrival, max_arrival = (
            value or 0.0 for value in rows.agg(F.min(arrival), F.max(arrival)).first()
        )
        bucket_width = (max_arrival - min_arrival) / num_batches or 1.0
        return cls(
            rows,
            F.least(
                F.floor((arrival - min_arrival) / bucket_width), F.lit(num_batches - 1)
            ),
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._root}/{name}")

    def release(self) -> None:
        """Move the next pending batch, if any, into the stream's input directory."""
        if self.waiting:
            batch_id = self.waiting.pop(0)
            self._folder(f"waiting/delivery={batch_id}").move_to(
                self._folder(f"inbox/{batch_id}")
            )

    def release_through(self, last_batch_id: int) -> None:
        """Release all pending batches up to and including ``last_batch_id``."""
        while self.waiting and self.waiting[0] <= last_batch_id:
            self.release()

    def play(self, start_job: StartJob) -> DataFrame:
        """Run ``start_job(stream, trigger=...)`` over all batches and return the job's result.

        No-data micro-batches are disabled while more input is pending. The job is then stopped and
        resumed from its checkpoint for the last batch, after which it may finalize its windows.
        """
        if len(self.waiting) > 1:
            with session_settings(self._spark, NO_IDLE_TRIGGERS):
                query = start_job(self.stream, trigger=UNTIL_STOPPED).query
            try:
                while len(self.waiting) > 1:
                    self.release()
                    query.processAllAvailable()
            finally:
                query.stop()
        self.release()
        return start_job(self.stream, trigger=AVAILABLE_NOW).finish()


def replay_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    start_job: StartJob,
    arrival_col: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Replay a stored table's ``columns`` (all by default) through a job, over several triggers and a restart.

    A table with enough files is streamed in place, a subset of its files per trigger. Otherwise it
    is copied into batches split by ``arrival_col``.
    """
    source_df = read_table(spark, tables_dir, name)
    columns, num_files = list(columns or source_df.columns), len(source_df.inputFiles())
    if num_files < DEFAULT_REPLAY_BATCHES:
        replay = Replay.by_arrival(
            source_df.select(*dict.fromkeys([*columns, arrival_col])), arrival_col
        )
        return replay.play(
            lambda stream, trigger: start_job(stream.select(*columns), trigger=trigger)
        )
    stream = stream_table(
        spark, tables_dir, name, files_per_trigger=num_files // DEFAULT_REPLAY_BATCHES
    ).select(*columns)
    run_one_trigger(lambda trigger: start_job(stream, trigger=trigger).query)
    return start_job(stream, trigger=AVAILABLE_NOW).finish()

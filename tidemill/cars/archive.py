"""Archive raw messages from multiple topics and track each topic's offsets and throughput."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sinks.tables import BATCH, AppendTable
from tidemill.sources.replay import Replay
from tidemill.sources.schemas import SCHEMAS
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.streaming.outputs import force_evaluation, for_each_batch
from tidemill.streaming.progress import ProgressLog

_PARTITION_KEY = ["topic", "partition_no"]
_OFFSETS_SCHEMA = "topic string, partition_no int, input_rows bigint, start_offset bigint, end_offset bigint, sink_rows bigint"


class MessageArchive:
    """Stores the ``messages``, ``offsets`` and ``progress`` tables in one folder; all persist across restarts.

    Each batch of ``offsets`` lists all partitions read so far, so a trigger only needs the previous batch.
    """

    def __init__(self, spark: SparkSession, output: str, topics: Sequence[str]):
        self._spark = spark
        self._output = output
        self._topics = list(topics)
        self._name = f"archive {output}"
        self.messages = AppendTable(
            spark, f"{output}/messages", SCHEMAS["car_messages"]
        )
        self._offsets = AppendTable(spark, f"{output}/offsets", _OFFSETS_SCHEMA)

    def progress_log(self) -> ProgressLog:
        """Return a context manager that records source and sink progress. Keep it open for the stream's lifetime."""
        return ProgressLog(
            self._spark, f"{self._output}/progress", [self._name], flush_every=1
        )

    def start(
        self,
        sources: Mapping[str, DataFrame],
        after_trigger: Callable[[], None] = lambda: None,
        **options,
    ) -> StreamJob:
        """Append each topic's raw messages exactly once. The job's result is the ``messages`` table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._add(batch_df, batch_id)
            after_trigger()

        combined = reduce(
            DataFrame.unionByName, (sources[topic] for topic in self._topics)
        )
        return StreamJob(
            for_each_batch(
                combined, process_batch, self._output, name=self._name, **options
            ),
            self.messages.read,
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, because every scan adds to the source's input row count in Spark.
        if not self.messages.append(batch_df, batch_id):
            force_evaluation(batch_df)
        new_messages = self.messages.read([batch_id])
        previous_offsets = self._offsets.read([batch_id - 1] if batch_id else [])
        batch_stats = new_messages.groupBy(*_PARTITION_KEY).agg(
            F.count("*").alias("input_rows"), F.max("msg_offset").alias("last")
        )
        start_offsets = previous_offsets.select(
            *_PARTITION_KEY, F.col("end_offset").alias("start_offset")
        )
        sink_rows = (
            F.coalesce(previous_offsets.agg(F.max("sink_rows")).scalar(), F.lit(0))
            + new_messages.agg(F.count("*")).scalar()
        )
        progress_columns = {
            "end_offset": F.greatest("start_offset", "last"),
            "sink_rows": sink_rows,
        }
        self._offsets.append(
            start_offsets.join(batch_stats, _PARTITION_KEY, "full").withColumns(
                progress_columns
            ),
            batch_id,
        )

    def status(self) -> DataFrame:
        """Return offsets, source row counts and rates, and the sink row count per ``batch`` and non-empty partition."""
        progress = self.progress_log().read().filter(F.col("input_rows") > 0)
        source_progress = progress.select(
            F.col("trigger_no").alias(BATCH),
            F.posexplode("sources").alias("place", "source"),
        )
        topic = F.lit(self._topics)[F.col("place")].alias("topic")
        topic_progress = source_progress.select(BATCH, topic, "source").dropDuplicates(
            [BATCH, "topic"]
        )
        partition_offsets = self._offsets.read_numbered().filter(
            F.col("input_rows") > 0
        )
        return partition_offsets.join(topic_progress, [BATCH, "topic"], "left").select(
            BATCH,
            *_PARTITION_KEY,
            "input_rows",
            "start_offset",
            "end_offset",
            F.col("source.input_rows").alias("source_rows"),
            "sink_rows",
            "source.input_rate",
            "source.processed_rate",
        )

    def replay(
        self, replays: Mapping[str, Replay], delivery_ids: Sequence[int]
    ) -> None:
        """Start or resume the stream, run one trigger for each of ``delivery_ids``, and stop it."""
        pending = list(delivery_ids)

        # The stream does not poll for input during a trigger, so the next one picks up all topics' deliveries together.
        def release_next() -> None:
            if pending:
                delivery_id = pending.pop(0)
                for replay in replays.values():
                    replay.release_through(delivery_id)

        release_next()
        sources = {topic: replay.stream for topic, replay in replays.items()}
        with self.progress_log(), self.start(
            sources, release_next, trigger=UNTIL_STOPPED
        ) as job:
            job.query.processAllAvailable()

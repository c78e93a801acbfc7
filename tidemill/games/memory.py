"""Experience replay: a buffer of recent transitions across all episodes, and random mini-batch sampling."""

import math
import sys
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.folders import Folder
from tidemill.functions.times import epoch_micros
from tidemill.games.transitions import (
    FRAME_KEY,
    is_complete_transition,
    merge_partial_transitions,
    build_partial_transitions,
    filter_complete_transitions,
)
from tidemill.operators.ranking import add_row_numbers
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import BATCH, AppendTable, SnapshotTable
from tidemill.sources.tables import read_partitions
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import for_each_batch

REPLAY_RETENTION = timedelta(days=7)
SAMPLE_FRACTION = Fraction(1, 10)
MINI_BATCH_SIZE = 32


def _played_at_micros() -> Column:
    return epoch_micros(F.col("played_at"))


def _with_daily_max_time(merged: DataFrame) -> DataFrame:
    """Return the complete transitions with ``until``, the latest transition time of their day in epoch microseconds."""
    with_day = filter_complete_transitions(merged).withColumn(
        "day", F.col("played_at").cast("date")
    )
    return with_day.join(
        F.broadcast(
            with_day.groupBy("day").agg(F.max(_played_at_micros()).alias("until"))
        ),
        "day",
    ).drop("day")


class _ReplayBuffer:
    """Stores complete ``transitions``, partitioned by trigger and day, and unmatched partial ones in ``waiting``.

    Each partition is named after its latest timestamp, so expired partitions can be found without a scan.
    """

    def __init__(self, partial_transitions: DataFrame, output: str, span: timedelta):
        self._spark = partial_transitions.sparkSession
        self._span = span // timedelta(microseconds=1)
        self._waiting = SnapshotTable(
            self._spark, f"{output}/waiting", partial_transitions.schema
        )
        self._stored = AppendTable(
            self._spark,
            f"{output}/transitions",
            _with_daily_max_time(partial_transitions).schema,
            ["until"],
        )

    def _folders(self) -> tuple[dict[str, int], int]:
        """Return the latest timestamp of each partition folder and the inclusive expiry cutoff."""
        folders = Folder(self._spark, self._stored.path).matching(f"{BATCH}=*/until=*")
        max_times = {folder: int(folder.rpartition("=")[2]) for folder in folders}
        return max_times, (
            max(max_times.values()) - self._span if max_times else -sys.maxsize
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._waiting.version() >= batch_id:
            return
        merged = materialize(
            merge_partial_transitions(batch_df.unionByName(self._waiting.read()))
        )
        if self._stored.append(_with_daily_max_time(merged), batch_id):
            for folder in self._stored.folder(batch_id).matching("until=*"):
                Folder(self._spark, folder).note_as_own()
        max_times, cutoff = self._folders()
        # A partial transition with only its next state has no timestamp, so it is retained until its start arrives.
        self._waiting.publish(
            merged.filter(
                ~is_complete_transition()
                & F.coalesce(_played_at_micros() > cutoff, F.lit(True))
            ),
            batch_id,
        )
        for folder in (
            folder for folder, max_time in max_times.items() if max_time <= cutoff
        ):
            Folder(self._spark, folder).remove_if_own()

    def read(self) -> DataFrame:
        max_times, cutoff = self._folders()
        unexpired_folders = [
            folder for folder, max_time in max_times.items() if max_time > cutoff
        ]
        transitions = read_partitions(
            self._spark, self._stored.path, unexpired_folders, self._stored.schema
        )
        return transitions.filter(_played_at_micros() > cutoff).drop("until").distinct()


def start_replay_memory(
    frames: DataFrame,
    output: str,
    span: timedelta = REPLAY_RETENTION,
    first_frame: int = 0,
    **options,
) -> StreamJob:
    """Maintain a buffer of transitions less than ``span`` older than the latest. Frames may arrive out of order.

    Each trigger appends only the transitions it completes and deletes expired partitions written by this
    application. Expired transitions are excluded from the result immediately. A frame numbered
    ``first_frame`` starts its episode, so it does not wait for a preceding frame.
    """
    precedes_first_frame = F.col("played_at").isNull() & (
        F.col("frame_no") == first_frame - 1
    )
    partial_transitions = build_partial_transitions(
        frames, carried=["played_at"]
    ).filter(~precedes_first_frame)
    buffer = _ReplayBuffer(partial_transitions, output, span)
    return StreamJob(
        for_each_batch(partial_transitions, buffer.add, output, **options), buffer.read
    )


def sample_mini_batches(
    transitions: DataFrame,
    fraction: Fraction = SAMPLE_FRACTION,
    batch_size: int = MINI_BATCH_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Sample an exact ``fraction`` of the transitions, rounded up, in random order and without replacement.

    Rows are ordered by a seeded hash of their key, so the result is independent of input partitioning.
    Only hashes below a threshold slightly above ``fraction`` are sorted; it is raised if too few rows qualify.
    """
    hashed = materialize(
        transitions.withColumn("ticket", F.xxhash64(F.lit(seed), *FRAME_KEY))
    )
    total_rows = hashed.count()
    sample_size = math.ceil(total_rows * fraction)

    expected_rank = (F.col("ticket") / 2.0**64 + 0.5) * total_rows
    margin = 6 * math.sqrt(sample_size) + 1
    while (
        candidates := hashed.filter(expected_rank <= sample_size + margin)
    ).count() < sample_size:
        margin *= 2

    sampled = add_row_numbers(candidates, ["ticket", *FRAME_KEY], "draw_no").filter(
        F.col("draw_no") < sample_size
    )
    return sampled.drop("ticket").withColumn(
        "batch_no", F.expr(f"draw_no DIV {batch_size}")
    )

"""Streaming episode scoreboard that tolerates out-of-order and duplicate frames.

No built-in aggregate sums each frame exactly once, and ``dropDuplicates`` would keep a state row per frame.
The custom state is a bitmap with one bit per frame, keyed by tiles of adjacent episodes and frame numbers.
This amortizes the Python call overhead over short episodes and distributes long ones across many tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidemill.operators.copies import deduplicate_within_chunks
from tidemill.sinks.tables import KeyedTable, add_up
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import upsert_changes

TILE_EPISODES = 64
TILE_FRAMES = 256
_SCORE_DELTA_SCHEMA = "episode_id bigint, frames bigint, score bigint, endings bigint"


def _count_new_frames(
    _: tuple, arrived: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield per-episode deltas for the frames that this tile has not seen before."""
    bitmap = state.get[0] if state.exists else bytes(TILE_EPISODES * TILE_FRAMES // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for frames in arrived:
        new_frames = frames[seen[frames["place"]] == 0].drop_duplicates("place")
        seen[new_frames["place"]] = 1
        yield new_frames.groupby("episode_id", as_index=False)[
            ["frames", "score", "endings"]
        ].sum()
    state.update((np.packbits(seen).tobytes(),))


def start_scoreboard(frames: DataFrame, output: str, **options) -> StreamJob:
    """Start a stream that maintains each episode's ``frames`` count, ``score`` and ``finished`` flag."""
    episode_offset = F.pmod("episode_id", F.lit(TILE_EPISODES))
    frame_offset = F.pmod("frame_no", F.lit(TILE_FRAMES))
    tiled_frames = frames.select(
        (F.col("episode_id") - episode_offset).alias("first_episode"),
        (F.col("frame_no") - frame_offset).alias("first_frame"),
        (episode_offset * TILE_FRAMES + frame_offset).alias("place"),
        "episode_id",
        F.lit(1).cast("bigint").alias("frames"),
        F.coalesce("reward", F.lit(0)).cast("bigint").alias("score"),
        F.col("game_over").cast("bigint").alias("endings"),
    )
    deltas = (
        deduplicate_within_chunks(tiled_frames)
        .groupBy("first_episode", "first_frame")
        .applyInPandasWithState(
            _count_new_frames,
            _SCORE_DELTA_SCHEMA,
            "seen binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    totals = KeyedTable(
        frames.sparkSession, output, _SCORE_DELTA_SCHEMA, ["episode_id"], add_up
    )
    job = upsert_changes(deltas, totals, output, **options)
    return job.viewed_as(
        lambda episodes: episodes.withColumn("finished", F.col("endings") > 0).drop(
            "endings"
        )
    )

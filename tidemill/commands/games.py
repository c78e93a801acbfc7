"""Commands for reinforcement learning on the game_frames table in the TABLES folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemill.games import memory, q_function, scores, values
from tidemill.games.transitions import build_transitions
from tidemill.sources.tables import read_table, stream_table
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob


def policy(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    tolerance: float = values.POLICY_TOLERANCE
) -> DataFrame:
    """Publish each state's best action, with values within a tolerance of the optimum."""
    return values.find_policy(
        build_transitions(read_table(spark, tables, "game_frames")), output, tolerance
    )


def fit_q_function(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Train and save a Q-function that maps a screen and an action to the expected return."""
    return q_function.train_and_evaluate(
        read_table(spark, tables, "game_frames"), output
    )


def remember(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    days: int = memory.REPLAY_RETENTION.days,
    trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Maintain a replay memory of recent transitions, with the retention period set by --days."""
    frames = stream_table(spark, tables, "game_frames")
    return memory.start_replay_memory(
        frames, output, timedelta(days=days), trigger=trigger
    )


def scoreboard(
    spark: SparkSession, tables: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Maintain the frame count and score of each episode."""
    return scores.start_scoreboard(
        stream_table(spark, tables, "game_frames"), output, trigger=trigger
    )

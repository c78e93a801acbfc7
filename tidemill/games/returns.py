"""Discounted returns per frame and per episode, for episodes of any length."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.games.transitions import FRAME_KEY, deduplicate_frames

DISCOUNT = 0.9

# Cumulative discount over one span: well within the range of a double, but negligible in any sum.
_MIN_SPAN_DISCOUNT = 1e-170


def _frames_per_span(discount: float) -> int:
    """Return the span length used to split episodes: about 3,700 frames for a discount of 0.9."""
    if not 0 < discount < 1:
        raise ValueError("the discount must lie strictly between 0 and 1")
    return math.ceil(math.log(_MIN_SPAN_DISCOUNT) / math.log(discount))


def _assign_spans(frames: DataFrame, discount: float) -> DataFrame:
    """Add each frame's ``span_start`` and ``weight``, the cumulative discount since the start of the span."""
    span_offset = F.pmod(
        F.col("frame_no").cast("bigint"), F.lit(_frames_per_span(discount))
    )
    return frames.withColumns(
        {
            "span_start": F.col("frame_no") - span_offset,
            "weight": F.pow(discount, span_offset),
        }
    )


def _discounted_reward_sum() -> Column:
    return F.sum(F.col("reward") * F.col("weight"))


def compute_discounted_returns(
    frames: DataFrame, discount: float = DISCOUNT
) -> DataFrame:
    """Compute the discounted and undiscounted reward sums from each frame to the end of its episode.

    Spans are summed independently, which distributes long episodes across tasks and keeps the powers
    from overflowing. Each span then adds the return of later spans, discounted to its own start. Only
    the next span can contribute, because all others are discounted by more than a full span.
    """
    span_key = ["episode_id", "span_start"]
    weighted_frames = _assign_spans(deduplicate_frames(frames), discount)
    spans_desc = Window.partitionBy("episode_id").orderBy(F.desc("span_start"))
    next_span_discount = F.pow(
        discount, F.lag("span_start").over(spans_desc) - F.col("span_start")
    )
    future_rewards = (
        weighted_frames.groupBy(*span_key)
        .agg(_discounted_reward_sum().alias("worth"), F.sum("reward").alias("total"))
        .select(
            *span_key,
            (F.lag("worth").over(spans_desc) * next_span_discount).alias("later_worth"),
            F.sum("total")
            .over(spans_desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("later_total"),
        )
        .fillna(0)
    )
    frames_desc = (
        Window.partitionBy(*span_key)
        .orderBy(F.desc("frame_no"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return weighted_frames.join(future_rewards, span_key).select(
        *FRAME_KEY,
        (
            (_discounted_reward_sum().over(frames_desc) + F.col("later_worth"))
            / F.col("weight")
        ).alias("discounted_return"),
        (F.sum("reward").over(frames_desc) + F.col("later_total")).alias(
            "remaining_reward"
        ),
    )


def summarize_episodes(frames: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """Return each episode's agent version, score, discounted return from its first frame, and completion flag."""
    spans = (
        _assign_spans(
            deduplicate_frames(frames, "agent_version", "game_over"), discount
        )
        .groupBy("episode_id", "span_start")
        .agg(
            F.min("frame_no").alias("first_frame"),
            F.min_by("agent_version", "frame_no").alias("agent_version"),
            F.bool_or("game_over").alias("finished"),
            F.sum("reward").alias("score"),
            _discounted_reward_sum().alias("worth"),
        )
    )
    frames_since_start = F.col("span_start") - F.min("first_frame").over(
        Window.partitionBy("episode_id")
    )
    return (
        spans.withColumn("worth", F.col("worth") * F.pow(discount, frames_since_start))
        .groupBy("episode_id")
        .agg(
            F.min_by("agent_version", "first_frame").alias("agent_version"),
            F.bool_or("finished").alias("finished"),
            F.sum("score").alias("score"),
            F.sum("worth").alias("discounted_return"),
        )
    )


def compare_agents(episodes: DataFrame) -> DataFrame:
    """Compute the mean score and mean discounted return per agent version. The return is the less noisy metric."""
    return episodes.groupBy("agent_version").agg(
        F.count("*").alias("episodes"),
        F.count_if("finished").alias("finished"),
        F.avg("score").alias("mean_score"),
        F.avg("discounted_return").alias("mean_return"),
    )

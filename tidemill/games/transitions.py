"""Build transitions and Markov decision process statistics from logged frames.

Duplicate frames count once, and null rewards are treated as 0. Frames are keyed by both episode and
frame number, so very long episodes do not cause partition skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize

FRAME_KEY = ["episode_id", "frame_no"]
STATE_ACTION_KEY = ["state_id", "action_no"]
STACKED_FRAMES = 4


def _reward_or_zero() -> Column:
    return F.coalesce("reward", F.lit(0)).alias("reward")


def deduplicate_frames(frames: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct frames with their reward and the given columns."""
    return frames.select(*FRAME_KEY, _reward_or_zero(), *columns).distinct()


def build_partial_transitions(
    frames: DataFrame, state_col: str = "state_id", carried: Sequence[str] = ()
) -> DataFrame:
    """Emit two rows per frame: the start of its own transition and the end of the previous one."""
    start_columns = {
        name: F.col(name) for name in (*carried, state_col, "action_no", "game_over")
    } | {"reward": _reward_or_zero()}
    is_start = F.col("steps_back") == 0
    return frames.withColumn("steps_back", F.explode(F.lit([0, 1]))).select(
        "episode_id",
        (F.col("frame_no").cast("bigint") - F.col("steps_back")).alias("frame_no"),
        *(F.when(is_start, value).alias(name) for name, value in start_columns.items()),
        F.when(~is_start, F.col(state_col)).alias(f"next_{state_col}"),
    )


def merge_partial_transitions(partials: DataFrame) -> DataFrame:
    """Merge and deduplicate the start and end rows of each transition in a single aggregation."""
    return partials.groupBy(*FRAME_KEY).agg(
        *(F.max(name).alias(name) for name in partials.columns if name not in FRAME_KEY)
    )


def is_complete_transition(state_col: str = "state_id") -> Column:
    """Return a predicate for merged transitions that have a start row and are terminal or have a next state."""
    return F.col("game_over").isNotNull() & (
        F.col("game_over") | F.col(f"next_{state_col}").isNotNull()
    )


def filter_complete_transitions(
    merged: DataFrame, state_col: str = "state_id"
) -> DataFrame:
    next_state_col = f"next_{state_col}"
    final_columns = {
        "frame_no": F.col("frame_no").cast("int"),
        next_state_col: F.when(~F.col("game_over"), F.col(next_state_col)),
    }
    return (
        merged.filter(is_complete_transition(state_col))
        .withColumns(final_columns)
        .drop("game_over")
    )


def build_transitions(frames: DataFrame, state_col: str = "state_id") -> DataFrame:
    """Return the state, action, reward and next state of each frame that is terminal or has a successor.

    ``state_col`` names the column that represents the state; ``next_<state_col>`` is null for terminal frames.
    """
    return filter_complete_transitions(
        merge_partial_transitions(build_partial_transitions(frames, state_col)),
        state_col,
    )


def count_outcomes(transitions: DataFrame) -> DataFrame:
    """Compute the ``transitions`` count and ``total_reward`` per state, action and next state."""
    return transitions.groupBy(*STATE_ACTION_KEY, "next_state_id").agg(
        F.count("*").alias("transitions"), F.sum("reward").alias("total_reward")
    )


def compute_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the count and empirical ``probability`` of each next state per state-action pair.

    Totals are joined back because a window function would send all rows of a hot state to one task.
    """
    outcomes = materialize(count_outcomes(transitions).drop("total_reward"))
    totals = outcomes.groupBy(*STATE_ACTION_KEY).agg(
        F.sum("transitions").alias("tries")
    )
    probability = (F.col("transitions") / F.col("tries")).alias("probability")
    return join_lookup(outcomes, totals, STATE_ACTION_KEY).select(
        *outcomes.columns, probability
    )


def compute_expected_rewards(frames: DataFrame) -> DataFrame:
    """Compute the mean immediate reward of each observed state-action pair and flag the greedy action.

    Means are compared as exact fractions, in an array with one entry per action. Ties are broken by the
    lowest action number.
    """
    per_action = (
        deduplicate_frames(frames, *STATE_ACTION_KEY)
        .groupBy(*STATE_ACTION_KEY)
        .agg(
            F.count("*").alias("frames"),
            F.sum("reward").cast("decimal(19,0)").alias("total"),
        )
    )
    per_state = per_action.groupBy("state_id").agg(
        F.sort_array(F.collect_list(F.struct("action_no", "frames", "total"))).alias(
            "actions"
        )
    )

    def select_better_action(best: Column, candidate: Column) -> Column:
        return F.when(
            candidate.total * best.frames > best.total * candidate.frames, candidate
        ).otherwise(best)

    greedy_action = F.aggregate(
        "actions", F.col("actions")[0], select_better_action
    ).action_no
    actions = per_state.withColumn("greedy", greedy_action).select(
        "state_id", "greedy", F.inline("actions")
    )
    mean_reward = (F.col("total").cast("double") / F.col("frames")).alias("mean_reward")
    return actions.select(
        *STATE_ACTION_KEY,
        "frames",
        mean_reward,
        (F.col("action_no") == F.col("greedy")).alias("is_greedy"),
    )


def stack_frames(frames: DataFrame, depth: int = STACKED_FRAMES) -> DataFrame:
    """Stack every ``depth`` frames into one row, concatenating screens oldest first. Drop incomplete stacks."""
    frame_slot = F.pmod("frame_no", F.lit(depth))
    slots = range(depth)

    def get_slot_value(slot: int, value: Column) -> Column:
        return F.first(F.when(frame_slot == slot, value), ignorenulls=True)

    stacks = frames.groupBy(
        "episode_id",
        (F.col("frame_no").cast("bigint") - frame_slot + depth - 1).alias("last"),
    ).agg(
        F.concat(*(get_slot_value(slot, F.col("screen")) for slot in slots)).alias(
            "screens"
        ),
        get_slot_value(depth - 1, F.col("action_no")).alias("action_no"),
        sum(
            get_slot_value(slot, _reward_or_zero().cast("bigint")) for slot in slots
        ).alias("reward_sum"),
        F.bool_or("game_over").alias("game_over"),
    )
    complete_stacks = stacks.filter(F.col("screens").isNotNull())
    return complete_stacks.withColumn(
        "last", F.col("last").cast("int")
    ).withColumnRenamed("last", "frame_no")

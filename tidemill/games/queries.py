"""Queries that run the game jobs to completion on the ``game_frames`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import create_scratch_folder
from tidemill.games import memory, q_function, returns, scores, transitions, values
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import publish
from tidemill.sources.replay import replay_table
from tidemill.sources.tables import read_table


def _read_frames(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "game_frames")


def _load_transitions(spark: SparkSession, tables: str) -> DataFrame:
    return transitions.build_transitions(_read_frames(spark, tables))


def game_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the table of (state, action, reward, next state) transitions."""
    return publish(
        _load_transitions(spark, tables), create_scratch_folder(spark, "transitions")
    )


def transition_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the probability of each next state, or of termination, per state-action pair."""
    return transitions.compute_transition_probabilities(
        _load_transitions(spark, tables)
    )


def expected_rewards(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean immediate reward per state-action pair and flag the greedy action."""
    return transitions.compute_expected_rewards(_read_frames(spark, tables))


def stacked_states(spark: SparkSession, tables: str) -> DataFrame:
    """Return every fourth frame as a decision step whose state stacks the last four screens."""
    return transitions.stack_frames(_read_frames(spark, tables))


def discounted_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the discounted and undiscounted return from each frame to the end of its episode."""
    return returns.compute_discounted_returns(_read_frames(spark, tables))


def agent_evaluation(spark: SparkSession, tables: str) -> DataFrame:
    """Publish episode summaries and compare agent versions by mean score and discounted return."""
    episodes = publish(
        returns.summarize_episodes(_read_frames(spark, tables)),
        create_scratch_folder(spark, "episodes"),
    )
    return returns.compare_agents(episodes)


def episode_scores_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream each episode's frame count and score, using custom state to deduplicate frames."""
    columns = [*transitions.FRAME_KEY, "reward", "game_over"]
    start_job = partial(
        scores.start_scoreboard, output=create_scratch_folder(spark, "scoreboard")
    )
    return replay_table(spark, tables, "game_frames", start_job, "played_at", columns)


def value_iteration(spark: SparkSession, tables: str) -> DataFrame:
    """Return each state's value after ten Bellman updates, and its change in the last update."""
    state_values = values.ValueIteration(_load_transitions(spark, tables)).advance(
        values.NUM_UPDATES
    )
    return state_values.select("state_id", "state_value", "last_change")


def best_policy(spark: SparkSession, tables: str) -> DataFrame:
    """Return each state's best action and value after value iteration converges."""
    return values.find_policy(
        _load_transitions(spark, tables), create_scratch_folder(spark, "policy")
    )


def bellman_targets(spark: SparkSession, tables: str) -> DataFrame:
    """Return each transition with its one-step target, using the state values after ten Bellman updates."""
    transitions_df = materialize(_load_transitions(spark, tables))
    return values.compute_bellman_targets(
        transitions_df,
        values.ValueIteration(transitions_df).advance(values.NUM_UPDATES),
    )


def replay_memory_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream all frames and return the replay buffer holding the last seven days of transitions."""
    columns = [
        *transitions.FRAME_KEY,
        *transitions.STATE_ACTION_KEY,
        "played_at",
        "reward",
        "game_over",
    ]
    first_frame = _read_frames(spark, tables).agg(F.min("frame_no")).first()[0] or 0
    start_job = partial(
        memory.start_replay_memory,
        output=create_scratch_folder(spark, "replay-memory"),
        first_frame=first_frame,
    )
    return replay_table(spark, tables, "game_frames", start_job, "played_at", columns)


def replay_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Sample 10% of the transitions in random order and split them into mini-batches of 32."""
    return memory.sample_mini_batches(_load_transitions(spark, tables))


def fitted_q_function(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a Q function on the training episodes and predict Q values and best actions for held-out transitions."""
    return q_function.train_and_evaluate(
        _read_frames(spark, tables), create_scratch_folder(spark, "q-function")
    )

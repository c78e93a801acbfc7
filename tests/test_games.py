import math
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_rows import at
from tests.streams import create_replay, delete_last_commit
from tidemill.games import (
    memory,
    q_function,
    queries,
    returns,
    scores,
    sql,
    transitions,
    values,
)
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import read_table, create_small_dataframe

SQL_PARITY_CASES = [
    (queries.game_transitions, sql.TRANSITIONS),
    (queries.expected_rewards, sql.MEAN_REWARDS),
    (queries.stacked_states, sql.FRAME_STACKS),
    (queries.discounted_returns, sql.DISCOUNTED_RETURNS),
    (queries.agent_evaluation, sql.AGENT_MEANS),
    (queries.replay_memory_stream, sql.RECENT_TRANSITIONS),
    (queries.episode_scores_stream, sql.EPISODE_SCORES),
    (queries.value_iteration, sql.VALUES_AFTER_TEN_UPDATES),
]
JOIN_CASES = [
    (queries.transition_probabilities, sql.TRANSITION_PROBABILITIES),
    (queries.bellman_targets, sql.BELLMAN_TARGETS),
]
FRAME_KEY = ["episode_id", "frame_no"]


@pytest.mark.parametrize(
    ("query", "statement"), SQL_PARITY_CASES + JOIN_CASES, ids=by_query_name
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


@pytest.mark.parametrize(("query", "statement"), JOIN_CASES, ids=by_query_name)
def test_query_matches_reference_sql_without_broadcast(
    spark, without_broadcasts, odd_tables, query, statement
):
    assert_same_rows(query(spark, odd_tables), run_sql(statement, odd_tables))


def test_policy_is_near_optimal(spark, tables):
    transitions_pdf = run_sql(sql.TRANSITIONS, tables).to_pandas()
    optimal_values = pd.Series(dtype=float)
    for _ in range(150):
        targets = transitions_pdf.reward + 0.9 * transitions_pdf.next_state_id.map(
            optimal_values
        ).fillna(0)
        q_values = targets.groupby(
            [transitions_pdf.state_id, transitions_pdf.action_no]
        ).mean()
        optimal_values = q_values.groupby("state_id").max()
    policy = queries.best_policy(spark, tables).collect()
    assert sorted(row.state_id for row in policy) == list(optimal_values.index)
    for row in policy:
        assert row.tried_actions == len(q_values[row.state_id])
        assert abs(row.state_value - optimal_values[row.state_id]) <= 0.05
        assert (
            optimal_values[row.state_id] - q_values[row.state_id, row.best_action]
            <= 0.1
        )


def test_discounted_returns_match_recurrence_for_long_episode(spark):
    num_frames = 20_000
    frames_df = spark.range(num_frames).selectExpr(
        "1L AS episode_id", "int(id) AS frame_no", "int(id % 7 - 2) AS reward"
    )
    expected = np.zeros(num_frames + 1)
    for frame_no in reversed(range(num_frames)):
        expected[frame_no] = frame_no % 7 - 2 + 0.9 * expected[frame_no + 1]
    actual = (
        returns.compute_discounted_returns(frames_df)
        .toArrow()
        .sort_by("frame_no")["discounted_return"]
    )
    np.testing.assert_allclose(actual, expected[:-1], rtol=0, atol=1e-11)


def test_replay_sample_draws_ten_percent_in_random_order(spark, tables):
    population_pdf = run_sql(sql.TRANSITIONS, tables).to_pandas()
    sample_pdf = (
        queries.replay_sample(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values("draw_no")
    )
    assert list(sample_pdf.draw_no) == list(range(math.ceil(len(population_pdf) / 10)))
    assert list(sample_pdf.batch_no) == list(sample_pdf.draw_no // 32)
    assert len(sample_pdf.drop_duplicates(FRAME_KEY).merge(population_pdf)) == len(
        sample_pdf
    )
    if len(sample_pdf):
        assert all(
            abs(sample_pdf.draw_no.corr(sample_pdf[column].rank()))
            <= 5 / math.sqrt(len(sample_pdf))
            for column in FRAME_KEY
        )
        versions_pdf = run_sql(
            "SELECT DISTINCT episode_id, frame_no, agent_version FROM game_frames",
            tables,
        ).to_pandas()
        sample_counts, population_counts = (
            Counter(pdf.merge(versions_pdf).agent_version)
            for pdf in (sample_pdf, population_pdf)
        )
        for version, count in population_counts.items():
            assert (
                abs(sample_counts[version] - count / 10)
                <= 5 * math.sqrt(count / 10) + 2
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, odd_tables):
    transitions_df = transitions.build_transitions(
        read_table(spark, odd_tables, "game_frames")
    )
    sample = collect_sorted_rows(memory.sample_mini_batches(transitions_df))
    assert (
        collect_sorted_rows(memory.sample_mini_batches(transitions_df.repartition(5)))
        == sample
    )
    assert (
        collect_sorted_rows(memory.sample_mini_batches(transitions_df, seed=1))
        != sample
    )


def test_replay_memory_joins_out_of_order_frames_and_evicts_expired_frames(
    spark, output
):
    def make_frame(episode_id: int, frame_no: int, days: int) -> tuple:
        return (
            episode_id,
            frame_no,
            at(days=days),
            10 * episode_id + frame_no,
            0,
            None,
            False,
        )

    replay = create_replay(
        spark,
        """episode_id long, frame_no int, played_at timestamp_ntz, state_id long, action_no int, reward int,
        game_over boolean""",
        [
            make_frame(1, 0, 0),
            make_frame(1, 1, 0),
            make_frame(2, 1, 1),
            make_frame(3, 0, 7),
        ],
        [make_frame(3, 1, 7)],
        [
            make_frame(2, 0, 1),
            make_frame(1, 0, 0),
            make_frame(1, 1, 0),
            make_frame(3, 0, 7),
        ],
    )
    retained_df = replay.play(partial(memory.start_replay_memory, output=output))
    assert collect_sorted_rows(retained_df, "state_id", "next_state_id") == [
        (20, 21),
        (30, 31),
    ]
    assert spark.read.parquet(f"{output}/transitions").where("state_id = 10").isEmpty()
    assert (
        read_published(spark, f"{output}/waiting")
        .where("frame_no < 0 OR state_id = 11")
        .isEmpty()
    )


def test_scoreboard_deduplicates_frames_across_restarts_and_batch_replay(spark, output):
    first_frame = (1, 0, 5, False)
    last_frame = (1, 5000, 2, True)
    schema = "episode_id long, frame_no int, reward int, game_over boolean"
    replay = create_replay(
        spark,
        schema,
        [last_frame],
        [first_frame, first_frame, last_frame],
        [first_frame, (1, 1, None, False)],
    )
    for batch_id in range(3):
        replay.release()
        scoreboard_df = scores.start_scoreboard(replay.stream, output).finish()
        if batch_id == 1:
            delete_last_commit(output)
    assert collect_sorted_rows(scoreboard_df) == [(1, 3, 7, True)]


def test_state_values_are_unchanged_when_hot_key_is_split_across_tasks(
    spark, monkeypatch
):
    columns = [
        "id % 5000 AS state_id",
        "int(id % 7 % 3) AS action_no",
        "int(id % 11) AS reward",
    ]
    transitions_df = spark.range(15_000).selectExpr(
        *columns, "IF(id % 3 = 0, 0, id % 5003) AS next_state_id"
    )
    single_task_df = (
        values.ValueIteration(transitions_df).advance(3).drop("best_action")
    )
    monkeypatch.setattr("tidemill.plans.parallelism.MOST_ROWS_PER_TASK", 2000)
    assert_same_rows(
        values.ValueIteration(transitions_df).advance(3).drop("best_action"),
        single_task_df,
    )


def test_q_values_correlate_with_held_out_returns(spark, tables, sample_tables):
    held_out = run_sql(
        f"FROM ({sql.TRANSITIONS}) WHERE episode_id % 5 = 0", tables
    ).select([*FRAME_KEY, "action_no"])
    predictions = queries.fitted_q_function(spark, tables).toArrow()
    assert_same_rows(predictions.select(held_out.column_names), held_out)
    screens = run_sql(
        "SELECT DISTINCT episode_id, frame_no, screen::VARCHAR AS screen FROM game_frames",
        tables,
    )
    joined_pdf = predictions.to_pandas().merge(screens.to_pandas())
    assert (
        np.isfinite(joined_pdf.q_value).all()
        and joined_pdf.best_action.between(0, 3).all()
    )
    assert (joined_pdf.groupby(["screen", "action_no"]).q_value.nunique() == 1).all()
    assert (
        joined_pdf.q_value == joined_pdf.groupby("screen").q_value.transform("max")
    )[joined_pdf.action_no == joined_pdf.best_action].all()
    if tables == sample_tables:
        joined_pdf = joined_pdf.merge(
            queries.discounted_returns(spark, tables).toArrow().to_pandas()
        )
        assert joined_pdf.q_value.corr(joined_pdf.discounted_return) >= 0.25


def test_reloaded_q_function_reproduces_predictions(spark, odd_tables, output):
    frames_df = read_table(spark, odd_tables, "game_frames")
    predictions_df = q_function.train_and_evaluate(frames_df, output)
    held_out_df = transitions.build_transitions(frames_df, "screen").where(
        "episode_id % 5 = 0"
    )
    assert_same_rows(
        q_function.QFunction.load(spark, f"{output}/model").apply(held_out_df),
        predictions_df,
    )
    assert (
        read_published(spark, f"{output}/report").count() == q_function.NUM_ITERATIONS
    )


def test_rejects_discount_factor_of_one(spark):
    with pytest.raises(ValueError, match="discount"):
        returns.compute_discounted_returns(
            create_small_dataframe(
                spark, [], "episode_id long, frame_no int, reward int"
            ),
            discount=1,
        )

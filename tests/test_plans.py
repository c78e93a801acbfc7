"""Tests for the query plan properties that jobs rely on at scale, and for shared scratch directory handling."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_query_plan
from tidemill import folders
from tidemill.ads import queries as ads
from tidemill.cars import queries as cars
from tidemill.corpus import cooccurrence, sampling
from tidemill.corpus.vocabulary import count_words
from tidemill.devices import queries as devices
from tidemill.feeds import queries as feeds
from tidemill.games import queries as games
from tidemill.operators.joins import join_lookup
from tidemill.operators.sparse import SymmetricMatrix
from tidemill.operators.weights import Weights
from tidemill.plans import parallelism
from tidemill.plans.broadcasts import LIMIT_SETTING
from tidemill.plans.lineage import IterationMaterializer, materialize
from tidemill.session import session_settings, clone_session

MATCHING_QUERIES = [
    ads.campaign_eligible_members,
    ads.article_ad_targeting,
    ads.claim_screening,
    devices.device_type_right_join,
    games.discounted_returns,
]


def test_word_count_pushes_down_feed_filter_and_prunes_columns(spark, odd_tables):
    plan = get_query_plan(feeds.word_count_at_rest(spark, odd_tables))
    assert (
        "EqualTo(feed,words)" in plan and "struct<feed:string,line_text:string>" in plan
    )


def test_as_of_query_pushes_down_timestamp_filter_and_aggregates_before_shuffle(
    spark, odd_tables
):
    plan = get_query_plan(cars.car_state_as_of(spark, odd_tables))
    assert (
        "LessThan(changed_at" in plan
        and "partial_max_by" in plan
        and "Window" not in plan
    )


def test_best_work_applies_window_group_limit_before_shuffle(spark, odd_tables):
    assert "row_number(), 3, Partial" in get_query_plan(
        ads.best_work(spark, odd_tables)
    )


def test_skip_gram_pairs_avoid_shuffle_and_cooccurrence_counts_shuffle_once(spark):
    texts_df = spark.range(100).selectExpr(
        "id AS article_id", "split(string(id), '') AS tokens"
    )
    assert "Exchange" not in get_query_plan(sampling.build_skip_gram_pairs(texts_df))
    counts_plan = get_query_plan(cooccurrence.compute_directional_counts(texts_df))
    assert counts_plan.count(") Exchange") == 1 and "Join" not in counts_plan


def test_negative_sampling_shuffles_pairs_once(spark, without_broadcasts):
    texts_df = spark.range(100).selectExpr(
        "id AS article_id", "split(string(id), '') AS tokens"
    )
    plan = get_query_plan(
        sampling.add_negative_samples(
            sampling.build_skip_gram_pairs(texts_df), count_words(texts_df)
        )
    )
    assert len(re.findall(r"\) Exchange\nInput .*centre", plan)) == 1


def test_joined_weights_do_not_shuffle_matrix_blocks(spark, without_broadcasts):
    matrix = SymmetricMatrix(
        spark.range(100).selectExpr("id AS low", "id AS high", "2D AS value"), 100
    )
    product_df = matrix.times(
        Weights.generate(spark, 100, lambda ids: ids[:, None] * 1.0, 1)
    ).to_frame()
    assert not re.search(r"\) Exchange\nInput .*arrays", get_query_plan(product_df))
    assert all(row == [2 * row_id] for row_id, row in product_df.collect())


def test_disabling_aqe_leaves_original_session_unchanged(spark):
    counts_df = parallelism.without_adaptive_execution(
        spark.range(100).groupBy(F.col("id") % 7).count(), 3
    )
    assert (
        "AdaptiveSparkPlan" not in get_query_plan(counts_df)
        and counts_df.rdd.getNumPartitions() == 3
    )
    assert counts_df.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    ) == spark.conf.get("spark.sql.session.timeZone")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_cloned_session_inherits_config_and_current_database(spark):
    settings = {"fs.example.endpoint": "store.example", LIMIT_SETTING: "1000"}
    spark.sql("CREATE DATABASE beside")
    try:
        spark.catalog.setCurrentDatabase("beside")
        with session_settings(spark, settings):
            cloned_session = clone_session(spark, {})
        assert {key: cloned_session.conf.get(key, None) for key in settings} == settings
        assert cloned_session.catalog.currentDatabase() == "beside"
    finally:
        spark.catalog.setCurrentDatabase("default")
        spark.sql("DROP DATABASE beside")


@pytest.mark.parametrize("query", MATCHING_QUERIES)
def test_large_tables_use_only_equi_joins(spark, without_broadcasts, odd_tables, query):
    plan = get_query_plan(query(spark, odd_tables))
    assert not any(
        node in plan
        for node in ("CartesianProduct", "NestedLoopJoin", "SinglePartition")
    )


@pytest.mark.parametrize(
    ("copies", "method"), [(2, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_join_strategy_depends_on_actual_lookup_size(spark, copies, method):
    lookup_df = spark.range(10).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))
    )
    with session_settings(spark, {LIMIT_SETTING: "10000"}):
        assert method in get_query_plan(
            join_lookup(spark.range(100_000), lookup_df, "id", "left")
        )


def test_repartitions_only_when_input_has_too_few_splits(spark, tmp_path):
    for name, num_files, expect_shuffle in [
        ("one file", 1, True),
        ("many", parallelism.cores(spark), False),
    ]:
        spark.range(100, numPartitions=num_files).write.parquet(str(tmp_path / name))
        plan = get_query_plan(
            parallelism.repartition_if_small(
                spark.read.parquet(str(tmp_path / name)), "id"
            )
        )
        assert ("Exchange" in plan) == (expect_shuffle and parallelism.cores(spark) > 1)


def test_loop_partitions_scale_with_row_count(spark):
    assert parallelism.loop_partitions(spark, 0) == 1
    assert (
        parallelism.loop_partitions(spark, 10**12) * parallelism.MOST_ROWS_PER_TASK
        >= 10**12
    )


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    shared_dir = Path(spark.conf.get(folders.CHECKPOINT_DIR_KEY))
    initial_paths = set(shared_dir.glob("tidemill-*"))
    with folders.scratch_scope():
        materializer, df = IterationMaterializer(), materialize(
            spark.range(1, numPartitions=1)
        )
        for _ in range(3):
            df = materializer.advance(df.selectExpr("id + 1 AS id"))
        assert (
            df.first().id == 3
            and len(set(shared_dir.glob("tidemill-*")) - initial_paths) == 2
        )
    assert set(shared_dir.glob("tidemill-*")) == initial_paths


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=folders.CHECKPOINT_DIR_KEY):
        folders.get_shared_root(mock_spark)

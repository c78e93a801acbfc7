"""Tests for operator code paths that handle large or skewed data, which small tables would not otherwise exercise."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute_force import unit
from tests.comparison import assert_same_rows, get_query_plan, collect_sorted_rows
from tidemill.operators import kmeans, neighbours, partials, ranking
from tidemill.operators.copies import deduplicate_within_chunks
from tidemill.operators.joins import (
    LOOKUP_JOIN_TYPES,
    find_new_rows,
    join_lookup,
    build_key_range_filter,
)
from tidemill.session import session_settings
from tidemill.sources.tables import create_small_dataframe

ROWS = 30_000


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(ROWS).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "id % 7 - 3 AS amount"
    )


def points(spark, vectors: np.ndarray):
    return create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcasts, how):
    input_df = skewed.withColumn("key", F.nullif("key", F.lit(4)))
    lookup_df = spark.range(1200).selectExpr("id % 600 AS key", "id AS detail")
    assert_same_rows(
        join_lookup(input_df, lookup_df, "key", how),
        input_df.join(lookup_df, "key", how),
    )


def test_salted_join_splits_hot_key_across_partitions(
    spark, skewed, without_broadcasts
):
    joined_df = join_lookup(skewed, spark.range(1000).toDF("key"), "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert joined_df.groupBy("task").count().agg(F.max("count")).first()[0] < ROWS / 4


def test_join_lookup_rejects_right_join(spark):
    with pytest.raises(ValueError, match="not right"):
        join_lookup(spark.range(1), spark.range(1), "id", "right")


def test_finds_new_rows_when_history_exceeds_broadcast_threshold(spark):
    incoming_df = create_small_dataframe(spark, zip([5, -1, -1, ROWS]), "id bigint")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert collect_sorted_rows(
            find_new_rows(spark.range(ROWS), incoming_df, "id")
        ) == [(-1,), (ROWS,)]


def test_key_range_filter_is_pushed_down_to_scan(spark, output):
    spark.range(-10, ROWS).write.parquet(output)
    range_filter = build_key_range_filter(
        create_small_dataframe(spark, zip([-3, 7000, 7002, ROWS - 1]), "id bigint"),
        "id",
    )
    filtered_df = spark.read.parquet(output).where(range_filter)
    assert collect_sorted_rows(filtered_df) == list(
        zip([-3, 7000, 7001, 7002, ROWS - 1])
    )
    assert "GreaterThanOrEqual(id,7000)" in get_query_plan(filtered_df)


def test_chunk_deduplication_preserves_distinct_rows_and_reduces_duplicates(spark):
    input_df = spark.range(ROWS, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS id", "'view' AS kind"
    )
    deduplicated_df = deduplicate_within_chunks(input_df)
    assert_same_rows(deduplicated_df.distinct(), input_df.distinct())
    assert deduplicated_df.where("id IS NULL").count() == 2


def test_row_numbers_continue_across_range_partitions(skewed):
    row_number = (
        F.row_number().over(Window.orderBy(F.desc("key"), "id")).cast("bigint") - 1
    )
    assert_same_rows(
        ranking.add_row_numbers(skewed, [F.desc("key"), "id"], "n"),
        skewed.withColumn("n", row_number),
    )


@pytest.mark.parametrize("group", [["key"], []], ids=["grouped", "all"])
def test_running_sums_continue_across_range_partitions(skewed, group):
    expected_df = skewed.withColumn(
        "total", F.sum("amount").over(Window.partitionBy(*group).orderBy("id"))
    )
    assert_same_rows(
        ranking.add_running_sum(skewed, "amount", ["id"], "total", group), expected_df
    )


def test_running_sum_splits_hot_key_across_partitions(skewed):
    running_sum_df = ranking.add_running_sum(skewed, "amount", ["id"], "total", ["key"])
    partition_ids = running_sum_df.select(
        "total", F.spark_partition_id().alias("task")
    ).toArrow()["task"]
    assert np.bincount(partition_ids).max() < ROWS / 4


def test_lead_values_cross_range_partition_boundaries(skewed):
    expected_df = skewed.withColumn(
        "next", F.lead("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        ranking.add_lead_value(skewed, "amount", ["id"], "next", ["key"]), expected_df
    )


def test_tree_aggregation_merges_many_partial_results(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 3)
    monkeypatch.setattr(partials, "DEFAULT_LIMIT", 0)
    input_df = spark.range(100, numPartitions=11)
    total = partials.sum_partials(
        input_df,
        lambda batch: np.array([len(batch), batch["id"].sum().as_py()]),
        np.zeros(2),
    )
    assert total.tolist() == [100, 4950]


def test_tiled_exact_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    vectors = unit(np.random.default_rng(0).normal(size=(60, 5)))
    points_df = points(spark, vectors)
    neighbours_df = neighbours.exact_neighbours(
        points_df.withColumn("excluded", F.array("id")), points_df, 3
    )
    expected_ids = np.argsort(-(vectors @ vectors.T))[:, 1:4]
    assert [
        row[2] for row in collect_sorted_rows(neighbours_df, "id", "place", "neighbour")
    ] == expected_ids.ravel().tolist()


def test_tiled_exact_ranks_match_full_sort(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 16)
    points_df = points(
        spark, np.tile(np.random.default_rng(0).normal(size=(20, 5)), (2, 1))
    )
    queries_df = points_df.withColumns(
        {"excluded": F.array("id"), "expected": F.col("id") * 7 % 41}
    )
    expected_df = neighbours.exact_neighbours(queries_df, points_df, 40).where(
        "neighbour = expected"
    )
    assert collect_sorted_rows(
        neighbours.exact_ranks(queries_df, points_df), "id", "place"
    ) == collect_sorted_rows(expected_df, "id", "place")


def test_lsh_meets_and_reports_recall_on_random_points(spark):
    vectors = unit(np.random.default_rng(0).normal(size=(20_000, 24)))
    result = neighbours.approximate_neighbours(points(spark, vectors), 5)
    fifth_neighbour_cosines = np.partition(vectors[:500] @ vectors.T, -6)[:, -6]
    hits = sum(
        row.cosine >= fifth_neighbour_cosines[row.id] - 1e-6
        for row in result.found.where("id < 500").collect()
    )
    assert result.recall >= 0.9 and hits / 2500 == pytest.approx(
        result.recall, abs=0.04
    )


def test_lsh_raises_when_target_recall_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MOST_TABLES_FACTOR", 1)
    with pytest.raises(ArithmeticError, match="4 hash tables reach a recall of 0"):
        neighbours.approximate_neighbours(
            points(spark, np.random.default_rng(0).normal(size=(8000, 64))), 5, 0.99
        )


def test_lsh_returns_duplicates_as_neighbours_of_duplicated_vectors(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    neighbours_pdf = (
        neighbours.approximate_neighbours(points(spark, vectors), 5)
        .found.toArrow()
        .to_pandas()
    )
    assert (
        len(neighbours_pdf) == 5 * len(vectors)
        and (neighbours_pdf.id != neighbours_pdf.neighbour).all()
    )
    assert (neighbours_pdf.neighbour[neighbours_pdf.id % 3 == 0] % 3 == 0).all()


def test_kmeans_clusters_group_consistently_across_shards(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "POINTS_PER_SHARD", 50)
    expected_labels = np.arange(430) % 2
    vectors = unit(
        np.eye(6)[expected_labels]
        + np.random.default_rng(0).normal(0, 0.1, (len(expected_labels), 6))
    )
    points_df = points(spark, vectors).withColumn(
        "name", F.expr("IF(id < 400, 'large', 'small')")
    )
    groups_df = create_small_dataframe(
        spark,
        [("large", 400, 2), ("small", 30, 2)],
        "name string, size bigint, clusters int",
    )
    labels_df = kmeans.GroupedKMeans(points_df, groups_df, "name", ["id"]).labels()
    assert collect_sorted_rows(labels_df, "id", "cluster") == list(
        enumerate(expected_labels)
    )


def test_kmeans_checks_convergence_per_group(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "POINTS_PER_SHARD", 40)
    random_vectors = unit(np.random.default_rng(3).normal(size=(120, 12)))
    points_df = points(
        spark, np.vstack([random_vectors, np.eye(12)[np.arange(6000) % 2]])
    )
    points_df = points_df.withColumn(
        "name", F.expr("IF(id < 120, 'scattered', 'clear')")
    )
    groups_df = create_small_dataframe(
        spark,
        [("scattered", 120, 2), ("clear", 6000, 2)],
        "name string, size bigint, clusters int",
    )
    labels_df = (
        kmeans.GroupedKMeans(points_df, groups_df, "name", ["id"])
        .labels()
        .where("id < 120")
    )
    assignments = np.array(
        [cluster for _, cluster in collect_sorted_rows(labels_df, "id", "cluster")]
    )
    centroids = unit(
        np.array(
            [
                random_vectors[assignments == cluster_id].sum(axis=0)
                for cluster_id in (0, 1)
            ]
        )
    )
    assert (
        np.count_nonzero((random_vectors @ centroids.T).argmax(axis=1) != assignments)
        <= 1
    )

    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises((ArithmeticError, PythonException), match="not settled"):
        kmeans.GroupedKMeans(points_df, groups_df, "name", ["id"])

"""Scalability tests for driver result size, shuffle volume and per-task data size. All words are synthetic."""

import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import unit
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.traffic import traffic
from tidemill.classifiers import names, sentiment
from tidemill.corpus import spelling
from tidemill.corpus.tokens import read_texts
from tidemill.games import values
from tidemill.operators import kmeans, neighbours, partials, sparse, weights
from tidemill.operators.logistic import Logistic
from tidemill.operators.softmax import Softmax
from tidemill.operators.sparse import SymmetricMatrix
from tidemill.plans import parallelism
from tidemill.plans.broadcasts import LIMIT_SETTING
from tidemill.session import session_settings
from tidemill.sources.tables import read_table, create_small_dataframe
from tidemill.training import embeddings, senses
from tidemill.training.descent import DescentConfig
from tidemill.vectors import contexts, queries

MB = 1 << 20
CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"


def word(number_expr: str) -> str:
    return f"translate(string({number_expr}), '0123456789', 'abcdefghij')"


def test_spelling_patterns_are_never_broadcast(spark):
    words_df = spark.range(2000).selectExpr(
        f"{word('id')} AS word", "IF(id % 10 = 0, 9L, 1L) AS occurrences"
    )
    suggestions_df = spelling.suggest_spellings(words_df)
    assert re.findall(
        r"\) (\w+Join).*\nLeft keys \[1\]: \[pattern", get_query_plan(suggestions_df)
    ) == ["SortMergeJoin"]
    assert suggestions_df.count() == 1800


def test_large_matrix_product_is_not_collected_to_driver(spark):
    size = 20_000
    entries_df = spark.range(size, numPartitions=4).selectExpr(
        "id AS low", "id AS high", "2D AS value"
    )
    with traffic(spark) as metrics:
        dense = weights.Weights.generate(
            spark, size, lambda ids: np.outer(ids, np.ones(32)), 192
        )
        column_sums = (
            SymmetricMatrix(entries_df, size)
            .times(dense)
            .total(lambda rows: rows.sum(axis=0))
        )
    assert column_sums.tolist() == [size * (size - 1)] * 32
    assert 0 < metrics["collected"] < 2 * MB


def test_sharded_matrix_product_matches_dense_product(
    spark, without_broadcasts, many_partitions, monkeypatch
):
    monkeypatch.setattr(weights, "SHARD_BYTES", 50, raising=False)
    rng, size = np.random.default_rng(0), 40
    upper = np.triu(rng.random((size, size)) < 0.3) * 1.0
    dense = rng.normal(size=(size, 3))
    upper[::20] = upper[:, ::20] = 0
    entries_df = create_small_dataframe(
        spark, np.argwhere(upper).tolist(), "low int, high int"
    ).withColumn("value", F.lit(1.0))
    weights_df = create_small_dataframe(
        spark, enumerate(dense.tolist()), weights.ROW_SCHEMA
    )
    product = SymmetricMatrix(entries_df, size).times(
        weights.Weights.from_frame(weights_df, size, 3, 3)
    )
    np.testing.assert_allclose(
        [row for _, row in collect_sorted_rows(product.to_frame())],
        np.maximum(upper, upper.T) @ dense,
    )


def test_unused_hash_buckets_are_not_collected_and_do_not_affect_predictions(
    spark, output
):
    body_expr = f"concat_ws(' ', {word('id % 2')}, {word('id % 7 + 10')}, {word('id + 100')}) AS body"
    articles_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS article_id", body_expr, "int(id % 2) AS sentiment"
    )
    with traffic(spark) as metrics, session_settings(spark, {LIMIT_SETTING: "10000"}):
        predictions_df = sentiment.classify_sentiment(articles_df, output, 1 << 16)
    assert 0 < metrics["collected"] < MB

    features_df = sentiment.build_word_presence_features(articles_df, 1 << 16)
    output_columns = ["article_id", "positive_probability"]
    train_df = features_df.filter("article_id % 5 <> 0").selectExpr(
        "features", "sentiment AS label"
    )
    expected_df = Logistic.fit(train_df, sentiment.WORD_REG_PARAM, 30, 1e-3).predict(
        features_df, output_columns[1]
    )
    np.testing.assert_allclose(
        collect_sorted_rows(predictions_df, *output_columns),
        collect_sorted_rows(expected_df, *output_columns),
        rtol=0,
        atol=1e-9,
    )


def test_sentiment_predicts_class_prior_when_all_articles_are_empty(spark, output):
    articles_df = spark.range(1, 5, numPartitions=1).selectExpr(
        "id AS article_id", "'' AS body", "int(id > 1) sentiment"
    )
    predictions_df = sentiment.classify_sentiment(articles_df, output)
    assert [
        row.positive_probability for row in predictions_df.collect()
    ] == pytest.approx([0.75] * 4)


def test_rare_word_is_assigned_to_single_cooccurrence_block(spark, many_partitions):
    entries_df = spark.range(8000, numPartitions=8).selectExpr(
        "id DIV 1000 AS low", "id % 1000 + 8 AS high", "1D AS weight"
    )
    (blocks,) = embeddings._build_cell_blocks(entries_df, 1)
    blocks_per_word = np.bincount(
        np.concatenate([row.ids for row in blocks.rows.select("ids").collect()])
    )
    assert blocks_per_word[8:].tolist() == [1] * 1000


def test_tagger_training_limits_tokens_per_task(spark, output, monkeypatch):
    partition_sizes, original_fit = [], Softmax.fit

    def spy_fit(examples, *args, **kwargs):
        partition_sizes.extend(
            count
            for _, count in examples.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_fit(examples, *args, **kwargs)

    monkeypatch.setattr(Softmax, "fit", spy_fit)
    monkeypatch.setattr(names, "TOKENS_PER_TASK", 1000, raising=False)
    columns = [
        "id AS article_id",
        "array_repeat('a', 10) AS tokens",
        "array_repeat('O', 10) AS token_labels",
    ]
    word_vectors_df = create_small_dataframe(
        spark, [("a", [1.0])], "word string, in_vec array<float>"
    )
    names.train_and_tag(
        spark.range(500, numPartitions=1).selectExpr(*columns), word_vectors_df, output
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


def create_large_vocab_corpus(spark):
    """Create a corpus of 10,000 distinct words, each occurring five times, so a full gradient takes 4 MB."""
    tokens_expr = f"transform(sequence(0, 49), place -> {word('(id * 50 + place) % 10000')}) AS tokens"
    return spark.range(1000, numPartitions=4).selectExpr(
        "id AS article_id", tokens_expr
    )


def create_single_pass_trainer():
    return embeddings.Trainer(descent=DescentConfig(passes=1, parts=1))


def test_sense_training_does_not_collect_gradients(spark, output):
    word_vectors_df = create_small_dataframe(
        spark,
        [("a", [1.0], False)],
        "word string, in_vec array<float>, is_function_word boolean",
    )
    with traffic(spark) as metrics:
        assert (
            senses.train_sense_vectors(
                create_large_vocab_corpus(spark),
                word_vectors_df,
                output,
                create_single_pass_trainer(),
            ).count()
            == 10_000
        )
    assert 0 < metrics["collected"] < 3 * MB


def test_sense_training_does_not_collect_learned_vectors(spark, output):
    word_vectors_df = create_small_dataframe(
        spark,
        [("a", [1.0], False)],
        "word string, in_vec array<float>, is_function_word boolean",
    )
    with traffic(spark) as metrics:
        sense_vectors_df = senses.train_sense_vectors(
            create_large_vocab_corpus(spark),
            word_vectors_df,
            output,
            replace(create_single_pass_trainer(), dimensions=96),
        )
    assert (
        sense_vectors_df.filter("occurrences = 5 AND size(vector) = 96").count()
        == 10_000
    )
    assert 0 < metrics["collected"] < 3 * MB


def create_two_class_points(spark, num_points: int, name: str, dimensions: int):
    """Create points along the first axis for even IDs and along the second axis for odd IDs."""
    vector_expr = f"transform(sequence(0, {dimensions - 1}), axis -> float(axis = id % 2) + hash(id, axis) / 1e12) AS vector"
    return spark.range(num_points, numPartitions=4).selectExpr(
        "id", f"{name} AS name", vector_expr
    )


def test_kmeans_labelling_does_not_collect_small_group_centroids(spark):
    groups_df = spark.range(500).selectExpr("id AS name", "4 AS size", "2 AS clusters")
    model = kmeans.GroupedKMeans(
        create_two_class_points(spark, 2000, "id DIV 4", 256), groups_df, "name", ["id"]
    )
    with traffic(spark) as metrics:
        assert model.labels().filter("cluster = id % 2").count() == 2000
    assert 0 < metrics["collected"] < MB // 4


def test_kmeans_min_points_applies_per_group_not_per_shard(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "POINTS_PER_SHARD", 20)
    groups_df = spark.range(4).selectExpr(
        "id AS name", "IF(id < 2, 20, 60) AS size", "2 AS clusters"
    )
    points_df = create_two_class_points(spark, 80, "id DIV 20", 2).filter(
        "id NOT IN (39, 79)"
    )
    labels_df = kmeans.GroupedKMeans(
        points_df, groups_df, "name", ["id"], min_points=20
    ).labels()
    assert collect_sorted_rows(labels_df, "id", "cluster") == [
        (point_id, point_id % 2) for point_id in (*range(20), *range(40, 60))
    ]


def test_sharded_skip_gram_matches_broadcast_without_materializing_full_gradient(
    spark, output, monkeypatch
):
    def train(subdir: str) -> list:
        return [
            row[-1]
            for row in collect_sorted_rows(
                create_single_pass_trainer().skip_gram(
                    create_large_vocab_corpus(spark), f"{output}/{subdir}"
                )
            )
        ]

    with session_settings(spark, {LIMIT_SETTING: str(1 << 30)}):
        expected = train("whole")
    monkeypatch.setattr(
        weights.BroadcastWeights,
        "sweep",
        lambda *_: pytest.fail("a task held every word's gradient"),
    )
    np.testing.assert_allclose(train("sharded"), expected, rtol=0, atol=1e-9)


def test_global_context_training_does_not_collect_gradients(spark, output):
    with traffic(spark) as metrics:
        assert (
            create_single_pass_trainer()
            .global_context(create_large_vocab_corpus(spark), output)
            .count()
            == 10_000
        )
    assert 0 < metrics["collected"] < 3 * MB


def test_global_context_training_collects_vocabulary_only_for_encoding(spark, output):
    long_tokens_expr = "transform(tokens, word -> concat(sha2(word, 512), sha2(upper(word), 512))) AS tokens"
    with traffic(spark) as metrics:
        embeddings_df = create_single_pass_trainer().global_context(
            create_large_vocab_corpus(spark).selectExpr("article_id", long_tokens_expr),
            output,
        )
    assert embeddings_df.filter("length(word) = 256").count() == 10_000
    assert 0 < metrics["collected"] < 2 * 256 * 10_000


def test_bag_of_words_training_does_not_collect_gradients(spark, output):
    with traffic(spark) as metrics:
        assert (
            create_single_pass_trainer()
            .bag_of_words(create_large_vocab_corpus(spark), output)
            .count()
            == 10_000
        )
    assert 0 < metrics["collected"] < 3 * MB


def test_large_partial_aggregates_are_merged_before_collect(spark):
    noise = np.random.default_rng(0).random(2 * MB // 8)
    with traffic(spark) as metrics:
        total = partials.sum_partials(
            spark.range(100, numPartitions=10),
            lambda batch: noise * len(batch),
            0 * noise,
        )
    assert np.allclose(total, 100 * noise) and 0 < metrics["collected"] < 3 * MB


def test_decomposition_materializes_full_state_only_periodically(
    spark, without_broadcasts, monkeypatch
):
    stored_widths = []
    original_stored = weights.JoinedWeights.stored

    def spy_stored(self, materializer):
        stored_widths.append(self.width)
        return original_stored(self, materializer)

    monkeypatch.setattr(weights.JoinedWeights, "stored", spy_stored)
    monkeypatch.setattr(sparse, "PRODUCTS_PER_STATE", 4, raising=False)
    entries_df = spark.range(300, numPartitions=2).selectExpr(
        "id AS low", "id AS high", "double(id) AS value"
    )
    singular_values, vectors_df = SymmetricMatrix(entries_df, 300).decompose(2)
    np.testing.assert_allclose(singular_values, [299, 298], rtol=0.002)
    np.testing.assert_allclose(
        np.linalg.norm([row for _, row in vectors_df.collect()], axis=0),
        singular_values,
    )
    full_state_indices = [
        index
        for index, width in enumerate(stored_widths)
        if width > 2 + sparse.OVERSAMPLING_DIMENSIONS
    ]
    assert full_state_indices and full_state_indices == list(
        range(4, len(stored_widths), 5)
    )


def test_higher_recall_search_has_similar_shuffle_volume(spark, monkeypatch):
    vectors = unit(np.random.default_rng(0).normal(size=(10_000, 24)))
    results = []
    points_df = create_small_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    for power in (0.5, 1.2):
        monkeypatch.setattr(neighbours, "TABLES_POWER", power)
        with traffic(spark) as metrics:
            recall = neighbours.approximate_neighbours(points_df, 5, recall=0.1).recall
        results.append((recall, metrics["shuffled"]))
    (low_recall, low_recall_bytes), (high_recall, high_recall_bytes) = results
    assert (
        high_recall >= 0.9 > low_recall and high_recall_bytes < 1.2 * low_recall_bytes
    )


def test_value_iteration_caps_tasks_per_stage_at_core_count(spark, monkeypatch):
    monkeypatch.setattr(parallelism, "LEAST_ROWS_PER_TASK", 1)
    num_cores = parallelism.cores(spark)
    columns = ["id AS state_id", "0 AS action_no", "id AS next_state_id", "1 reward"]
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(4 * num_cores)}):
        value_iteration = values.ValueIteration(spark.range(1000).selectExpr(*columns))
        with traffic(spark) as metrics:
            state_values_df = value_iteration.advance(2)
    assert metrics["most_tasks"] == num_cores
    assert [row.state_value for row in state_values_df.collect()] == pytest.approx(
        [1.9] * 1000
    )


@pytest.fixture
def varied_tables(spark, tmp_path) -> str:
    """Write articles with 10,000 tokens in mostly unique contexts, plus vectors for their 500-word vocabulary."""
    body_expr = f"concat_ws(' ', transform(sequence(1, 50), place -> {word('pmod(hash(id, place), 500)')})) AS body"
    vector_expr = "transform(sequence(1, 24), axis -> float(hash(id, axis) / 3e9))"
    columns = [
        f"{word('id')} AS word",
        f"{vector_expr} AS in_vec",
        f"{vector_expr} AS out_vec",
    ]
    spark.range(200, numPartitions=1).selectExpr(
        "id AS article_id", body_expr
    ).write.parquet(f"{tmp_path}/articles.parquet")
    spark.range(500, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/word_vectors.parquet"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("query", "operator"),
    [
        (queries.context_vectors, contexts.context_vectors),
        (queries.cbow_context_sums, contexts.context_sums),
    ],
)
def test_per_token_vectors_are_compressed_losslessly(
    spark, varied_tables, output, query, operator
):
    baseline_df = operator(
        read_texts(spark, varied_tables),
        read_table(spark, varied_tables, "word_vectors"),
    )
    query(spark, varied_tables).write.parquet(f"{output}/compact")
    baseline_df.write.parquet(f"{output}/plain")
    output_bytes = {
        path.name: sum(file.stat().st_size for file in path.glob("*.parquet"))
        for path in Path(output).iterdir()
    }
    assert output_bytes["compact"] < 0.97 * output_bytes["plain"]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/compact")
    ) == collect_sorted_rows(baseline_df)
    assert spark.conf.get(CODEC_CONFIG_KEY, None) is None


def test_context_vectors_respect_configured_compression_codec(
    spark, varied_tables, output
):
    with session_settings(spark, {CODEC_CONFIG_KEY: "snappy"}):
        queries.context_vectors(spark, varied_tables).write.parquet(output)
    files = Path(output).glob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"SNAPPY"}

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tests.brute_force import Corpus, softmax, unit
from tests.comparison import assert_same_rows, read_rows, collect_sorted_rows, run_sql
from tidemill.corpus.tokens import read_texts
from tidemill.functions.matrices import sum_rows_by
from tidemill.session import session_settings
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import read_tables, create_small_dataframe
from tidemill.training import objectives, queries, sql
from tidemill.training.comparison import compare_methods
from tidemill.training.descent import DescentConfig
from tidemill.training.embeddings import Trainer
from tidemill.training.noise import NoiseBands

EMBEDDING_QUERIES = [
    queries.skipgram_vectors,
    queries.cbow_vectors,
    queries.glove_vectors,
    queries.global_context_vectors,
]


def is_valid_vector(vector: list[float]) -> bool:
    return len(vector) == 24 and np.isfinite(vector).all() and any(vector)


@pytest.mark.parametrize("query", EMBEDDING_QUERIES)
def test_correlated_words_have_similar_embeddings(spark, tables, sample_tables, query):
    corpus = Corpus(tables)
    rows = query(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == [
        (word, corpus.counts[word]) for word in corpus.frequent
    ]
    assert all(is_valid_vector(row.vector) for row in rows)
    if tables == sample_tables:
        assert corpus.cosine_lift({row.word: row.vector for row in rows}) >= 0.15


@pytest.mark.parametrize(
    "method", [Trainer.skip_gram, Trainer.bag_of_words, Trainer.glove]
)
def test_embedding_quality_is_stable_across_partition_counts(
    spark, many_partitions, sample_tables, output, method
):
    corpus, lifts = Corpus(sample_tables), []
    for num_partitions in (4, 64):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            vectors = method(
                Trainer(),
                read_texts(spark, sample_tables).repartition(
                    num_partitions, "article_id"
                ),
                output,
            )
            lifts.append(
                corpus.cosine_lift(dict(vectors.select("word", "vector").collect()))
            )
    assert lifts[1] == pytest.approx(lifts[0], abs=0.05)


def test_negative_samples_follow_smoothed_unigram_distribution(spark):
    counts = [100_000, 1004, 1000, 50, 5, 5, 5]
    bands = NoiseBands.of(
        create_small_dataframe(
            spark, enumerate(counts), "word_index bigint, occurrences bigint"
        )
    )
    sample_counts = np.bincount(bands.draw(2_000_000, np.random.default_rng(0)))
    weights = np.power(counts, 0.75)
    np.testing.assert_allclose(
        sample_counts / sample_counts.sum(), weights / weights.sum(), rtol=0.1
    )


def test_methods_are_evaluated_on_same_analogies(spark, tables, output):
    report = compare_methods(
        *read_tables(spark, tables, "articles", "word_vectors"), output, Trainer()
    ).collect()
    relation_pairs = [
        row
        for row in read_rows(tables, "word_vectors")
        if row["relation_name"] and row["related_word"]
    ]
    expected = {}
    for method in ("svd", "skipgram", "glove"):
        vector_rows = collect_sorted_rows(
            read_published(spark, f"{output}/{method}/vectors"), "word", "vector"
        )
        vectors = {
            word: np.array(vector) for word, vector in vector_rows if any(vector)
        }
        words = np.array(list(vectors))
        unit_vectors = unit(np.array(list(vectors.values())))
        for a, c in permutations(relation_pairs, 2):
            if a["relation_name"] == c["relation_name"]:
                query_words, outcome = [a["word"], a["related_word"], c["word"]], None
                if vectors.keys() >= set(query_words):
                    cosines = unit_vectors @ unit(
                        vectors[query_words[1]]
                        - vectors[query_words[0]]
                        + vectors[query_words[2]]
                    )
                    ranking = words[np.argsort(-cosines.round(9), kind="stable")]
                    outcome = list(
                        1
                        + np.flatnonzero(
                            ranking[~np.isin(ranking, query_words)] == c["related_word"]
                        )
                    )
                expected.setdefault((method, a["relation_name"]), []).append(outcome)

    assert sorted(row[:2] for row in report) == sorted(expected)
    for row in report:
        answered = [outcome for outcome in expected[row[:2]] if outcome is not None]
        ranks = [rank for outcome in answered for rank in outcome]
        accuracy = ranks.count(1) / len(answered) if answered else None
        mean_rank = np.mean(ranks) if ranks else None
        assert (row.questions, row.answered, row.ranked) == (
            len(expected[row[:2]]),
            len(answered),
            len(ranks),
        )
        assert (row.correct, row.accuracy, row.mean_rank) == pytest.approx(
            (ranks.count(1), accuracy, mean_rank)
        )
    assert read_published(spark, f"{output}/sentiment").count() == 3
    if len(read_rows(tables, "articles")) >= 10_000:
        assert sum(row.correct for row in report) >= 10
        for method in {row.method for row in report}:
            ranked_counts, mean_ranks = zip(
                *(row[-2:] for row in report if row.method == method and row.ranked)
            )
            assert np.average(mean_ranks, weights=ranked_counts) <= len(words) / 5


def test_word_senses_have_distinct_vectors(spark, tables, sample_tables):
    corpus = Corpus(tables)
    rows = queries.word_sense_vectors(spark, tables).collect()
    occurrences = Counter()
    dominant_sense_vectors = {}
    for row in sorted(rows, key=lambda row: (-row.occurrences, row.sense)):
        occurrences[row.word] += row.occurrences
        assert (
            row.vector is None if row.occurrences < 5 else is_valid_vector(row.vector)
        )
        if row.vector:
            assert dominant_sense_vectors.get(row.word) != row.vector
            dominant_sense_vectors.setdefault(row.word, row.vector)
    assert occurrences == corpus.counts
    if tables == sample_tables:
        assert {row.sense for row in rows} == {0, 1}
        assert corpus.cosine_lift(dominant_sense_vectors) >= 0.15


def test_training_reduces_loss_without_broadcasts(
    spark, without_broadcasts, odd_tables, output
):
    Trainer(descent=DescentConfig(passes=3)).bag_of_words(
        read_texts(spark, odd_tables), output
    )
    losses = [
        loss
        for _, loss in collect_sorted_rows(read_published(spark, f"{output}/losses"))
    ]
    assert len(losses) == 3 and losses[-1] < losses[0]
    assert read_published(spark, f"{output}/vectors").count() == len(
        Corpus(odd_tables).frequent
    )


@pytest.mark.parametrize(
    "objective",
    [
        objectives.skip_gram,
        objectives.bag_of_words,
        objectives.global_context,
        objectives.log_cooccurrence,
    ],
)
def test_gradients_match_finite_differences(objective):
    rng = np.random.default_rng(0)
    padding = [objectives.PADDING_ID] * objectives.WINDOW_RADIUS
    vocab_size = 4
    block = {
        "tokens": np.array(
            [*padding, 0, 1, 2, objectives.PADDING_ID, 1, *padding, 3, 0, *padding]
        ),
        "noise": np.arange(vocab_size),
        "articles": np.repeat([0, 1], [15, 7]),
        "idf": rng.random(vocab_size),
        "words": np.array([[0, 1], [1, 1], [2, 3]]),
        "target": rng.normal(size=3),
        "trust": rng.random(3),
    }
    weights, direction = rng.normal(
        0, 0.3, (2, vocab_size + len(objectives.OFFSETS) + 1, 6)
    )
    weights[-1] = direction[-1] = 0

    def compute_steps(params: np.ndarray) -> list[objectives.Step]:
        return list(objective(block, params, np.random.default_rng(1)))

    gradient = sum(
        sum_rows_by(step.rows % len(weights), step.gradient, len(weights))
        for step in compute_steps(weights)
    )
    loss_plus, loss_minus = (
        sum(step.loss for step in compute_steps(weights + eps * direction))
        for eps in (1e-6, -1e-6)
    )
    assert (gradient * direction).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-3
    )


def test_cross_entropy_matches_sql(spark, tables):
    assert_same_rows(
        queries.skipgram_cross_entropy(spark, tables),
        run_sql(sql.CROSS_ENTROPY_PER_WORD, tables),
    )


def check_gradient_descent(spark, tables: str) -> None:
    vector_rows = sorted(read_rows(tables, "word_vectors"), key=lambda row: row["word"])
    words = [row["word"] for row in vector_rows]
    in_vectors, out_vectors = (
        np.array([row[name] for row in vector_rows]) for name in ("in_vec", "out_vec")
    )
    pair_counts = Corpus(tables).pair_counts(words, 1)[:-1, :-1]
    for _ in range(5 if pair_counts.any() else 0):
        errors = (
            pair_counts.sum(axis=1, keepdims=True) * softmax(in_vectors @ out_vectors.T)
            - pair_counts
        ) / pair_counts.sum()
        in_vectors, out_vectors = (
            in_vectors - 10 * errors @ out_vectors,
            out_vectors - 10 * errors.T @ in_vectors,
        )
    rows = sorted(queries.skipgram_gradient_descent(spark, tables).collect())
    assert [row.word for row in rows] == words
    np.testing.assert_allclose(
        [row.in_vec for row in rows], in_vectors, rtol=0, atol=1e-10
    )
    np.testing.assert_allclose(
        [row.out_vec for row in rows], out_vectors, rtol=0, atol=1e-10
    )


def test_gradient_descent_matches_dense_reference(spark, tables):
    check_gradient_descent(spark, tables)


def test_gradient_descent_works_without_broadcasts(
    spark, without_broadcasts, odd_tables, monkeypatch
):
    monkeypatch.setattr("tidemill.training.full_softmax.TILE_CENTRES", 16)
    monkeypatch.setattr("tidemill.training.full_softmax.TILE_CONTEXTS", 10)
    check_gradient_descent(spark, odd_tables)

from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.brute_force import Corpus, unit
from tests.comparison import (
    assert_same_rows,
    by_query_name,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tidemill.corpus.tokens import read_texts
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import read_table
from tidemill.vectors import clusters, decomposition, hierarchy, queries, sql

SQL_PARITY_CASES = [
    (queries.combined_word_vectors, sql.COMBINED_VECTORS),
    (queries.nearest_words, sql.NEAREST_WORDS),
    (queries.analogy_accuracy, sql.ANALOGY_ACCURACY),
]
JOIN_CASES = [
    (queries.word_analogies, sql.ANALOGY_ANSWERS),
    (queries.document_vectors, sql.DOCUMENT_VECTORS),
    (queries.context_vectors, sql.CONTEXT_VECTORS),
    (queries.cbow_context_sums, sql.CONTEXT_SUMS),
]
NONZERO_VECTOR_CONDITION = "(list_min(vector) <> 0 OR list_max(vector) <> 0)"


@pytest.mark.parametrize(
    ("query", "statement"), SQL_PARITY_CASES + JOIN_CASES, ids=by_query_name
)
def test_query_matches_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


@pytest.mark.parametrize(("query", "statement"), JOIN_CASES, ids=by_query_name)
def test_query_matches_sql_without_broadcasts(
    spark, without_broadcasts, odd_tables, query, statement
):
    assert_same_rows(query(spark, odd_tables), run_sql(statement, odd_tables))


def test_approximate_similar_articles_meet_recall_threshold(spark, tables):
    articles = run_sql(
        f"SELECT * FROM ({sql.DOCUMENT_VECTORS}) WHERE {NONZERO_VECTOR_CONDITION}",
        tables,
    ).to_pylist()
    vectors = {row["article_id"]: unit(np.array(row["vector"])) for row in articles}
    matrix, hits = np.array(list(vectors.values())), 0
    neighbours = (
        queries.similar_articles_approx(spark, tables)
        .toArrow()
        .to_pandas()
        .sort_values("place")
    )
    for article_id, rows in neighbours.groupby("article_id"):
        assert list(rows.place) == list(range(1, len(rows) + 1)) and len(rows) <= 5
        assert rows.neighbour_id.is_unique and article_id not in set(rows.neighbour_id)
        np.testing.assert_allclose(
            rows.cosine,
            [vectors[article_id] @ vectors[other_id] for other_id in rows.neighbour_id],
        )
        assert rows.cosine.is_monotonic_decreasing
        hits += (
            rows.cosine >= np.partition(matrix @ vectors[article_id], -6)[-6] - 1e-6
        ).sum()
    assert hits >= 0.8 * 5 * len(vectors)


def test_hierarchy_is_nested_and_cohesion_increases_with_depth(spark, sample_tables):
    word_vectors = {
        row["word"]: row["in_vec"]
        for row in read_rows(sample_tables, "word_vectors")
        if any(row["in_vec"])
    }
    rows = queries.word_hierarchy(spark, sample_tables).toArrow().to_pandas()
    assert sorted(rows.word) == sorted(word_vectors)
    assert [rows[level].nunique() for level in hierarchy.LEVELS] == [4, 16, 64]
    assert all(
        rows.groupby(child)[parent].nunique().max() == 1
        for parent, child in pairwise(hierarchy.LEVELS)
    )

    vectors = unit(np.array([word_vectors[word] for word in rows.word]))
    fine_labels = rows.fine.to_numpy()
    cohesion = [
        sum(
            np.linalg.norm(vectors[members].sum(axis=0))
            for members in rows.groupby(level).indices.values()
        )
        for level in hierarchy.LEVELS
    ]
    assert cohesion[0] < cohesion[1] < cohesion[2]
    nearest_indices = (vectors @ vectors.T - 3 * np.eye(len(vectors))).argmax(axis=1)
    assert (fine_labels == fine_labels[nearest_indices]).mean() >= 0.65
    assert np.bincount(fine_labels).max() <= 0.15 * len(fine_labels)


def test_small_vocabulary_hierarchy_has_one_cluster_per_vector_direction(
    spark, odd_tables, empty_tables
):
    rows = (
        queries.word_hierarchy(spark, odd_tables)
        .toArrow()
        .to_pandas()
        .set_index("word")
    )
    assert list(rows.nunique()) == [4, 16, len(rows) - 2]
    assert rows.fine["wxa"] == rows.fine["twin"] == rows.fine["Twin"]
    assert queries.word_hierarchy(spark, empty_tables).isEmpty()


def test_context_sense_clusters_converge(spark, tables):
    eligible_sql = f"""
        SELECT * FROM ({sql.CONTEXT_VECTORS})
        WHERE {NONZERO_VECTOR_CONDITION} AND word NOT IN (SELECT word FROM word_vectors WHERE is_function_word)
        QUALIFY count(*) OVER (PARTITION BY word) >= 20 ORDER BY article_id, pos
    """
    contexts = run_sql(eligible_sql, tables)
    labelled = queries.context_sense_clusters(spark, tables).toArrow()
    assert_same_rows(
        labelled.drop_columns("sense"), contexts.select(["article_id", "pos", "word"])
    )
    num_converged = 0
    for _, rows in contexts.to_pandas().merge(labelled.to_pandas()).groupby("word"):
        vectors, senses = unit(np.stack(rows.vector)), rows.sense.to_numpy()
        assert senses[0] == 0 and set(senses) == (
            {0} if np.allclose(vectors, vectors[0]) else {0, 1}
        )
        cosines = (
            vectors
            @ unit(
                np.array(
                    [
                        vectors[senses == sense].sum(axis=0)
                        for sense in sorted(set(senses))
                    ]
                )
            ).T
        )
        num_converged += (
            cosines[np.arange(len(rows)), senses] >= cosines.max(axis=1) - 1e-6
        ).sum()
    assert num_converged >= 0.95 * len(labelled)


def test_saved_centroid_ids_match_sense_labels(spark, odd_tables, output):
    senses = clusters.label_senses(
        read_texts(spark, odd_tables),
        read_table(spark, odd_tables, "word_vectors"),
        output,
    )
    centroids = {
        (word, sense): np.array(vector)
        for word, sense, vector in collect_sorted_rows(read_published(spark, output))
    }
    for row in senses.join(
        queries.context_vectors(spark, odd_tables), ["article_id", "pos", "word"]
    ).collect():
        assert (
            centroids[row.word, row.sense] @ row.vector
            >= centroids[row.word, 1 - row.sense] @ row.vector - 1e-6
        )


def assert_leading_components(matrix: np.ndarray, vectors: list[list[float]]) -> None:
    """Assert that the columns of ``vectors`` are the top 20 left singular vectors, scaled by their singular values."""
    components = np.array(vectors).reshape(len(matrix), 20).T
    gram = matrix @ matrix.T if len(matrix) < matrix.shape[1] else matrix.T @ matrix
    singular_values = np.sqrt(
        np.maximum(np.pad(np.linalg.eigvalsh(gram)[::-1], (0, 20))[:20], 0)
    )
    within_rank = singular_values > 1e-6 * singular_values[0]
    assert not components[~within_rank].any()
    unit_vectors = unit(components[within_rank])
    np.testing.assert_allclose(
        unit_vectors @ unit_vectors.T, np.eye(len(unit_vectors)), atol=0.01
    )
    np.testing.assert_allclose(
        np.linalg.norm(components[within_rank], axis=1),
        singular_values[within_rank],
        rtol=0.01,
    )
    np.testing.assert_allclose(
        np.linalg.norm(unit_vectors @ matrix, axis=1),
        singular_values[within_rank],
        rtol=0.01,
    )


def check_word_decomposition(spark, tables: str) -> None:
    corpus = Corpus(tables)
    vectors = dict(queries.svd_word_vectors(spark, tables).collect())
    assert sorted(vectors) == corpus.frequent
    matrix = np.minimum(corpus.pair_counts(list(vectors), 5)[:-1, :-1], 100)
    assert_leading_components(matrix, list(vectors.values()))


def check_article_decomposition(spark, tables: str) -> None:
    corpus = Corpus(tables)
    vectors = dict(queries.lsa_article_topics(spark, tables).collect())
    stop_words = {
        row["word"]
        for row in read_rows(tables, "word_vectors")
        if row["is_function_word"]
    }
    word_to_index = {
        word: index for index, word in enumerate(corpus.counts.keys() - stop_words)
    }
    assert vectors.keys() == {
        article_id
        for article_id, tokens in corpus.texts.items()
        if set(tokens) - stop_words
    }
    matrix = np.zeros((len(vectors), len(word_to_index)))
    for row, article_id in enumerate(vectors):
        for word, count in Counter(
            word for word in corpus.texts[article_id] if word in word_to_index
        ).items():
            matrix[row, word_to_index[word]] = np.log1p(count)
    assert_leading_components(matrix, list(vectors.values()))


@pytest.mark.parametrize(
    "check", [check_word_decomposition, check_article_decomposition]
)
def test_decomposition_matches_dense_reference(spark, tables, check):
    check(spark, tables)


@pytest.mark.parametrize(
    "check", [check_word_decomposition, check_article_decomposition]
)
def test_decomposition_works_without_broadcasts_and_limits_checkpoints(
    spark, without_broadcasts, odd_tables, check
):
    check(spark, odd_tables)
    assert (
        len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("tidemill-*"))) <= 6
    )


def test_decomposition_publishes_singular_values_and_topic_words(
    spark, odd_tables, output
):
    texts = read_texts(spark, odd_tables)
    empty_vectors = read_table(spark, odd_tables, "word_vectors").limit(0)
    results = {
        "words": decomposition.svd_word_vectors(texts, f"{output}/words", rank=3),
        "topics": decomposition.article_topics(
            texts, empty_vectors, f"{output}/topics", rank=3
        ),
    }
    for name, vectors in results.items():
        singular_values = [
            value
            for _, value in collect_sorted_rows(
                read_published(spark, f"{output}/{name}/singular_values")
            )
        ]
        np.testing.assert_allclose(
            np.linalg.norm([row.vector for row in vectors.collect()], axis=0),
            singular_values,
        )
    weights = dict(read_published(spark, f"{output}/topics/topic_words").collect())
    assert weights.keys() == Corpus(odd_tables).counts.keys()
    np.testing.assert_allclose(
        np.linalg.norm(list(weights.values()), axis=0), np.ones(3)
    )

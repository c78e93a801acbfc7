import math
import random

import pytest

from tests.comparison import assert_same_rows, run_sql
from tidemill.llm import queries, sql
from tidemill.llm.search import quantize, top_inner_products
from tidemill.sources.tables import create_small_dataframe

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def brute_force_search(
    query_vectors: dict, corpus_vectors: dict, k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in corpus_vectors.items()
            if vec_id != query_id
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def create_sparse_vectors_df(spark, vectors: dict):
    return create_small_dataframe(
        spark,
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
        SPARSE_VECTOR_SCHEMA,
    )


def test_exact_neighbours_matches_sql(spark, sample_tables):
    assert_same_rows(
        queries.exact_neighbours(spark, sample_tables),
        run_sql(sql.HIGHEST_INNER_PRODUCTS, sample_tables),
    )


@pytest.mark.parametrize(
    ("terms", "largest", "part_entries"),
    [(6, 2, 200), (400, 3, 500), (40, 10**8, 10**6)],
)
def test_dense_and_sparse_postings_with_ties_across_shards(
    spark, terms, largest, part_entries
):
    rng = random.Random(terms)
    corpus_vectors = {
        vec_id: {
            term: rng.randint(-largest, largest)
            for term in rng.sample(range(terms), rng.randrange(7))
        }
        for vec_id in range(-20, 300)
    }
    query_vectors = {vec_id: corpus_vectors[vec_id] for vec_id in range(0, 300, 3)} | {
        999: {terms + 5: 1}
    }
    actual = top_inner_products(
        create_sparse_vectors_df(spark, query_vectors),
        create_sparse_vectors_df(spark, corpus_vectors),
        7,
        part_entries=part_entries,
    )
    assert sorted(map(tuple, actual.collect())) == brute_force_search(
        query_vectors, corpus_vectors, 7
    )


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 2.0, 9.0]),
        (1, [0.5, 2.0, 9.0]),
        (1, [0.0]),
        (2, []),
        (3, [3e38]),
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    embeddings = create_small_dataframe(
        spark,
        rows,
        "vec_id long, embedding array<float>, score string, terms string, block int",
    )
    vectors = quantize(embeddings)
    actual = (
        top_inner_products(vectors.filter("vec_id = 0 OR vec_id > 3"), vectors)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 3, (1 << 63) - 1),
        (0, 2, 1, 64 * 32 - 128),
        (0, 3, 2, 0),
    ]
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()

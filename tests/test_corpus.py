import math
from collections import Counter
from os.path import commonprefix

import pytest

from tests.brute_force import Corpus
from tests.comparison import (
    assert_same_rows,
    by_query_name,
    collect_sorted_rows,
    run_sql,
)
from tests.streams import create_replay, delete_last_commit
from tidemill.corpus import cooccurrence, queries, sampling, spelling, sql
from tidemill.corpus.tokens import tokenize
from tidemill.corpus.vocabulary import count_words
from tidemill.plans.broadcasts import LIMIT_SETTING
from tidemill.session import session_settings
from tidemill.sources.tables import create_small_dataframe

SQL_PARITY_CASES = [
    (queries.vocabulary, sql.VOCABULARY),
    (queries.vocabulary_coverage, sql.TASK_COVERAGE),
    (queries.cooccurrence_window, sql.DIRECTIONAL_COUNTS),
    (queries.cooccurrence_ramped, sql.GAUSSIAN_WEIGHTED_COUNTS),
    (queries.cooccurrence_global_stream, sql.HARMONIC_WEIGHTS),
    (queries.price_date_extraction, sql.MENTIONS),
    (queries.skipgram_pairs, sql.ADJACENT_PAIRS),
    (queries.noise_distribution, sql.NOISE_PROBABILITIES),
]
JOIN_CASES = [
    (queries.common_word_encoding, sql.COMMON_WORD_INDEXES),
    (queries.word_document_counts, sql.WORD_ARTICLE_WEIGHTS),
    (queries.cooccurrence_function_words, sql.CAPPED_AND_FILTERED_COUNTS),
    (queries.cooccurrence_pearson, sql.POSITIVE_CORRELATIONS),
    (queries.keyword_search, sql.TOP_KEYWORD_MATCHES),
]
ARTICLES_SCHEMA = "article_id bigint, body string"


@pytest.mark.parametrize(
    ("query", "statement"), SQL_PARITY_CASES + JOIN_CASES, ids=by_query_name
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


@pytest.mark.parametrize(("query", "statement"), JOIN_CASES, ids=by_query_name)
def test_query_matches_sql_without_broadcast(
    spark, without_broadcasts, odd_tables, query, statement
):
    assert_same_rows(query(spark, odd_tables), run_sql(statement, odd_tables))


@pytest.mark.parametrize(
    ("reach", "contexts_of_first"), [(1, ["like"]), (2, ["dog", "like"])]
)
def test_skip_gram_pairs_respect_window_size(spark, reach, contexts_of_first):
    pairs = sampling.build_skip_gram_pairs(
        tokenize(create_small_dataframe(spark, [(1, "I like dog.")], ARTICLES_SCHEMA)),
        reach,
    )
    assert collect_sorted_rows(pairs.filter("centre = 'like'"), "context") == [
        ("dog",),
        ("i",),
    ]
    assert collect_sorted_rows(pairs.filter("pos = 0"), "context") == list(
        zip(contexts_of_first)
    )


def test_negative_samples_follow_noise_distribution(spark, tables):
    sampled = queries.negative_samples(spark, tables).toArrow()
    assert_same_rows(
        sampled.drop_columns("negatives"), run_sql(sql.ADJACENT_PAIRS, tables)
    )
    samples = sampled["negatives"].to_pylist()
    assert all(len(negatives) == 5 for negatives in samples)
    assert len(set(map(tuple, samples))) >= 0.5 * len(samples)

    weights = {word: count**0.75 for word, count in Corpus(tables).counts.items()}
    sample_counts = Counter(word for negatives in samples for word in negatives)
    total_weight = sum(weights.values())
    assert sample_counts.keys() <= weights.keys()
    for word, weight in weights.items():
        expected = 5 * len(samples) * weight / total_weight
        assert abs(sample_counts[word] - expected) <= 6 * math.sqrt(expected) + 5


def test_negative_samples_depend_on_seed_but_not_partitioning_or_join_strategy(
    spark, odd_tables, request
):
    def sample_negatives(texts, seed=0):
        return collect_sorted_rows(
            sampling.add_negative_samples(
                sampling.build_skip_gram_pairs(texts), count_words(texts), seed=seed
            )
        )

    texts = queries.read_texts(spark, odd_tables)
    baseline = sample_negatives(texts)
    assert sample_negatives(texts, seed=1) != baseline
    with session_settings(spark, {LIMIT_SETTING: "800"}):
        assert sample_negatives(texts) == baseline
    request.getfixturevalue("without_broadcasts")
    assert sample_negatives(texts.repartition(3)) == baseline


def test_global_statistics_are_idempotent_on_batch_replay(spark, output):
    replay = create_replay(spark, ARTICLES_SCHEMA, [(1, "a b a")], [(2, "b a")])
    replay.release()
    cooccurrence.start_global_statistics(replay.stream, output).finish()
    delete_last_commit(output)
    replay.release()
    matrix = cooccurrence.start_global_statistics(replay.stream, output).finish()
    assert collect_sorted_rows(matrix) == [
        ("a", "a", 1.0),
        ("a", "b", 3.0),
        ("b", "a", 3.0),
    ]


def test_partially_broadcast_lookup_matches_reference_sql(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("tidemill.corpus.lookup.TEXT_SAMPLE_SHARE", 0.5)
    with session_settings(spark, {LIMIT_SETTING: "800"}):
        assert_same_rows(
            queries.common_word_encoding(spark, odd_tables),
            run_sql(sql.COMMON_WORD_INDEXES, odd_tables),
        )


def test_search_handles_keyword_count_above_pushdown_limit(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr("tidemill.corpus.search.MAX_PUSHED_KEYWORDS", 1)
    assert_same_rows(
        queries.keyword_search(spark, odd_tables),
        run_sql(sql.TOP_KEYWORD_MATCHES, odd_tables),
    )


def is_one_edit_apart(source: str, target: str) -> bool:
    prefix_length = len(commonprefix([source, target]))
    source = source[prefix_length:]
    target = target[prefix_length:]
    return target in (source[1:], source[1::-1] + source[2:]) or target[1:] in (
        source,
        source[1:],
    )


def test_spelling_suggestions_match_brute_force(spark, tables, sample_tables):
    corpus = Corpus(tables)
    counts, expected = corpus.counts, []
    frequent_words = sorted(corpus.frequent, key=lambda word: -counts[word])
    for word in sorted(counts.keys() - frequent_words):
        candidates = (
            other
            for other in frequent_words
            if abs(len(other) - len(word)) <= 1 and is_one_edit_apart(word, other)
        )
        if suggestion := next(candidates, None):
            expected.append((word, counts[word], suggestion, counts[suggestion]))
    assert collect_sorted_rows(queries.spelling_suggestions(spark, tables)) == expected
    assert expected or tables != sample_tables


def test_spelling_suggests_most_frequent_candidate_for_each_edit_type(spark):
    # These misspellings are intentional test data.
    expected = {
        "wprd": "word",
        "worrd": "word",
        "ord": "word",
        "wor": "work",
        "wodr": "word",
        "ecole": "école",
    }
    counts = {
        "word": 5,
        "work": 9,
        "école": 5,
        "far": 1,
        "x" * 50_000: 1,
    } | dict.fromkeys(expected, 1)
    words = create_small_dataframe(
        spark, counts.items(), "word string, occurrences bigint"
    )
    assert (
        dict(
            collect_sorted_rows(spelling.suggest_spellings(words), "word", "suggestion")
        )
        == expected
    )

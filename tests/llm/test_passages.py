import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    order_of,
    get_executed_plan,
    prose,
    read_document_rows,
)
from tidemill.llm import queries
from tidemill.llm.anchors import find_anchored_runs
from tidemill.llm.arrays import lengths_to_offsets
from tidemill.llm.passages import remove_repeated_passages
from tidemill.llm.suffixes import longest_previous_factors, sort_suffixes


def brute_force_passage_dedup(rows, window_size):
    """Yield each row's id, byte length, duplicate spans and retained bytes, using an index of all sliding windows."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, data in sorted(encoded_rows, key=lambda row: order_of(row[0])):
        for start in range(len(data) - window_size + 1):
            first_seen.setdefault(data[start : start + window_size], order_of(doc_id))
    for doc_id, data in encoded_rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if first_seen[data[start : start + window_size]] < order_of(doc_id):
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(data), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, window_size, **options):
    results = remove_repeated_passages(
        create_documents_df(spark, rows), window_size, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )
    assert actual == Counter(brute_force_passage_dedup(rows, window_size))


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=40), st.integers(1, 3))
def test_longest_previous_factors_match_brute_force(text, min_length):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text.encode() + bytes(40), np.uint8), np.arange(len(text)), 40
    )
    for start, factor in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp, min_length)
    ):
        longest = max(
            (
                len(os.path.commonprefix([text[start:], text[earlier_start:]]))
                for earlier_start in range(start)
            ),
            default=0,
        )
        assert factor == (longest if longest >= min_length else 0)


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=150), max_size=5),
    st.sampled_from([1, 2, 7, 20, 50]),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window_size
):
    data = "".join(texts).encode()
    offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
    runs = find_anchored_runs(
        np.frombuffer(data, np.uint8), offsets, window_size, 1 << 40
    ).cut(1)
    assert runs.start.tolist() == [
        pos
        for start, end in pairwise(offsets)
        for pos in range(start, end - window_size + 1)
    ]
    windows = [data[pos : pos + window_size] for pos in runs.start]
    assert len(set(zip(windows, runs.anchor))) == len(set(windows))


def test_passage_dedup_matches_brute_force(spark, sample_tables):
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_passage_dedup(
            read_document_rows(sample_tables), 50
        )
    }
    assert (
        set(map(tuple, queries.passage_dedup(spark, sample_tables).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [], [(1, None)]], ids=["odd", "empty", "no text"]
)
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize(
    ("width", "crowded_runs"), [(1, 8192), (12, 8192), (12, 3), (50, 3)]
)
def test_small_blocks_and_skewed_anchors_match_brute_force(spark, width, crowded_runs):
    rng = random.Random(width)
    shared_passage = prose(0, 14)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randrange(70)))

    passages = ["", shared_passage, shared_passage[:40], "a" * 200]
    rows = [
        (rng.randrange(400), generate_noise() + rng.choice(passages) + generate_noise())
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark, rows, width, block_bytes=4000, crowded_runs=crowded_runs
    )


def test_keeps_first_occurrence_and_duplicates_within_a_document(spark):
    rows = [
        (2, "xx0123456789é"),
        (1, "0123456789è 0123456789"),
        (3, "01234"),
        (4, "56789"),
    ]
    texts = dict(
        remove_repeated_passages(create_documents_df(spark, rows), 10)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {1: "0123456789è 0123456789", 2: "xx\ufffd", 3: "01234", 4: "56789"}


def test_passage_dedup_scans_input_once(spark, sample_tables):
    result_df = queries.passage_dedup(spark, sample_tables)
    result_df.collect()
    assert (
        get_executed_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )

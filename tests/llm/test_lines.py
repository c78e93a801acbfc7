import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    find_connected_components,
    create_documents_df,
    make_edge_case_rows,
    order_of,
    prose,
    read_document_rows,
)
from tidemill.llm import queries
from tidemill.llm.arrays import lengths_to_offsets
from tidemill.llm.buckets import tile
from tidemill.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketches,
    code_points,
    is_within_edit_distance,
)
from tidemill.llm.lines import drop_repeated_lines, remove_repeated_lines
from tidemill.llm.segments import fit_segment_starts, probes


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(line: str, num_edits: int, rng: random.Random) -> str:
    """Return the line with up to ``num_edits`` random single-character edits."""
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        line = (
            line[:position]
            + rng.choice(["", "x", "é", "🙂"])
            + line[position + rng.randrange(2) :]
        )
    return line


def brute_force_line_dedup(rows, max_edits, min_length):
    """Yield the document id, deduplicated text and removed lines for each row."""
    first_seen = {}
    for doc_id, text in sorted(rows, key=lambda row: order_of(row[0])):
        for line_no, line in enumerate((text or "").split("\n")):
            if line.encode().split():
                first_seen.setdefault(line, (order_of(doc_id), line_no, doc_id))
    char_counts = {line: Counter(line) for line in first_seen}

    def is_near_duplicate(left, right):
        if (
            abs(len(left) - len(right)) > max_edits
            or min(len(left), len(right)) < min_length
        ):
            return False
        return (
            char_counts[left] - char_counts[right]
        ).total() <= max_edits and edit_distance(left, right) <= max_edits

    originals = {
        line: min(map(first_seen.get, members))
        for line, members in find_connected_components(
            first_seen, is_near_duplicate
        ).items()
    }
    for doc_id, text in rows:
        lines = list(enumerate((text or "").split("\n")))
        removed = {
            n: originals[line]
            for n, line in lines
            if line in originals and originals[line][:2] != (order_of(doc_id), n)
        }
        deduped_text = text and "\n".join(
            line for line_no, line in lines if line_no not in removed
        )
        yield doc_id, deduped_text, tuple(
            (line_no, original[2], original[1]) for line_no, original in removed.items()
        )


def assert_matches_brute_force(spark, rows, max_edits=2, min_length=20, **options):
    docs = create_documents_df(spark, rows)
    result_df = remove_repeated_lines(docs, max_edits, min_length, **options)
    assert result_df.columns == docs.columns
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.removed_lines)))
        for row in result_df.collect()
    )
    assert actual == Counter(brute_force_line_dedup(rows, max_edits, min_length))


@settings(deadline=None, max_examples=1500)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(
        code_points(left), code_points(right), max_edits
    ) == (edit_distance(left, right) <= max_edits)


@settings(deadline=None)
@given(st.text("abcé", min_size=5, max_size=90), st.integers(0, 4), st.randoms())
def test_sketch_and_banded_distance_have_no_false_negatives(line, num_edits, rng):
    edited_line = add_typos(line, num_edits, rng)
    sketches = bigram_sketches(
        code_points(line + edited_line),
        lengths_to_offsets([len(line), len(edited_line)]),
    )
    assert (
        np.bitwise_count(sketches[0] ^ sketches[1]) <= SKETCH_BITS_PER_EDIT * num_edits
    )
    assert is_within_edit_distance(
        code_points(line), code_points(edited_line), num_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_near_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("abcdefghijklmnop é水", k=rng.randrange(8, 45)))
        for _ in range(400)
    ]
    lines += [
        add_typos(line, rng.choice([max_edits, max_edits, max_edits + 1]), rng)
        for line in lines
    ]
    rng.shuffle(lines)
    assert_matches_brute_force(
        spark,
        [(doc_id, "\n".join(lines[doc_id::200])) for doc_id in range(200)],
        max_edits,
        10,
    )


def test_templated_lines_in_skewed_buckets_match_brute_force(spark, without_broadcasts):
    rng = random.Random(1)
    rows = [
        (doc_id, f"The mill has ground sack number {rng.randrange(10**5)} today.")
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, bucket_chars=30_000)


@settings(deadline=None, max_examples=1000)
@given(
    st.text("abé", max_size=16),
    st.lists(st.integers(1, 8), min_size=1, max_size=4),
    st.randoms(),
)
def test_arbitrary_segment_boundaries_have_no_false_negatives(
    line, segment_lengths, rng
):
    starts = lengths_to_offsets(segment_lengths).tolist()
    shorter, longer = sorted(
        (line, add_typos(line, len(segment_lengths), rng)), key=len
    )
    assert set(probes(shorter, starts)[: len(starts)]) & set(probes(longer, starts))


def test_segments_are_fitted_to_variable_field_of_template():
    rng = random.Random(2)
    assert fit_segment_starts(
        {f"Sack {rng.randrange(10**9):09} is ground." for _ in range(1000)}, 2
    ) == (0, 8, 11)
    assert (
        fit_segment_starts({f"Sack {number} is ground." for number in range(10)}, 2)
        is None
    )
    assert fit_segment_starts({"A single line"}, 2) is None


def test_buckets_of_templated_near_duplicates_are_split_without_tiling(
    spark, monkeypatch
):
    rng, tile_inputs = random.Random(3), []
    lines = [
        f"Sack {''.join(rng.choices('abcdefghijklmnopqrstuvw', k=12))} is ground today."
        for _ in range(300)
    ]
    lines += [add_typos(line, rng.randrange(1, 4), rng) for line in lines[:150]]
    monkeypatch.setattr(
        "tidemill.llm.lines.tile",
        lambda entries: tile_inputs.append(entries) or tile(entries),
    )
    assert_matches_brute_force(spark, list(enumerate(lines)), bucket_chars=30_000)
    assert tile_inputs[0].filter("parts > 1").isEmpty()


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_match_brute_force(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_compares_long_lines_in_full_and_drops_emptied_documents(spark):
    line = prose(1, 30_000)
    rows = [
        (1, line),
        (2, f"x{line}y"),
        (3, f"ab{line[:70_000]}c{line[70_000:]}"),
        (4, None),
        (5, f"{line}\nrest"),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert {row.doc_id: row.text for row in deduped_df.collect()} == {
        1: line,
        3: rows[2][1],
        4: None,
        5: "rest",
    }


def test_line_dedup_leaves_unique_lines_and_removes_only_near_duplicates(
    spark, sample_tables
):
    input_lines = {
        doc_id: (text or "").split("\n")
        for doc_id, text in read_document_rows(sample_tables)
    }
    results = queries.line_dedup(spark, sample_tables).collect()
    line_counts = Counter(
        line for row in results for line in (row.text or "").split("\n") if line.strip()
    )
    assert len(results) == len(input_lines) and set(line_counts.values()) == {1}
    for row in results:
        for line_no, original_doc_id, original_line_no in row.removed_lines:
            line, original = (
                input_lines[row.doc_id][line_no],
                input_lines[original_doc_id][original_line_no],
            )
            assert original in line_counts and (original_doc_id, original_line_no) < (
                row.doc_id,
                line_no,
            )
            assert is_within_edit_distance(code_points(line), code_points(original), 10)

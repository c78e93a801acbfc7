import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    read_document_rows,
)
from tidemill.llm import queries
from tidemill.llm.curve import hilbert_keys
from tidemill.llm.packing import pack_along_curve
from tidemill.llm.pretokens import decode_keys
from tidemill.llm.token_counts import count_tokens, build_frequent_token_counts
from tidemill.llm.tokenizing import Encoder, default_tokenizer_path

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u1680",
    "\u2003",
    "\u2029",
    "\u3000",
    "\ufeff",
    "\0",
    "a",
    "Word",
    "é",
    "水",
    "🙂",
    "e\u0301",
    "7",
    "²",
    "'",
    "'s",
    "'ll",
    ".",
    "!?",
    "<|",
    "<|endoftext|>",
    "x" * 23,
]


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@cache
def tiny_cache_encoder() -> Encoder:
    with open(default_tokenizer_path(), "rb") as file:
        return Encoder(file.read(), ".json", cache_slots=64)


def encode_with_reference_tokenizer(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(texts):
    token_ids, offsets = tiny_cache_encoder().encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_with_reference_tokenizer(text) for text in texts
    ]


def test_token_counts_match_reference_tokenizer(spark, sample_tables):
    rows = read_document_rows(sample_tables)
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(encode_with_reference_tokenizer(text)))
        for doc_id, text in rows
    ]
    actual = queries.token_counts(spark, sample_tables).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (*row, row[2] > 1024) for row in expected_sizes
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_count_tokens_handles_edge_cases_with_each_tokenizer(spark, name):
    path = default_tokenizer_path(name)
    texts = [text or "" for _, text in make_edge_case_rows()]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    actual = (
        count_tokens(create_documents_df(spark, make_edge_case_rows()), path)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (row[0], len(token_ids))
        for row, token_ids in zip(make_edge_case_rows(), encoded)
    )


def test_small_lookup_table_keeps_frequent_pretokens_and_counting_avoids_shuffle(
    spark, sample_tables
):
    docs = spark.read.parquet(f"{sample_tables}/documents.parquet")
    frequent = build_frequent_token_counts(docs.repartition(3), slots=256)
    token_counts = dict(zip(decode_keys(frequent.keys).to_pylist(), frequent.values))
    assert token_counts[b" the"] == 1 and all(
        len(encode_with_reference_tokenizer(pretoken.decode())) == count
        for pretoken, count in token_counts.items()
    )
    assert "Exchange" not in get_executed_plan(count_tokens(docs, frequent=frequent))


def test_counting_and_packing_handle_empty_input(spark):
    assert count_tokens(create_documents_df(spark, [])).isEmpty()
    assert pack_along_curve(create_documents_df(spark, [])).sequences().isEmpty()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_covers_all_tokens_contiguously_and_clusters_similar_documents(
    spark, sample_tables
):
    tokens_by_doc = {
        doc_id: [*encode_with_reference_tokenizer(text), 0]
        for doc_id, text in read_document_rows(sample_tables)
    }
    pieces = (
        queries.packed_pieces(spark, sample_tables)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    packed_counts, total_packed = Counter(), 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            total_packed, 1024
        ) and 0 < piece.length <= 1024 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
        packed_counts[piece.doc_id] += piece.length
        total_packed += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert [piece.curve_key for piece in pieces] == sorted(
        piece.curve_key for piece in pieces
    )

    language_by_doc = dict(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
        .select("doc_id", "lang")
        .collect()
    )
    ordered_languages = [
        language_by_doc[piece.doc_id] for piece in pieces if piece.start == 0
    ]
    random_match_rate = sum(
        (count / len(ordered_languages)) ** 2
        for count in Counter(ordered_languages).values()
    )
    assert (
        np.mean([first == second for first, second in pairwise(ordered_languages)])
        > random_match_rate + 0.1
    )


def test_packing_round_trips_edge_cases_regardless_of_partitioning(
    spark, many_partitions
):
    input_dfs = [
        create_documents_df(spark, make_edge_case_rows(), num_partitions)
        for num_partitions in (1, 5)
    ]
    packings = [
        pack_along_curve(docs, sequence_length=100, end_id=50256) for docs in input_dfs
    ]
    single_partition_sequences, multi_partition_sequences = (
        packing.sequences(pad_id=7).orderBy("sequence_id").collect()
        for packing in packings
    )
    assert single_partition_sequences == multi_partition_sequences
    token_stream, token_doc_ids = [], []
    for sequence in single_partition_sequences:
        token_ids = np.frombuffer(sequence.ids, packings[0].id_type).tolist()
        assert token_ids[sequence.n_tokens :] == [7] * (
            0 if sequence.n_tokens.bit_count() == 1 else 100 - sequence.n_tokens
        )
        token_stream += token_ids[: sequence.n_tokens]
        token_doc_ids += np.repeat(
            sequence.doc_ids, np.diff([*sequence.offsets, sequence.n_tokens])
        ).tolist()
    copies_by_doc = defaultdict(tuple)
    for piece in packings[0].pieces.filter("start = 0").collect():
        start = piece.sequence_id * 100 + piece.offset
        assert set(token_doc_ids[start : start + piece.doc_tokens]) == {piece.doc_id}
        copies_by_doc[
            piece.doc_id, tuple(token_stream[start : start + piece.doc_tokens])
        ] += (piece["copy"],)
    expected = Counter(
        (doc_id, (*encode_with_reference_tokenizer(text), 50256))
        for doc_id, text in make_edge_case_rows()
    )
    assert {key: sorted(copies) for key, copies in copies_by_doc.items()} == {
        key: list(range(count)) for key, count in expected.items()
    }


def test_last_sequence_with_power_of_two_length_is_not_padded(spark):
    (sequence,) = (
        pack_along_curve(
            create_documents_df(spark, [(1, "one two three")]), sequence_length=16
        )
        .sequences()
        .collect()
    )
    assert (sequence.n_tokens, len(sequence.ids)) == (4, 8)

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tidemill.llm.documents import storage_order_key
from tidemill.llm.tokenizing import default_tokenizer_path
from tidemill.plans.lineage import materialize
from tidemill.session import session_settings


def test_each_stage_produces_expected_output(spark):
    footer = "Subscribe to the newsletter of the mill."
    rows = [
        (1, f"{prose(1)}\n{footer}"),
        (2, f"{prose(2)}\n{footer.replace('mill', 'hill')}"),
        (3, "too short"),
        (4, prose(1)),
        (5, prose(5)),
        (6, prose(5).replace(" ", "  ")),
        (7, prose(7)),
    ]
    docs = create_documents_df(
        spark, rows, source=["web"] * len(rows), n_chars=["0"] * len(rows)
    )
    results = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, chunks = results

    assert sorted(row.doc_id for row in filtered) == [1, 2, 4, 5, 6, 7]
    expected_texts = {
        1: rows[0][1],
        2: prose(2),
        5: prose(5),
        6: rows[5][1],
        7: prose(7),
    }
    assert {row.doc_id: row.text for row in line_deduped} == expected_texts and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert sorted(row.doc_id for row in doc_deduped) == [1, 2, 5, 7]
    assert sorted(Counter(row.doc_id for row in mixed).values()) == [1, 1, 2, 2]
    decode = Tokenizer.from_file(default_tokenizer_path()).decode
    unpacked = [
        (chunk.doc_id, decode(np.frombuffer(chunk.ids, "<u2")[:-1])) for chunk in chunks
    ]
    assert sorted(unpacked) == sorted((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize("split_bytes", ["4k", "128m"])
def test_storage_order_is_preserved_when_files_are_split_or_combined(
    spark, output, split_bytes
):
    spark.range(0, 30_000, numPartitions=12).write.option(
        "parquet.block.size", 2048
    ).parquet(output)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        rows = spark.read.parquet(output).select(storage_order_key(), "id").collect()
    assert [row.id for row in sorted(rows)] == list(range(30_000))


def test_packing_uses_curriculum_order_across_phases_and_curve_order_within_phases(
    spark, many_partitions
):
    rows = [(doc_id, prose(doc_id)) for doc_id in range(600)]
    mixed_df = materialize(
        corpus_pipeline.mix_sources(
            spark, create_documents_df(spark, rows, source=["a", "b", "c"] * 200), ""
        )
    )
    sampled_ids = [
        row.doc_id
        for row in sorted(mixed_df.select(storage_order_key(), "doc_id").collect())
    ]
    chunks_df = corpus_pipeline.pack_sequences(spark, mixed_df, "")
    first_chunks = (
        chunks_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    total_tokens = sum(chunk.doc_tokens for chunk in first_chunks)
    num_phases = corpus_pipeline.CURRICULUM_PHASES
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in first_chunks}
    phases = (
        np.cumsum([0, *map(token_counts.get, sampled_ids[:-1])])
        * num_phases
        // total_tokens
    )
    assert len(first_chunks) == len(sampled_ids) and set(phases) == set(
        range(num_phases)
    )
    for phase in range(num_phases):
        indices = np.flatnonzero(phases == phase)
        assert Counter(first_chunks[i].doc_id for i in indices) == Counter(
            sampled_ids[i] for i in indices
        )
        sort_keys = [
            (first_chunks[i]["copy"], first_chunks[i].curve_key) for i in indices
        ]
        assert sort_keys == sorted(sort_keys)


def test_each_stage_handles_unfiltered_edge_cases(spark):
    docs = create_documents_df(
        spark, make_edge_case_rows(), source=[None] * len(make_edge_case_rows())
    )
    input_ids = {doc_id for doc_id, _ in make_edge_case_rows()}
    results = (stage(spark, docs, "").collect() for _, stage in corpus_pipeline.STAGES)
    dropped_ids = [input_ids - {row.doc_id for row in rows} for rows in results]
    assert dropped_ids == [{1, 2, 3, 4, -9}, {6}, {2, 3, 6}, {1, 2, 3}, set()]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_end_to_end(spark, tmp_path, rows):
    nulls = [None] * len(rows)
    create_documents_df(spark, rows, source=nulls, lang=nulls).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids == ({5, 7, None, 1 << 40} if rows else set())

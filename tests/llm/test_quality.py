from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    prose,
)
from tidemill.llm import queries, sql
from tidemill.llm.quality_rules import Rule, evaluate_quality, filter_by_quality
from tidemill.llm.resampling import (
    fit_log_ratios,
    gumbel_noise,
    hashed_ngrams,
    resample,
)

# Synthetic low-quality texts, keyed by the rule each one is designed to fail.
LOW_QUALITY_TEXTS = {
    "too_short": "the mill and the tide",
    "repeated_words": f"{prose(1, 15)} {prose(1, 15)}",
    "word_length": prose(2).replace("e", "e" * 60) + " of to of",
    "symbols": prose(3).replace(" ", "## ", 5),
    "capitals": prose(4).upper(),
    "stop_words": " ".join(f"item{number}" for number in range(40)),
    "repeated_lines": prose(5) + "\nbuy now" * 4,
    "bullet_lines": "\n".join(f"- {prose(seed, 10)}" for seed in range(5)),
    "ellipsis_lines": "\n".join(f"{prose(seed, 10)}... " for seed in range(5)),
}


def compute_keep_rate_by_label(spark, tables_dir, verdicts_df):
    labeled_df = verdicts_df.join(
        spark.read.parquet(f"{tables_dir}/labels.parquet"), "doc_id"
    )
    return dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )


def test_quality_rules_match_reference_sql_and_labels(spark, sample_tables):
    verdicts_df = queries.quality_verdicts(spark, sample_tables)
    assert_same_rows(verdicts_df, run_sql(sql.QUALITY_VERDICTS, sample_tables))
    keep_rates = compute_keep_rate_by_label(
        spark, sample_tables, verdicts_df.filter("NOT base_failed")
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


@pytest.mark.parametrize(
    "texts",
    [
        [
            *(text for _, text in make_edge_case_rows()),
            *LOW_QUALITY_TEXTS.values(),
            "a " * 8,
            "a " * 9,
        ],
        [],
    ],
)
def test_edge_cases_match_reference_sql(spark, tmp_path, texts):
    docs = create_documents_df(
        spark,
        list(enumerate(texts)),
        lang=[("en", "en", None, "zh")[n % 4] for n in range(len(texts))],
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        queries.quality_verdicts(spark, str(tmp_path)),
        run_sql(sql.QUALITY_VERDICTS, str(tmp_path)),
    )


def test_each_low_quality_text_fails_only_its_target_rule(spark):
    evaluated_df = evaluate_quality(
        create_documents_df(
            spark,
            list(enumerate(LOW_QUALITY_TEXTS.values())),
            lang=["en"] * len(LOW_QUALITY_TEXTS),
        )
    ).orderBy("doc_id")
    assert [row.failed_rules for row in evaluated_df.collect()] == [
        [name] for name in LOW_QUALITY_TEXTS
    ]


def test_custom_rule_threshold_is_inclusive(spark):
    docs = create_documents_df(
        spark,
        [(1, "a# b# c# d e f g h i j"), (2, "a# b# c# d# e f g h i j"), (3, None)],
    )
    filtered_df = filter_by_quality(
        docs, [Rule("symbols", "n_symbols", per="n_words", most=0.3)]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]


def test_evaluates_edge_case_rows_independently_and_preserves_columns(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    filtered_rows = filter_by_quality(docs).collect()
    assert Counter(row.doc_id for row in filtered_rows) == Counter(
        [5, 5, 6, 7, 7, None, None, 1 << 40]
    )
    assert {(row.kept, row.n_words, row["a.b"]) for row in filtered_rows} == {
        ("kept", "n_words", "a.b")
    }
    assert evaluate_quality(docs).filter("kept").count() == len(filtered_rows)


def test_rules_split_each_text_once_without_shuffle_or_python_udfs(
    spark, sample_tables
):
    evaluated_df = evaluate_quality(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    ).filter("kept AND n_words > 50")
    plan = get_executed_plan(evaluated_df)
    assert plan.count("split(") == 1 and not any(
        name in plan for name in ("Exchange", "Python", "Arrow")
    )


def test_ngrams_respect_document_boundaries_and_hash_whole_tokens():
    texts = ["ab, cd", "", "ab ,\ncd", "x" * 40 + "y", "x" * 41]
    features, doc_indices = hashed_ngrams(pa.array(texts), 1 << 30)
    doc_features = [sorted(features[doc_indices == i]) for i in range(len(texts))]
    assert (
        list(map(len, doc_features)) == [5, 0, 5, 1, 1]
        and doc_features[0] == doc_features[2]
        and doc_features[3] != doc_features[4]
    )


def test_resampling_separates_held_out_documents_by_quality(spark, sample_tables):
    docs, labels = (
        spark.read.parquet(f"{sample_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    target_df = docs.join(
        labels.filter("quality = 1 AND doc_id % 2 = 0"), "doc_id", "left_semi"
    )
    resampled_df = resample(docs, fit_log_ratios(target_df, docs), 0.85)
    keep_rates = compute_keep_rate_by_label(
        spark, sample_tables, resampled_df.filter("doc_id % 2 = 1")
    )
    assert keep_rates[1] > 0.93 and keep_rates[0] < 0.25


def test_quality_resampling_keeps_highest_scoring_documents(spark, sample_tables):
    rows = queries.quality_resampling(spark, sample_tables).orderBy("rank").collect()
    scores = [row.draw for row in rows if row.draw is not None]
    keep_flags = [row.kept for row in rows]
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
    assert (
        scores == sorted(scores, reverse=True)
        and keep_flags == sorted(keep_flags, reverse=True)
        and 0.8 < np.mean(keep_flags) < 0.9
    )


def test_gumbel_max_sampling_is_proportional_to_weights(spark):
    noise_a, noise_b = (
        gumbel_noise(F.struct("id", F.lit(salt)), seed=1) for salt in range(2)
    )
    assert spark.range(20_000).filter(
        np.log(3) + noise_a > noise_b
    ).count() == pytest.approx(15_000, abs=300)


def test_resampling_handles_edge_cases(spark):
    docs = create_documents_df(spark, make_edge_case_rows())
    empty_df = create_documents_df(spark, [])
    log_ratios = fit_log_ratios(empty_df, docs)
    assert np.allclose(log_ratios, 0) and resample(empty_df, log_ratios, 0.5).isEmpty()
    full_sample = resample(docs, log_ratios, 1).collect()
    assert Counter(row.doc_id for row in full_sample if not row.kept) == Counter(
        [1, 2, 3, None]
    )
    half_sample, repartitioned_sample = (
        resample(df, log_ratios, 0.5).orderBy("rank").collect()
        for df in (docs, docs.repartition(5))
    )
    assert (
        half_sample == repartitioned_sample
        and sum(row.kept for row in half_sample) == len(make_edge_case_rows()) // 2
    )

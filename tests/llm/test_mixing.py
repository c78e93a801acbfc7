import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, make_edge_case_rows, prose
from tidemill.llm import queries
from tidemill.llm.mixing import (
    order_for_training,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tidemill.sources.tables import create_small_dataframe


def create_schedules_df(spark, **weights):
    return create_small_dataframe(
        spark, weights.items(), "source string, weights array<double>"
    )


def compute_expected_targets(source_sizes: dict) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * budget_per_weight > 2 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * budget_per_weight, 2 * source_sizes[source]
            )
    return targets


def assert_valid_mixture(docs, mixture):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in docs.select("source", "text").collect():
        source_sizes[row.source] += len((row.text or "").encode().split())
    for row in mixture:
        rows_by_source[row.source].append(row)
        assert row.taken == row.size * len(row.positions) <= 2 * row.size
    for source, target in compute_expected_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert sum(row.size for row in rows) == source_sizes[source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_curriculum_mix_meets_targets_and_sorts_by_first_position(spark, sample_tables):
    docs = queries.read_documents(spark, sample_tables)
    mixture = queries.curriculum_mix(spark, sample_tables).collect()
    assert_valid_mixture(docs, mixture)
    first_positions = [row.positions[0] for row in mixture if row.positions]
    assert len(mixture) == docs.count() and first_positions == sorted(first_positions)


def test_edge_case_mixture_is_independent_of_partitioning(
    spark, many_partitions, without_broadcasts
):
    rows = [
        *make_edge_case_rows(),
        *((100 + seed, prose(seed, 1 + seed)) for seed in range(60)),
    ]
    sources = [
        "only empty",
        *random.Random(0).choices(
            [None, "", "B", "a", "\uffff", "🙂"], k=len(rows) - 1
        ),
    ]
    sources[5] = sources[4]
    input_dfs = [
        create_documents_df(spark, rows, num_partitions, source=sources)
        for num_partitions in (1, 5)
    ]
    plan, repartitioned_plan = (
        plan_curriculum(docs, assign_schedules_round_robin(docs)) for docs in input_dfs
    )
    mixture = plan.orderBy("document").collect()
    assert mixture == repartitioned_plan.orderBy("document").collect()
    assert_valid_mixture(input_dfs[0], mixture)
    ordered_df = order_for_training(input_dfs[1], plan)
    samples = ordered_df.collect()
    assert ordered_df.columns == input_dfs[1].columns and [
        row.position for row in samples
    ] == sorted(r.position for r in samples)
    assert sum(len(row.text.encode().split()) for row in samples) == sum(
        row.taken for row in mixture
    )


def test_training_order_follows_schedules(spark):
    sources = ["early", "late", "middle", "unscheduled"] * 500
    docs = create_documents_df(
        spark,
        [(doc_id, "word " * 10) for doc_id in range(len(sources))],
        source=sources,
    )
    schedules = create_schedules_df(
        spark, early=[4.0, 0.0, 0.0], late=[0.0, 0.0, 4.0], middle=[0.0, 4.0, 0.0]
    )
    samples = order_for_training(
        docs, plan_curriculum(docs, schedules, budget_share=0.8)
    ).collect()
    assert np.abs([row.position - 10 * i for i, row in enumerate(samples)]).max() <= 20
    counts_by_quarter = [
        Counter(row.source for row in samples[start : start + 400])
        for start in range(0, len(samples), 400)
    ]
    expected = [("early", 300), ("early", 100), ("late", 100), ("late", 300)]
    assert counts_by_quarter == [
        pytest.approx({source: count, "middle": 400 - count}, abs=1)
        for source, count in expected
    ]


def test_handles_empty_input_and_rejects_invalid_schedules(spark):
    docs = create_documents_df(spark, [], source=[])
    assert order_for_training(
        docs, plan_curriculum(docs, assign_schedules_round_robin(docs))
    ).isEmpty()
    with pytest.raises(ValueError, match="one schedule"):
        plan_curriculum(docs, create_schedules_df(spark, web=[1.0, -1.0]))

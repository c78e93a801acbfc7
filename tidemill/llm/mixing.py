"""Curriculum-based data mixing, with source weights that change over the training run.

A source's schedule lists its weights at evenly spaced knots from the start to the end of the run, with
linear interpolation between them. Its integral determines the source's share of the word budget.
Scaled to that target, the schedule gives the source's sampling rate over time. Each source's documents
are sampled in the same random order every epoch, and a document is scheduled when the source's
cumulative demand (the integral of its rate) reaches the document's midpoint. Its training position is
the cumulative demand of all sources at that time, in words.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.vectors import vector_sum
from tidemill.llm.documents import (
    WORD_PATTERN,
    bind,
    document_key,
    doc_id_from_key,
    pack_keyed_rows,
    text_or_empty,
    unpack_rows,
)
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import add_row_numbers, add_running_sum
from tidemill.plans.lineage import materialize

# Decreasing, increasing and triangular schedules, with time-averaged weights of 3, 1 and 2.
DEFAULT_SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))


def _null_safe_source_key(source_column: str = "source") -> Column:
    """Wrap the source in a non-null struct key so that null sources join and group like any other value."""
    return F.struct(F.col(source_column).cast("string").alias("source")).alias("origin")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin to the sources, sorted by code point with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    schedule_array = F.lit(
        [[float(weight) for weight in schedule] for schedule in schedules]
    )
    return sources.select(
        "source",
        schedule_array[(F.col("number") % len(schedules)).cast("int")].alias("weights"),
    )


def _integrate_schedule(rates: Column, num_knots: int) -> Column:
    """Return a schedule's cumulative trapezoidal integral at each knot, with knots one time unit apart."""
    areas = F.zip_with(
        F.slice(rates, 1, num_knots - 1),
        F.slice(rates, 2, num_knots - 1),
        lambda a, b: (a + b) / 2,
    )
    initial = F.array(F.lit(0.0)).cast("array<double>")
    return F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _validate_schedule_length(schedules: DataFrame) -> int:
    """Validate the schedules and return their common length."""
    is_valid = F.forall("weights", lambda weight: weight.between(0, 1e100)) & (
        F.size("weights") > 1
    )
    min_length, max_length, invalid_count, duplicate_count = schedules.agg(
        F.min(F.size("weights")),
        F.max(F.size("weights")),
        F.count_if(~is_valid.eqNullSafe(True)),
        F.count("*") - F.count_distinct("origin"),
    ).first()
    if invalid_count or duplicate_count or min_length != max_length:
        raise ValueError(
            "each source needs one schedule, all with the same two or more finite weights of at least 0"
        )
    return max_length or 2


def _allocate_word_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> Column:
    """Return each source's target word count, proportional to ``weight``, redistributing any excess over its cap."""
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    word_cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= word_cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, word_cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return F.least(weight * scale, word_cap)
        scale = next_scale


def _training_position(demand: Column, total_rates: Sequence[float]) -> Column:
    """Find when the source's cumulative demand reaches ``demand``, and return all sources' total at that time."""
    cumulative_totals = [0.0]
    for start_rate, end_rate in zip(total_rates, total_rates[1:]):
        cumulative_totals.append(cumulative_totals[-1] + (start_rate + end_rate) / 2)

    def interpolate_position(interval: Column) -> Column:
        source_rates = F.col("rates")
        global_rates = F.lit(list(total_rates))
        rate = source_rates[interval]
        slope = source_rates[interval + 1] - source_rates[interval]
        residual = demand - F.col("demanded")[interval]
        # Solve rate * t + slope * t * t / 2 = residual for t, using the form that also holds for a slope of 0.
        root = F.try_divide(
            2 * residual,
            rate + F.sqrt(F.greatest(rate * rate + 2 * slope * residual, F.lit(0.0))),
        )
        t = F.least(F.coalesce(root, F.lit(0.0)), F.lit(1.0))
        return F.lit(cumulative_totals)[interval] + t * (
            global_rates[interval]
            + t * (global_rates[interval + 1] - global_rates[interval]) / 2
        )

    num_knots_reached = F.size(
        F.filter("demanded", lambda knot_demand: knot_demand <= demand)
    )
    return bind(
        F.least(num_knots_reached, F.lit(len(total_rates) - 1)) - 1,
        interpolate_position,
    )


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled. ``schedules`` has ``source`` and ``weights`` columns.

    The budget is ``budget_share`` times the total word count, and each source is capped at ``max_epochs``
    times its own word count. Each output row has the ``document`` key, ``doc_id``, ``source``, ``size`` in
    words, the source's ``source_size`` and ``target``, the number of words sampled (``taken``), and the
    training ``positions`` of its samples. Documents are never split, so a source misses its target by at
    most half a document. The result is deterministic regardless of input partitioning.

    Null and empty texts have size 0 and are never sampled, nor are sources without a schedule. Null
    sources and ids are treated like any other value. Rows with the same id, text and source are merged
    into one document and their sizes summed. Other columns are ignored. Empty input returns no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("budget_share must be at least 0, and max_epochs at least 1")
    schedules = materialize(
        schedules.select(
            _null_safe_source_key(), F.col("weights").cast("array<double>")
        )
    )
    num_knots = _validate_schedule_length(schedules)
    word_counts = docs.select(
        document_key(),
        _null_safe_source_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).alias("size"),
    )
    doc_sizes = materialize(
        word_counts.groupBy("document", "origin").agg(F.sum("size").alias("size"))
    )

    source_sizes = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "origin", "left")
    )
    source_schedules = source_sizes.withColumn(
        "weights", F.coalesce("weights", F.lit([0.0] * num_knots))
    )
    sources = materialize(
        source_schedules.withColumn(
            "weight", _integrate_schedule(F.col("weights"), num_knots)[num_knots - 1]
        )
    )
    scale = F.coalesce(F.try_divide("target", "weight"), F.lit(0.0))
    source_demands = (
        sources.withColumn(
            "target", _allocate_word_budget(sources, budget_share, max_epochs)
        )
        .select(
            "origin",
            "source_size",
            "target",
            F.transform("weights", lambda weight: weight * scale).alias("rates"),
        )
        .withColumn("demanded", _integrate_schedule(F.col("rates"), num_knots))
    )
    total_rates = [
        float(f"{rate or 0:.12g}")
        for rate in source_demands.agg(vector_sum("rates", num_knots)).first()[0]
    ]

    with_sort_key = doc_sizes.withColumn("turn", F.xxhash64(F.lit(seed), "document"))
    cumulative_sizes = add_running_sum(
        with_sort_key, "size", ["turn", "document"], "supplied", group=["origin"]
    )
    midpoint = F.col("supplied") - F.col("size") / 2
    epoch_size = F.col("source_size")
    num_samples = F.when(
        F.col("size") > 0, F.ceil((F.col("target") - midpoint) / epoch_size)
    ).otherwise(0)
    sample_demands = F.transform(
        F.array_repeat(midpoint, num_samples.cast("int")),
        lambda offset, epoch: offset + epoch * epoch_size,
    )
    return join_lookup(cumulative_sizes, source_demands, "origin").select(
        "document",
        doc_id_from_key(F.col("document")).alias("doc_id"),
        "origin.source",
        "size",
        "source_size",
        "target",
        (num_samples * F.col("size")).alias("taken"),
        F.transform(
            sample_demands, lambda demand: _training_position(demand, total_rates)
        ).alias("positions"),
    )


def order_for_training(
    docs: DataFrame, plan: DataFrame, position_column: str | None = "position"
) -> DataFrame:
    """Emit each row once per sample in ``plan``, range-sorted by position with ties broken by ascending id.

    All columns are preserved. The position is added as ``position_column``, replacing any column of that name.
    """
    samples = plan.filter(F.col("taken") > 0).select(
        "document", _null_safe_source_key(), "positions"
    )
    sampled_docs = (
        pack_keyed_rows(docs)
        .select("*", _null_safe_source_key("row.source"))
        .join(samples, ["document", "origin"])
    )
    sorted_docs = sampled_docs.select(
        "document", "row", F.explode("positions").alias("position")
    ).orderBy("position", "document")
    return unpack_rows(
        sorted_docs, **({position_column: F.col("position")} if position_column else {})
    )

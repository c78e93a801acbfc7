"""Exact top-k search by inner product, with exhaustive term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each block-shard pair
is processed in one task; nothing is broadcast. The task builds an inverted index of the shard, accumulates
scores term by term in dense arrays, and selects each query's local top k. Only those results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_contiguous_array, to_numpy
from tidemill.llm.arrays import find_run_starts
from tidemill.operators.ranking import top_per_group
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import cores, shuffle_partitions

ENTRIES_PER_PARTITION = 1 << 19

# Score queries in small batches so that the score arrays fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 17
# Postings covering at least this fraction of a shard are stored densely, as a vector add is faster than a scatter-add.
_DENSITY_THRESHOLD = 0.125
_MAX_SCORE = (1 << 63) - 1


def quantize(vectors: DataFrame, scale: float = 64) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` with sparse ``terms`` and ``weights``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    finite_vectors = vectors.filter(F.forall(components, lambda x: F.abs(x) < math.inf))
    dense = F.transform(
        components,
        lambda x, term: F.struct(
            term.alias("term"), F.floor(x * scale).alias("weight")
        ),
    )
    sparse = finite_vectors.select(
        "vec_id", F.filter(dense, lambda entry: entry["weight"] != 0).alias("entries")
    )
    return sparse.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


class _Postings:
    """An inverted index of sparse vectors, storing the row indices and weights for each of the sorted ``terms``."""

    def __init__(self, vectors: pa.Table, kind: type):
        terms = to_contiguous_array(vectors["terms"])
        weights = to_contiguous_array(vectors["weights"])
        flat_terms = to_numpy(terms.flatten())
        order = np.argsort(flat_terms, kind="stable")
        self._rows = np.repeat(np.arange(len(terms)), to_numpy(terms.value_lengths()))[
            order
        ]
        self._weights = to_numpy(weights.flatten())[order].astype(kind)
        starts = find_run_starts(flat_terms[order])
        self.terms = flat_terms[order[starts]]
        self.bounds = np.append(starts, len(order))

    def __getitem__(self, term_idx: int) -> tuple[np.ndarray, np.ndarray]:
        start, end = self.bounds[term_idx : term_idx + 2]
        return self._rows[start:end], self._weights[start:end]


def _select_score_dtype(queries: pa.Table, shard: pa.Table) -> type:
    """Return the narrowest dtype that can hold every partial sum without overflow."""
    weights = (
        to_numpy(to_contiguous_array(table["weights"]).flatten())
        for table in (queries, shard)
    )
    max_abs_weights = [
        np.abs(values.astype(float)).max(initial=1) for values in weights
    ]
    bound = math.prod(max_abs_weights) * to_numpy(
        to_contiguous_array(queries["terms"]).value_lengths()
    ).max(initial=1)
    return np.int32 if bound < 2.0**30 else np.int64 if bound < 2.0**62 else object


def _accumulate_scores(
    queries: pa.Table, shard: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query ids with their scores against every candidate in the shard."""
    dtype = _select_score_dtype(queries, shard)
    batch_size = max(1, _SCORE_BATCH_SIZE // len(shard))
    shard_postings = _Postings(shard, dtype)
    dense_postings = {}
    for term_idx in np.flatnonzero(
        np.diff(shard_postings.bounds) >= _DENSITY_THRESHOLD * len(shard)
    ):
        dense_postings[term_idx] = np.zeros(len(shard), dtype)
        np.put(dense_postings[term_idx], *shard_postings[term_idx])
    for batch_start in range(0, len(queries), batch_size):
        batch = queries.slice(batch_start, batch_size)
        query_postings = _Postings(batch, dtype)
        scores = np.zeros((len(batch), len(shard)), dtype)
        shard_term_idx = np.searchsorted(shard_postings.terms, query_postings.terms)
        for i in np.flatnonzero(
            shard_term_idx
            < np.searchsorted(shard_postings.terms, query_postings.terms, "right")
        ):
            (rows, query_weights), (columns, shard_weights) = (
                query_postings[i],
                shard_postings[shard_term_idx[i]],
            )
            if shard_term_idx[i] in dense_postings:
                scores[rows] += (
                    query_weights[:, None] * dense_postings[shard_term_idx[i]]
                )
            else:
                scores[rows[:, None], columns] += query_weights[:, None] * shard_weights
        if dtype is object:
            scores = np.clip(scores, -_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        yield to_numpy(batch["vec_id"]), scores


def _top_k_in_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_own: bool
) -> pa.Table:
    if not len(queries) or not len(shard):
        return pa.table({})
    shard = shard.sort_by("vec_id")
    candidate_ids = to_numpy(shard["vec_id"])
    k = min(k, len(shard))
    results = []
    for query_ids, scores in _accumulate_scores(queries.combine_chunks(), shard):
        excluded_score = np.iinfo(scores.dtype).min
        if exclude_own:
            scores[query_ids[:, None] == candidate_ids] = excluded_score
        threshold = np.maximum(
            np.partition(scores, -k, axis=1)[:, [-k]], excluded_score + 1
        )
        is_above = scores > threshold
        is_tied = scores == threshold
        remaining_slots = k - is_above.sum(axis=1, keepdims=True)
        rows, columns = np.nonzero(
            is_above
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
        results.append(
            (
                query_ids[rows],
                candidate_ids[columns],
                scores[rows, columns].astype(np.int64),
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _materialize_vectors(
    vectors: DataFrame, part_entries: int
) -> tuple[DataFrame, int]:
    """Materialize the valid vectors, deduplicated by id, and return them with the number of partitions needed."""
    terms, weights = (
        F.col(name).cast("array<long>").alias(name) for name in ("terms", "weights")
    )
    num_terms = F.size(F.array_distinct(F.array_compact("terms")))
    is_valid = (
        (num_terms == F.size("terms"))
        & (num_terms == F.size("weights"))
        & (num_terms == F.size(F.array_compact("weights")))
    )
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.col("terms").isNotNull() & is_valid
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    deduplicated = materialize(
        by_id.agg(F.max(F.struct(terms, weights)).alias("vector")).select(
            "vec_id", "vector.*"
        )
    )
    num_entries = deduplicated.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return deduplicated, math.ceil(num_entries / part_entries)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 20,
    exclude_own: bool = True,
    part_entries: int = ENTRIES_PER_PARTITION,
) -> DataFrame:
    """Return up to ``count`` top candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs are sparse integer vectors, as returned by :func:`quantize`. Ties are broken by ascending id.
    ``exclude_own`` excludes the candidate with the same id as the query. ``part_entries`` bounds the number
    of entries per block or shard and does not affect the result.

    Missing terms are treated as 0, so vectors may be empty or differ in length. Scores are clamped to the
    64-bit range. Rows with any null, duplicate terms, or mismatched term and weight counts are dropped. For
    duplicate ids, the lexicographically greatest vector is used. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    spark = queries.sparkSession
    (queries, num_blocks), (candidates, num_shards) = (
        _materialize_vectors(df, part_entries) for df in (queries, candidates)
    )
    num_blocks = max(num_blocks, math.ceil(2 * cores(spark) / num_shards))
    num_partitions = min(
        num_blocks * num_shards, max(cores(spark), shuffle_partitions(spark))
    )

    def hash_to_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")

    def replicate_to_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def group_by_tile(df: DataFrame, **tile_keys: Column) -> GroupedData:
        return (
            df.withColumns(tile_keys)
            .repartition(num_partitions, *tile_keys)
            .groupBy(*tile_keys)
        )

    query_groups = group_by_tile(
        queries,
        block=hash_to_bucket(num_blocks),
        shard=replicate_to_buckets(num_shards),
    )
    candidate_groups = group_by_tile(
        candidates,
        block=replicate_to_buckets(num_blocks),
        shard=hash_to_bucket(num_shards),
    )
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _top_k_in_shard(block, shard, count, exclude_own),
        "query_id long, vec_id long, score long",
    )
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    return global_top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )

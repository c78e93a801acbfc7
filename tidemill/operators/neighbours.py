"""Nearest-neighbour search by cosine similarity. Vectors are arrays of doubles with a non-zero norm.

Scores are computed as matrix products inside tasks, and only the top matches per query are emitted as rows.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.matrices import (
    to_contiguous_array,
    coalesce_batches,
    rowwise_dot,
    to_matrix,
    to_numpy,
    normalize_rows,
)
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import top_per_group
from tidemill.plans.lineage import IterationMaterializer, materialize
from tidemill.plans.parallelism import cores, compute_heavy_partitions

TILE_ROWS = 16_384
QUERIES_PER_PRODUCT = 128
TIE_DECIMALS = 9

SIGNATURE_BITS = 48
CANDIDATES_PER_BIT = 24
# Across the initial hash tables, each point is sorted about (num_points / 1000) ** TABLES_POWER times.
TABLES_POWER = 0.5
# Initial number of hash tables, and the maximum factor it can grow by. Each table shuffles all points.
MIN_HASH_TABLES = 4
MOST_TABLES_FACTOR = 16
CHUNK_ROWS = 131_072
PROBES = 256


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, lowest index first on ties. Overwrites them in ``scores``."""
    rows, top_indices = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        top_indices.append(scores.argmax(axis=1))
        scores[rows, top_indices[-1]] = -np.inf
    return np.stack(top_indices, axis=1)


def _score_block_pairs(
    queries: DataFrame,
    key: list[str],
    candidates: DataFrame,
    score_fn: Callable[..., pa.Table],
    schema: StructType,
) -> DataFrame:
    """Split both inputs into blocks and apply ``score_fn`` to every (query block, candidate block) pair."""
    spark = queries.sparkSession
    query_count = queries.count()
    grid_cols = math.ceil(candidates.count() / TILE_ROWS) or 1
    grid_rows = max(
        math.ceil(query_count / TILE_ROWS),
        min(cores(spark) // grid_cols, query_count // QUERIES_PER_PRODUCT),
        1,
    )

    def group_by_tile(
        df: DataFrame,
        by: list[str],
        block_col: str,
        num_blocks: int,
        replica_col: str,
        replicas: int,
    ):
        bucketed = df.withColumn(block_col, F.pmod(F.hash(*by), F.lit(num_blocks)))
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
        )
        num_tasks = min(grid_rows * grid_cols, compute_heavy_partitions(spark))
        return replicated.repartition(num_tasks, "_down", "_across").groupBy(
            "_down", "_across"
        )

    def score_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            score_fn(left, right.sort_by("id"))
            if len(left) and len(right)
            else pa.table({})
        )

    candidate_groups = group_by_tile(
        candidates.select("id", "vector"),
        ["id"],
        "_across",
        grid_cols,
        "_down",
        grid_rows,
    )
    return (
        group_by_tile(queries, key, "_down", grid_rows, "_across", grid_cols)
        .cogroup(candidate_groups)
        .applyInArrow(score_tile, schema)
    )


def exact_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest candidates for each query as ``neighbour``, ``cosine`` and ``place`` (the rank).

    Candidates have an ``id`` and a ``vector``. Queries have a ``vector``, a short array of
    ``excluded`` ids, and any key columns. Similarities that are equal to nine decimal places are
    tied and ordered by id. Both inputs are split into blocks that are scored one pair at a time,
    so memory stays bounded while the work grows with the product of the two sizes.
    """
    key = [name for name in queries.columns if name not in ("vector", "excluded")]
    passthrough_schema = queries.select(*key, "excluded").schema
    schema = StructType(list(passthrough_schema)).add(
        "neighbour", candidates.schema["id"].dataType
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        limit = k + pc.max(pc.list_value_length(query_block["excluded"])).as_py()
        left, right = (
            normalize_rows(to_matrix(block["vector"]))
            for block in (query_block, candidate_block)
        )
        batches = np.array_split(left, math.ceil(len(left) / QUERIES_PER_PRODUCT))
        top_k = np.vstack(
            [
                _top_k_columns(np.rint(batch @ right.T * 10**TIE_DECIMALS), limit)
                for batch in batches
            ]
        )
        rows = np.repeat(np.arange(len(left)), top_k.shape[1])
        columns = top_k.ravel()
        pairs = (
            query_block.select([*key, "excluded"])
            .take(rows)
            .append_column("neighbour", candidate_block["id"].take(columns))
        )
        return pairs.append_column(
            "cosine", pa.array(rowwise_dot(left[rows], right[columns]))
        )

    scored_df = _score_block_pairs(
        queries, key, candidates, search, schema.add("cosine", "double")
    )
    eligible_df = scored_df.filter(
        ~F.array_contains("excluded", F.col("neighbour"))
    ).drop("excluded")
    return top_per_group(
        eligible_df,
        key,
        [F.rint(F.col("cosine") * 10**TIE_DECIMALS).desc(), "neighbour"],
        k,
    )


def exact_ranks(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the rank (``place``) that :func:`exact_neighbours` would give each query's ``expected`` id.

    Tasks only count higher-ranked candidates. Queries whose expected id is excluded or not a candidate are dropped.
    """
    key = [name for name in queries.columns if name not in ("vector", "excluded")]
    targets = candidates.select(
        F.col("id").alias("expected"), F.col("vector").alias("target")
    )
    joined_df = join_lookup(
        queries.filter(~F.array_contains("excluded", F.col("expected"))),
        targets,
        "expected",
    )

    def count_higher_ranked(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> pa.Table:
        ids = to_numpy(candidate_block["id"])
        right = normalize_rows(to_matrix(candidate_block["vector"]))
        counts = []
        for batch in query_block.to_batches(QUERIES_PER_PRODUCT):
            left, target = (
                normalize_rows(to_matrix(batch[name], right.shape[1]))
                for name in ("vector", "target")
            )
            scores, target_scores = (
                np.rint(x * 10**TIE_DECIMALS)
                for x in (left @ right.T, rowwise_dot(left, target)[:, None])
            )
            has_lower_id = (
                np.arange(len(ids))
                < np.searchsorted(ids, to_numpy(batch["expected"]))[:, None]
            )
            ranks_higher = (scores > target_scores) | (
                scores == target_scores
            ) & has_lower_id
            columns = pc.index_in(
                batch["excluded"].flatten(), to_contiguous_array(candidate_block["id"])
            )
            rows = np.repeat(np.arange(len(batch)), batch["excluded"].value_lengths())
            ranks_higher[
                rows[to_numpy(columns.is_valid())], to_numpy(columns.drop_null())
            ] = False
            counts.append(ranks_higher.sum(axis=1))
        return query_block.select(key).append_column(
            "better", pa.array(np.concatenate(counts))
        )

    rank_queries = materialize(
        joined_df.withColumn("excluded", F.array_append("excluded", F.col("expected")))
    )
    schema = StructType(list(rank_queries.select(*key).schema)).add("better", "long")
    counts_df = _score_block_pairs(
        rank_queries, key, candidates, count_higher_ranked, schema
    )
    return counts_df.groupBy(*key).agg((F.sum("better") + 1).alias("place"))


def _add_lsh_signatures(
    points: DataFrame, sample: np.ndarray, tables: range
) -> DataFrame:
    """Emit each point once per hash table, with a ``signature`` of the table index and random-hyperplane bits.

    The hyperplanes pass through the mean of a sample of unit vectors, and their normals follow its covariance.
    """
    centre = sample.mean(axis=0)
    bit_values = 1 << np.arange(SIGNATURE_BITS)
    weights = {
        table: np.random.default_rng(table).normal(size=(SIGNATURE_BITS, len(sample)))
        for table in tables
    }
    hyperplanes = {
        table: table_weights @ (sample - centre)
        for table, table_weights in weights.items()
    }

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = normalize_rows(to_matrix(batch["vector"], len(centre))) - centre
            for table, normals in hyperplanes.items():
                signatures = (table << SIGNATURE_BITS) + (
                    centred @ normals.T > 0
                ) @ bit_values
                yield batch.append_column("signature", pa.array(signatures))

    return points.mapInArrow(
        hash_batches, "id bigint, vector array<double>, signature bigint"
    )


def _chunk_by_hash_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split sorted points into chunks that each belong to a single hash table."""
    for chunk in coalesce_batches(batches, CHUNK_ROWS):
        _, starts = np.unique(
            to_numpy(chunk["signature"]) >> SIGNATURE_BITS, return_index=True
        )
        yield from (
            chunk.slice(start, end - start)
            for start, end in pairwise([*starts, len(chunk)])
        )


def _top_k_in_window(vectors: np.ndarray, k: int, reach: int) -> np.ndarray:
    """Return the indices of each unit vector's ``k`` nearest, searching ``reach`` rows on either side of its batch."""
    top_indices = []
    for start in range(0, len(vectors), QUERIES_PER_PRODUCT):
        end = start + QUERIES_PER_PRODUCT
        offset = max(start - reach, 0)
        top_indices.append(
            offset
            + _top_k_columns(vectors[start:end] @ vectors[offset : end + reach].T, k)
        )
    return np.vstack(top_indices)


def _argsort_by_signature(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the indices that sort the vectors by a new signature, with hyperplanes based on their own covariance."""
    sample = vectors[rng.integers(len(vectors), size=PROBES)]
    centre = sample.mean(axis=0)
    normals = rng.normal(size=(SIGNATURE_BITS, PROBES)) @ (sample - centre)
    return np.lexsort(np.packbits(vectors @ normals.T > normals @ centre, axis=1).T)


def _search_chunk(
    vectors: np.ndarray, k: int, reach: int, num_sorts: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each vector's top ``k`` indices and cosines over ``num_sorts`` orderings, including the input order."""
    rng, indices, cosines = (
        np.random.default_rng(seed),
        np.empty((len(vectors), 0), int),
        np.empty((len(vectors), 0)),
    )
    for iteration in range(num_sorts):
        order = (
            _argsort_by_signature(vectors, rng)
            if iteration
            else np.arange(len(vectors))
        )
        matches = order[_top_k_in_window(vectors[order], k, max(reach, k))][
            np.argsort(order)
        ]
        scores = np.column_stack(
            [rowwise_dot(vectors, vectors[column]) for column in matches.T]
        )
        scores[(matches[:, :, None] == indices[:, None, :]).any(axis=2)] = -np.inf
        indices, cosines = np.hstack([indices, matches]), np.hstack([cosines, scores])
        top_k = np.argsort(-cosines, axis=1, kind="stable")[:, : matches.shape[1]]
        indices, cosines = (
            np.take_along_axis(matrix, top_k, axis=1) for matrix in (indices, cosines)
        )
    return indices, cosines


def _search_sorted_windows(
    signed: DataFrame, k: int, reach: int, num_sorts: int, num_tasks: int
) -> DataFrame:
    """Sort points by signature and find their nearest neighbours in a window of ``reach`` rows on either side.

    Each point is compared with a fixed number of others, so a cluster of near-duplicates costs no more than
    as many scattered points. Tasks search each chunk in ``num_sorts`` orderings and emit only the top matches.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_by_hash_table(batches):
            ids = to_numpy(chunk["id"])
            vectors = normalize_rows(to_matrix(chunk["vector"]))
            indices, cosines = _search_chunk(
                vectors, k + 1, reach, num_sorts, chunk["signature"][0].as_py()
            )
            query_ids = np.repeat(ids, indices.shape[1])
            yield pa.record_batch(
                {
                    "id": query_ids,
                    "neighbour": ids[indices.ravel()],
                    "cosine": cosines.ravel(),
                }
            )

    sorted_df = signed.repartitionByRange(
        num_tasks, "signature", "id"
    ).sortWithinPartitions("signature", "id")
    return sorted_df.mapInArrow(
        search, "id bigint, neighbour bigint, cosine double"
    ).filter("id <> neighbour")


class NeighbourSearchResult(NamedTuple):
    """Result of an LSH search: the neighbours ``found``, the measured ``recall`` and the number of hash ``tables``."""

    found: DataFrame
    recall: float
    tables: int


def approximate_neighbours(
    points: DataFrame, k: int, recall: float = 0.9
) -> NeighbourSearchResult:
    """Find up to ``k`` approximate nearest neighbours for each point, given as a bigint ``id`` and a ``vector``.

    Uses sorted locality-sensitive hashing (LSH), which costs the same for every point. The window size and
    the number of sorts per task scale with the number of points; the initial table count, and therefore the
    shuffled bytes per point, do not. Tables are added until the target ``recall`` is reached on a small
    sample of probe points with exactly computed neighbours. If the points are too scattered to reach it,
    raises an ``ArithmeticError`` reporting the recall achieved.
    """
    spark = points.sparkSession
    points = materialize(points.select("id", "vector"))
    num_points = points.count()
    probes = materialize(points.orderBy(F.xxhash64("id")).limit(PROBES))
    exact_df = exact_neighbours(probes.withColumn("excluded", F.array("id")), points, k)
    if not num_points:
        return NeighbourSearchResult(exact_df, 1.0, 0)
    thresholds = materialize(exact_df.groupBy("id").agg(F.min("cosine").alias("least")))
    sample = normalize_rows(to_matrix(probes.toArrow()["vector"]))
    expected_hits = len(sample) * min(k, num_points - 1)
    reach = CANDIDATES_PER_BIT * num_points.bit_length()

    tables = range(MIN_HASH_TABLES)
    num_sorts = math.ceil((num_points / 1000) ** TABLES_POWER / MIN_HASH_TABLES)
    materializer = IterationMaterializer()
    top_k = None
    max_tables = min(MOST_TABLES_FACTOR * len(tables), 1 << 63 - SIGNATURE_BITS)
    while True:
        num_tasks = min(
            compute_heavy_partitions(spark),
            math.ceil(num_points * len(tables) / (8 * reach)),
        )
        if num_sorts > 1:
            # Re-sorting only finds neighbours within a chunk, so prefer large chunks.
            num_tasks = max(
                min(num_tasks, cores(spark)),
                math.ceil(num_points * len(tables) / CHUNK_ROWS),
            )
        matches = _search_sorted_windows(
            _add_lsh_signatures(points, sample, tables), k, reach, num_sorts, num_tasks
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("place"))
        deduplicated = matches.repartition("id").dropDuplicates(["id", "neighbour"])
        top_k = materializer.advance(
            top_per_group(deduplicated, ["id"], [F.desc("cosine"), "neighbour"], k)
        )
        hits = top_k.join(F.broadcast(thresholds), "id").filter(
            F.col("cosine") >= F.col("least") - 10**-TIE_DECIMALS
        )
        measured_recall = hits.count() / expected_hits if expected_hits else 1.0
        if measured_recall >= recall:
            return NeighbourSearchResult(top_k, measured_recall, tables.stop)
        if tables.stop >= max_tables:
            raise ArithmeticError(
                f"{tables.stop} hash tables reach a recall of {measured_recall:.2f}, not of {recall}"
            )
        tables = range(tables.stop, min(2 * tables.stop, max_tables))

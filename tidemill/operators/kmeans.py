"""Per-group spherical k-means for a large number of groups with highly skewed sizes.

Each group's points are hash-partitioned into shards of bounded size, and each shard is stored as one row.
A single-shard group keeps its centroids in that row. For larger groups, centroids are joined to shards
rather than to points, and each iteration shuffles only one partial sum per shard and centroid.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_matrix, normalize_rows
from tidemill.functions.vectors import dot, is_nonzero_vector, unit, vector_sum
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import IterationMaterializer, checkpoint, materialize
from tidemill.plans.parallelism import compute_heavy_partitions

POINTS_PER_SHARD = 8192
SAME_DIRECTION_TOLERANCE = 1e-12
MAX_PASSES = 300

# A group of any size has converged when an iteration reassigns at most this fraction of its points.
CONVERGENCE_FRACTION = 0.01


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T).argmax(axis=1)


def _cluster_sums(
    points: np.ndarray, labels: np.ndarray, num_clusters: int
) -> np.ndarray:
    return (labels == np.arange(num_clusters)[:, None]) @ points


def _init_centroids(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialize centroids with k-means++, stopping early if every point already has a centroid in its direction."""
    centres, distances = [], np.full(len(points), 2.0)
    while len(centres) < num_clusters and distances.max() > SAME_DIRECTION_TOLERANCE:
        cum_weights = np.cumsum(
            np.where(distances > SAME_DIRECTION_TOLERANCE, distances, 0)
        )
        centres.append(
            points[
                np.searchsorted(
                    cum_weights, rng.random() * cum_weights[-1], side="right"
                )
            ]
        )
        distances = np.minimum(distances, 1 - points @ centres[-1])
    return np.array(centres)


def _run_lloyd(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, stopping before any update that would leave a cluster empty."""
    labels = _nearest_centroids(points, centres)
    for _ in range(MAX_PASSES):
        new_centres = normalize_rows(_cluster_sums(points, labels, len(centres)))
        prev_labels = labels
        labels = _nearest_centroids(points, new_centres)
        if not np.bincount(labels, minlength=len(centres)).all():
            return centres
        centres = new_centres
        if np.count_nonzero(prev_labels != labels) <= CONVERGENCE_FRACTION * len(
            points
        ):
            return centres
    raise ArithmeticError(f"a group has not settled after {MAX_PASSES} passes")


def _unpack_points_and_centroids(
    shards: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed_vectors, centre_list in zip(shards["vectors"], shards["centres"]):
        centres = to_matrix(centre_list.values)
        yield np.frombuffer(packed_vectors.as_buffer(), np.float32).reshape(
            -1, centres.shape[1]
        ).astype(np.float64), centres


def _rank_centroids() -> Column:
    """Sort ``centres`` by descending cosine similarity to ``first_vector``."""
    scored = F.transform(
        "centres",
        lambda centre: F.struct(
            -dot(centre, F.col("first_vector")), centre.alias("centre")
        ),
    )
    return F.sort_array(scored)["centre"]


class GroupedKMeans:
    """A k-means model for each group with at least ``min_points`` points, fitted on construction.

    ``points`` has the ``group`` column, a unique ``key`` and a unit ``vector``. ``groups`` lists the
    groups to cluster, each with an upper bound on its point count as ``size`` and a target number of
    ``clusters``. A group with too few distinct directions gets fewer clusters.

    :attr:`centres` holds each group's unit-length ``centres``, starting with the centroid of its first point.
    """

    def __init__(
        self,
        points: DataFrame,
        groups: DataFrame,
        group: str,
        key: Sequence[str],
        min_points: int = 1,
    ):
        self._group = group
        self._group_schema = f"{group} {points.schema[group].dataType.simpleString()}"
        shards = self._pack(
            join_lookup(points.select(group, *key, "vector"), groups, group), list(key)
        )
        self._shards = shards
        self._min_points = min_points

        # Use shard 0's centroids for initialization, unless another shard found more distinct directions.
        group_stats = shards.groupBy(group).agg(
            F.count("*").alias("shards"),
            F.sum(F.size("keys")).alias("points"),
            F.max_by("centres", F.struct(F.size("centres"), -F.col("shard"))).alias(
                "centres"
            ),
            F.min_by("first_vector", F.col("keys")[0]).alias("first_vector"),
        )
        fitted = materialize(group_stats.filter(F.col("points") >= min_points))
        is_multi_shard = F.col("shards") > 1
        if sample_row := fitted.filter(is_multi_shard).first():
            refined = self._refine(
                fitted.filter(is_multi_shard), len(sample_row.first_vector)
            )
            fitted = fitted.filter(~is_multi_shard).unionByName(refined)
        ranked = materialize(
            fitted.select(group, "shards", _rank_centroids().alias("centres"))
        )
        self.centres = ranked.drop("shards")
        self._shared_centres = ranked.filter(is_multi_shard).select(
            group, F.col("centres").alias("shared")
        )

    def _pack(self, points: DataFrame, key: list[str]) -> DataFrame:
        """Pack the points into one row per shard. Single-shard groups are fully clustered in this step."""
        group = self._group

        def pack_shard(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by([(name, "ascending") for name in key])
            raw_vectors = to_matrix(shard["vector"])
            vectors = normalize_rows(raw_vectors.astype(np.float64))
            is_first_shard = shard["shard"][0].as_py() == 0
            initial_centres = _init_centroids(
                vectors, shard["clusters"][0].as_py(), np.random.default_rng(0)
            )
            centres = (
                _run_lloyd(vectors, initial_centres)
                if is_first_shard
                else initial_centres
            )
            keys = shard.select(key).to_struct_array().combine_chunks()
            return pa.table(
                {
                    group: shard[group][:1],
                    "shard": shard["shard"][:1],
                    "keys": pa.ListArray.from_arrays([0, len(keys)], keys),
                    "vectors": [raw_vectors.tobytes()],
                    "first_vector": [vectors[0]],
                    "centres": [list(centres)],
                }
            )

        schema = f"""
            {self._group_schema}, shard bigint, keys array<{points.select(*key).schema.simpleString()}>,
            vectors binary, first_vector array<double>, centres array<array<double>>
        """
        shard_id = F.pmod(
            F.xxhash64(*key), F.ceil(F.col("size") / POINTS_PER_SHARD)
        ).alias("shard")
        sharded = points.select(
            group, shard_id, "clusters", *key, F.col("vector").cast("array<float>")
        )
        repartitioned = sharded.repartition(
            compute_heavy_partitions(points.sparkSession), group, "shard"
        )
        return checkpoint(
            repartitioned.groupBy(group, "shard").applyInArrow(pack_shard, schema)
        )

    def _cluster_totals(self, fitted: DataFrame, dim: int) -> DataFrame:
        """Return each group's per-cluster vector sums (``totals``) and points reassigned since ``earlier`` (``moved``)."""
        group = self._group

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shards in batches:
                sums, reassigned_counts = [], []
                for (points, centres), prev_centres in zip(
                    _unpack_points_and_centroids(shards), shards["earlier"]
                ):
                    labels = _nearest_centroids(points, centres)
                    prev_labels = (
                        _nearest_centroids(points, to_matrix(prev_centres.values))
                        if prev_centres.is_valid
                        else -1
                    )
                    sums.append(list(_cluster_sums(points, labels, len(centres))))
                    reassigned_counts.append(np.count_nonzero(labels != prev_labels))
                yield pa.record_batch(
                    {group: shards[group], "sums": sums, "moved": reassigned_counts}
                )

        return (
            join_lookup(
                self._shards.select(group, "vectors"),
                fitted.select(group, "centres", "earlier"),
                group,
            )
            .mapInArrow(
                compute_partial_sums,
                f"{self._group_schema}, sums array<array<double>>, moved bigint",
            )
            .select(group, "moved", F.posexplode("sums").alias("cluster", "total"))
            .groupBy(group, "cluster")
            .agg(vector_sum("total", dim).alias("total"), F.sum("moved").alias("moved"))
            .groupBy(group, "moved")
            .agg(
                F.sort_array(F.collect_list(F.struct("cluster", "total")))[
                    "total"
                ].alias("totals")
            )
        )

    def _refine(self, initial: DataFrame, dim: int) -> DataFrame:
        """Run Lloyd's algorithm across all shards of the given groups, skipping each group once it converges."""
        initial_state = {
            "earlier": F.lit(None).cast("array<array<double>>"),
            "moved": F.col("points"),
        }
        materializer = IterationMaterializer()
        fitted = initial.withColumns(initial_state)
        is_converged = F.col("moved") <= CONVERGENCE_FRACTION * F.col("points")
        new_centres = F.zip_with(
            "totals",
            "centres",
            lambda new, old: F.when(is_nonzero_vector(new), unit(new)).otherwise(old),
        )
        for _ in range(MAX_PASSES):
            active = fitted.filter(~is_converged)
            with_totals = active.drop("moved").join(
                self._cluster_totals(active, dim), self._group
            )
            updated = with_totals.withColumns(
                {"earlier": F.col("centres"), "centres": new_centres}
            ).drop("totals")
            fitted = materializer.advance(
                fitted.filter(is_converged).unionByName(updated)
            )
            if not (
                unconverged := fitted.filter(~is_converged).select(self._group).first()
            ):
                return fitted.select(*initial.columns)
        raise ArithmeticError(
            f"group {unconverged[0]} has not settled after {MAX_PASSES} passes"
        )

    def labels(self) -> DataFrame:
        """Return the group and key of each point, with the index of its nearest centroid as ``cluster``."""

        def assign_labels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shards in batches:
                labels = pa.array(
                    [
                        _nearest_centroids(*shard)
                        for shard in _unpack_points_and_centroids(shards)
                    ],
                    pa.list_(pa.int64()),
                )
                yield shards.drop_columns(["vectors", "centres"]).append_column(
                    "cluster", labels
                )

        shards = (
            join_lookup(self._shards, self._shared_centres, self._group, "left")
            .filter(F.col("shared").isNotNull() | (F.size("keys") >= self._min_points))
            .select(
                self._group,
                "keys",
                "vectors",
                F.coalesce("shared", _rank_centroids()).alias("centres"),
            )
        )
        schema = f"{self._group_schema}, keys {shards.schema['keys'].dataType.simpleString()}, cluster array<bigint>"
        points = shards.mapInArrow(assign_labels, schema).select(
            self._group, F.inline(F.arrays_zip("keys", "cluster"))
        )
        return points.select(self._group, "keys.*", F.col("cluster").cast("int"))

"""Hierarchical word clustering: distributed k-means for the leaf level, agglomerative merging for the levels above."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_matrix, normalize_rows
from tidemill.functions.vectors import unit, vector_sum
from tidemill.operators.kmeans import MAX_PASSES, SAME_DIRECTION_TOLERANCE
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import repartition_if_small
from tidemill.vectors.similarity import word_points

LEVELS = {"coarse": 4, "middle": 16, "fine": 64}


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each unit ``vector``'s nearest ``cluster`` and its ``cosine`` similarity to that cluster's centre."""

    def assign_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = to_matrix(batch["vector"], centres.shape[1]) @ centres.T
            yield batch.append_column("cluster", cosines.argmax(axis=1)).append_column(
                "cosine", cosines.max(axis=1)
            )

    return points.mapInArrow(
        assign_nearest, f"{points.schema.toDDL()}, cluster bigint, cosine double"
    )


def _fit_leaf_clusters(
    points: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return centres and vector sums for ``num_clusters`` non-empty clusters, at most one per distinct direction."""
    kmeans = KMeans(
        k=max(num_clusters, 2), distanceMeasure="cosine", maxIter=MAX_PASSES, seed=0
    )
    model = kmeans.fit(
        points.select(array_to_vector(F.col("vector")).alias("features"))
    )
    if model.summary.numIter >= MAX_PASSES:
        raise ArithmeticError(
            f"the clusters have not settled after {MAX_PASSES} passes"
        )
    centres = normalize_rows(np.array(model.clusterCenters()))
    while True:
        assigned = _assign_clusters(points, centres)
        sums = dict(
            sorted(
                assigned.groupBy("cluster")
                .agg(vector_sum("vector", centres.shape[1]))
                .collect()
            )
        )
        centres = centres[list(sums)]
        num_missing = num_clusters - len(sums)
        # k-means may produce too few non-empty clusters; reseed with the points farthest from their centres.
        candidates = (
            assigned.filter(F.col("cosine") < 1 - SAME_DIRECTION_TOLERANCE)
            .select("cosine", "vector")
            .distinct()
        )
        if num_missing <= 0 or not (
            farthest := candidates.orderBy("cosine", "vector").take(num_missing)
        ):
            return centres, np.array(list(sums.values()))
        centres = np.vstack([centres, *(row.vector for row in farthest)])


def merge_clusters(sums: np.ndarray, num_clusters: int) -> np.ndarray:
    """Greedily merge down to ``num_clusters``, minimising the drop in cosine similarity to the centres; return the labels."""
    labels, sums = np.arange(len(sums)), sums.copy()
    while len(sums) > num_clusters:
        norms = np.linalg.norm(sums, axis=1)
        merge_costs = (
            norms[:, None] + norms - np.linalg.norm(sums[:, None] + sums, axis=2)
        )
        merge_costs[np.tril_indices(len(sums))] = np.inf
        target, source = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
        labels = np.where(labels == source, target, labels - (labels > source))
    return labels


def word_hierarchy(
    word_vectors: DataFrame, levels: Mapping[str, int] = LEVELS
) -> DataFrame:
    """Return each word's cluster at every level. Only one centre per leaf cluster is collected to the driver."""
    unit_vectors = word_points(word_vectors).select(
        F.col("id").alias("word"), unit(F.col("vector")).alias("vector")
    )
    words = materialize(repartition_if_small(unit_vectors, "word"))
    if words.isEmpty():
        return words.select("word", *(F.lit(0).alias(level) for level in levels))
    centres, sums = _fit_leaf_clusters(words, max(levels.values()))
    level_cols = {
        level: F.lit(merge_clusters(sums, k).tolist())[F.col("cluster")]
        for level, k in levels.items()
    }
    return (
        _assign_clusters(words, centres).withColumns(level_cols).select("word", *levels)
    )

"""Connected components of an edge list with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import coalesce_batches, to_numpy
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import IterationMaterializer, materialize
from tidemill.plans.parallelism import loop_partitions

EDGE_SCHEMA = "node long, other long"
MAX_EDGES_IN_MEMORY = 1 << 19


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs of union-find sets in place. ``roots`` maps each element to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the root of its set."""
    is_leaf = nodes != nodes[roots]
    return pa.record_batch({"node": nodes[is_leaf], "other": nodes[roots[is_leaf]]})


def _contract_edge_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Contract each chunk of ``chunk_size`` edges into stars rooted at the smallest node of each local component."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, chunk_size):
            nodes, endpoints = np.unique(
                [to_numpy(chunk["node"]), to_numpy(chunk["other"])], return_inverse=True
            )
            roots = np.arange(len(nodes))
            union_sets(roots, *endpoints.reshape(2, -1))
            yield build_star_edges(nodes, roots)

    return edges.mapInArrow(contract, EDGE_SCHEMA)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbours."""
    neighbour_bounds = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.max("other").alias("most"))
    )
    return neighbour_bounds.filter("least < node AND least < most").isEmpty()


def _link_to_min_neighbour(
    edges: DataFrame, large_star: bool, minima_materializer: IterationMaterializer
) -> DataFrame:
    """Link each node's larger neighbours (large-star), or itself and its smaller ones, to its neighbourhood minimum."""
    adjacency = _symmetrize_edges(edges) if large_star else edges
    minima = minima_materializer.advance(
        adjacency.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    )
    relinked = join_lookup(
        adjacency.filter("other > node") if large_star else edges, minima, "node"
    ).select("other", "least")
    return (
        (relinked if large_star else relinked.union(minima))
        .toDF("node", "other")
        .distinct()
    )


def connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps until only stars remain (Kiveris et al., 2014), which
    converges quickly even on long chains. Each step is an aggregation and a lookup join, so the edges of a
    high-degree node are not sent to a single task. Tasks also contract their edges locally to reduce the work.
    """
    edge_materializer = IterationMaterializer()
    minima_materializer = IterationMaterializer()
    large_star = True
    edges = edge_materializer.advance(edges.select("node", "other"))
    while True:
        # Contraction is more effective with more edges per task, so use few partitions for small graphs.
        coalesced = edges.coalesce(loop_partitions(edges.sparkSession, edges.count()))
        edges = edge_materializer.advance(
            _contract_edge_chunks(coalesced, links_in_memory)
        )
        if _is_star_forest(edges):
            return (
                edges.union(edges.select("other", "other"))
                .toDF("node", "root")
                .distinct()
            )
        edges = edge_materializer.advance(
            _link_to_min_neighbour(edges, large_star, minima_materializer)
        )
        large_star = not large_star


def assign_cluster_representatives(items: DataFrame, edges: DataFrame) -> DataFrame:
    """Materialize the items that have edges or exact duplicates, with ``first`` set to their cluster's minimum.

    Each item has a unique ``node``, its number of exact ``copies`` and its ``first`` occurrence.
    """
    roots = materialize(connected_components(edges))
    with_roots = join_lookup(items, roots, "node", "left")
    duplicates = materialize(
        with_roots.filter(F.col("root").isNotNull() | (F.col("copies") > 1))
    )
    clustered = duplicates.filter(F.col("root").isNotNull())
    representatives = materialize(
        clustered.groupBy("root").agg(F.min("first").alias("first"))
    )
    assigned = join_lookup(clustered.drop("first"), representatives, "root")
    return materialize(
        duplicates.filter(F.col("root").isNull()).unionByName(assigned).drop("root")
    )

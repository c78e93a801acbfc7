"""Connect similar entries within index buckets without materializing all candidate pairs."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_numpy
from tidemill.llm.arrays import rebatch_by_key
from tidemill.llm.components import EDGE_SCHEMA, build_star_edges, union_sets
from tidemill.operators.ranking import Order
from tidemill.plans.parallelism import compute_heavy_partitions


class Matcher(Protocol):
    """Compares entries, addressed by row index, in a table of complete buckets."""

    reach: np.ndarray
    """For each row, the exclusive end index of its candidate matches."""

    def matching(self, left: np.ndarray, step: int) -> np.ndarray:
        """Return the indices in ``left`` whose row matches the row ``step`` positions later."""


def find_bucket_ends(entries: pa.Table) -> np.ndarray:
    buckets = to_numpy(entries["bucket"])
    return np.searchsorted(buckets, buckets, "right")


def link_buckets(
    entries: DataFrame,
    matcher_factory: Callable[[pa.Table], Matcher],
    order: Order = (),
) -> DataFrame:
    """Return edges that connect the ``node`` ids of matching entries per ``bucket``. Each bucket must fit in one task.

    Entries that are already connected are not compared, and the output has fewer edges than there are entries.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket"):
            matcher = matcher_factory(table)
            roots = np.arange(len(table))
            left = np.arange(len(table))
            step = 1
            while len(left := left[left + step < matcher.reach[left]]):
                matches = matcher.matching(
                    left[roots[left] != roots[left + step]], step
                )
                union_sets(roots, matches, matches + step)
                step += 1
            yield build_star_edges(to_numpy(table["node"]), roots)

    partitioned = entries.repartition(
        compute_heavy_partitions(entries.sparkSession), "bucket"
    )
    return partitioned.sortWithinPartitions("bucket", *order).mapInArrow(
        build_edges, EDGE_SCHEMA
    )


def bucket_partition_id() -> Column:
    """Hash an entry to one of its bucket's ``parts`` sub-partitions."""
    return F.pmod(F.xxhash64("node", "bucket"), F.col("parts"))


def tile(entries: DataFrame) -> DataFrame:
    """Split each bucket into ``parts`` sub-partitions and create a new bucket for each pair of them."""
    partition_id = bucket_partition_id()
    partner_id = F.col("partner")
    paired = entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    tiles = paired.filter((partition_id != partner_id) | (F.col("parts") == 1))
    bucket = F.xxhash64(
        "bucket",
        F.least(partition_id, partner_id),
        F.greatest(partition_id, partner_id),
    )
    return tiles.withColumn("bucket", bucket).drop("parts", "partner")

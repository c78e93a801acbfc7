"""Joins that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.plans.broadcasts import fits_broadcast_join
from tidemill.plans.estimates import is_expensive_to_recompute, is_known_small
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import shuffle_partitions
from tidemill.sources.tables import create_small_dataframe

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
KEY_SAMPLE_FRACTION = 0.01
MAX_PUSHDOWN_RANGES = 64

# Salt buckets are hash-partitioned alongside the regular keys, so each must be much smaller than a partition.
PARTS_PER_PARTITION = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table or a stream to a static table that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, with hot keys
    salted for batch input; a stream cannot be sampled in advance and relies on adaptive query execution.
    The lookup may be read twice, so materialize it if it is expensive to compute.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup join is one of {', '.join(LOOKUP_JOIN_TYPES)}, not {how}"
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast_join(lookup):
        return rows.join(F.broadcast(lookup), join_keys, how)
    if rows.isStreaming:
        return rows.join(lookup.hint("merge"), join_keys, how)
    # Hot key detection takes an extra pass over the input, which in a join chain would recompute all upstream joins.
    return SaltedRows(
        materialize(rows) if is_expensive_to_recompute(rows) else rows, join_keys
    ).join(lookup.hint("merge"), how)


def find_new_rows(history: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``history``, deduplicated by key.

    A large history is first semi-joined to the keys of a small batch, so it is scanned but not shuffled.
    """
    existing_keys = history.select(key)
    batch_keys = rows.select(key)
    if not is_known_small(existing_keys) and fits_broadcast_join(batch_keys):
        existing_keys = existing_keys.join(F.broadcast(batch_keys), key, "left_semi")
    return rows.dropDuplicates([key]).join(existing_keys, key, "left_anti")


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown predicate of a few ranges that cover every value of the integer ``key`` in ``rows``."""
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    range_bucket = F.expr(f"{key} DIV {(max_key - min_key) // MAX_PUSHDOWN_RANGES + 1}")
    ranges = rows.groupBy(range_bucket).agg(F.min(key), F.max(key)).collect()
    return F.expr(
        " OR ".join(
            f"{key} >= {lower} AND {key} <= {upper}" for _, lower, upper in ranges
        )
    )


class SaltedRows:
    """One side of a shuffle join, with each key that would skew its partition split into salt buckets.

    Key frequencies are estimated from a sample, which affects only partitioning, never the result.
    There are at most ``PARTS_PER_PARTITION`` hot keys per shuffle partition, which bounds the broadcast size.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], num_partitions: int | None = None
    ):
        self._rows, self._key = rows, list(key)
        self._hash = F.xxhash64(
            *(F.col(name).cast(rows.schema[name].dataType) for name in key)
        )
        self._hot = self._find_hot_keys(
            num_partitions or shuffle_partitions(rows.sparkSession)
        )
        if self._hot is not None:
            # Derive the salt from the row's content so that task retries are deterministic.
            self._rows = self._with_salt(
                rows, F.pmod(F.xxhash64(*rows.columns), F.col("_parts")).cast("int")
            )

    def _find_hot_keys(self, num_partitions: int) -> DataFrame | None:
        """Return the hash and salt bucket count of each key that needs multiple buckets, or None if none do."""
        if num_partitions == 1:
            return None
        total_buckets = PARTS_PER_PARTITION * num_partitions
        sample = self._rows.select(self._hash.alias("hash")).sample(
            KEY_SAMPLE_FRACTION, seed=0
        )
        key_counts = dict(
            sample.rollup("hash")
            .count()
            .orderBy(F.desc("count"))
            .take(total_buckets + 1)
        )
        sample_size = key_counts.pop(None, 0)
        buckets_per_key = {
            key_hash: math.ceil(count * total_buckets / sample_size)
            for key_hash, count in key_counts.items()
        }
        hot_keys = [
            (key_hash, count)
            for key_hash, count in buckets_per_key.items()
            if count > 1
        ]
        return (
            create_small_dataframe(
                self._rows.sparkSession, hot_keys, "_hash bigint, _parts int"
            )
            if hot_keys
            else None
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        joined = rows.join(
            F.broadcast(self._hot), self._hash == F.col("_hash"), "left"
        ).fillna({"_parts": 1})
        return joined.withColumn("_salt", salt).drop("_hash", "_parts")

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table with few rows per key, replicating its hot key rows for every salt value."""
        if self._hot is None:
            return self._rows.join(lookup, self._key, how)
        salted_lookup = self._with_salt(
            lookup, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        )
        return self._rows.join(salted_lookup, [*self._key, "_salt"], how).drop("_salt")

"""Near-duplicate detection using SimHash fingerprints and the pigeonring filter (Qin and Xiao, 2018).

The 64 bits form a ring of ``max_distance + 1`` segments. If two fingerprints are within Hamming distance
``max_distance``, some segment starts a chain whose first *n* segments never exceed their proportional
share of that distance, for every *n*. A single segment's share is less than one bit, so the chain's
first segment matches exactly and serves as the bucket key; later segments prune the bucket's candidates.

Only distinct fingerprints are searched. Oversized buckets are split recursively on the bits where their
members still differ, which preserves every edge and bounds the comparisons per entry at any scale.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_numpy
from tidemill.llm.buckets import find_bucket_ends, link_buckets
from tidemill.llm.components import assign_cluster_representatives
from tidemill.llm.documents import (
    document_key,
    doc_id_from_key,
    pack_keyed_rows,
    text_or_empty,
)
from tidemill.operators.joins import join_lookup
from tidemill.plans.broadcasts import broadcast_if_small
from tidemill.plans.lineage import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_BUCKET_ROWS = 2048
MAX_HAMMING_DISTANCE = 15

_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer, setting each bit that is set in over half of the shingle hashes.

    ASCII letters are lowercased. A text with too few words forms one shingle; a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def _fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "node": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("text"))
    return texts.mapInArrow(
        compute_fingerprints, "document struct<id: long, digest: long>, node long"
    )


def _segment_masks(num_segments: int) -> np.ndarray:
    bounds = [
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    ]
    return np.array(
        [(1 << end) - (1 << start) for start, end in pairwise(bounds)], np.uint64
    )


class RingFilter:
    """Prunes candidates along the chain from each bucket's ``segment``, then verifies the full Hamming distance."""

    def __init__(self, entries: pa.Table, max_distance: int):
        self.reach = find_bucket_ends(entries)
        self._max_distance = max_distance
        self._fingerprints = to_numpy(entries["node"]).view(np.uint64)
        masks = _segment_masks(max_distance + 1)
        start_segments = to_numpy(entries["segment"])
        self._chains = []
        chain_masks = masks[start_segments]
        for length in range(2, len(masks)):
            chain_masks = (
                chain_masks | masks[(start_segments + length - 1) % len(masks)]
            )
            self._chains.append((chain_masks, length * max_distance // len(masks)))

    def _differences(self, left: np.ndarray, step: int) -> np.ndarray:
        return self._fingerprints[left] ^ self._fingerprints[left + step]

    def viable(self, left: np.ndarray, step: int) -> np.ndarray:
        """Return the candidates that meet the distance threshold of every chain shorter than the full ring."""
        for chain_masks, threshold in self._chains:
            left = left[
                np.bitwise_count(self._differences(left, step) & chain_masks[left])
                <= threshold
            ]
        return left

    def matching(self, left: np.ndarray, step: int) -> np.ndarray:
        left = self.viable(left, step)
        return left[
            np.bitwise_count(self._differences(left, step)) <= self._max_distance
        ]


def _round_robin_bit_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)),
        lambda pos: F.getbit(bits, pos) == 1,
    )
    bit_values = F.transform(
        positions, lambda pos: F.call_function("shiftleft", F.lit(1).cast("long"), pos)
    )

    def build_mask(mask_index: Column) -> Column:
        assigned_bits = F.filter(
            bit_values, lambda _, index: index % num_masks == mask_index
        )
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _build_bounded_buckets(
    nodes: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Build index entries in buckets of at most ``max_bucket_rows``, such that every matching pair shares a bucket."""
    num_segments = max_distance + 1
    masks = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in _segment_masks(num_segments).view(np.int64).tolist()
        )
    )
    masked_bits = F.col("node").bitwiseAND(F.col("mask"))
    segments = nodes.select("node", F.posexplode(masks).alias("segment", "mask"))
    entries = segments.select(
        "node", "segment", F.xxhash64("mask", masked_bits).alias("bucket")
    )
    finalized = []
    while True:
        varying_bits = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        # Over 2**max_distance distinct members vary in at least one bit per mask, so every split makes progress.
        oversized = bucket_stats.filter(
            F.col("size") > max(max_bucket_rows, 1 << max_distance)
        )
        splits = materialize(
            oversized.select(
                "bucket",
                F.explode(_round_robin_bit_masks(F.col("varying"), num_segments)).alias(
                    "mask"
                ),
            )
        )
        if splits.isEmpty():
            return reduce(DataFrame.unionByName, finalized, entries)
        with_masks = materialize(join_lookup(entries, splits, "bucket", "left"))
        finalized.append(with_masks.filter(F.col("mask").isNull()).drop("mask"))
        sub_bucket = F.xxhash64("bucket", "mask", masked_bits).alias("bucket")
        entries = with_masks.filter(F.col("mask").isNotNull()).select(
            "node", "segment", sub_bucket
        )


def link_fingerprints(
    nodes: DataFrame, max_distance: int = 3, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within ``max_distance`` bits.

    ``nodes`` must be materialized and have distinct ``node`` values.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_HAMMING_DISTANCE}")
    entries = _build_bounded_buckets(nodes, max_distance, max_bucket_rows)
    return link_buckets(entries, partial(RingFilter, max_distance=max_distance))


def _with_group_min_id(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprints = materialize(_fingerprints(docs, shingle_words))
    aggregations = F.min("document").alias("first"), F.count("*").alias("copies")
    nodes = materialize(fingerprints.groupBy("node").agg(*aggregations))
    representatives = assign_cluster_representatives(
        nodes, link_fingerprints(nodes, max_distance)
    ).select("node", "first")
    return join_lookup(fingerprints, representatives, "node", "left").withColumn(
        "first", F.coalesce("first", "document")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``doc_id``, signed ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the connected component of fingerprints within ``max_distance``
    bits. Null, empty and blank texts have fingerprint 0 and are linked normally; long texts are not truncated.
    Duplicate rows get identical results. Rows with a null id are included, and a component of only such rows
    has a null ``component_id``. Other columns are ignored; empty input returns no rows.
    """
    return _with_group_min_id(docs, shingle_words, max_distance).select(
        doc_id_from_key(F.col("document")).alias("doc_id"),
        F.col("node").alias("fingerprint"),
        doc_id_from_key(F.col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest id from each of the :func:`near_duplicate_groups`, preserving all columns."""
    clustered = _with_group_min_id(docs, shingle_words, max_distance)
    key_counts = clustered.groupBy(
        "document", (F.col("document") == F.col("first")).alias("stays")
    ).count()
    affected_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    keyed_rows = pack_keyed_rows(docs)
    keys_to_dedup = affected_keys.filter("stays")
    deduped = keyed_rows.join(
        broadcast_if_small(affected_keys), "document", "left_anti"
    )
    if not keys_to_dedup.isEmpty():
        deduped = deduped.union(
            keyed_rows.join(
                broadcast_if_small(keys_to_dedup), "document", "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduped.select("row.*")

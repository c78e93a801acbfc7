"""Remove passages that already occur in an earlier document, using longest previous factor (LPF) arrays.

A single task cannot sort all suffixes of a corpus, and shuffling a prefix of every suffix would multiply
the data size by the prefix length. The suffix array is therefore built in independent partitions:

1. Partition documents into bounded-size blocks, co-locating likely duplicates. The three stages that
   read the blocks reuse this single shuffle of the full texts.
2. Compare anchors (see ``anchors``) across blocks, at four bytes per anchor. A suffix whose anchor
   occurs in no other document cannot start a match.
3. Shuffle the remaining suffixes by anchor, grouped into runs that are deduplicated per block. Each task
   sorts its suffixes and computes their LPF array. Suffixes of hot anchors are rekeyed by their prefix.
4. Shuffle factors that meet the minimum length back to their blocks as spans, and remove them there.

Hashes are only used for partitioning. Matches are always determined by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_contiguous_array, to_numpy
from tidemill.llm.anchors import Runs, find_anchored_runs
from tidemill.llm.arrays import (
    byte_view,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    to_lists,
)
from tidemill.llm.documents import MAX_DOC_ID, text_or_empty
from tidemill.llm.suffixes import longest_previous_factors, sort_suffixes
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import cores, shuffle_partitions

BLOCK_BYTES = 4 << 20
HOT_ANCHOR_THRESHOLD = 8192

_ROW_BYTES = 64
_PREFIX_CHARS = 32
_GROUP_PARTITIONS_PER_BLOCK = 4
_RUN_COPY_BATCH_SIZE = 1 << 14

# Bit flags returned to a block for each of its anchors.
_IN_OTHER_BLOCK, _CROWDED = 1, 2

_ANCHOR_SCHEMA = "bucket int, block int, anchors binary, loads binary"
_ANCHOR_FLAGS_SCHEMA = "block int, bucket int, flags binary"
_RUN_SCHEMA = (
    "key long, run binary, doc_id long, block int, starts array<int>, firsts int"
)
_SPAN_SCHEMA = "block int, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Block:
    """One block's documents, concatenated in id order so that byte offsets are the same on every read."""

    def __init__(self, docs: pa.Table, width: int, num_buckets: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = docs["block"][0]
        self._width = width
        self._buckets = num_buckets
        self._ids = docs["doc_id"]
        self._order = to_numpy(self._ids.fill_null(MAX_DOC_ID))
        self._data, self._offsets = byte_view(docs["text"])

    @cached_property
    def _runs(self) -> Runs:
        return find_anchored_runs(
            self._data, self._offsets, self._width, self._buckets << 32
        )

    def _distinct_texts(self, runs: Runs) -> Iterator[tuple[Runs, pa.DictionaryArray]]:
        """Yield runs and their dictionary-encoded texts in anchor order. Runs overlap, so batching bounds memory."""
        order = np.argsort(runs.anchor, kind="stable")
        for batch_start in range(0, len(order), _RUN_COPY_BATCH_SIZE):
            batch = runs.pick(order[batch_start : batch_start + _RUN_COPY_BATCH_SIZE])
            lengths = batch.windows + self._width - 1
            yield batch, from_bytes(
                self._data[concat_ranges(batch.start, lengths)],
                lengths_to_offsets(lengths),
            ).dictionary_encode()

    def anchors(self) -> pa.Table:
        """Return the distinct anchors per bucket, with the number of runs each would emit in ``loads``."""
        anchors, anchor_idx, counts = np.unique(
            self._runs.anchor, return_inverse=True, return_counts=True
        )
        run_counts = (counts == 1).astype(np.uint32)
        for runs, texts in self._distinct_texts(
            self._runs.pick(counts[anchor_idx] > 1)
        ):
            _, distinct_idx = np.unique(to_numpy(texts.indices), return_index=True)
            np.add.at(
                run_counts, np.searchsorted(anchors, runs.anchor[distinct_idx]), 1
            )
        bucket_starts = find_run_starts(anchors >> 32)
        offsets = 4 * np.append(bucket_starts, len(anchors))
        return pa.table(
            {
                "bucket": (anchors[bucket_starts] >> 32).astype(np.int32),
                "block": pa.repeat(self._number, len(bucket_starts)),
                "anchors": from_bytes(anchors.astype(np.uint32), offsets).cast(
                    pa.binary()
                ),
                "loads": from_bytes(run_counts, offsets).cast(pa.binary()),
            }
        )

    def shared_runs(self, anchor_flags: pa.Table) -> pa.Table:
        """Return the runs whose anchor also occurs in another document, in this or any other block."""
        runs = self._runs
        flags, _ = byte_view(anchor_flags.sort_by("bucket")["flags"])
        _, anchor_idx = np.unique(runs.anchor, return_inverse=True)
        is_shared = flags & _IN_OTHER_BLOCK > 0
        representative_doc = np.empty(len(flags), np.int64)
        representative_doc[anchor_idx] = runs.owner
        is_shared[anchor_idx[runs.owner != representative_doc[anchor_idx]]] = True
        is_hot = flags & _CROWDED > 0
        regular_runs = runs.pick((is_shared & ~is_hot)[anchor_idx])
        hot_windows = runs.pick((is_shared & is_hot)[anchor_idx]).cut(1)
        tables = [
            self._run_rows(*batch) for batch in self._distinct_texts(regular_runs)
        ]
        tables += [
            _rekey_by_text(self._run_rows(*batch))
            for batch in self._distinct_texts(hot_windows)
        ]
        return pa.concat_tables(tables) if tables else pa.table({})

    def _run_rows(self, runs: Runs, texts: pa.DictionaryArray) -> pa.Table:
        """Build one row per distinct text with all its ``starts``; ``firsts`` counts those in the earliest document."""
        text_idx = to_numpy(texts.indices)
        runs = runs.pick(np.argsort(text_idx, kind="stable"))
        counts = np.bincount(text_idx)
        group_starts = lengths_to_offsets(counts)[:-1]
        doc_ids = self._order[runs.owner]
        return pa.table(
            {
                "key": runs.anchor[group_starts],
                "run": texts.dictionary.cast(pa.binary()),
                "doc_id": doc_ids[group_starts],
                "block": pa.repeat(self._number, len(group_starts)),
                "starts": to_lists(runs.start.astype(np.int32), counts),
                "firsts": np.add.reduceat(
                    doc_ids == np.repeat(doc_ids[group_starts], counts),
                    group_starts,
                    dtype=np.int32,
                ),
            }
        )

    def without(self, spans: pa.Table) -> pa.Table:
        """Remove ``spans`` and return every document with its merged spans and remaining bytes."""
        starts, ends = (
            np.sort(to_numpy(spans[name])).astype(np.int64) for name in ("start", "end")
        )
        doc_idx = np.searchsorted(self._offsets, starts, "right") - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        doc_idx = doc_idx[is_new_span]

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self._data)
        )
        kept_bytes = self._data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        doc_sizes = np.diff(self._offsets)
        doc_offsets = self._offsets[doc_idx]
        removed_sizes = np.bincount(doc_idx, ends - starts, len(doc_sizes)).astype(
            np.int64
        )
        relative_spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_bytes": doc_sizes,
                "spans": to_lists(
                    relative_spans, np.bincount(doc_idx, minlength=len(doc_sizes))
                ),
                "kept": from_bytes(
                    kept_bytes, lengths_to_offsets(doc_sizes - removed_sizes)
                ).cast(pa.binary()),
            }
        )


def _rekey_by_text(runs: pa.Table) -> pa.Table:
    keys = np.fromiter(
        map(xxhash.xxh3_64_intdigest, runs["run"].to_pylist()), np.uint64, len(runs)
    )
    return runs.set_column(0, "key", pa.array(keys.view(np.int64)))


def _compare_anchors(bucket: pa.Table, crowded_runs: int) -> pa.Table:
    """Return, for each block, one flag byte per anchor it has in this bucket."""
    (anchors, offsets), (run_counts, _) = byte_view(bucket["anchors"]), byte_view(
        bucket["loads"]
    )
    _, anchor_idx, block_counts = np.unique(
        anchors.view(np.uint32), return_inverse=True, return_counts=True
    )
    is_hot = np.bincount(anchor_idx, run_counts.view(np.uint32)) > crowded_runs
    flags = (_IN_OTHER_BLOCK * (block_counts > 1) + _CROWDED * is_hot).astype(np.uint8)[
        anchor_idx
    ]
    return bucket.select(["block", "bucket"]).append_column(
        "flags", from_bytes(flags, offsets // 4).cast(pa.binary())
    )


def _build_spans(
    runs: pa.RecordBatch,
    begin: np.ndarray,
    end: np.ndarray,
    num_skipped: np.ndarray | int = 0,
) -> pa.RecordBatch:
    """Build a span from ``begin`` to ``end`` for every occurrence of each run except the first ``num_skipped``."""
    lengths = to_numpy(runs["starts"].value_lengths())
    span_counts = lengths - num_skipped
    starts = to_numpy(runs["starts"].flatten())[
        concat_ranges(lengths_to_offsets(lengths)[:-1] + num_skipped, span_counts)
    ]
    return pa.record_batch(
        {
            "block": np.repeat(to_numpy(runs["block"]), span_counts),
            "start": (starts + np.repeat(begin, span_counts)).astype(np.int32),
            "end": (starts + np.repeat(end, span_counts)).astype(np.int32),
        }
    )


def _build_full_run_spans(
    runs: pa.RecordBatch, num_skipped: np.ndarray | int = 0
) -> pa.RecordBatch:
    return _build_spans(
        runs,
        np.zeros(len(runs), np.int32),
        to_numpy(pc.binary_length(runs["run"])),
        num_skipped,
    )


def _find_spans_by_suffix_sort(
    runs: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete key groups and yield the spans that also occur in an earlier document."""
    if not len(runs):
        return
    runs = runs.sort_by("doc_id")
    data, offsets = byte_view(runs["run"])
    window_counts = np.diff(offsets) - width + 1
    suffixes = concat_ranges(offsets[:-1], window_counts)
    run_idx = np.repeat(np.arange(len(runs)), window_counts)
    order, lcp = sort_suffixes(data, suffixes, width)
    # Use the document id as the suffix position so that matches within a document are ignored.
    lpf = longest_previous_factors(to_numpy(runs["doc_id"])[run_idx[order]], lcp, width)

    matched = np.sort(order[lpf > 0])
    group_starts = find_run_starts(matched + run_idx[matched] - np.arange(len(matched)))
    first_matches = matched[group_starts]
    counts = np.diff(group_starts, append=len(matched))
    begin = suffixes[first_matches] - offsets[run_idx[first_matches]]
    yield _build_spans(
        runs.take(run_idx[first_matches]), begin, begin + counts + width - 1
    )
    yield _build_full_run_spans(runs, to_numpy(runs["firsts"]))


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans to remove from runs sorted by key. Only the earliest copy of a run is buffered and sorted."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        runs = pa.concat_batches([*pending, batch])
        text_idx = to_numpy(
            to_contiguous_array(runs["run"]).dictionary_encode().indices
        )
        doc_ids = to_numpy(runs["doc_id"])
        min_doc_ids = np.full(len(runs), MAX_DOC_ID)
        np.minimum.at(min_doc_ids, text_idx, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[text_idx]
        yield _build_full_run_spans(runs.filter(is_duplicate))
        runs = runs.filter(~is_duplicate)
        last_key_start = np.searchsorted(
            to_numpy(runs["key"]), batch["key"][-1].as_py()
        )
        yield from _find_spans_by_suffix_sort(runs.slice(0, last_key_start), width)
        pending = [runs.slice(last_key_start)]
    for runs in pending:
        yield from _find_spans_by_suffix_sort(runs, width)


def _deal(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign documents to blocks. Return their ids, bytes and ``block``, along with the number of blocks.

    Runs are deduplicated per block, so duplicate documents should be co-located. They usually share a
    ``family`` key, the minimum hash of their line prefixes. Large groups are salted to avoid skew.
    """
    prefix_hashes = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.xxhash64(line.substr(1, _PREFIX_CHARS)),
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
        F.array_min(F.array_remove(prefix_hashes, F.xxhash64(F.lit("")))).alias(
            "family"
        ),
    ).fillna({"family": 0})
    group_sizes = materialize(
        texts.groupBy("family").agg(
            F.sum(F.octet_length("text") + _ROW_BYTES).alias("size")
        )
    )
    num_blocks = max(
        cores(docs.sparkSession),
        math.ceil((group_sizes.agg(F.sum("size")).first()[0] or 0) / block_bytes),
    )
    salt_counts = group_sizes.select(
        "family",
        F.ceil(F.col("size") * _GROUP_PARTITIONS_PER_BLOCK / block_bytes).alias(
            "parts"
        ),
    )
    joined = join_lookup(texts, salt_counts.filter("parts > 1"), "family", "left")
    block = F.pmod(
        F.xxhash64("family", F.pmod(F.xxhash64("doc_id", "text"), F.col("parts"))),
        F.lit(num_blocks),
    )
    return joined.select("doc_id", "text", block.cast("int").alias("block")), num_blocks


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded_runs: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8 length), the merged ``spans`` that
    were removed, the ``kept`` bytes, and those bytes decoded as ``text``, with partial characters replaced
    by U+FFFD. Matches are found in the original input and never cross document boundaries. ``block_bytes``
    and ``crowded_runs`` (the hot anchor threshold) bound per-task memory and do not affect the result.

    Nothing is removed from null or empty texts, or those under ``min_bytes``; long texts are searched in
    full. Rows with the same id, including duplicate rows, are not deduplicated against each other. Null
    ids are ordered last. Other columns are ignored, and empty input returns an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    texts, num_blocks = _deal(docs, block_bytes)
    num_partitions = min(num_blocks, max(cores(spark), shuffle_partitions(spark)))
    partitioned = texts.repartition(num_partitions, "block")

    def group_by_block():
        """Group by block, re-aliasing the columns to avoid ambiguity when cogrouping with derived data."""
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    def load_block(rows: pa.Table) -> _Block:
        return _Block(rows, min_bytes, num_blocks)

    anchors = group_by_block().applyInArrow(
        lambda rows: load_block(rows).anchors(), _ANCHOR_SCHEMA
    )
    buckets = anchors.repartition(num_partitions, "bucket").groupBy("bucket")
    anchor_flags = buckets.applyInArrow(
        lambda rows: _compare_anchors(rows, crowded_runs), _ANCHOR_FLAGS_SCHEMA
    ).groupBy("block")
    runs = (
        group_by_block()
        .cogroup(anchor_flags)
        .applyInArrow(
            lambda rows, flags: load_block(rows).shared_runs(flags), _RUN_SCHEMA
        )
    )
    sorted_runs = runs.repartition(num_partitions, "key").sortWithinPartitions("key")
    spans = sorted_runs.mapInArrow(
        lambda batches: _find_duplicate_spans(batches, min_bytes), _SPAN_SCHEMA
    ).groupBy("block")
    result = (
        group_by_block()
        .cogroup(spans)
        .applyInArrow(
            lambda rows, block_spans: load_block(rows).without(block_spans),
            _RESULT_SCHEMA,
        )
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))

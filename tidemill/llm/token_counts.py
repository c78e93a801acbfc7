"""Exact token counts using a two-tier, map-side lookup.

The first tier is a broadcast table of token counts for the corpus's frequent pre-tokens. Misses fall
back to the worker-local cache and then to the tokenizer. Pre-tokens are never shuffled: even the
frequent ones are found by merging fixed-size summaries.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_numpy
from tidemill.llm.arrays import lengths_to_offsets, slice_text_batches
from tidemill.llm.documents import text_or_empty
from tidemill.llm.pretokens import KEY_WORDS, SlotTable, encode_keys, decode_keys
from tidemill.llm.tokenizing import BroadcastTokenizer, encodable_text

FREQUENT_SLOTS = 1 << 16

_SUMMARIES_PER_MERGE = 16


def _add_votes(tally: SlotTable, keys: np.ndarray, counts: np.ndarray) -> SlotTable:
    """Add counts to keys already in the table; on a collision, a key with a higher count evicts the stored key."""
    slots, is_hit = tally.find(keys)
    tally.values[slots[is_hit]] += counts[is_hit]
    replacements = np.flatnonzero(~is_hit & (counts > tally.values[slots]))
    replacements = replacements[np.argsort(counts[replacements])[::-1]]
    tally.put(keys[replacements], counts[replacements])
    return tally


def _merge_summaries(tally: SlotTable, other: SlotTable) -> SlotTable:
    is_occupied = other.values > 0
    return _add_votes(tally, other.keys[is_occupied], other.values[is_occupied])


def _compute_frequent_token_counts(
    docs: DataFrame, tokenizer: BroadcastTokenizer, slots: int
) -> SlotTable:
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tally = SlotTable.empty(slots, np.uint64)
        for batch in slice_text_batches(batches):
            pretokens, pretoken_indices, _ = tokenizer.encoder().cut(batch["text"])
            short_indices, keys = encode_keys(pretokens)
            _add_votes(
                tally,
                keys,
                np.bincount(pretoken_indices)[short_indices].astype(np.uint64),
            )
        yield pa.record_batch({"summary": [np.column_stack(tally).tobytes()]})

    def deserialize_summary(summary: bytes) -> SlotTable:
        rows = np.frombuffer(summary, np.uint64).reshape(slots, KEY_WORDS + 1)
        return SlotTable(rows[:, :KEY_WORDS].copy(), rows[:, KEY_WORDS].copy())

    summaries = (
        docs.select(encodable_text())
        .mapInArrow(summarize_partition, "summary binary")
        .rdd
    )
    num_partitions = summaries.getNumPartitions()
    token_counts = SlotTable.empty(slots, np.uint16)
    if num_partitions:
        depth = max(2, math.ceil(math.log(num_partitions, _SUMMARIES_PER_MERGE)))
        tally = summaries.map(lambda row: deserialize_summary(row.summary)).treeReduce(
            _merge_summaries, depth
        )
        keys = tally.keys[tally.values > 0]
        token_counts.put(
            keys,
            to_numpy(
                tokenizer.encoder().encode_pretokens(decode_keys(keys)).value_lengths()
            ),
        )
    return token_counts


def build_frequent_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, slots: int = FREQUENT_SLOTS
) -> SlotTable:
    """Build a token count lookup table for frequent pre-tokens, using 26 bytes per slot regardless of corpus size.

    The table only affects the performance of :func:`count_tokens`, so it can be reused for other corpora.
    """
    return _compute_frequent_token_counts(
        docs, BroadcastTokenizer(docs.sparkSession, tokenizer_path), slots
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    frequent: SlotTable | None = None,
) -> DataFrame:
    """Return the ``doc_id``, UTF-8 text size (``n_bytes``) and token count (``n_tokens``) of each input row.

    Counts match the tokenizer library's with no special tokens added; special token strings within a
    text follow the library's default handling. ``frequent`` is a table from :func:`build_frequent_token_counts`
    for the same tokenizer. If omitted, it is built in an extra pass over the documents.

    Null and empty texts have no tokens, and long texts are not truncated. Ids are passed through, so
    null and duplicate ids each produce a row. Other columns are ignored; empty input returns no rows.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    if frequent is None:
        frequent = _compute_frequent_token_counts(docs, tokenizer, FREQUENT_SLOTS)
    broadcast_table = docs.sparkSession.sparkContext.broadcast(tuple(frequent))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        table = SlotTable(*broadcast_table.value)
        for batch in slice_text_batches(batches):
            pretokens, pretoken_indices, offsets = encoder.cut(batch["text"])
            short_indices, keys = encode_keys(pretokens)
            slots, is_hit = table.find(keys)
            token_counts = np.full(len(pretokens), -1)
            token_counts[short_indices[is_hit]] = table.values[slots[is_hit]]
            misses = np.flatnonzero(token_counts < 0)
            token_counts[misses] = to_numpy(
                encoder.encode_pretokens(pretokens.take(misses)).value_lengths()
            )
            doc_totals = np.diff(
                lengths_to_offsets(token_counts[pretoken_indices])[offsets]
            )
            yield batch.drop_columns("text").append_column(
                "n_tokens", pa.array(doc_totals)
            )

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), n_bytes, encodable_text()
    )
    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )

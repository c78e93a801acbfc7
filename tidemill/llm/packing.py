"""Sequence packing that keeps similar documents adjacent by ordering them along a space-filling curve.

Texts are tokenized once and materialized. Only their keys and lengths are range-sorted, which gives
each document its offset in a global token stream; the token ids are shuffled once, to join with those
offsets. The stream is split at multiples of the sequence length, so only the last sequence needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import from_bytes, slice_text_batches
from tidemill.llm.curve import compute_curve_keys
from tidemill.llm.documents import document_key, doc_id_from_key
from tidemill.llm.tokenizing import BroadcastTokenizer, encodable_text
from tidemill.operators.ranking import add_running_sum
from tidemill.plans.lineage import materialize


@dataclass(frozen=True)
class Packing:
    """Packed document chunks (``pieces``). Their ``ids`` are bytes that ``numpy.frombuffer`` reads as ``id_type``."""

    pieces: DataFrame
    sequence_length: int
    id_type: np.dtype

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids``, and chunk ``doc_ids`` and ``offsets``.

        A short sequence is padded to ``sequence_length``, unless its own length is a power of two.
        """
        chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
        grouped = self.pieces.groupBy("sequence_id").agg(
            F.sum("length").alias("n_tokens"), chunks.alias("pieces")
        )
        num_tokens = F.col("n_tokens")
        ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
        padding = F.lit(np.array(pad_id, self.id_type).tobytes())
        padded_ids = F.rpad(ids, self.sequence_length * self.id_type.itemsize, padding)
        return grouped.select(
            "sequence_id",
            "n_tokens",
            F.when(F.bit_count(num_tokens) == 1, ids)
            .otherwise(padded_ids)
            .alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )


def _tokenize(
    docs: DataFrame,
    phase: Column,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    seed: int,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer.encoder().encode(batch["text"])
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            offsets_with_eos = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "phase": batch["phase"],
                    "curve_key": compute_curve_keys(ids, offsets, seed),
                    "doc_tokens": np.diff(offsets_with_eos),
                    "ids": from_bytes(
                        ids_with_eos, offsets_with_eos * ids_with_eos.itemsize
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(document_key(), phase.alias("phase"), encodable_text())
    schema = (
        texts.drop("text")
        .schema.add("curve_key", "long")
        .add("doc_tokens", "long")
        .add("ids", "binary")
    )
    return texts.mapInArrow(encode_batches, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _assign_equal_phases(doc_sizes: DataFrame, phase_count: int) -> DataFrame:
    """Split the tokens, ordered by ``phase``, into equal-sized phases and assign each document by its first token."""
    total_tokens = doc_sizes.agg(F.sum("doc_tokens")).first()[0] or 1
    cumulative_sizes = add_running_sum(
        doc_sizes, "doc_tokens", ["phase", "document"], "reached"
    )
    return cumulative_sizes.withColumn(
        "phase", F.expr(f"(reached - doc_tokens) * {phase_count} div {total_tokens}")
    ).drop("reached")


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 0,
    phase: Column | None = None,
    phase_count: int | None = None,
    seed: int = 0,
) -> Packing:
    """Tokenize the documents, append ``end_id`` to each, and pack them as chunks of sequences numbered from 0.

    Each chunk has ``doc_id``, ``copy``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``sequence_id`` and ``offset`` in that sequence, the document's ``curve_key`` and its own token
    ``ids``. The result does not depend on input partitioning. If ``phase`` is given, documents are packed
    in ascending phase order. ``phase_count`` bins the phase values into that many phases of roughly equal
    token count, so a fine-grained order, such as a curriculum's, is approximately preserved.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as it needs. Ties
    on the curve key are broken by id, nulls last. Duplicate rows, such as those produced by data mixing,
    are all packed and numbered as ``copy`` 0, 1, ...; each copy number gets a separate pass along the
    curve to keep copies of a text apart. Other columns are ignored. Empty input produces no chunks.
    """
    if sequence_length < 1 or (phase_count is not None and phase_count < 1):
        raise ValueError("sequence_length and phase_count must be at least 1")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    id_type = tokenizer.encoder().id_type
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"end_id {end_id} does not fit the vocabulary's ids")
    tokenized = materialize(
        _tokenize(docs, F.lit(0) if phase is None else phase, tokenizer, end_id, seed)
    )

    doc_sizes = (
        _assign_equal_phases(tokenized.drop("ids"), phase_count)
        if phase_count
        else tokenized.drop("ids")
    )
    numbered_copies = add_running_sum(
        doc_sizes.withColumn("one", F.lit(1)),
        "one",
        ["phase", "row"],
        "lap",
        group=["document"],
    )
    cumulative_sizes = add_running_sum(
        numbered_copies, "doc_tokens", ["phase", "lap", "curve_key", "document"], "end"
    )
    doc_offsets = cumulative_sizes.select(
        "row", "lap", "end", (F.col("end") - F.col("doc_tokens")).alias("begin")
    )

    sequence_ids = F.expr(
        f"sequence(`begin` div {sequence_length}, (`end` - 1) div {sequence_length})"
    )
    exploded = tokenized.join(doc_offsets, "row").withColumn(
        "sequence_id", F.explode(sequence_ids)
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest("begin", sequence_start)
    start_in_doc = chunk_start - F.col("begin")
    chunk_length = F.least("end", sequence_start + sequence_length) - chunk_start
    chunks = exploded.select(
        doc_id_from_key(F.col("document")).alias("doc_id"),
        (F.col("lap") - 1).alias("copy"),
        start_in_doc.alias("start"),
        chunk_length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - sequence_start).alias("offset"),
        "curve_key",
        F.substring(
            "ids", start_in_doc * id_type.itemsize + 1, chunk_length * id_type.itemsize
        ).alias("ids"),
    )
    return Packing(chunks, sequence_length, id_type)

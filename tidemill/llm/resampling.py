"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

A generative model over hashed unigrams and bigrams is fitted to each of the target and raw corpora.
A document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import ArrowColumn
from tidemill.llm.arrays import (
    byte_view,
    sliding_uint64,
    concat_ranges,
    mix64,
    slice_text_batches,
)
from tidemill.llm.documents import document_key, doc_id_from_key, text_or_empty
from tidemill.operators.partials import reduce_partitions
from tidemill.operators.ranking import add_row_numbers
from tidemill.plans.lineage import materialize

NUM_BUCKETS = 1 << 16
PRIOR_PER_BUCKET = 10.0

_SPACE, _WORD, _PUNCTUATION = 0, 1, 2
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte.isspace()
            else _WORD if byte.isalnum() or byte >= b"\x80" else _PUNCTUATION
        )
        for byte in (bytes([code]) for code in range(256))
    ],
    np.uint8,
)


def _hash_tokens(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash tokens of any length, eight bytes at a time."""
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    unused_bits = 8 * np.maximum(
        chunk_offsets + 8 - np.repeat(lengths, chunk_counts), 0
    )
    chunks = sliding_uint64(data)[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ] << unused_bits.view(np.uint64)
    prefix_sums = np.cumsum(mix64(chunks) * (chunk_offsets + 1).view(np.uint64))[
        np.cumsum(chunk_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))


def hashed_ngrams(
    texts: ArrowColumn, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram. Texts must be non-null.

    A token is a run of ASCII punctuation or a run of other visible characters. Case is preserved.
    """
    data, offsets = byte_view(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_idx]
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    unigrams = _hash_tokens(data, starts, boundaries[token_idx + 1] - starts)
    in_same_text = text_idx[1:] == text_idx[:-1]
    hashes = np.concatenate(
        [unigrams, (mix64(unigrams[:-1]) + unigrams[1:])[in_same_text]]
    )
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(
        np.int64
    ), np.concatenate([text_idx, text_idx[1:][in_same_text]])


def count_ngrams(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count n-grams per hash bucket across all documents. Each task emits one fixed-size array of counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        features = (
            hashed_ngrams(batch["text"], num_buckets)[0]
            for batch in slice_text_batches(batches)
        )
        return sum(
            (np.bincount(bucket_ids, minlength=num_buckets) for bucket_ids in features),
            np.zeros(num_buckets),
        )

    return reduce_partitions(
        docs.select(text_or_empty().alias("text")), count_partition, (num_buckets,)
    )


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    num_buckets: int = NUM_BUCKETS,
    prior_per_bucket: float = PRIOR_PER_BUCKET,
) -> np.ndarray:
    """Return each bucket's log probability ratio between the ``target`` and ``raw`` documents.

    The target model is smoothed towards the raw model with an average of ``prior_per_bucket`` pseudocounts per
    bucket. This limits the penalty for n-grams missing from a small target; an empty target makes every ratio 1.
    """
    raw_counts = count_ngrams(raw, num_buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    target_counts = (
        count_ngrams(target, num_buckets) + prior_per_bucket * num_buckets * raw_probs
    )
    return np.log(target_counts / target_counts.sum() / raw_probs)


def _compute_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features, text_idx = hashed_ngrams(batch["text"], len(log_ratios_bc.value))
            counts = np.bincount(text_idx, minlength=len(batch))
            log_weights = pa.array(
                np.bincount(text_idx, log_ratios_bc.value[features], len(batch)),
                pa.float64(),
                mask=counts == 0,
            )
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_features": counts,
                    "log_weight": log_weights,
                }
            )

    texts = docs.select(document_key(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        compute_weights,
        "document struct<id: long, digest: long>, n_features long, log_weight double",
    )


def gumbel_noise(key: Column, seed: int) -> Column:
    """Derive standard Gumbel noise deterministically from the key, so task retries produce the same values."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / float(
        1 << 52
    )
    return -F.log(-F.log(uniform))


def resample(
    docs: DataFrame, log_ratios: np.ndarray, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of the rows by importance weight, without replacement.

    Returns one row per input row: ``doc_id``, ``n_features``, ``log_weight``, ``draw`` (log weight plus noise),
    its 1-based ``rank``, and a ``kept`` flag for the top k. Ranking uses a range-partitioned sort, so it scales to any k.

    Null, empty and blank texts have a null weight, rank last and are never kept; long texts are scored in full.
    Ties are broken by ascending id, nulls last. Duplicate rows get the same noise and consecutive ranks.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("share must be between 0 and 1")
    noisy_score = F.col("log_weight") + gumbel_noise(F.col("document"), seed)
    scored = materialize(
        _compute_importance_weights(docs, log_ratios).withColumn("draw", noisy_score)
    )
    sample_size = round(fraction * scored.count())
    return add_row_numbers(
        scored, [F.desc_nulls_last("draw"), "document"], "place"
    ).select(
        doc_id_from_key(F.col("document")).alias("doc_id"),
        "n_features",
        "log_weight",
        "draw",
        (F.col("place") + 1).alias("rank"),
        ((F.col("place") < sample_size) & F.col("draw").isNotNull()).alias("kept"),
    )

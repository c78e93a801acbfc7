"""Per-token table lookups that keep each text in a single row.

A token-level join would shuffle one vector per token just to regroup neighbouring tokens. Instead,
lookups run on whole texts, and window operations run on NumPy arrays in each task.

A table within the broadcast limit is broadcast in full. For a larger table, the most frequent words
are broadcast, covering nearly all tokens, and each text is joined to the entries for its few rare words.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.functions.matrices import (
    to_contiguous_array,
    sum_rows_by,
    to_matrix,
    to_numpy,
)
from tidemill.operators.ranking import add_running_sum
from tidemill.plans.broadcasts import broadcast_limit, fits_broadcast, row_bytes

TOKENS_PER_CALL = 4096
TEXT_SAMPLE_SHARE = 0.01
UNKNOWN_INDEX = -1


class TokenBatch:
    """The flattened tokens of a batch of complete texts. Out-of-vocabulary words map to a zero vector."""

    def __init__(
        self, texts: pa.RecordBatch, rows: np.ndarray, lookup_table: np.ndarray
    ):
        self.texts = texts
        self._rows = rows
        self._table = lookup_table
        self.words = texts["tokens"].flatten()
        self.known = rows != UNKNOWN_INDEX
        self._lengths = to_numpy(pc.list_value_length(texts["tokens"]))
        self._bounds = np.concatenate([[0], np.cumsum(self._lengths)])
        self._text = np.repeat(np.arange(len(texts)), self._lengths)
        self.pos = np.arange(len(rows)) - self._bounds[self._text]

    def values(self, offset: int = 0, width: int | None = None) -> np.ndarray:
        """Return the vector of the token at ``offset`` from each token, or zeros if that is outside its text."""
        in_bounds = (self.pos + offset >= 0) & (
            self.pos + offset < self._lengths[self._text]
        )
        return self._table[
            np.where(in_bounds, np.roll(self._rows, -offset), UNKNOWN_INDEX), :width
        ]

    def context_sums(self, reach: int, width: int | None = None) -> np.ndarray:
        """Sum the vectors of up to ``reach`` tokens on either side of each token."""
        # Pad each text with ``reach`` zero rows so that context windows never cross into another text.
        padded_positions = np.arange(len(self._rows)) + reach * self._text
        length = len(self._rows) + reach * len(self.texts)
        padded = np.zeros(
            (length + 2 * reach, self._table[:, :width].shape[1]), self._table.dtype
        )
        padded[padded_positions + reach] = self._table[self._rows, :width]
        sums = np.zeros_like(padded[:length])
        for shift in (*range(reach), *range(reach + 1, 2 * reach + 1)):
            sums += padded[shift : shift + length]
        return sums[padded_positions]

    def occurrences(self, mask: np.ndarray | None = None) -> list[pa.Array]:
        """Return the article id, position and word of each token, optionally filtered by ``mask``."""
        columns = [
            self.texts["article_id"].take(self._text),
            pa.array(self.pos),
            self.words,
        ]
        return columns if mask is None else [column.filter(mask) for column in columns]

    def sums_per_text(self, token_values: np.ndarray) -> np.ndarray:
        return sum_rows_by(self._text, token_values, len(self.texts))

    def lists_per_text(
        self, token_values: pa.Array, mask: np.ndarray | None = None
    ) -> pa.ListArray:
        """Group ``token_values`` into one list per text, optionally filtered by ``mask``."""
        offsets = self._bounds
        if mask is not None:
            offsets = np.concatenate([[0], np.cumsum(mask)])[offsets]
            token_values = token_values.filter(mask)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), token_values)


Kernel = Callable[[TokenBatch], Sequence[pa.Array | np.ndarray]]


def _iter_token_batches(
    texts: pa.RecordBatch,
    lookup_chunks: Sequence[pa.Table | pa.RecordBatch],
    width: int,
) -> Iterator[TokenBatch]:
    """Look up all tokens and yield them in small batches of complete texts to limit memory use."""
    words = pa.concat_arrays(
        [to_contiguous_array(chunk["word"]) for chunk in lookup_chunks]
    )
    matrices = [to_matrix(chunk["values"], width) for chunk in lookup_chunks]
    lookup_table = np.vstack([*matrices, np.zeros(width, matrices[0].dtype)])
    row_indexes = to_numpy(
        pc.index_in(texts["tokens"].flatten(), words).fill_null(UNKNOWN_INDEX)
    )
    offsets = np.concatenate(
        [[0], np.cumsum(to_numpy(pc.list_value_length(texts["tokens"])))]
    )
    _, batch_starts = np.unique(offsets[:-1] // TOKENS_PER_CALL, return_index=True)
    for start, end in pairwise([*batch_starts, len(texts)]):
        yield TokenBatch(
            texts.slice(start, end - start),
            row_indexes[offsets[start] : offsets[end]],
            lookup_table,
        )


def _select_broadcast_entries(texts: DataFrame, lookup_table: DataFrame) -> DataFrame:
    """Select the most frequent entries that fit within the broadcast limit, based on a sample of the texts.

    Sampling only affects whether an entry is broadcast or joined, never the lookup result.
    """
    sampled_words = texts.sample(TEXT_SAMPLE_SHARE, seed=0).select(
        F.explode("tokens").alias("word")
    )
    entry_stats = lookup_table.withColumn("bytes", row_bytes(lookup_table.schema)).join(
        sampled_words.groupBy("word").count(), "word"
    )
    ranked = add_running_sum(
        entry_stats, "bytes", [F.desc("count"), "word"], "bytes_so_far"
    )
    return ranked.where(
        F.col("bytes_so_far") <= broadcast_limit(texts.sparkSession)
    ).select(*lookup_table.columns)


def _with_rare_entries(
    texts: DataFrame, lookup_table: DataFrame, frequent_entries: DataFrame
) -> DataFrame:
    """Attach the lookup ``entries`` for each text's rare words. Frequent words are excluded to avoid join skew."""
    article_words = texts.select(
        "article_id", F.explode(F.array_distinct("tokens")).alias("word")
    )
    rare_entries = article_words.join(
        F.broadcast(frequent_entries.select("word")), "word", "left_anti"
    ).join(lookup_table, "word")
    entries_by_article = rare_entries.groupBy("article_id").agg(
        F.collect_list(F.struct("word", "values")).alias("entries")
    )
    return texts.join(entries_by_article, "article_id", "left")


def map_tokens(
    texts: DataFrame, lookup_table: DataFrame, width: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Apply ``kernel`` to all texts in batches. The kernel must return the columns of ``schema``.

    ``lookup_table`` must have a unique ``word`` column and a numeric ``values`` array of length ``width``.
    """
    lookup_table = lookup_table.select("word", "values")
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    can_broadcast_all = fits_broadcast(lookup_table)
    frequent_entries = (
        lookup_table
        if can_broadcast_all
        else _select_broadcast_entries(texts, lookup_table)
    )
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        frequent_entries.toArrow()
    )

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare_entries = (
                []
                if can_broadcast_all
                else [pa.RecordBatch.from_struct_array(batch["entries"].flatten())]
            )
            for tokens in _iter_token_batches(
                batch, [broadcast_table.value, *rare_entries], width
            ):
                yield pa.record_batch(
                    list(kernel(tokens)), names=arrow_schema.names
                ).cast(arrow_schema)

    return (
        texts
        if can_broadcast_all
        else _with_rare_entries(texts, lookup_table, frequent_entries)
    ).mapInArrow(apply_kernel, schema)


def encode(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each token with its ``word_index``, or with null if it is not in the vocabulary."""

    def encode_batch(tokens: TokenBatch) -> list[pa.Array]:
        word_indexes = pa.array(tokens.values()[:, 0], mask=~tokens.known)
        return [tokens.texts["article_id"], tokens.lists_per_text(word_indexes)]

    lookup_table = vocabulary.select(
        "word", F.array(F.col("word_index").cast("int")).alias("values")
    )
    return map_tokens(
        texts.select("article_id", "tokens"),
        lookup_table,
        1,
        encode_batch,
        "article_id bigint, tokens array<int>",
    )

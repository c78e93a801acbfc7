"""Word vectors learned from the corpus by four methods that share one trainer.

Every method publishes its ``vectors`` (word, occurrences, vector) and the ``losses`` of its passes,
and returns the vectors. Words that are too rare get no vector but keep their place in the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.cooccurrence import compute_harmonic_weights
from tidemill.corpus.lookup import TokenBatch, encode, map_tokens
from tidemill.corpus.vocabulary import (
    MIN_OCCURRENCES,
    count_words,
    index_words,
    compute_word_statistics,
)
from tidemill.functions.matrices import (
    to_contiguous_array,
    hashed_uniforms,
    coalesce_batches,
    to_numpy,
)
from tidemill.operators.sparse import partition_by_high_id
from tidemill.operators.weights import Block, Blocks, make_partitioned_blocks
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe
from tidemill.training import objectives
from tidemill.training.descent import DescentConfig, Objective
from tidemill.training.noise import NoiseBands
from tidemill.training.objectives import PADDING_ID, OFFSETS, WINDOW_RADIUS

DIMENSIONS = 24
EXAMPLES_PER_BLOCK = 250_000
MIN_NOISE_SAMPLES = 512
TOKENS_PER_NOISE_SAMPLE = 2

# A sum of ten vectors moves much further than one, so its words take steps of this share of the rate.
SUMMED_INPUTS_RATE = 0.4

# Co-occurrence weights below this count less, by their share of it to the power 0.75.
GLOVE_X_MAX = 10.0


def _hash_partition_chunks(
    stretches: Iterator[pa.Table], parts: int, *key: str
) -> Iterator[tuple[int, pa.Table]]:
    """Divide each stretch by a hash of its rows' keys, so that a row's part does not depend on the layout."""
    for rows in stretches:
        hashes = sum(
            hashed_uniforms(to_numpy(rows[name]).astype(np.int64), 1, seed)
            for seed, name in enumerate(key)
        )
        numbers = (hashes[:, 0] % 1 * parts).astype(int) % parts
        yield from (
            (int(part), rows.filter(numbers == part)) for part in np.unique(numbers)
        )


def _build_text_blocks(
    encoded: DataFrame,
    words: DataFrame,
    descent: DescentConfig,
    shared_ids: range = range(0),
) -> list[Blocks]:
    """Pack encoded texts, with gaps between them that no window can span. All blocks use ``shared_ids``."""
    bands = NoiseBands.of(words)
    parts = descent.parts
    seed = descent.seed

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        stretches = coalesce_batches(
            batches,
            parts * EXAMPLES_PER_BLOCK,
            lambda batch: len(batch["tokens"].flatten()),
        )
        for part, rows in _hash_partition_chunks(stretches, parts, "article_id"):
            texts = to_contiguous_array(rows["tokens"])
            indexes = to_numpy(texts.flatten().fill_null(PADDING_ID))
            text = to_numpy(pc.list_parent_indices(texts))
            places = np.flatnonzero(indexes != PADDING_ID)
            if not len(places):
                continue
            random = np.random.default_rng([seed, abs(rows["article_id"][0].as_py())])
            noise = bands.draw(
                max(MIN_NOISE_SAMPLES, len(places) // TOKENS_PER_NOISE_SAMPLE), random
            )
            ids, local = np.unique(
                np.concatenate([indexes[places], noise]), return_inverse=True
            )
            tokens, articles = np.full(
                (2, len(indexes) + WINDOW_RADIUS * (len(texts) + 1)),
                [[PADDING_ID], [0]],
                np.int32,
            )
            padded = places + WINDOW_RADIUS * (text[places] + 1)
            tokens[padded], articles[padded] = local[: len(places)], text[places]
            arrays = {"tokens": tokens, "noise": local[len(places) :].astype(np.int32)}
            if "idfs" in rows.column_names:
                idf = np.zeros(len(ids))
                idf[tokens[padded]] = to_numpy(pc.list_flatten(rows["idfs"]))[places]
                arrays |= {"idf": idf, "articles": np.maximum.accumulate(articles)}
            yield Block(np.append(ids, np.array(shared_ids, int)), arrays, part=part)

    return make_partitioned_blocks(encoded, build, parts)


def _build_cell_blocks(cells: DataFrame, parts: int) -> list[Blocks]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for part, rows in _hash_partition_chunks(
            coalesce_batches(batches, parts * EXAMPLES_PER_BLOCK), parts, "low", "high"
        ):
            pairs = np.column_stack([to_numpy(rows["low"]), to_numpy(rows["high"])])
            ids, words = np.unique(pairs, return_inverse=True)
            weights = to_numpy(rows["weight"]).astype(np.float32)
            trust = np.minimum(weights / GLOVE_X_MAX, 1) ** 0.75
            yield Block(
                ids,
                {
                    "words": words.astype(np.int32),
                    "target": np.log(weights),
                    "trust": trust,
                },
                part=part,
            )

    return make_partitioned_blocks(partition_by_high_id(cells), build, parts)


@dataclass(frozen=True)
class Trainer:
    dimensions: int = DIMENSIONS
    min_occurrences: int = MIN_OCCURRENCES
    descent: DescentConfig = DescentConfig()

    def skip_gram(self, texts: DataFrame, output: str) -> DataFrame:
        """Vectors with which each word predicts the five words on either side."""
        words = index_words(count_words(texts), self.min_occurrences)
        return self._fit(
            objectives.skip_gram, self._encoded(texts, words), words, output
        )

    def bag_of_words(self, texts: DataFrame, output: str) -> DataFrame:
        """Vectors whose sum over five words on either side predicts the word in the middle."""
        words = index_words(count_words(texts), self.min_occurrences)
        careful = replace(
            self,
            descent=replace(self.descent, rate=self.descent.rate * SUMMED_INPUTS_RATE),
        )
        return careful._fit(
            objectives.bag_of_words, self._encoded(texts, words), words, output
        )

    def glove(self, texts: DataFrame, output: str) -> DataFrame:
        """Vectors fitted to the global co-occurrence weights, which are far fewer than the tokens."""
        words = index_words(count_words(texts), self.min_occurrences)
        blocks = _build_cell_blocks(
            compute_harmonic_weights(encode(texts, words)), self.descent.parts
        )
        return self._fit(objectives.log_cooccurrence, blocks, words, output, biases=1)

    def global_context(self, texts: DataFrame, output: str) -> DataFrame:
        """Vectors scored against both the ordered window and the idf-weighted mean of the whole article."""

        def indexes_and_idfs(tokens: TokenBatch) -> list:
            index, idf = tokens.values().T
            per_token = [
                pa.array(index.astype(np.int32), mask=~tokens.known),
                pa.array(idf),
            ]
            return [tokens.texts["article_id"], *map(tokens.lists_per_text, per_token)]

        words = index_words(compute_word_statistics(texts), self.min_occurrences)
        table = words.select("word", F.array("word_index", "idf").alias("values"))
        schema = "article_id bigint, tokens array<int>, idfs array<double>"
        encoded = map_tokens(texts, table, 2, indexes_and_idfs, schema)
        first_gate = words.count()
        blocks = _build_text_blocks(
            encoded,
            words,
            self.descent,
            shared_ids=range(first_gate, first_gate + len(OFFSETS)),
        )
        return self._fit(
            objectives.global_context, blocks, words, output, gates=len(OFFSETS)
        )

    def _encoded(self, texts: DataFrame, words: DataFrame) -> list[Blocks]:
        return _build_text_blocks(encode(texts, words), words, self.descent)

    def _fit(
        self,
        objective: Objective,
        blocks: list[Blocks],
        words: DataFrame,
        output: str,
        gates: int = 0,
        biases: int = 0,
    ) -> DataFrame:
        """Learn a row per word and per gate; each half of a row is a vector followed by its ``biases``."""
        size = self.dimensions
        half = self.dimensions + biases
        weights, losses = self.descent.minimise(
            objective, blocks, words.count() + gates, 2 * half
        )
        publish(
            create_small_dataframe(
                words.sparkSession, enumerate(losses, 1), "pass_no int, loss double"
            ),
            f"{output}/losses",
        )
        summed = weights.map(
            lambda rows: rows[:, :size] + rows[:, half : half + size]
        ).to_frame()
        # Left to the size of its compressed files, the whole vocabulary would be collected for a broadcast.
        named = words.hint("merge").join(
            summed.toDF("word_index", "vector"), "word_index"
        )
        return publish(
            named.select("word", "occurrences", "vector"), f"{output}/vectors"
        )

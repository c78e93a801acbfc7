"""Full-softmax skip-gram loss and full-batch gradient descent for an existing table of word vectors.

The corpus is aggregated once into counts of adjacent in-vocabulary words, so the cost of a step is
independent of corpus length. The softmax over the vocabulary is computed in tiles of centre and
context words, and tasks emit only per-word aggregates.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.corpus.cooccurrence import build_triangular_matrix, symmetrize
from tidemill.corpus.lookup import encode
from tidemill.functions.matrices import rowwise_dot
from tidemill.functions.vectors import to_double_array, get_vector_dimension
from tidemill.operators.ranking import add_row_numbers
from tidemill.operators.sparse import SymmetricMatrix
from tidemill.operators.weights import LOG_SUM_EXP, Block, Blocks, Weights, make_blocks
from tidemill.plans.lineage import IterationMaterializer, materialize
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe

TILE_CENTRES = 256
TILE_CONTEXTS = 8192
STEPS = 5
STEP_SIZE = 10.0


def _tiles(spark: SparkSession, vocab_size: int) -> Blocks:
    tiles_per_row = math.ceil(vocab_size / TILE_CONTEXTS)

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for tile_id in (
            tile_id for batch in batches for tile_id in batch["id"].to_pylist()
        ):
            centres, contexts = (
                np.arange(index * size, min((index + 1) * size, vocab_size))
                for index, size in zip(
                    divmod(tile_id, tiles_per_row), (TILE_CENTRES, TILE_CONTEXTS)
                )
            )
            ids = np.union1d(centres, contexts)
            yield Block(
                ids,
                {
                    "centres": np.searchsorted(ids, centres),
                    "contexts": np.searchsorted(ids, contexts),
                },
            )

    return make_blocks(
        spark.range(math.ceil(vocab_size / TILE_CENTRES) * tiles_per_row), build_tiles
    )


class SoftmaxSkipGram:
    """Full-softmax skip-gram model. Each weight row is a word's input vector followed by its output vector."""

    def __init__(self, texts: DataFrame, word_vectors: DataFrame):
        self._size = get_vector_dimension(word_vectors, "in_vec")
        rows = word_vectors.select(
            "word",
            F.concat(to_double_array("in_vec"), to_double_array("out_vec")).alias(
                "row"
            ),
        )
        indexed = add_row_numbers(rows, ["word"], "id")
        vocab_size = indexed.count()
        self._words = indexed.select("id", "word")
        self._weights = Weights.from_frame(
            indexed.select("id", "row"), vocab_size, 2 * self._size, 2 * self._size + 2
        )
        encoded = encode(texts, self._words.withColumnRenamed("id", "word_index"))
        self._pairs = materialize(build_triangular_matrix(encoded, 1, value=F.lit(1)))
        self._counts = SymmetricMatrix(self._pairs, vocab_size)
        self._tiles = _tiles(texts.sparkSession, vocab_size)
        self._loops = defaultdict(IterationMaterializer)

    def _observed(self) -> Weights:
        """Return, per word, the sum of the context weight rows over all its pairs, followed by the pair count."""
        return self._counts.times(
            self._weights.map(
                lambda rows: np.pad(rows, [(0, 0), (0, 1)], constant_values=1)
            )
        )

    def _log_normalisers(self) -> Weights:
        dim = self._size

        def compute_log_sum_exp(tile: Block, rows: np.ndarray) -> np.ndarray:
            scores = (
                rows[tile.arrays["centres"], :dim]
                @ rows[tile.arrays["contexts"], dim:].T
            )
            max_scores = scores.max(axis=1, keepdims=True)
            result = np.full((len(rows), 1), -np.inf)
            result[tile.arrays["centres"]] = max_scores + np.log(
                np.exp(scores - max_scores).sum(axis=1, keepdims=True)
            )
            return result

        return self._weights.sweep(self._tiles, compute_log_sum_exp, 1, LOG_SUM_EXP)

    def _expected(self, observed: Weights, normalisers: Weights) -> Weights:
        """Compute the gradient of the summed log normalisers, i.e. the model's expectation of the observed sums."""
        dim = self._size

        def compute_expected_sums(tile: Block, rows: np.ndarray) -> np.ndarray:
            centres = rows[tile.arrays["centres"]]
            contexts = rows[tile.arrays["contexts"], dim:-2]
            expected_counts = centres[:, -2:-1] * np.exp(
                centres[:, :dim] @ contexts.T - centres[:, -1:]
            )
            result = np.zeros((len(rows), 2 * dim))
            result[tile.arrays["centres"], :dim] = expected_counts @ contexts
            result[tile.arrays["contexts"], dim:] = expected_counts.T @ centres[:, :dim]
            return result

        def append_count_and_normaliser(
            rows: np.ndarray, observed_sums: np.ndarray, log_z: np.ndarray
        ) -> np.ndarray:
            return np.hstack([rows, observed_sums[:, -1:], log_z])

        return self._weights.map(
            append_count_and_normaliser, observed, normalisers
        ).sweep(self._tiles, compute_expected_sums, 2 * dim)

    def _losses(self, observed: Weights, normalisers: Weights) -> Weights:
        """Return the total loss and pair count for each centre word."""
        dim = self._size

        def compute_losses(
            rows: np.ndarray, observed_sums: np.ndarray, log_z: np.ndarray
        ) -> np.ndarray:
            return np.column_stack(
                [
                    observed_sums[:, -1] * log_z[:, 0]
                    - rowwise_dot(rows[:, :dim], observed_sums[:, dim:-1]),
                    observed_sums[:, -1],
                ]
            )

        return self._weights.map(compute_losses, observed, normalisers)

    def cross_entropy(self) -> DataFrame:
        """Return the context entropy, model cross-entropy and KL divergence for each centre word that has pairs."""
        count, num_pairs = F.col("value"), F.sum("value")
        entropy = F.when(
            F.count("*") > 1, F.log(num_pairs) - F.sum(count * F.log(count)) / num_pairs
        ).otherwise(0.0)
        pairs_by_centre = symmetrize(self._pairs).groupBy(F.col("word").alias("id"))
        losses = self._losses(self._observed(), self._log_normalisers()).to_frame()
        return (
            pairs_by_centre.agg(num_pairs.alias("pairs"), entropy.alias("entropy"))
            .join(losses, "id")
            .join(self._words, "id")
            .select(
                "word",
                "pairs",
                "entropy",
                (F.col("row")[0] / F.col("pairs")).alias("cross_entropy"),
            )
            .withColumn(
                "divergence",
                F.greatest(F.col("cross_entropy") - F.col("entropy"), F.lit(0.0)),
            )
        )

    def step(self, step_size: float) -> float | None:
        """Apply one exact gradient descent update; return the mean loss before it, or None if there are no pairs."""
        observed = self._observed().stored(self._loops["observed"])
        normalisers = self._log_normalisers().stored(self._loops["normalisers"])
        loss, num_pairs = self._losses(observed, normalisers).total(
            lambda rows: rows.sum(axis=0)
        )
        if not num_pairs:
            return None
        dim = self._size

        def apply_gradient(
            rows: np.ndarray, observed_sums: np.ndarray, expected_sums: np.ndarray
        ) -> np.ndarray:
            # Swap the halves: an input vector's gradient uses its context words' output vectors, and vice versa.
            return rows - step_size / num_pairs * (
                expected_sums - np.roll(observed_sums[:, :-1], dim, axis=1)
            )

        updated_weights = self._weights.map(
            apply_gradient, observed, self._expected(observed, normalisers)
        )
        self._weights = updated_weights.stored(self._loops["weights"])
        return float(loss / num_pairs)

    def vectors(self) -> DataFrame:
        dim = self._size
        vector_cols = [
            F.slice("row", 1, dim).alias("in_vec"),
            F.slice("row", dim + 1, dim).alias("out_vec"),
        ]
        return self._words.join(self._weights.to_frame(), "id").select(
            "word", *vector_cols
        )


def improve_vectors(
    texts: DataFrame,
    word_vectors: DataFrame,
    output: str,
    steps: int = STEPS,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Run gradient descent, publish the per-step ``losses`` and updated ``vectors``, and return the vectors."""
    model = SoftmaxSkipGram(texts, word_vectors)
    losses = [(step, model.step(step_size)) for step in range(1, steps + 1)]
    publish(
        create_small_dataframe(texts.sparkSession, losses, "step int, loss double"),
        f"{output}/losses",
    )
    return publish(model.vectors(), f"{output}/vectors")

"""Named entity recognition: classify each token from the concatenated word vectors of its context window."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.lookup import Kernel, TokenBatch, map_tokens
from tidemill.functions.matrices import to_numpy, to_vectors
from tidemill.functions.splits import is_held_out
from tidemill.functions.vectors import get_vector_dimension
from tidemill.operators.softmax import Softmax
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import publish
from tidemill.vectors.contexts import OCCURRENCE_SCHEMA

WINDOW_RADIUS = 2
REG_PARAM = 1e-5
MAX_ITERATIONS = 40

# A token takes a few bytes on disk but a kilobyte as features, so size training tasks by tokens, not file splits.
TOKENS_PER_TASK = 100_000


def _has_aligned_labels() -> Column:
    return F.size("token_labels") == F.size("tokens")


def _concat_window_vectors(tokens: TokenBatch) -> np.ndarray:
    return np.hstack(
        [tokens.values(offset) for offset in range(-WINDOW_RADIUS, WINDOW_RADIUS + 1)]
    )


def _map_windows(
    texts: DataFrame, word_vectors: DataFrame, kernel: Kernel, extra_schema: str
) -> DataFrame:
    lookup = word_vectors.select("word", F.col("in_vec").alias("values"))
    return map_tokens(
        texts,
        lookup,
        get_vector_dimension(lookup, "values"),
        kernel,
        f"{OCCURRENCE_SCHEMA}, {extra_schema}",
    )


def filter_labelled_texts(texts: DataFrame, output: str) -> DataFrame:
    """Return the texts with one ``token_labels`` entry per token, and publish length mismatches to ``output``."""
    labelled = materialize(texts.filter(F.col("token_labels").isNotNull()))
    lengths = [F.size("tokens").alias("tokens"), F.size("token_labels").alias("labels")]
    publish(
        labelled.filter(~_has_aligned_labels()).select("article_id", *lengths), output
    )
    return labelled.filter(_has_aligned_labels())


def _rebalance_partitions(texts: DataFrame) -> DataFrame:
    """Repartition materialized texts if any partition exceeds ``TOKENS_PER_TASK``."""
    partition_sizes = texts.groupBy(F.spark_partition_id()).agg(
        F.sum(F.size("tokens")).alias("tokens")
    )
    max_tokens, total_tokens = partition_sizes.agg(
        F.max("tokens"), F.sum("tokens")
    ).first()
    if (max_tokens or 0) <= TOKENS_PER_TASK:
        return texts
    return texts.repartition(math.ceil(total_tokens / TOKENS_PER_TASK), "article_id")


def build_window_features(labelled: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return each labelled token's ``label`` and window ``features``, using zeros for unknown words and padding."""

    def extract_features(tokens: TokenBatch) -> list:
        labels = tokens.texts["token_labels"].flatten()
        has_label = to_numpy(labels.is_valid())
        return [
            *tokens.occurrences(has_label),
            labels.filter(has_label),
            to_vectors(_concat_window_vectors(tokens)[has_label]),
        ]

    return _map_windows(
        labelled, word_vectors, extract_features, "label string, features array<float>"
    )


def tag_tokens(texts: DataFrame, word_vectors: DataFrame, model: Softmax) -> DataFrame:
    """Return the ``predicted`` label of every token. Features are built and scored in one pass and never stored."""

    def predict(tokens: TokenBatch) -> list:
        if not model.labels:
            return [*tokens.occurrences(), pa.nulls(len(tokens.pos), pa.string())]
        predicted_indices = model.probabilities(_concat_window_vectors(tokens)).argmax(
            axis=1
        )
        return [*tokens.occurrences(), pa.array(model.labels).take(predicted_indices)]

    return _map_windows(
        texts.select("article_id", "tokens"), word_vectors, predict, "predicted string"
    )


def compute_precision_recall(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute precision and recall per label over the labelled tokens."""
    ground_truth = labelled.select(
        "article_id", F.posexplode("token_labels").alias("pos", "actual")
    ).dropna()
    confusion = (
        predictions.join(ground_truth, ["article_id", "pos"])
        .groupBy("actual", "predicted")
        .count()
    )
    confusion_by_label = confusion.withColumn(
        "label",
        F.explode(F.array_distinct(F.array_compact(F.array("actual", "predicted")))),
    )

    def count_tokens(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    true_positives = count_tokens(F.col("actual") == F.col("predicted"))
    return confusion_by_label.groupBy("label").agg(
        F.try_divide(
            true_positives, count_tokens(F.col("predicted") == F.col("label"))
        ).alias("precision"),
        F.try_divide(
            true_positives, count_tokens(F.col("actual") == F.col("label"))
        ).alias("recall"),
    )


def train_and_tag(texts: DataFrame, word_vectors: DataFrame, output: str) -> DataFrame:
    """Train on 80% of the labelled articles, with frozen word vectors, and tag all tokens.

    Publishes the ``model``, the articles with misaligned labels (``misfits``), and a held-out ``report``.
    """
    labelled = filter_labelled_texts(texts, f"{output}/misfits")
    held_out = is_held_out("article_id")
    examples = build_window_features(
        _rebalance_partitions(labelled.filter(~held_out)), word_vectors
    )
    model = Softmax.fit(
        examples, "features", "label", REG_PARAM, MAX_ITERATIONS, tolerance=1e-4
    )
    model.save(texts.sparkSession, f"{output}/model")
    test_df = labelled.filter(held_out)
    publish(
        compute_precision_recall(tag_tokens(test_df, word_vectors, model), test_df),
        f"{output}/report",
    )
    predictions = tag_tokens(texts, word_vectors, model)
    return predictions.select(
        "article_id", "pos", "word", held_out.alias("held_out"), "predicted"
    )

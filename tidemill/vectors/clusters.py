"""Word sense induction by clustering each word's context vectors on cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.vocabulary import compute_word_statistics
from tidemill.operators.kmeans import GroupedKMeans
from tidemill.sinks.tables import publish
from tidemill.vectors.contexts import context_directions

SENSES = 2
MIN_CONTEXTS = 20


def label_senses(
    texts: DataFrame,
    word_vectors: DataFrame,
    output: str,
    min_contexts: int = MIN_CONTEXTS,
) -> DataFrame:
    """Label each occurrence of a frequent content word with ``sense`` 0 or 1 by clustering normalised context vectors.

    A word's first occurrence defines sense 0. Each word's cluster centres are published to ``output``.
    """
    word_stats = compute_word_statistics(texts)
    frequent_words = (
        word_stats.filter(F.col("occurrences") >= min_contexts)
        .join(word_vectors.filter("is_function_word"), "word", "left_anti")
        .select(
            "word", F.col("occurrences").alias("size"), F.lit(SENSES).alias("clusters")
        )
    )
    contexts = context_directions(texts, word_vectors, word_stats)
    kmeans = GroupedKMeans(
        contexts, frequent_words, "word", ["article_id", "pos"], min_contexts
    )
    publish(
        kmeans.centres.select("word", F.posexplode("centres").alias("sense", "centre")),
        output,
    )
    return kmeans.labels().select(
        "article_id", "pos", "word", F.col("cluster").alias("sense")
    )

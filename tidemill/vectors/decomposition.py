"""Dense vectors for words and articles by singular value decomposition of the corpus's sparse matrices."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.corpus.cooccurrence import (
    COUNT_CAP,
    WINDOW_RADIUS,
    build_triangular_matrix,
)
from tidemill.corpus.lookup import encode
from tidemill.corpus.tokens import with_word_counts
from tidemill.corpus.vocabulary import MIN_OCCURRENCES, count_words, index_words
from tidemill.operators.sparse import SymmetricMatrix, TallMatrix
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe

RANK = 20


def _publish_singular_values(
    spark: SparkSession, singular_values: np.ndarray, output: str
) -> None:
    df = create_small_dataframe(
        spark,
        enumerate(singular_values.tolist()),
        "component int, singular_value double",
    )
    publish(df, f"{output}/singular_values")


def svd_word_vectors(
    texts: DataFrame,
    output: str,
    rank: int = RANK,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Run SVD on the capped co-occurrence counts of frequent words; publish ``vectors`` and ``singular_values``."""
    vocab = index_words(count_words(texts), min_occurrences)
    counts = build_triangular_matrix(
        encode(texts, vocab), WINDOW_RADIUS, value=F.lit(1)
    )
    matrix = SymmetricMatrix(
        counts.withColumn("value", F.least("value", F.lit(COUNT_CAP))), vocab.count()
    )
    singular_values, vectors = matrix.decompose(rank)
    _publish_singular_values(texts.sparkSession, singular_values, output)
    word_vectors = vocab.join(vectors.toDF("word_index", "vector"), "word_index")
    return publish(word_vectors.select("word", "vector"), f"{output}/vectors")


def article_topics(
    texts: DataFrame, function_words: DataFrame, output: str, rank: int = RANK
) -> DataFrame:
    """Return each article's topic ``vector`` from latent semantic analysis of the log-scaled word counts.

    Publishes the per-word topic weights as ``topic_words``, along with the ``singular_values``.
    """
    vocab = index_words(count_words(texts).join(function_words, "word", "left_anti"))
    word_counts = with_word_counts(
        encode(texts, vocab).filter(F.exists("tokens", lambda index: index.isNotNull()))
    )
    rows = word_counts.select(
        "article_id", "words", F.transform("counts", lambda count: F.log1p(count))
    )
    singular_values, article_vectors, weights = TallMatrix(
        rows.toDF("id", "columns", "values"), vocab.count()
    ).decompose(rank)
    _publish_singular_values(texts.sparkSession, singular_values, output)
    topic_words = vocab.join(weights.toDF("word_index", "weights"), "word_index")
    publish(topic_words.select("word", "weights"), f"{output}/topic_words")
    return article_vectors.toDF("article_id", "vector")

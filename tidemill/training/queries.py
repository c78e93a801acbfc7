"""Training jobs over the ``articles`` and ``word_vectors`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.corpus.tokens import read_texts
from tidemill.folders import create_scratch_folder
from tidemill.sources.tables import read_table, read_tables
from tidemill.training import comparison, full_softmax, senses
from tidemill.training.embeddings import Trainer


def _read_texts_and_vectors(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_texts(spark, tables), read_table(spark, tables, "word_vectors")


def skipgram_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train skip-gram vectors for words with at least five occurrences."""
    return Trainer().skip_gram(
        read_texts(spark, tables), create_scratch_folder(spark, "skip-gram")
    )


def cbow_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train continuous bag-of-words (CBOW) vectors for words with at least five occurrences."""
    return Trainer().bag_of_words(
        read_texts(spark, tables), create_scratch_folder(spark, "bag-of-words")
    )


def glove_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train GloVe vectors on the global co-occurrence statistics of words with at least five occurrences."""
    return Trainer().glove(
        read_texts(spark, tables), create_scratch_folder(spark, "glove")
    )


def global_context_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train word vectors using each word's ordered context window and its whole article."""
    return Trainer().global_context(
        read_texts(spark, tables), create_scratch_folder(spark, "global-context")
    )


def word_sense_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Train a skip-gram vector for each word sense."""
    return senses.train_sense_vectors(
        *_read_texts_and_vectors(spark, tables),
        create_scratch_folder(spark, "senses"),
        Trainer()
    )


def skipgram_cross_entropy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the per-word cross-entropy between observed contexts and those predicted by the given vectors."""
    return full_softmax.SoftmaxSkipGram(
        *_read_texts_and_vectors(spark, tables)
    ).cross_entropy()


def skipgram_gradient_descent(spark: SparkSession, tables: str) -> DataFrame:
    """Fine-tune the given word vectors with five full-batch gradient steps on the skip-gram loss."""
    return full_softmax.improve_vectors(
        *_read_texts_and_vectors(spark, tables), create_scratch_folder(spark, "descent")
    )


def vector_method_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the corpus's SVD, skip-gram and GloVe vectors on the same analogies."""
    inputs = read_tables(spark, tables, "articles", "word_vectors")
    return comparison.compare_methods(
        *inputs, create_scratch_folder(spark, "comparison"), Trainer()
    )

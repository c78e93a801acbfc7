"""Vector queries over the ``word_vectors`` and ``articles`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.corpus.tokens import read_texts
from tidemill.folders import create_scratch_folder
from tidemill.functions.vectors import is_nonzero_vector
from tidemill.operators.neighbours import approximate_neighbours
from tidemill.session import with_zstd_compression
from tidemill.sinks.tables import publish
from tidemill.sources.tables import read_table, create_small_dataframe
from tidemill.vectors import clusters, contexts, decomposition, hierarchy, similarity


def _read_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "word_vectors")


def combined_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the final lookup table with the sum and concatenation of each word's input and output vectors."""
    return publish(
        similarity.combine_vectors(_read_word_vectors(spark, tables)),
        create_scratch_folder(spark, "final-vectors"),
    )


def nearest_words(spark: SparkSession, tables: str) -> DataFrame:
    """Return each word's five nearest neighbours as synonym candidates."""
    return similarity.nearest_words(_read_word_vectors(spark, tables))


def word_analogies(spark: SparkSession, tables: str) -> DataFrame:
    """Answer the dictionary's analogy questions using vector offsets."""
    return similarity.solve_analogies(_read_word_vectors(spark, tables)).drop(
        "expected"
    )


def analogy_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute analogy accuracy for each syntactic and semantic relation."""
    return similarity.analogy_accuracy(_read_word_vectors(spark, tables))


def word_hierarchy(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster similar words into a hierarchy with levels of 4, 16 and 64 clusters."""
    return hierarchy.word_hierarchy(_read_word_vectors(spark, tables))


def document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each article as the IDF-weighted mean of its word vectors."""
    return contexts.document_vectors(
        read_texts(spark, tables), _read_word_vectors(spark, tables)
    )


def similar_articles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per article without comparing all pairs."""
    vectors = document_vectors(spark, tables).filter(is_nonzero_vector(F.col("vector")))
    neighbours, *search_metrics = approximate_neighbours(
        vectors.withColumnRenamed("article_id", "id"), similarity.NEIGHBOURS
    )
    publish(
        create_small_dataframe(
            spark, [search_metrics], "recall double, hash_tables int"
        ),
        create_scratch_folder(spark, "search-report"),
    )
    return neighbours.select("id", "place", "neighbour", "cosine").toDF(
        "article_id", "place", "neighbour_id", "cosine"
    )


def context_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each token's context as the IDF-weighted mean vector of the five words on each side."""
    return with_zstd_compression(
        contexts.context_vectors(
            read_texts(spark, tables), _read_word_vectors(spark, tables)
        )
    )


def cbow_context_sums(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the context word vectors of each in-vocabulary token and score how well the sum predicts the token."""
    return with_zstd_compression(
        contexts.context_sums(
            read_texts(spark, tables), _read_word_vectors(spark, tables)
        )
    )


def context_sense_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each occurrence of a frequent content word to a sense cluster."""
    output_dir = create_scratch_folder(spark, "sense-centres")
    return clusters.label_senses(
        read_texts(spark, tables), _read_word_vectors(spark, tables), output_dir
    )


def svd_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 20-dimensional vectors for frequent words from the SVD of their co-occurrence matrix."""
    return decomposition.svd_word_vectors(
        read_texts(spark, tables), create_scratch_folder(spark, "svd")
    )


def lsa_article_topics(spark: SparkSession, tables: str) -> DataFrame:
    """Project each article onto 20 topics using latent semantic analysis (LSA)."""
    function_words = _read_word_vectors(spark, tables).filter("is_function_word")
    return decomposition.article_topics(
        read_texts(spark, tables),
        function_words,
        create_scratch_folder(spark, "topics"),
    )

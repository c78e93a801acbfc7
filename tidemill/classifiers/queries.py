"""Queries that run the classifier jobs on the ``articles``, ``word_vectors`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.classifiers import labelled_vectors, names, retraining, sentiment
from tidemill.corpus.tokens import read_texts
from tidemill.folders import create_scratch_folder
from tidemill.sources.tables import read_table, read_tables


def softmax_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the most probable label of every vector with a regularised softmax classifier."""
    return labelled_vectors.classify_vectors(
        read_table(spark, tables, "embeddings"), create_scratch_folder(spark, "softmax")
    )


def window_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each labelled token with the concatenated vectors of its five-word window."""
    labelled = names.filter_labelled_texts(
        read_texts(spark, tables, "token_labels"),
        create_scratch_folder(spark, "misfits"),
    )
    return names.build_window_features(
        labelled, read_table(spark, tables, "word_vectors")
    )


def window_name_tagger(spark: SparkSession, tables: str) -> DataFrame:
    """Tag every token of every article as a person, a company, a place or a non-entity."""
    texts = read_texts(spark, tables, "token_labels")
    output = create_scratch_folder(spark, "tagger")
    return names.train_and_tag(texts, read_table(spark, tables, "word_vectors"), output)


def sentiment_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Train a bag-of-words model on labelled articles and predict every article's probability of being positive."""
    return sentiment.classify_sentiment(
        read_table(spark, tables, "articles"), create_scratch_folder(spark, "sentiment")
    )


def extrinsic_vector_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare sentiment classification accuracy across word vector variants."""
    return sentiment.compare_vector_variants(
        *read_tables(spark, tables, "articles", "word_vectors")
    )


def word_vectors_retrained(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word vectors after fine-tuning them jointly with the sentiment classifier."""
    inputs = read_tables(spark, tables, "articles", "word_vectors")
    return retraining.fine_tune_vectors(
        *inputs, create_scratch_folder(spark, "retrained-vectors")
    )

"""Commands that train word vectors and classifiers on the TABLES folder and save them with their reports."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tidemill.classifiers import labelled_vectors, names, retraining
from tidemill.classifiers.sentiment import classify_sentiment
from tidemill.corpus.tokens import read_texts
from tidemill.corpus.vocabulary import MIN_OCCURRENCES
from tidemill.sinks.tables import publish
from tidemill.sources.tables import read_table, read_tables
from tidemill.training.comparison import compare_methods
from tidemill.training.descent import DescentConfig
from tidemill.training.embeddings import DIMENSIONS, Trainer
from tidemill.training.full_softmax import STEP_SIZE, STEPS, improve_vectors
from tidemill.training.senses import train_sense_vectors


def word_vectors(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    method: Literal[
        "skip-gram", "bag-of-words", "glove", "global-context"
    ] = "skip-gram",
    dimensions: int = DIMENSIONS,
    min_occurrences: int = MIN_OCCURRENCES,
    passes: int = DescentConfig.passes,
    seed: int = DescentConfig.seed,
) -> DataFrame:
    """Train word vectors on the articles, and publish them with the loss per epoch."""
    trainer = Trainer(
        dimensions, min_occurrences, DescentConfig(passes=passes, seed=seed)
    )
    training_methods = {
        "skip-gram": trainer.skip_gram,
        "bag-of-words": trainer.bag_of_words,
        "glove": trainer.glove,
        "global-context": trainer.global_context,
    }
    return training_methods[method](read_texts(spark, tables), output)


def sense_vectors(
    spark: SparkSession, tables: str, output: str, *, passes: int = DescentConfig.passes
) -> DataFrame:
    """Disambiguate word senses by context and train one vector per sense."""
    trainer = Trainer(descent=DescentConfig(passes=passes))
    return train_sense_vectors(
        read_texts(spark, tables),
        read_table(spark, tables, "word_vectors"),
        output,
        trainer,
    )


def improve(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    steps: int = STEPS,
    step_size: float = STEP_SIZE,
) -> DataFrame:
    """Refine the pretrained word vectors with full-batch gradient descent on the exact skip-gram loss."""
    pretrained_vectors = read_table(spark, tables, "word_vectors")
    return improve_vectors(
        read_texts(spark, tables), pretrained_vectors, output, steps, step_size
    )


def softmax(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    width: int = labelled_vectors.EMBEDDING_DIM,
    penalty: float = labelled_vectors.REG_PARAM,
) -> DataFrame:
    """Fit a softmax classifier on the labelled embeddings and predict a label for each."""
    return labelled_vectors.classify_vectors(
        read_table(spark, tables, "embeddings"), output, width, penalty
    )


def tag_names(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Train a named entity tagger for people, companies and places, and publish the tag of every token."""
    texts = read_texts(spark, tables, "token_labels")
    pretrained_vectors = read_table(spark, tables, "word_vectors")
    return publish(
        names.train_and_tag(texts, pretrained_vectors, output), f"{output}/tags"
    )


def sentiment(
    spark: SparkSession, tables: str, output: str, *, hashed_words: int | None = None
) -> DataFrame:
    """Train a sentiment classifier and label every article as positive or negative.

    The number of features is derived from the training vocabulary unless set by --hashed-words.
    """
    return classify_sentiment(
        read_table(spark, tables, "articles"), output, hashed_words
    )


def retrain(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    mobility: float = retraining.VECTOR_SHIFT_SCALE,
) -> DataFrame:
    """Fine-tune the pretrained word vectors jointly with the sentiment classifier, and report the improvement."""
    return retraining.fine_tune_vectors(
        *read_tables(spark, tables, "articles", "word_vectors"), output, mobility
    )


def compare(
    spark: SparkSession, tables: str, output: str, *, passes: int = DescentConfig.passes
) -> DataFrame:
    """Train SVD, skip-gram and GloVe vectors, and evaluate them on analogy and sentiment tasks."""
    inputs = read_tables(spark, tables, "articles", "word_vectors")
    return compare_methods(
        *inputs, output, Trainer(descent=DescentConfig(passes=passes))
    )

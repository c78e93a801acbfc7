"""Joint fine-tuning of word vectors and the downstream sentiment classifier.

The classifier is linear in an article's mean vector, so the loss gradient for every word vector is
parallel to the classifier's weight vector, and fine-tuning reduces to learning one scalar shift per
word. The weights and shifts are fitted jointly as one convex model: a logistic regression on the mean
vector and on each word's normalised TF-IDF weight in that mean.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.classifiers.sentiment import VECTOR_REG_PARAM, VectorEvaluationTask
from tidemill.corpus.tokens import tokenize
from tidemill.corpus.vocabulary import count_words, compute_word_statistics
from tidemill.functions.vectors import to_double_array
from tidemill.operators.logistic import Logistic
from tidemill.plans.broadcasts import check_broadcast_size, row_bytes
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe

# Per-word TF-IDF features are small, so shifts are regularised less than classifier weights, by this factor squared.
VECTOR_SHIFT_SCALE = 8.0


def _fit_shifts(
    train_df: DataFrame, vocabulary: DataFrame, shift_scale: float
) -> tuple[DataFrame, list[float]]:
    """Return the fitted ``shift`` of each vocabulary word, and the vector that raises the classifier's logit by one."""
    spark = train_df.sparkSession
    vocabulary = vocabulary.select("word", "idf")
    check_broadcast_size(
        spark,
        vocabulary.agg(F.sum(row_bytes(vocabulary.schema))).first()[0],
        "a shift for every used word",
    )
    words, idfs = zip(*sorted(vocabulary.collect()))
    stages = [
        CountVectorizerModel.from_vocabulary(list(words), "tokens", "counts"),
        ElementwiseProduct(
            scalingVec=np.array(idfs), inputCol="counts", outputCol="weighted"
        ),
        Normalizer(p=1.0, inputCol="weighted", outputCol="shares"),
        ElementwiseProduct(
            scalingVec=np.full(len(words), shift_scale),
            inputCol="shares",
            outputCol="levers",
        ),
        VectorAssembler(inputCols=["mean", "levers"], outputCol="features"),
    ]
    examples = PipelineModel(stages).transform(
        train_df.withColumn("mean", array_to_vector(F.col("vector")))
    )
    classifier = Logistic.fit(
        examples.selectExpr("features", "sentiment AS label"),
        VECTOR_REG_PARAM,
        tolerance=1e-4,
    )
    weights, shift_coefs = np.split(
        classifier.model.coefficients.toArray(), [-len(words)]
    )
    shifts = create_small_dataframe(
        spark,
        zip(words, (shift_scale * shift_coefs).tolist()),
        "word string, shift double",
    )
    return shifts, (weights / (weights @ weights or 1)).tolist()


def fine_tune_vectors(
    articles: DataFrame,
    word_vectors: DataFrame,
    output: str,
    shift_scale: float = VECTOR_SHIFT_SCALE,
) -> DataFrame:
    """Return each word's ``train_occurrences`` and fine-tuned ``vector``; words unseen in training are unchanged.

    Publishes these ``vectors``, saves their ``classifier``, and publishes a ``report`` of the test
    accuracy with frozen and with fine-tuned vectors.
    """
    spark = articles.sparkSession
    texts = tokenize(articles)
    frozen_task = VectorEvaluationTask(
        articles, word_vectors, to_double_array("in_vec")
    )
    train_df = materialize(
        texts.join(frozen_task.rows.filter(~F.col("held_out")), "article_id")
    )
    word_counts = count_words(train_df).toDF("word", "train_occurrences")
    vectors_with_counts = word_vectors.join(word_counts, "word", "left").fillna(
        {"train_occurrences": 0}
    )
    lookup = materialize(
        vectors_with_counts.select(
            "word", "train_occurrences", to_double_array("in_vec").alias("vector")
        )
    )
    if frozen_task.has_both_labels:
        vocabulary = lookup.filter(F.col("train_occurrences") > 0).join(
            compute_word_statistics(texts), "word"
        )
        shifts, direction = _fit_shifts(train_df, vocabulary, shift_scale)
        shifted_vector = F.zip_with(
            "vector",
            F.lit(direction),
            lambda x, dx: x + dx * F.coalesce("shift", F.lit(0.0)),
        )
        lookup = (
            lookup.join(shifts, "word", "left")
            .withColumn("vector", shifted_vector)
            .drop("shift")
        )

    vectors = publish(lookup, f"{output}/vectors")
    fine_tuned_task = VectorEvaluationTask(articles, vectors, F.col("vector"))
    classifier = fine_tuned_task.fit()
    classifier.save(spark, f"{output}/classifier")
    report = {
        "frozen": frozen_task.accuracy(),
        "retrained": fine_tuned_task.accuracy(classifier=classifier),
    }
    publish(
        create_small_dataframe(
            spark, report.items(), "vectors string, accuracy double"
        ),
        f"{output}/report",
    )
    return vectors

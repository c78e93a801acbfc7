"""Binary sentiment classification of articles using bag-of-words features or word vectors."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.tokens import tokenize
from tidemill.functions.splits import is_held_out
from tidemill.functions.vectors import add, to_double_array, get_vector_dimension
from tidemill.operators.logistic import Logistic
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import map_concurrently
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe
from tidemill.vectors.contexts import document_vectors

FEATURES_PER_WORD = 8
WORD_REG_PARAM = 0.005
VECTOR_REG_PARAM = 0.0005


def _is_labelled() -> Column:
    return F.col("sentiment").isin(0, 1)


def _predicted_label() -> Column:
    return (F.col("positive_probability") > 0.5).cast("int")


def _accuracy() -> Column:
    return F.avg((_predicted_label() == F.col("sentiment")).cast("double")).alias(
        "accuracy"
    )


def _tokenize_case_folded(articles: DataFrame) -> DataFrame:
    # Upper-case first to fold characters such as the sharp s, which lower-casing alone does not normalise.
    return tokenize(articles.withColumn("body", F.upper("body")), "sentiment")


def choose_num_features(articles: DataFrame) -> int:
    """Return a power of two far enough above the vocabulary size to keep hash collisions rare."""
    words = _tokenize_case_folded(articles).select(
        F.explode_outer("tokens").alias("word")
    )
    return (
        1
        << (
            FEATURES_PER_WORD * words.agg(F.approx_count_distinct("word")).first()[0]
        ).bit_length()
    )


def build_word_presence_features(articles: DataFrame, num_features: int) -> DataFrame:
    """Hash each article's words into a binary ``features`` vector of size ``num_features``."""
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="tokens", outputCol="features"
    )
    return hashing_tf.transform(_tokenize_case_folded(articles)).drop("tokens")


def classify_sentiment(
    articles: DataFrame, output: str, num_features: int | None = None
) -> DataFrame:
    """Train on 80% of the labelled articles and classify all articles.

    By default, ``num_features`` is derived from the training vocabulary size. Saves the ``model`` and
    publishes the ``predictions`` and a ``report`` of held-out accuracy.
    """
    held_out = is_held_out("article_id")
    train_articles = articles.filter(_is_labelled() & ~held_out)
    num_features = num_features or choose_num_features(train_articles)
    train_df = build_word_presence_features(train_articles, num_features)
    examples = train_df.select("features", F.col("sentiment").alias("label"))
    model = Logistic.fit_sparse(
        examples, num_features, WORD_REG_PARAM, iterations=30, tolerance=1e-3
    )
    model.save(articles.sparkSession, f"{output}/model")

    features_df = build_word_presence_features(articles, num_features).withColumn(
        "held_out", held_out
    )
    scored = model.predict(features_df, "positive_probability")
    predictions = publish(
        scored.withColumn("predicted", _predicted_label()), f"{output}/predictions"
    )
    test_predictions = predictions.filter(_is_labelled() & F.col("held_out"))
    publish(
        test_predictions.agg(F.count("*").alias("articles"), _accuracy()),
        f"{output}/report",
    )
    return predictions


class VectorEvaluationTask:
    """Sentiment task for evaluating word vectors. Materializes labelled articles with a mean ``vector`` as ``rows``."""

    def __init__(self, articles: DataFrame, word_vectors: DataFrame, vector: Column):
        article_vectors = document_vectors(
            tokenize(articles), word_vectors, vector
        ).dropna(subset="vector")
        held_out = is_held_out("article_id").alias("held_out")
        labels = articles.filter(_is_labelled()).select(
            "article_id", "sentiment", held_out
        )
        self.rows = materialize(article_vectors.join(labels, "article_id"))
        self.train_rows, self.test_rows, positive_count = self.rows.selectExpr(
            "count_if(NOT held_out)",
            "count_if(held_out)",
            "count_if(NOT held_out AND sentiment = 1)",
        ).first()
        self.has_both_labels = 0 < positive_count < self.train_rows

    def _examples(self, features: Column | str) -> DataFrame:
        examples = self.rows.select("held_out", "sentiment", features).toDF(
            "held_out", "sentiment", "features"
        )
        return examples.withColumn("label", F.col("sentiment"))

    def fit(self, features: Column | str = "vector") -> Logistic:
        """Fit a classifier on the training set, or return one without a model if either class is missing."""
        train_df = self._examples(features).filter(~F.col("held_out"))
        return (
            Logistic.fit(train_df, VECTOR_REG_PARAM)
            if self.has_both_labels
            else Logistic(None)
        )

    def accuracy(
        self, features: Column | str = "vector", classifier: Logistic | None = None
    ) -> float | None:
        """Return the test accuracy, or ``None`` if the test set is empty or the training set lacks a class."""
        if not self.test_rows or not self.has_both_labels:
            return None
        test_df = self._examples(features).filter("held_out")
        return (
            (classifier or self.fit(features))
            .predict(test_df, "positive_probability")
            .agg(_accuracy())
            .first()[0]
        )


def compare_vector_variants(articles: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Compare the same classifier's accuracy on input, output, summed and concatenated vectors (extrinsic evaluation).

    A weighted mean is linear, so one pass over the concatenated vectors yields all four variants.
    """
    dim = get_vector_dimension(word_vectors, "in_vec")
    task = VectorEvaluationTask(
        articles,
        word_vectors,
        F.concat(to_double_array("in_vec"), to_double_array("out_vec")),
    )
    in_vec = F.slice("vector", 1, dim)
    out_vec = F.slice("vector", dim + 1, dim)
    variants = {
        "in": in_vec,
        "out": out_vec,
        "sum": add(in_vec, out_vec),
        "concat": F.col("vector"),
    }
    scores = dict(
        zip(
            variants,
            map_concurrently(articles.sparkSession, task.accuracy, variants.values()),
        )
    )
    report = [
        (
            variant,
            task.train_rows,
            task.test_rows,
            score,
            None if score is None else score - scores["in"],
        )
        for variant, score in scores.items()
    ]
    schema = "variant string, train_rows bigint, test_rows bigint, accuracy double, gain double"
    return create_small_dataframe(articles.sparkSession, report, schema)

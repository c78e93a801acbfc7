"""Compare the library's SVD, skip-gram and GloVe word vectors on the same analogy and sentiment tasks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.classifiers.sentiment import VectorEvaluationTask
from tidemill.corpus.tokens import tokenize
from tidemill.plans.parallelism import map_concurrently
from tidemill.sinks.tables import publish
from tidemill.sources.tables import create_small_dataframe
from tidemill.training.embeddings import Trainer
from tidemill.vectors.decomposition import svd_word_vectors
from tidemill.vectors.similarity import accuracy_per_relation, evaluate_analogies


def compare_methods(
    articles: DataFrame, dictionary: DataFrame, output: str, trainer: Trainer
) -> DataFrame:
    """Return the analogy accuracy and the mean rank of the expected word for each ``method`` and relation.

    Each method's ``vectors`` and ``answers`` are written to its own directory. The ``sentiment`` table holds
    each method's accuracy with the same classifier. ``dictionary`` supplies only the analogy questions.
    """
    methods = {
        "svd": svd_word_vectors,
        "skipgram": trainer.skip_gram,
        "glove": trainer.glove,
    }
    rank_aggs = F.count("place").alias("ranked"), F.avg("place").alias("mean_rank")

    def evaluate_method(method: str) -> tuple[DataFrame, float | None]:
        vectors = methods[method](tokenize(articles), f"{output}/{method}")
        answers = publish(
            evaluate_analogies(dictionary, vectors), f"{output}/{method}/answers"
        )
        report = accuracy_per_relation(dictionary, answers, *rank_aggs).fillna(
            {"ranked": 0}
        )
        task = VectorEvaluationTask(articles, vectors, F.col("vector"))
        return report.select(F.lit(method).alias("method"), "*"), task.accuracy()

    spark = articles.sparkSession
    reports, accuracies = zip(*map_concurrently(spark, evaluate_method, methods))
    publish(
        create_small_dataframe(
            spark, zip(methods, accuracies), "method string, accuracy double"
        ),
        f"{output}/sentiment",
    )
    return publish(reduce(DataFrame.unionByName, reports), f"{output}/analogies")

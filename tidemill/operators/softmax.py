"""Regularised softmax regression over labels of any type, fitted by MLlib."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.vectors import get_vector_dimension
from tidemill.plans.lineage import cached
from tidemill.plans.parallelism import max_useful_tasks
from tidemill.sinks.tables import publish, read_published
from tidemill.sources.tables import create_small_dataframe

MAX_LABELS = 10_000


def label_index(label_col: str, labels: Sequence) -> Column:
    """Build the ``label`` column MLlib expects: each label's index in ``labels``, with the class count as metadata."""
    index = (F.array_position(F.lit(list(labels)), F.col(label_col)) - 1).cast("double")
    return index.alias(
        "label",
        metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}},
    )


@dataclass(frozen=True)
class Softmax:
    """A softmax model with a weight vector and an intercept per label. Without labels, it makes no predictions."""

    labels: list
    weights: np.ndarray
    intercepts: np.ndarray
    label_type: str

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features_col: str,
        label_col: str,
        penalty: float,
        iterations: int,
        tolerance: float,
    ) -> "Softmax":
        """Minimise the mean log loss plus ``penalty`` times the sum of squared weights, on unscaled inputs."""
        label_type = train_df.schema[label_col].dataType.simpleString()
        estimator = LogisticRegression(
            family="multinomial",
            regParam=2 * penalty,
            standardization=False,
            maxIter=iterations,
            tol=tolerance,
        )
        with cached(train_df.select(features_col, label_col)) as df:
            counts = dict(df.groupBy(label_col).count().take(MAX_LABELS + 1))
            labels = sorted(counts)
            if len(labels) > MAX_LABELS:
                raise ValueError(
                    f"{label_col} has more than {MAX_LABELS} values, too many for a softmax"
                )
            if len(labels) < 2:
                weights = np.zeros(
                    (len(labels), get_vector_dimension(train_df, features_col))
                )
                return cls(labels, weights, np.zeros(len(labels)), label_type)
            indexed = df.select(
                array_to_vector(F.col(features_col)).alias("features"),
                label_index(label_col, labels),
            )
            model = estimator.fit(
                indexed.coalesce(max_useful_tasks(sum(counts.values())))
            )
        return cls(
            labels,
            model.coefficientMatrix.toArray(),
            model.interceptVector.toArray(),
            label_type,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each row of ``features``. Intended for use inside tasks."""
        logits = features @ self.weights.T + self.intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as a table with one row per label."""
        rows = zip(self.labels, self.weights.tolist(), self.intercepts.tolist())
        publish(
            create_small_dataframe(
                spark,
                rows,
                f"label {self.label_type}, weights array<double>, intercept double",
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Softmax":
        model_df = read_published(spark, path)
        rows = sorted(model_df.collect())
        weights = np.array([row.weights for row in rows])
        intercepts = np.array([row.intercept for row in rows])
        return cls(
            [row.label for row in rows],
            weights,
            intercepts,
            model_df.schema["label"].dataType.simpleString(),
        )

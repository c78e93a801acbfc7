"""Frequency baseline, confidence-based routing and evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.cars.messages import ACCEPTED
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize

CONFIDENCE_THRESHOLD = 0.8
WAREHOUSE = "warehouse"
REVIEW = "review"
SET_ASIDE = "set_aside"
THRESHOLD_PERCENTS = range(0, 100, 10)


class FrequencyBaseline:
    """Predicts the most frequent car model among training listings with the same brand, engine size and seat count."""

    KEY = ("brand", "engine_cc", "seats")

    def __init__(self, training: DataFrame):
        model_counts = training.groupBy(*self.KEY, "car_model").count()
        most_frequent = F.min(F.struct(-F.col("count"), "car_model"))["car_model"]
        self._table = materialize(
            model_counts.groupBy(*self.KEY).agg(
                most_frequent.alias("predicted_model"),
                F.max("count").alias("agreeing"),
                F.sum("count").alias("alike"),
            )
        )

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add ``predicted_model`` and ``confidence``, its share of matching listings (``agreeing`` / ``alike``)."""
        predictions = join_lookup(cars, self._table, self.KEY, "left")
        return predictions.withColumn("confidence", F.col("agreeing") / F.col("alike"))


def is_covered(threshold: float = CONFIDENCE_THRESHOLD) -> Column:
    """True if a prediction's confidence exceeds the threshold, so it needs no review."""
    return F.coalesce(F.col("confidence") > threshold, F.lit(False))


def route(predictions: DataFrame, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Add each request's ``route``: ``set_aside`` if not accepted, ``warehouse`` if covered, otherwise ``review``."""
    destination = F.when(F.col("status") != ACCEPTED, SET_ASIDE).when(
        is_covered(threshold), WAREHOUSE
    )
    return predictions.withColumn("route", destination.otherwise(REVIEW))


def compute_coverage_by_threshold(
    predictions: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute coverage and accuracy of baseline predictions at each threshold, using exact integer comparisons.

    All thresholds are computed in a single aggregation to avoid duplicating rows per threshold.
    """

    def build_counts_sql(percent: int) -> str:
        covered = f"agreeing * 100 > alike * {percent}"
        return (
            f"struct({percent} AS threshold_pct, count(*) AS total, count_if({covered}) AS covered, "
            f"count_if({covered} AND predicted_model = car_model) AS correct)"
        )

    totals = predictions.selectExpr(
        f"array({', '.join(map(build_counts_sql, percents))}) AS thresholds"
    )
    return totals.select(F.inline("thresholds")).withColumns(
        {
            "coverage": F.try_divide("covered", "total"),
            "accuracy": F.try_divide("correct", "covered"),
        }
    )


def build_accuracy_report(
    predictions: DataFrame, group_col: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Compute overall accuracy, coverage at the threshold, and accuracy of covered predictions per group."""
    correct = F.col("predicted_model") == F.col("car_model")
    covered = is_covered(threshold)
    return predictions.groupBy(group_col).agg(
        F.count("*").alias("listings"),
        (F.count_if(correct) / F.count("*")).alias("accuracy"),
        (F.count_if(covered) / F.count("*")).alias("coverage"),
        F.try_divide(F.count_if(correct & covered), F.count_if(covered)).alias(
            "covered_accuracy"
        ),
    )

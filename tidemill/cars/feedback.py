"""Feedback loop that improves coverage by adding reviews and confident predictions to the training data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.cars import scoring
from tidemill.cars.forests import BrandForests
from tidemill.cars.listings import FEATURES, is_reviewed
from tidemill.functions.splits import is_held_out
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import KeyedTable, keep_latest_by, publish

_COLUMNS = ["listing", "brand", "car_model", *FEATURES, "origin"]
_SCHEMA = ", ".join(
    f"{name} {'int' if name in FEATURES else 'string'}" for name in _COLUMNS
)
_MESSAGE_ORDER = ["received_at", "message_id"]


class TrainingTable:
    """Training data with one labelled row per listing and an ``origin`` of ``source``, ``review`` or ``predicted``.

    Holds the facts from the last merge and the latest prediction per listing. Facts take precedence over
    predictions, so the contents match a full rebuild regardless of earlier or repeated merges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._facts = KeyedTable(spark, f"{path}/facts", _SCHEMA, ["listing"])
        schema = f"{_SCHEMA}, received_at timestamp_ntz, message_id bigint"
        keep_latest = keep_latest_by(*_MESSAGE_ORDER)
        self._predictions = KeyedTable(
            spark, f"{path}/predictions", schema, ["listing"], keep_latest
        )

    def _current_facts(self) -> DataFrame:
        return self._facts.read().filter(F.col("origin").isNotNull())

    def merge_listings(self, labelled: DataFrame) -> None:
        """Upsert changed rows from a full snapshot of labelled listings, writing tombstones for missing listings."""
        snapshot = labelled.withColumn(
            "origin", F.when(is_reviewed(), "review").otherwise("source")
        )
        new, old = (
            df.select("listing", F.struct(*_COLUMNS[1:]).alias(name))
            for name, df in (("new", snapshot), ("old", self._current_facts()))
        )
        changed = new.join(old, "listing", "full").filter(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        self._facts.upsert(changed.select("listing", "new.*"))

    def merge_predictions(self, routed: DataFrame) -> None:
        """Upsert predictions that were routed to the warehouse and have a non-null listing key."""
        confident = routed.filter(
            (F.col("route") == scoring.WAREHOUSE) & F.col("listing").isNotNull()
        )
        label_columns = {
            "origin": F.lit("predicted"),
            "car_model": F.col("predicted_model"),
        }
        self._predictions.upsert(confident.withColumns(label_columns))

    def read(self) -> DataFrame:
        facts = self._current_facts()
        return facts.unionByName(
            self._predictions.read()
            .drop(*_MESSAGE_ORDER)
            .join(facts, "listing", "left_anti")
        )


def evaluate_retraining(labelled: DataFrame, output: str) -> DataFrame:
    """Score half of the reviewed listings ``before`` and ``after`` adding the other half to the training set.

    Publishes the predictions, a ``report`` per stage, and the retrained forests as ``models``.
    """
    labelled = materialize(labelled)
    held_out = is_reviewed() & is_held_out("fact_id", one_in=2)
    test_set = labelled.filter(held_out).select(
        "listing", "brand", "car_model", *FEATURES
    )
    stages = {
        "before": BrandForests.train(labelled.filter(~is_reviewed())),
        "after": BrandForests.train(labelled.filter(~held_out)),
    }
    stages["after"].save(labelled.sparkSession, f"{output}/models")
    per_stage = (
        forests.predict(test_set).withColumn("stage", F.lit(stage))
        for stage, forests in stages.items()
    )
    predictions = reduce(DataFrame.unionByName, per_stage).select(
        "listing",
        "stage",
        "brand",
        "car_model",
        "predicted_model",
        "confidence",
        scoring.is_covered().alias("covered"),
    )
    predictions = publish(predictions, f"{output}/predictions")
    publish(scoring.build_accuracy_report(predictions, "stage"), f"{output}/report")
    return predictions

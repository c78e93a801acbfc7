"""One random forest per brand, because a single model over all brands would have too many classes."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from uuid import uuid4

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemill.cars.listings import FEATURES
from tidemill.cars.scoring import build_accuracy_report
from tidemill.folders import Folder, find_latest_version, written_aside
from tidemill.functions.splits import is_held_out
from tidemill.operators.softmax import label_index
from tidemill.plans.broadcasts import broadcast_limit
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import (
    map_concurrently,
    run_concurrently,
    max_useful_tasks,
)
from tidemill.sinks.tables import publish, read_published
from tidemill.sources.tables import create_small_dataframe

FOREST_SETTINGS = {
    "numTrees": 20,
    "maxDepth": 8,
    "featureSubsetStrategy": "4",
    "impurity": "entropy",
    "seed": 7,
}
CATALOG_SCHEMA = "brand string, labels array<string>, listings bigint, checksum decimal(38, 0), folder string"

_NODE_BYTES = 128
_PREDICTION_TYPE = (
    "struct<chances: array<double>, labels: array<string>, learned_from: bigint>"
)


def _feature_vector() -> Column:
    return array_to_vector(F.array(*FEATURES).cast("array<double>")).alias("features")


class BrandPartitionedCars:
    """Cars materialized and partitioned by brand, so each brand's job scans only its own partition.

    The partition key is a hash because distinct brand names do not always map to distinct paths.
    """

    def __init__(self, cars: DataFrame):
        self._stored = materialize(
            cars.withColumn("brand_hash", F.xxhash64("brand")),
            partition_by=["brand_hash"],
        )
        self.all = self._stored.drop("brand_hash")

    def of(self, brand: str) -> DataFrame:
        partition = self._stored.filter(F.col("brand_hash") == F.xxhash64(F.lit(brand)))
        return partition.filter(F.col("brand") == brand).drop("brand_hash")


@dataclass(frozen=True)
class BrandForest:
    """A fitted forest and its catalog entry. ``listings`` (row count) and ``checksum`` identify its training data."""

    brand: str
    labels: list[str]
    listings: int
    checksum: Decimal
    folder: str
    model: RandomForestClassificationModel

    def size(self) -> int:
        return self.model.totalNumNodes * (_NODE_BYTES + 8 * len(self.labels))


def _score(cars: DataFrame, forests: Sequence[BrandForest]) -> DataFrame:
    """Score cars in a single projection. Each forest is a CASE branch, so it runs only on its own brand's rows."""
    df = cars
    prediction = F.when(F.lit(False), F.lit(None).cast(_PREDICTION_TYPE))
    for index, forest in enumerate(forests):
        model = forest.model
        probability_col = f"chances_{index}"
        output_params = {
            model.probabilityCol: probability_col,
            model.rawPredictionCol: "",
            model.predictionCol: "",
        }
        df = model.transform(df.select("*", _feature_vector()), output_params).drop(
            "features"
        )
        result = F.struct(
            vector_to_array(F.col(probability_col)),
            F.lit(forest.labels),
            F.lit(forest.listings),
        )
        prediction = prediction.when(
            F.col("brand") == forest.brand, result.cast(_PREDICTION_TYPE)
        )
    scored = df.select(*cars.columns, F.inline(F.array(prediction)))
    confidence = F.array_max("chances")
    predicted_label = F.element_at(
        "labels", F.array_position("chances", confidence).cast("int")
    )
    prediction_columns = [
        predicted_label.alias("predicted_model"),
        confidence.alias("confidence"),
        "learned_from",
    ]
    return scored.select(*cars.columns, *prediction_columns)


@dataclass(frozen=True)
class BrandForests:
    """A collection of per-brand forests. Each is fitted by a distributed job, so a large brand uses many tasks."""

    forests: list[BrandForest]

    @classmethod
    def train(
        cls, training: DataFrame, cached: Sequence[BrandForest] = (), **settings
    ) -> "BrandForests":
        """Train forests to predict ``car_model`` from the six features; ``settings`` override ``FOREST_SETTINGS``.

        A ``cached`` forest is reused if its brand's training data is unchanged.
        """
        columns = ["car_model", *FEATURES]
        partitioned = BrandPartitionedCars(training.select("brand", *columns))
        catalog = partitioned.all.groupBy("brand").agg(
            F.sort_array(F.collect_set("car_model")).alias("labels"),
            F.count("*").alias("listings"),
            F.sum(F.xxhash64(*columns).cast("decimal(20, 0)")).alias("checksum"),
        )
        cached_by_fingerprint = {
            (forest.brand, forest.listings, forest.checksum): forest
            for forest in cached
        }

        def fit_forest(entry: Row) -> BrandForest:
            if cached_forest := cached_by_fingerprint.get(
                (entry.brand, entry.listings, entry.checksum)
            ):
                return cached_forest
            examples = partitioned.of(entry.brand).coalesce(
                max_useful_tasks(entry.listings)
            )
            examples = examples.select(
                _feature_vector(), label_index("car_model", entry.labels)
            )
            model = RandomForestClassifier(**{**FOREST_SETTINGS, **settings}).fit(
                examples
            )
            return BrandForest(*entry, f"forests/{uuid4().hex}", model)

        largest_first = sorted(catalog.collect(), key=lambda entry: -entry.listings)
        return cls(map_concurrently(training.sparkSession, fit_forest, largest_first))

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add ``predicted_model``, ``confidence`` and ``learned_from`` to cars that have all features.

        The columns are null for brands without a forest. If the combined model size is within the broadcast
        limit, all brands are scored in one pass. Otherwise each brand is scored in a separate job.
        """
        spark = cars.sparkSession
        if sum(forest.size() for forest in self.forests) <= broadcast_limit(spark):
            return _score(cars, self.forests)
        partitioned = BrandPartitionedCars(cars)
        has_forest = F.coalesce(
            F.col("brand").isin([forest.brand for forest in self.forests]), F.lit(False)
        )
        scored = map_concurrently(
            spark,
            lambda f: materialize(_score(partitioned.of(f.brand), [f])),
            self.forests,
        )
        return reduce(
            DataFrame.unionByName,
            scored,
            _score(partitioned.all.filter(~has_forest), []),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save new forests first, then publish the catalog that makes them visible to :meth:`load`."""
        unsaved = [
            forest
            for forest in self.forests
            if not Folder(spark, f"{path}/{forest.folder}").exists()
        ]

        def save_forest(forest: BrandForest) -> None:
            with written_aside(spark, path, forest.folder) as staging_path:
                forest.model.save(staging_path)

        map_concurrently(spark, save_forest, unsaved)
        publish(
            create_small_dataframe(spark, map(vars, self.forests), CATALOG_SCHEMA),
            f"{path}/catalog",
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, cached: Sequence[BrandForest] = ()
    ) -> "BrandForests":
        """Load the forests in the latest catalog, reusing any that are already ``cached``."""
        cached_by_folder = {forest.folder: forest for forest in cached}

        def load_forest(entry: Row) -> BrandForest:
            if entry.folder in cached_by_folder:
                return cached_by_folder[entry.folder]
            return BrandForest(
                *entry, RandomForestClassificationModel.load(f"{path}/{entry.folder}")
            )

        return cls(
            map_concurrently(
                spark, load_forest, read_published(spark, f"{path}/catalog").collect()
            )
        )


class PublishedForests:
    """Hot-reloads the forests published at a path, so a stream picks up models retrained by another job."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._version, self._held = None, BrandForests([])

    def is_empty(self) -> bool:
        return find_latest_version(self._spark, f"{self._path}/catalog") is None

    def current(self) -> BrandForests:
        """Return the latest forests. Costs only a directory listing unless a new version has been published."""
        if (
            version := find_latest_version(self._spark, f"{self._path}/catalog")
        ) != self._version:
            self._version, self._held = version, BrandForests.load(
                self._spark, self._path, self._held.forests
            )
        return self._held

    def predict(self, cars: DataFrame) -> DataFrame:
        return self.current().predict(cars)

    def retrain(self, training: DataFrame) -> None:
        """Retrain brands whose training data has changed, then publish all forests as a single version."""
        retrained = BrandForests.train(training, self.current().forests)
        retrained.save(self._spark, self._path)
        self._held = retrained


def train_and_test(training: DataFrame, output: str) -> DataFrame:
    """Train on 80% of the training listings and return predictions for the held-out 20%.

    Saves the forests as ``models`` and publishes the accuracy per brand as ``report``.
    """
    training = materialize(
        training.select("listing", "fact_id", "brand", "car_model", *FEATURES)
    )
    spark = training.sparkSession
    held_out = is_held_out("fact_id")
    forests = BrandForests.train(training.filter(~held_out))
    predictions, _ = run_concurrently(
        spark,
        lambda: materialize(forests.predict(training.filter(held_out))),
        lambda: forests.save(spark, f"{output}/models"),
    )
    publish(build_accuracy_report(predictions, "brand"), f"{output}/report")
    return predictions.select(
        "listing", "brand", "car_model", "predicted_model", "confidence"
    )

"""Regularised logistic regression using MLlib, with a fallback prediction for empty training data."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tidemill.folders import VERSION, Folder, find_latest_version, written_aside
from tidemill.functions.matrices import to_numpy
from tidemill.plans.broadcasts import check_broadcast_size
from tidemill.plans.lineage import cached
from tidemill.plans.parallelism import max_useful_tasks


def _with_vectors(df: DataFrame) -> DataFrame:
    if isinstance(df.schema["features"].dataType, ArrayType):
        return df.withColumn("features", array_to_vector(F.col("features")))
    return df


def _select_features(df: DataFrame, used_indices: np.ndarray) -> DataFrame:
    """Restrict the sparse ``features`` to the sorted ``used_indices``, reindexing them from 0."""
    indices_bc = df.sparkSession.sparkContext.broadcast(used_indices)
    size = max(len(used_indices), 1)

    def reindex_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            type_tags, _, indices, values = batch["features"].flatten()
            old_indices = to_numpy(indices.flatten())
            new_indices = np.searchsorted(indices_bc.value, old_indices).astype(
                np.int32
            )
            mask = (
                np.searchsorted(indices_bc.value, old_indices, side="right")
                > new_indices
            )
            old_offsets = np.cumulative_sum(
                to_numpy(indices.value_lengths()), include_initial=True
            )
            offsets = np.cumulative_sum(mask, dtype=np.int32, include_initial=True)[
                old_offsets
            ]
            lists = [
                pa.ListArray.from_arrays(offsets, arr[mask])
                for arr in (new_indices, to_numpy(values.flatten()))
            ]
            struct_type = batch["features"].type
            sizes = np.full(len(batch), size, np.int32)
            vectors = pa.StructArray.from_arrays(
                [type_tags, sizes, *lists], struct_type.names
            ).cast(struct_type)
            yield batch.set_column(
                batch.schema.get_field_index("features"), "features", vectors
            )

    return df.mapInArrow(reindex_batches, df.schema)


@dataclass(frozen=True)
class NarrowedModel:
    """A model for sparse vectors of size ``numFeatures``, fitted on only the ``used`` feature indices."""

    spark: SparkSession
    fitted: LogisticRegressionModel
    used: np.ndarray
    numFeatures: int

    def transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(_select_features(df, self.used))

    def save(self, path: str) -> None:
        self.fitted.save(f"{path}/fitted")
        index_table = pa.table({"size": [self.numFeatures], "used": [self.used]})
        self.spark.createDataFrame(index_table).write.parquet(f"{path}/places")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NarrowedModel":
        (size,), (indices,) = spark.read.parquet(f"{path}/places").toArrow().columns
        return cls(
            spark,
            LogisticRegressionModel.load(f"{path}/fitted"),
            to_numpy(indices.values),
            size.as_py(),
        )


@dataclass(frozen=True)
class Logistic:
    """Binary logistic regression on a ``features`` column of arrays or MLlib vectors."""

    model: LogisticRegressionModel | NarrowedModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        penalty: float,
        iterations: int = 200,
        tolerance: float = 1e-6,
    ) -> "Logistic":
        """Minimise the mean log loss plus ``penalty`` times the sum of squared weights, on unscaled inputs.

        ``train_df`` must have a ``label`` column of 0 or 1, and may have a ``weight`` column.
        """
        estimator = LogisticRegression(
            family="binomial",
            regParam=2 * penalty,
            standardization=False,
            maxIter=iterations,
            tol=tolerance,
        )
        if "weight" in train_df.columns:
            estimator.setWeightCol("weight")
        with cached(train_df):
            count = train_df.count()
            return cls(
                estimator.fit(_with_vectors(train_df.coalesce(max_useful_tasks(count))))
                if count
                else None
            )

    @classmethod
    def fit_sparse(
        cls, train_df: DataFrame, num_features: int, penalty: float, **options
    ) -> "Logistic":
        """Like :meth:`fit`, for sparse vectors where most features never occur in the training data.

        MLlib collects a dense gradient in every iteration. The weight of an unused feature stays 0, so
        these features are dropped and only the used ones need to fit within the broadcast limit.
        """
        spark = train_df.sparkSession
        with cached(train_df):
            indices_df = train_df.select(
                F.explode(F.unwrap_udt("features")["indices"]).alias("place")
            ).distinct()
            count = indices_df.count()
            check_broadcast_size(spark, 8 * count, f"a model of {count} features")
            used_indices = np.sort(to_numpy(indices_df.toArrow()["place"]))
            model = cls.fit(
                _select_features(train_df, used_indices), penalty, **options
            ).model
        return cls(model and NarrowedModel(spark, model, used_indices, num_features))

    def predict(self, df: DataFrame, name: str) -> DataFrame:
        """Replace ``features`` with a column ``name`` holding the probability of label 1, or 0.5 without a model."""
        if self.model is None:
            return df.drop("features").withColumn(name, F.lit(0.5))
        probability = vector_to_array(F.col("probability"))[1].alias(name)
        return self.model.transform(_with_vectors(df)).select(
            *df.drop("features").columns, probability
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        version = max(Folder(spark, path).numbered(VERSION), default=-1) + 1
        with written_aside(spark, path, f"{VERSION}={version}") as staging_path:
            Folder(spark, staging_path).create()
            if self.model:
                self.model.save(f"{staging_path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Logistic":
        latest_path = find_latest_version(spark, path)
        if latest_path is None:
            raise FileNotFoundError(f"no model has been saved at {path}")
        model_dir = Folder(spark, f"{latest_path}/model")
        if Folder(spark, f"{model_dir.path}/places").exists():
            return cls(NarrowedModel.load(spark, model_dir.path))
        return cls(
            LogisticRegressionModel.load(model_dir.path) if model_dir.exists() else None
        )

"""A softmax classifier on labelled vectors."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_matrix, to_numpy
from tidemill.functions.splits import is_held_out
from tidemill.operators.softmax import Softmax
from tidemill.sinks.tables import publish

EMBEDDING_DIM = 64
REG_PARAM = 0.005


def _classify(df: DataFrame, model: Softmax, dim: int) -> DataFrame:
    """Replace ``embedding`` with the ``predicted`` label, its ``probability``, and the true label's probability."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array(model.labels, pa.int32())
        for batch in batches:
            probs = model.probabilities(to_matrix(batch["embedding"], dim))
            label_indices = to_numpy(pc.index_in(batch["label"], labels).fill_null(-1))
            predictions = {
                "predicted": labels.take(probs.argmax(axis=1)),
                "probability": probs.max(axis=1),
                "label_probability": pa.array(
                    probs[range(len(label_indices)), label_indices],
                    mask=label_indices < 0,
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("vec_id", "label", "held_out")}
                | predictions
            )

    prediction_types = {
        "predicted": "int",
        "probability": "double",
        "label_probability": "double",
    }
    null_predictions = df.drop("embedding").withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in prediction_types.items()}
    )
    return (
        df.mapInArrow(predict, null_predictions.schema)
        if model.labels
        else null_predictions
    )


def classify_vectors(
    embeddings: DataFrame,
    output: str,
    dim: int = EMBEDDING_DIM,
    reg_param: float = REG_PARAM,
) -> DataFrame:
    """Train on 80% of the labelled vectors and predict a label for every finite vector of length ``dim``.

    Publishes the ``model``, the ``predictions`` and a ``report`` of held-out accuracy and log loss.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    held_out = (is_held_out("vec_id") | F.col("label").isNull()).alias("held_out")
    valid_df = embeddings.filter((F.size("embedding") == dim) & is_finite).select(
        "vec_id", "label", held_out, "embedding"
    )
    model = Softmax.fit(
        valid_df.filter(~F.col("held_out")),
        "embedding",
        "label",
        reg_param,
        iterations=500,
        tolerance=1e-6,
    )
    model.save(valid_df.sparkSession, f"{output}/model")

    predictions = publish(_classify(valid_df, model, dim), f"{output}/predictions")
    report = predictions.filter(F.col("held_out") & F.col("label").isNotNull()).agg(
        F.count("*").alias("vectors"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log("label_probability")).alias("loss"),
    )
    publish(report, f"{output}/report")
    return predictions.drop("label_probability")

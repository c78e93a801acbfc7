"""Fitted Q iteration: learn a Q function of screen and action that generalizes to unseen states."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.matrices import to_matrix, to_numpy
from tidemill.functions.splits import is_held_out
from tidemill.games.returns import DISCOUNT
from tidemill.games.transitions import FRAME_KEY, build_transitions
from tidemill.operators.partials import sum_partials
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import publish, read_published
from tidemill.sources.tables import create_small_dataframe

NUM_ACTIONS = 4
SCREEN_WIDTH = 4
POLYNOMIAL_DEGREE = 3
NUM_ITERATIONS = 8
RIDGE_PENALTY = 1e-3

# Each polynomial term is a list of indices of the screen components to multiply.
POLYNOMIAL_TERMS = [
    list(term)
    for degree in range(POLYNOMIAL_DEGREE + 1)
    for term in combinations_with_replacement(range(SCREEN_WIDTH), degree)
]

# Screens are clipped to this many standard deviations because a cubic diverges outside the training range.
SCREEN_RANGE = 4.0


@dataclass(frozen=True)
class QFunction:
    """A Q function approximated by one cubic polynomial of the standardized screen per action."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def terms(self, screens: np.ndarray) -> np.ndarray:
        standardized = np.clip(
            (screens - self.centre) / self.scale, -SCREEN_RANGE, SCREEN_RANGE
        )
        return np.array(
            [standardized.T[term].prod(axis=0) for term in POLYNOMIAL_TERMS]
        ).T

    def values(self, screens: np.ndarray) -> np.ndarray:
        """Compute Q values per screen and action, summing in a fixed order so identical screens get identical values."""
        return sum(
            np.outer(weights, term)
            for weights, term in zip(self.weights.T, self.terms(screens).T)
        ).T

    def apply(self, transitions: DataFrame) -> DataFrame:
        """Predict the ``q_value`` of each transition's action and the ``best_action`` for its screen.

        Actions outside the range 0 to 3 are never fitted and keep the initial Q value of 0.
        """

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                q_values = self.values(to_matrix(batch["screen"], SCREEN_WIDTH))
                action_mask = to_numpy(batch["action_no"])[:, None] == np.arange(
                    NUM_ACTIONS
                )
                batch = batch.drop_columns("screen").append_column(
                    "q_value", pa.array((q_values * action_mask).sum(axis=1))
                )
                yield batch.append_column(
                    "best_action", pa.array(q_values.argmax(axis=1), pa.int32())
                )

        schema = "episode_id bigint, frame_no int, action_no int, q_value double, best_action int"
        return transitions.select(*FRAME_KEY, "action_no", "screen").mapInArrow(
            predict_batches, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.centre.tolist(), self.scale.tolist(), self.weights.tolist())
        schema = (
            "centre array<double>, scale array<double>, weights array<array<double>>"
        )
        publish(create_small_dataframe(spark, [row], schema), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QFunction":
        return cls(*map(np.array, read_published(spark, path).first()))


def _compute_moments(
    batch: pa.RecordBatch, previous_model: QFunction, discount: float
) -> np.ndarray:
    """Compute the weighted Gram matrix of the polynomial terms and the target for each action."""
    non_terminal = to_numpy(batch["next_screen"].is_valid())
    target = to_numpy(batch["reward"]).astype(np.float64)
    next_screens = to_matrix(batch["next_screen"].drop_null(), SCREEN_WIDTH)
    target[non_terminal] += discount * previous_model.values(next_screens).max(axis=1)
    augmented = np.column_stack(
        [previous_model.terms(to_matrix(batch["screen"], SCREEN_WIDTH)), target]
    )
    weighted = augmented * to_numpy(batch["count"])[:, None]
    actions = to_numpy(batch["action_no"])
    return np.stack(
        [
            weighted[actions == action].T @ augmented[actions == action]
            for action in range(NUM_ACTIONS)
        ]
    )


def _solve_ridge(moments: np.ndarray) -> tuple[np.ndarray, float]:
    """Solve a ridge regression per action and return the weights and the overall RMSE."""
    counts = np.maximum(moments[:, 0, 0], 1)
    ridge = (1 + RIDGE_PENALTY * counts)[:, None, None] * np.eye(len(POLYNOMIAL_TERMS))
    weights = np.linalg.solve(moments[:, :-1, :-1] + ridge, moments[:, :-1, -1:])[
        :, :, 0
    ]
    residual_coeffs = np.column_stack([weights, -np.ones(NUM_ACTIONS)])
    squared_error = np.einsum("ai,aij,aj->", residual_coeffs, moments, residual_coeffs)
    return weights, float(np.sqrt(max(squared_error, 0) / counts.sum()))


def fit_q_function(
    transitions: DataFrame, iterations: int = NUM_ITERATIONS, discount: float = DISCOUNT
) -> tuple[QFunction, list[float]]:
    """Iteratively fit Q to the reward plus the previous model's discounted maximum Q for the next screen.

    Duplicate transitions are first aggregated into weighted examples. Each iteration is a single pass in which
    tasks reduce their rows to fixed-size normal equations. Returns the model and each iteration's RMSE.
    """
    examples = materialize(
        transitions.groupBy("screen", "action_no", "reward", "next_screen").count()
    )
    components = [F.col("screen")[i] for i in range(SCREEN_WIDTH)]
    means, stddevs = examples.agg(
        F.array(*map(F.avg, components)), F.array(*map(F.stddev_pop, components))
    ).first()
    model = QFunction(
        np.array([mean or 0.0 for mean in means]),
        np.array([stddev or 1.0 for stddev in stddevs]),
        np.zeros((NUM_ACTIONS, len(POLYNOMIAL_TERMS))),
    )
    zero_moments = np.zeros(
        (NUM_ACTIONS, len(POLYNOMIAL_TERMS) + 1, len(POLYNOMIAL_TERMS) + 1)
    )
    rmse_history = []
    for _ in range(iterations):
        weights, rmse = _solve_ridge(
            sum_partials(
                examples,
                lambda batch: _compute_moments(batch, model, discount),
                zero_moments,
            )
        )
        model = replace(model, weights=weights)
        rmse_history.append(rmse)
    return model, rmse_history


def train_and_evaluate(frames: DataFrame, output: str) -> DataFrame:
    """Train on 80% of the episodes and score the transitions of the held-out episodes.

    Saves the ``model`` and publishes each iteration's RMSE as ``report``.
    """
    spark = frames.sparkSession
    transitions = materialize(build_transitions(frames, "screen"))
    held_out = is_held_out("episode_id")
    model, rmse_history = fit_q_function(transitions.filter(~held_out))
    model.save(spark, f"{output}/model")
    publish(
        create_small_dataframe(
            spark, enumerate(rmse_history, 1), "iteration int, rms_error double"
        ),
        f"{output}/report",
    )
    return model.apply(transitions.filter(held_out))

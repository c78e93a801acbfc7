"""Distributed gradient descent whose result does not depend on how the examples are partitioned into blocks.

The examples are split into a few mini-batches. All blocks of a mini-batch compute gradients at the same
weights, the gradients are summed per word, and a single optimiser applies the update. Summing is invariant
to the number of blocks, whereas averaging independently trained blocks learns less as their number grows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np

from tidemill.functions.matrices import hashed_uniforms, sum_rows_by
from tidemill.operators.weights import Block, Blocks, Weights
from tidemill.plans.lineage import IterationMaterializer
from tidemill.training.objectives import Arrays, Step

Objective = Callable[[Arrays, np.ndarray, np.random.Generator], Iterator[Step]]

INIT_RANGE = 0.1
MOMENTUM = 0.5
SCALE_DECAY = 0.5

_STEPS_PER_ACCUMULATION = 16


@dataclass(frozen=True)
class DescentConfig:
    """Optimiser settings. Runs up to ``passes`` epochs, stopping early if the relative loss change is within ``tolerance``."""

    passes: int = 4
    parts: int = 3
    rate: float = 0.15
    tolerance: float = 1e-4
    seed: int = 0

    def minimise(
        self,
        objective: Objective,
        minibatches: Sequence[Blocks],
        num_rows: int,
        width: int,
    ) -> tuple[Weights, list[float]]:
        """Train randomly initialised ``num_rows`` x ``width`` weights; return them with the mean loss per epoch.

        Uses Adam with one second moment per row, so rare and frequent words get similarly sized updates. Each
        state row holds the weights, momentum, second moment, and its share of the mini-batch loss and example count.
        """
        state = Weights.generate(
            minibatches[0].spark,
            num_rows,
            partial(_init_state, width, self.seed),
            2 * width + 3,
        )
        materializer = IterationMaterializer()
        losses = []
        updates = 0

        def extract_weights(rows: np.ndarray) -> np.ndarray:
            return rows[:, :width]

        while len(losses) < self.passes and not self._has_settled(losses):
            totals = np.zeros(2)
            for blocks in minibatches:
                updates += 1
                kernel = partial(
                    _compute_block_gradient, objective, [self.seed, updates]
                )
                # Gradients are computed in single precision, so cast the weights to float32 before transferring them.
                gradient = (
                    state.map(extract_weights)
                    .map(np.float32)
                    .sweep(blocks, kernel, width + 2)
                )
                rate = self.rate * min(
                    1.0, 2 - 2 * (updates - 1) / (self.passes * len(minibatches))
                )
                state = state.map(
                    partial(_apply_update, rate, updates), gradient
                ).stored(materializer)
                totals += state.total(lambda rows: rows[:, -2:].sum(axis=0))
            losses.append(float(totals[0] / totals[1]) if totals[1] else 0.0)
        return state.map(extract_weights), losses

    def _has_settled(self, losses: list[float]) -> bool:
        return (
            len(losses) > 1
            and abs(losses[-2] - losses[-1]) <= self.tolerance * losses[-2]
        )


def _init_state(width: int, seed: int, ids: np.ndarray) -> np.ndarray:
    return np.pad(
        INIT_RANGE * hashed_uniforms(ids, width, seed), [(0, 0), (0, width + 3)]
    )


def _compute_block_gradient(
    objective: Objective, seed: list[int], block: Block, rows: np.ndarray
) -> np.ndarray:
    """Return each row's summed gradient, followed by an equal share of the block's loss and example count."""
    weights = np.pad(rows, [(0, 1), (0, 0)]).astype(np.float32)
    gradient = np.zeros(weights.shape)
    totals = np.zeros(2)
    steps = objective(
        block.arrays, weights, np.random.default_rng([*seed, block.number])
    )
    for chunk in batched(steps, _STEPS_PER_ACCUMULATION):
        unique_rows, inverse = np.unique(
            np.concatenate([step.rows for step in chunk]), return_inverse=True
        )
        gradient[unique_rows] += sum_rows_by(
            inverse, np.concatenate([step.gradient for step in chunk]), len(unique_rows)
        )
        totals += np.sum([(step.loss, step.examples) for step in chunk], axis=0)
    return np.hstack([gradient[:-1], np.tile(totals / len(rows), (len(rows), 1))])


def _apply_update(
    rate: float, updates: int, state: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    gradient, (weights, momentum) = sums[:, :-2], np.hsplit(state[:, :-3], 2)
    momentum = MOMENTUM * momentum + (1 - MOMENTUM) * gradient
    second_moment = SCALE_DECAY * state[:, -3:-2] + (1 - SCALE_DECAY) * np.mean(
        gradient**2, axis=1, keepdims=True
    )
    direction = (
        momentum
        / (1 - MOMENTUM**updates)
        / np.sqrt(second_moment / (1 - SCALE_DECAY**updates) + 1e-12)
    )
    return np.hstack(
        [weights - rate * direction, momentum, second_moment, sums[:, -2:]]
    )

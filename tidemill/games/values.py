"""Value iteration on the empirical model from logged gameplay. States and values stay distributed throughout."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.games.returns import DISCOUNT
from tidemill.games.transitions import STATE_ACTION_KEY, FRAME_KEY, count_outcomes
from tidemill.operators.joins import SaltedRows, join_lookup
from tidemill.plans.lineage import IterationMaterializer, materialize
from tidemill.plans.parallelism import loop_partitions, without_adaptive_execution
from tidemill.session import move_to
from tidemill.sinks.tables import publish_all
from tidemill.sources.tables import create_small_dataframe

NUM_UPDATES = 10
UPDATES_PER_PLAN = 10
POLICY_TOLERANCE = 0.04


class ValueIteration:
    """Estimates state values by repeated Bellman updates, starting from 0.

    :attr:`values` has one row per state with an outgoing transition: ``state_value``, ``last_change``,
    ``best_action`` and ``tried_actions``. All other states, including the terminal state, have value 0.

    Within a query plan, the outcomes are shuffled by next state once. Each update leaves its values
    partitioned by state, which is the next update's join key, so only partial sums are shuffled.
    """

    def __init__(self, transitions: DataFrame, discount: float = DISCOUNT):
        self.discount, self.updates = discount, 0
        self.values = create_small_dataframe(
            transitions.sparkSession, [], "state_id bigint, state_value double"
        )
        outcomes = materialize(count_outcomes(transitions))
        self._partitions = loop_partitions(transitions.sparkSession, outcomes.count())
        self._outcomes = SaltedRows(outcomes, ["next_state_id"], self._partitions)
        self._stored = IterationMaterializer()

    def _update(self, values: DataFrame) -> DataFrame:
        next_state_values = values.selectExpr(
            "state_id AS next_state_id", "state_value AS next_value"
        )
        return_expr = f"total_reward + {self.discount!r}D * transitions * coalesce(next_value, 0D)"
        return (
            self._outcomes.join(next_state_values.hint("shuffle_hash"), "left")
            .groupBy(*STATE_ACTION_KEY)
            .agg(F.expr(f"sum({return_expr}) / sum(transitions) AS worth"))
            .groupBy("state_id")
            .agg(
                F.max("worth").alias("state_value"),
                F.max_by("action_no", "worth").alias("best_action"),
                F.count("*").cast("int").alias("tried_actions"),
            )
        )

    def advance(self, num_updates: int) -> DataFrame:
        """Apply more updates and return the values. Lineage is truncated every ``UPDATES_PER_PLAN`` updates."""
        for num_completed in range(0, num_updates, UPDATES_PER_PLAN):
            current = self.values
            for _ in range(min(UPDATES_PER_PLAN, num_updates - num_completed)):
                previous, current = current, self._update(current)
            previous_values = previous.selectExpr(
                "state_id", "state_value AS earlier"
            ).hint("shuffle_hash")
            delta = F.col("state_value") - F.coalesce("earlier", F.lit(0.0))
            with_delta = (
                current.join(previous_values, "state_id", "left")
                .withColumn("last_change", delta)
                .drop("earlier")
            )
            materialized = self._stored.advance(
                without_adaptive_execution(with_delta, self._partitions)
            )
            self.values = move_to(with_delta.sparkSession, materialized)
        self.updates += num_updates
        return self.values

    def settle(self, tolerance: float) -> float:
        """Iterate until every value is provably within ``tolerance`` of the optimum, and return the error bound.

        If an update changes no value by more than d, the error is at most d * discount / (1 - discount).
        The observed convergence rate of this bound determines how many updates to run next.
        """
        error_bound, num_updates = math.inf, NUM_UPDATES
        while error_bound > tolerance:
            max_delta = (
                self.advance(num_updates).agg(F.max(F.abs("last_change"))).first()[0]
                or 0.0
            )
            error_bound, previous_bound = (
                max_delta * self.discount / (1 - self.discount),
                error_bound,
            )
            if error_bound > tolerance and previous_bound < math.inf:
                convergence_rate = min(
                    (error_bound / previous_bound) ** (1 / num_updates), self.discount
                )
                num_updates = math.ceil(
                    math.log(tolerance / error_bound) / math.log(convergence_rate)
                )
        return error_bound


def find_policy(
    transitions: DataFrame, output: str, tolerance: float = POLICY_TOLERANCE
) -> DataFrame:
    """Publish the best action per state as ``policy``, and the update count and error bound as ``report``."""
    solver = ValueIteration(transitions)
    error_bound = solver.settle(tolerance)
    report = create_small_dataframe(
        transitions.sparkSession,
        [(solver.updates, error_bound)],
        "updates int, error_bound double",
    )
    policy = solver.values.select(
        "state_id", "tried_actions", "best_action", "state_value"
    )
    return publish_all(output, report=report, policy=policy)["policy"]


def compute_bellman_targets(
    transitions: DataFrame, values: DataFrame, discount: float = DISCOUNT
) -> DataFrame:
    """Label each transition with its reward plus the discounted value of its next state."""
    next_state_values = values.select(
        F.col("state_id").alias("next_state_id"), "state_value"
    )
    target = F.col("reward") + discount * F.coalesce("state_value", F.lit(0.0))
    return join_lookup(transitions, next_state_values, "next_state_id", "left").select(
        *FRAME_KEY, *STATE_ACTION_KEY, target.alias("target")
    )

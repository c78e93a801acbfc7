"""Fact counts and average price per date and brand, merged from a historical batch view and a recent speed view.

The batch view stores its cut-off, and the speed view aggregates by commit hour. Queries read only
the speed view's hours at or after that cut-off. Publishing a batch view therefore moves facts between
the views atomically, and the stream does not need to track later cut-offs.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import hour_start, utc_time
from tidemill.operators.copies import deduplicate_stream
from tidemill.sinks.tables import SnapshotTable
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import force_evaluation, for_each_batch

_GROUP_KEY = ["fact_date", "brand"]
_METRIC_COLUMNS = ["facts", "priced", "price_sum"]
_TOTALS_SCHEMA = (
    "fact_date date, brand string, facts bigint, priced bigint, price_sum bigint"
)
_FACT_INPUT_COLUMNS = ["fact_id", "changed_at", "committed_at", "brand", "price"]

# Triggers write speed view versions at multiples of this, and pruning uses the versions in
# between, so the stream and a batch run never write the same version.
_VERSIONS_PER_TRIGGER = 1000


def _aggregate_facts(facts: DataFrame, *extra_keys: Column) -> DataFrame:
    return facts.groupBy(
        F.col("changed_at").cast("date").alias("fact_date"), "brand", *extra_keys
    ).agg(
        F.count("*").alias("facts"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
    )


class BatchView:
    """Aggregated totals of the facts committed before a cut-off."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(
            spark, path, f"{_TOTALS_SCHEMA}, cut_off timestamp_ntz"
        )

    def publish(self, facts: DataFrame, cut_off: str) -> None:
        """Recompute the view and publish it with its cut-off. The stored facts must be complete up to that time.

        After the first run, the cut-off can only move forward, and only to an hour boundary.
        """
        new_cut_off = datetime.fromisoformat(cut_off)
        if self._table.version() >= 0 and new_cut_off != (
            previous_cut_off := self.read()[1]
        ):
            if new_cut_off < previous_cut_off or new_cut_off != new_cut_off.replace(
                minute=0, second=0, microsecond=0
            ):
                raise ValueError(
                    f"a new cut-off must be a full hour after {previous_cut_off}"
                )
        totals = _aggregate_facts(
            facts.filter(F.col("committed_at") < utc_time(cut_off))
            .select(*_FACT_INPUT_COLUMNS)
            .distinct()
        )
        cut_off_row = facts.sparkSession.range(1, numPartitions=1).select(
            utc_time(cut_off).alias("cut_off")
        )
        self._table.publish(totals.unionByName(cut_off_row, allowMissingColumns=True))

    def read(self) -> tuple[DataFrame, datetime]:
        """Return the latest totals and their cut-off, which is ``datetime.min`` before the first run."""
        snapshot = self._table.read()
        cut_off = snapshot.agg(F.max("cut_off")).first()[0] or datetime.min
        return snapshot.filter(F.col("cut_off").isNull()).drop("cut_off"), cut_off


class SpeedView:
    """Aggregated totals of streamed facts, grouped by ``since``: the later of the commit hour and the first cut-off."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._table = SnapshotTable(
            spark, f"{path}/totals", f"{_TOTALS_SCHEMA}, since timestamp_ntz"
        )
        self.read = self._table.read

    def start(self, facts: DataFrame, first_cut_off: str, **options) -> StreamJob:
        """Start a stream that deduplicates and aggregates the facts committed at or after the first cut-off."""
        recent_facts = facts.filter(
            F.col("committed_at") >= utc_time(first_cut_off)
        ).select(*_FACT_INPUT_COLUMNS)
        since = F.greatest(
            hour_start(F.col("committed_at")), utc_time(first_cut_off)
        ).alias("since")

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            grouped = (
                self.read()
                .unionByName(_aggregate_facts(batch_df, since))
                .groupBy(*_GROUP_KEY, "since")
            )
            totals = grouped.agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
            if not self._table.publish(totals, batch_id * _VERSIONS_PER_TRIGGER):
                force_evaluation(batch_df)

        return StreamJob(
            for_each_batch(
                deduplicate_stream(recent_facts, "fact_id"),
                merge_batch,
                self._path,
                **options,
            ),
            self.read,
        )

    def drop_before(self, cut_off: str) -> None:
        """Prune totals covered by the batch view. Results are unaffected, so losing a race with a trigger is safe."""
        version = self._table.version()
        if (version + 1) % _VERSIONS_PER_TRIGGER:
            self._table.publish(
                self.read(version).filter(F.col("since") >= utc_time(cut_off)),
                version + 1,
            )


def advance_cut_off(
    facts: DataFrame, cut_off: str, batch_view: BatchView, speed_view: SpeedView
) -> None:
    """Advance the cut-off while the stream is running. Retries and interruptions do not affect the totals."""
    batch_view.publish(facts, cut_off)
    speed_view.drop_before(cut_off)


def merged_totals(batch_view: BatchView, speed_view: SpeedView) -> DataFrame:
    """Return per-view and total fact counts and the average price per date and brand, reading only the two views."""
    # Read the speed view first so it covers everything missing from the batch view, even while the cut-off advances.
    speed_snapshot, (batch_totals, cut_off) = speed_view.read(), batch_view.read()
    speed_totals = speed_snapshot.filter(
        F.col("since") >= utc_time(str(cut_off))
    ).withColumn("speed_facts", F.col("facts"))
    combined = batch_totals.withColumn("batch_facts", F.col("facts")).unionByName(
        speed_totals, allowMissingColumns=True
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("batch_facts", "speed_facts", "facts")
    ]
    return combined.groupBy(*_GROUP_KEY).agg(
        *counts, F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price")
    )

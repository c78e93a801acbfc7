"""Streaming jobs over the ad delivery log, which contains late and duplicate events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import (
    duration_micros,
    epoch_micros,
    hour_start,
    to_instant,
)
from tidemill.operators.copies import deduplicate_stream, deduplicate_within_chunks
from tidemill.plans.lineage import cached
from tidemill.sinks.tables import SnapshotTable, SplitTables
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import (
    accumulate_deduplicated,
    append_to_files,
    force_evaluation,
    for_each_batch,
)

FILES_PER_DATE = 8
REACH_RELATIVE_ERROR = 0.02
ATTRIBUTION_WINDOW_SECONDS = 3600
ATTRIBUTION_WATERMARK_DELAY = "2 days"
ATTRIBUTION_SALT_BUCKETS = 4


def is_view() -> Column:
    return F.col("kind") == "view"


def is_click() -> Column:
    return F.col("kind") == "click"


def count_views_and_clicks() -> list[Column]:
    """Return aggregate expressions that count ``views`` and ``clicks``."""
    return [
        F.count_if(is_view()).alias("views"),
        F.count_if(is_click()).alias("clicks"),
    ]


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns of stored events, one row per event id. Partial deduplication runs before the shuffle."""
    return events.select("event_id", *columns).distinct()


def start_event_store(
    events: DataFrame, output: str, files_per_date: int = FILES_PER_DATE, **options
) -> StreamJob:
    """Append deduplicated events to the ``events`` folder, partitioned by ``event_date``.

    ``files_per_date`` caps both the files added to a partition per trigger and the tasks that write to it.
    """
    deduplicated = deduplicate_stream(events, "event_id").withColumn(
        "event_date", F.col("occurred_at").cast("date")
    )
    repartitioned = deduplicated.repartition(
        "event_date", F.pmod(F.hash("event_id"), F.lit(files_per_date))
    )
    return append_to_files(
        repartitioned, output, partition_by=["event_date"], folder="events", **options
    )


def _aggregate_hourly(events: DataFrame) -> DataFrame:
    return events.groupBy(
        "campaign_id", hour_start(F.col("occurred_at")).alias("hour_start")
    ).agg(*count_views_and_clicks())


def start_hourly_stats(events: DataFrame, output: str, **options) -> StreamJob:
    """Maintain views, clicks and click rate per campaign and hour. Late events update the hour they occurred in."""
    campaign_events = events.filter(
        (is_view() | is_click()) & F.col("campaign_id").isNotNull()
    )
    campaign_events = campaign_events.select(
        "event_id", "occurred_at", "campaign_id", "kind"
    )
    job = accumulate_deduplicated(
        campaign_events,
        "event_id",
        _aggregate_hourly,
        ["campaign_id", "hour_start"],
        output,
        **options,
    )
    return job.viewed_as(
        lambda hourly_stats: hourly_stats.withColumn(
            "click_rate", F.try_divide("clicks", "views")
        )
    )


def estimate_reach(events: DataFrame, rsd: float = REACH_RELATIVE_ERROR) -> DataFrame:
    """Estimate the distinct readers who viewed each campaign, with relative standard deviation ``rsd``.

    The state per campaign is one fixed-size HyperLogLog sketch, unaffected by duplicates or event order.
    """
    views = events.filter(is_view()).dropna(subset=["campaign_id", "reader_id"])
    return views.groupBy("campaign_id").agg(
        F.approx_count_distinct("reader_id", rsd).alias("readers"),
        F.max("occurred_at").alias("last_view_at"),
    )


def attribute_clicks(
    events: DataFrame,
    seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    lateness: str = ATTRIBUTION_WATERMARK_DELAY,
    salts: int = ATTRIBUTION_SALT_BUCKETS,
) -> DataFrame:
    """Join each view to the clicks by the same reader on the same work up to ``seconds`` later.

    State on both sides is evicted by a watermark that trails the latest event by ``lateness``.
    Bot traffic is skewed to one reader and work, so the join key also includes the view's time bucket
    and a salt. Clicks, the smaller side, are replicated across both possible buckets and all salts.
    """

    def prepare_join_side(predicate: Column, prefix: str) -> DataFrame:
        time_col = f"{prefix}_at"
        filtered = events.filter(predicate).dropna(subset=["reader_id", "claim_id"])
        projected = filtered.select(
            F.col("event_id").alias(f"{prefix}_id"),
            "reader_id",
            "claim_id",
            to_instant(F.col("occurred_at")).alias(time_col),
        )
        deduplicated = (
            deduplicate_within_chunks(projected)
            .withWatermark(time_col, lateness)
            .dropDuplicates([f"{prefix}_id", time_col])
        )
        return deduplicated.withColumn(
            "period", F.floor(F.unix_seconds(time_col) / seconds)
        )

    views = prepare_join_side(is_view(), "view").withColumn(
        "salt", F.pmod(F.hash("view_id"), F.lit(salts))
    )
    clicks = (
        prepare_join_side(is_click(), "click")
        .withColumn("period", F.explode(F.array(F.col("period") - 1, "period")))
        .withColumn("salt", F.explode(F.lit(list(range(salts)))))
    )
    pairs = views.join(clicks, ["reader_id", "claim_id", "period", "salt"]).filter(
        f"click_at >= view_at AND click_at <= view_at + INTERVAL {seconds} SECONDS"
    )
    delay_ms = F.expr("(unix_micros(click_at) - unix_micros(view_at)) DIV 1000").alias(
        "delay_ms"
    )
    return pairs.select("view_id", "click_id", "reader_id", "claim_id", delay_ms)


def start_attribution(
    events: DataFrame,
    output: str,
    seconds: int = ATTRIBUTION_WINDOW_SECONDS,
    lateness: str = ATTRIBUTION_WATERMARK_DELAY,
    salts: int = ATTRIBUTION_SALT_BUCKETS,
    **options,
) -> StreamJob:
    """Append the output of :func:`attribute_clicks` to ``pairs``, and late views and clicks to ``late``.

    An event is late if it is at least ``lateness`` behind the maximum event time of earlier triggers. The
    join's watermark never passes that threshold, so every pair the join misses has an event in ``late``.
    """
    spark = events.sparkSession
    pairs = attribute_clicks(events, seconds, lateness, salts)
    joinable_events = events.filter(is_view() | is_click()).dropna(
        subset=["reader_id", "claim_id"]
    )
    input_events = joinable_events.select(
        "event_id", "kind", "reader_id", "claim_id", "occurred_at"
    )
    sink = SplitTables(
        spark, output, "fate", {"pairs": pairs.schema, "late": input_events.schema}
    )
    max_time_table = SnapshotTable(spark, f"{output}/clock", "newest bigint")
    event_time = epoch_micros(F.col("occurred_at"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max = F.lit(
            max_time_table.read(batch_id - 1).first().newest if batch_id else None
        ).cast("bigint")
        target_table = F.when(F.col("view_id").isNotNull(), "pairs").when(
            event_time <= previous_max - duration_micros(lateness), "late"
        )
        with cached(batch_df):
            sink.append(batch_df.withColumn("fate", target_table), batch_id)
            if not max_time_table.publish(
                batch_df.agg(
                    F.greatest(F.max(event_time), previous_max).alias("newest")
                ),
                batch_id,
            ):
                force_evaluation(batch_df)

    combined = pairs.unionByName(input_events, allowMissingColumns=True)
    return StreamJob(
        for_each_batch(combined, write_batch, output, **options),
        lambda: sink.read("pairs"),
    )

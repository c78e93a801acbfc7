"""Ad marketplace jobs for claims, delivery, billing and ratings, reading from the TABLES folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidemill.ads import billing, claims, delivery, performance, ratings
from tidemill.sinks.tables import publish
from tidemill.sources.tables import read_table, read_tables, stream_table
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.streaming.outputs import publish_snapshots


def _stream_events(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, "ad_events")


def limit_claims(
    spark: SparkSession, tables: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Accept streamed claims from up to three reformers per article, updating decisions when claims arrive late."""
    return claims.start_claim_limit(
        stream_table(spark, tables, "claims"), output, trigger=trigger
    )


def store_events(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    files_per_date: int = delivery.FILES_PER_DATE,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Deduplicate streamed events and append them to a date-partitioned store."""
    return delivery.start_event_store(
        _stream_events(spark, tables), output, files_per_date, trigger=trigger
    )


def hourly_stats(
    spark: SparkSession, tables: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Maintain view counts, click counts and click-through rate per campaign and hour."""
    return delivery.start_hourly_stats(
        _stream_events(spark, tables), output, trigger=trigger
    )


def reach(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    error: float = delivery.REACH_RELATIVE_ERROR,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Maintain an approximate count of distinct readers per campaign."""
    return publish_snapshots(
        delivery.estimate_reach(_stream_events(spark, tables), error),
        output,
        trigger=trigger,
    )


def attribute_clicks(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    seconds: int = delivery.ATTRIBUTION_WINDOW_SECONDS,
    lateness: str = delivery.ATTRIBUTION_WATERMARK_DELAY,
    salts: int = delivery.ATTRIBUTION_SALT_BUCKETS,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Join each view to the clicks that follow it within the attribution window (--seconds).

    Pairs are appended to OUTPUT/pairs, and events delayed by more than --lateness to OUTPUT/late.
    """
    return delivery.start_attribution(
        _stream_events(spark, tables), output, seconds, lateness, salts, trigger=trigger
    )


def balances(
    spark: SparkSession, tables: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Charge each streamed view to its advertiser's balance exactly once."""
    campaigns = read_table(spark, tables, "campaigns")
    return billing.start_balances(
        _stream_events(spark, tables), campaigns, output, trigger=trigger
    )


def settle(
    spark: SparkSession, tables: str, output: str, *, screened: bool = False
) -> DataFrame:
    """Select the published works, bill their views and record the revenue shares in a ledger.

    With --screened, claims that fail a blacklist or standards check are excluded first.
    """
    inputs = read_tables(
        spark, tables, "claims", "articles", "members", "campaigns", "ad_events"
    )
    return (billing.settle_screened if screened else billing.settle)(*inputs, output)


def update_ratings(
    spark: SparkSession, tables: str, last_day: str, output: str
) -> DataFrame:
    """Incrementally update member ratings with unprocessed days, up to the last complete day."""
    events, members, *claims_and_articles = read_tables(
        spark, tables, "ad_events", "members", "claims", "articles"
    )
    unrated_events = ratings.filter_unrated_events(
        events, date.fromisoformat(last_day), output
    )
    return ratings.update_ratings(
        members,
        ratings.compute_daily_performance(unrated_events, *claims_and_articles),
        output,
    )


def predict_clicks(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Train and save a model of each work's click-through rate, and publish its predictions."""
    inputs = read_tables(spark, tables, "claims", "members", "ad_events")
    return publish(
        performance.predict_click_rates(*inputs, f"{output}/model"),
        f"{output}/predictions",
    )

"""Reformer and author ratings, maintained as an exponential moving average of daily ad performance."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.ads.delivery import (
    deduplicate_events,
    is_click,
    is_view,
    count_views_and_clicks,
)
from tidemill.functions.times import utc_time
from tidemill.operators.joins import join_lookup
from tidemill.sinks.tables import SnapshotTable

NEUTRAL_RATING = 5.0
MAX_RATING = 10.0
DAY_WEIGHT = 0.2
RATINGS_SCHEMA = """
    member_id bigint, member_role string, old_rating double, active_days bigint, new_rating double, rated_until date
"""


def compute_daily_performance(
    events: DataFrame, claims: DataFrame, articles: DataFrame
) -> DataFrame:
    """Compute the click rate in percent per member and ``day`` with views, capped at ``MAX_RATING``."""
    unique_events = deduplicate_events(
        events.filter(is_view() | is_click()),
        "claim_id",
        "kind",
        F.col("occurred_at").cast("date").alias("day"),
    )
    daily_counts = unique_events.groupBy("claim_id", "day").agg(
        *count_views_and_clicks()
    )
    works = claims.select("claim_id", "article_id", "reformer_id")
    works = join_lookup(
        works, articles.select("article_id", "author_id"), "article_id", "left"
    )
    member_id = F.explode(
        F.array_distinct(F.array("reformer_id", F.coalesce("author_id", "reformer_id")))
    )
    return (
        daily_counts.join(works, "claim_id")
        .withColumn("member_id", member_id)
        .groupBy("member_id", "day")
        .agg(F.try_divide(100 * F.sum("clicks"), F.sum("views")).alias("percent"))
        .filter(F.col("percent").isNotNull())
        .select(
            "member_id",
            "day",
            F.least("percent", F.lit(MAX_RATING)).alias("performance"),
        )
    )


def filter_unrated_events(events: DataFrame, end_date: date, output: str) -> DataFrame:
    """Return the events after the last rated day through ``end_date``, using filters that push down to the scan."""

    def is_after(day: date) -> Column:
        return F.col("occurred_at") >= utc_time(str(day + timedelta(days=1)))

    rated_until = (
        SnapshotTable(events.sparkSession, output, RATINGS_SCHEMA)
        .read()
        .agg(F.max("rated_until"))
        .first()[0]
    )
    events_to_date = events.filter(~is_after(end_date))
    return (
        events_to_date.filter(is_after(rated_until)) if rated_until else events_to_date
    )


def update_ratings(
    members: DataFrame, daily_performance: DataFrame, output: str
) -> DataFrame:
    """Update each member's stored rating with the daily performance after ``rated_until``, in date order.

    Each day is applied once and never revised, so pass only complete days. The array collected per
    member is bounded by the number of days, regardless of event volume.
    """
    ratings_table = SnapshotTable(members.sparkSession, output, RATINGS_SCHEMA)
    stored_ratings = ratings_table.read().select(
        "member_id", "active_days", "new_rating", "rated_until"
    )
    sorted_days = F.sort_array(F.collect_list(F.struct("day", "performance")))
    member_days = daily_performance.groupBy("member_id").agg(sorted_days.alias("days"))
    initial_ratings = members.select(
        "member_id",
        "member_role",
        F.coalesce("rating", F.lit(NEUTRAL_RATING)).alias("old_rating"),
    )
    joined = initial_ratings.join(stored_ratings, "member_id", "left").join(
        member_days, "member_id", "left"
    )

    rated_until = F.col("rated_until")
    new_days = F.filter(
        F.coalesce("days", F.array()),
        lambda entry: rated_until.isNull() | (entry.day > rated_until),
    )
    smoothed_rating = F.aggregate(
        "days",
        F.coalesce("new_rating", "old_rating"),
        lambda rating, entry: (1 - DAY_WEIGHT) * rating
        + DAY_WEIGHT * entry.performance,
    )
    updated = joined.withColumn("days", new_days).withColumns(
        {
            "new_rating": smoothed_rating,
            "active_days": F.coalesce("active_days", F.lit(0)) + F.size("days"),
            "rated_until": F.coalesce(F.array_max("days.day"), rated_until),
        }
    )
    ratings_table.publish(updated)
    return ratings_table.read()

"""Queries that run the marketplace jobs to completion on members, campaigns, articles, claims and ad events."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemill.ads import billing, claims, delivery, performance, ratings, targeting
from tidemill.folders import create_scratch_folder
from tidemill.sources.replay import StartJob, replay_table
from tidemill.sources.tables import read_table, read_tables, stream_table
from tidemill.streaming.control import NO_IDLE_TRIGGERS
from tidemill.streaming.outputs import publish_snapshots

CAMPAIGN_EVENT_COLUMNS = ["event_id", "campaign_id", "kind", "occurred_at"]


def _replay_events(
    spark: SparkSession, tables: str, start_job: StartJob, *columns: str
) -> DataFrame:
    return replay_table(spark, tables, "ad_events", start_job, "received_at", columns)


def claim_pool(spark: SparkSession, tables: str) -> DataFrame:
    """Return the articles that reformers can still claim, and how many of their three slots are free."""
    return claims.get_open_articles(*read_tables(spark, tables, "articles", "claims"))


def claim_limit_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each claim's final verdict under the three-reformer limit, updated as late claims stream in."""
    start_job = partial(
        claims.start_claim_limit, output=create_scratch_folder(spark, "claim-verdicts")
    )
    verdicts = replay_table(
        spark,
        tables,
        "claims",
        start_job,
        "claim_id",
        [*claims.CLAIMANT_KEY, *claims.CLAIM_ORDER],
    )
    return verdicts.select("claim_id", "article_id", "reformer_id", "verdict", "slot")


def claim_screening(spark: SparkSession, tables: str) -> DataFrame:
    """Screen each claim against the blacklists and eligibility rules of its author and advertiser."""
    return claims.screen_claims(
        *read_tables(spark, tables, "claims", "articles", "members", "campaigns")
    )


def best_work(spark: SparkSession, tables: str) -> DataFrame:
    """Return each article's best work, scored by its reformer's rating, experience and turnaround time."""
    best_works = claims.select_best_works(
        *read_tables(spark, tables, "claims", "members")
    )
    return best_works.select(
        "article_id", "claim_id", "reformer_id", "score", "candidates"
    )


def work_performance_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each work's click rate from past performance and flag the best work per article."""
    inputs = read_tables(spark, tables, "claims", "members", "ad_events")
    return performance.predict_click_rates(
        *inputs, create_scratch_folder(spark, "click-model")
    )


def member_rating_update(spark: SparkSession, tables: str) -> DataFrame:
    """Return each member's rating before and after applying the daily performance of their viewed works."""
    daily_performance = ratings.compute_daily_performance(
        *read_tables(spark, tables, "ad_events", "claims", "articles")
    )
    members = read_table(spark, tables, "members")
    return ratings.update_ratings(
        members, daily_performance, create_scratch_folder(spark, "ratings")
    ).drop("rated_until")


def campaign_eligible_members(spark: SparkSession, tables: str) -> DataFrame:
    """Return the authors and reformers who are eligible for each campaign."""
    return targeting.find_eligible_members(
        *read_tables(spark, tables, "campaigns", "members")
    )


def article_ad_targeting(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ads that best match each article's tags, up to the author's ad limit."""
    return targeting.select_ads(
        *read_tables(spark, tables, "articles", "members", "campaigns")
    )


def ad_event_dedup_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the delivery log into the immutable event store and return the deduplicated events."""
    start_job = partial(
        delivery.start_event_store, output=create_scratch_folder(spark, "event-store")
    )
    return _replay_events(spark, tables, start_job)


def ad_delivery_stats_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate the event stream into views, clicks and click rate per campaign and hour."""
    start_job = partial(
        delivery.start_hourly_stats, output=create_scratch_folder(spark, "hourly-stats")
    )
    return _replay_events(spark, tables, start_job, *CAMPAIGN_EVENT_COLUMNS)


def ad_reach_approx_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct readers that each campaign has reached."""
    reach = delivery.estimate_reach(stream_table(spark, tables, "ad_events"))
    return publish_snapshots(reach, create_scratch_folder(spark, "reach")).finish()


def ad_view_click_join_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Pair each view with the clicks that followed it within an hour, using a stream-stream join."""
    events = stream_table(spark, tables, "ad_events")
    output = create_scratch_folder(spark, "attribution")
    return delivery.start_attribution(
        events, output, settings=NO_IDLE_TRIGGERS
    ).finish()


def advertiser_balance_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return each advertiser's balance after charging each streamed view exactly once."""
    campaigns = read_table(spark, tables, "campaigns")
    output = create_scratch_folder(spark, "balances")
    start_job = partial(billing.start_balances, campaigns=campaigns, output=output)
    return _replay_events(spark, tables, start_job, *CAMPAIGN_EVENT_COLUMNS)


def advertiser_running_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Return each advertiser's running balance after every charged view."""
    return billing.build_statements(
        *read_tables(spark, tables, "ad_events", "campaigns")
    )


def ad_settlement(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily ledger of advertiser charges and payouts for published works."""
    inputs = read_tables(
        spark, tables, "claims", "articles", "members", "campaigns", "ad_events"
    )
    return billing.settle(*inputs, create_scratch_folder(spark, "settlement"))


def ad_screened_settlement(spark: SparkSession, tables: str) -> DataFrame:
    """Return charges and revenue shares per date and work when only claims that pass screening can be published."""
    inputs = read_tables(
        spark, tables, "claims", "articles", "members", "campaigns", "ad_events"
    )
    return billing.settle_screened(
        *inputs, create_scratch_folder(spark, "screened-settlement")
    )

"""Ad view billing and revenue sharing. Amounts are integer micro-dollars, so sums are exact."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.ads.claims import select_best_works, screen_claims
from tidemill.ads.delivery import deduplicate_events, is_view
from tidemill.operators.copies import deduplicate_stream
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import add_running_sum
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import run_concurrently
from tidemill.sinks.tables import SnapshotTable, publish
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import force_evaluation, for_each_batch

MICROS_PER_CENT = 10_000
VIEWS_PER_BID = 1_000
PLATFORM_ID = 0

# Each party's percentage of a charge: the advertiser pays and the others split the revenue.
PARTY_PERCENTS = {"advertiser": -100, "author": 40, "reformer": 30, "platform": 30}


def get_view_prices(campaigns: DataFrame) -> DataFrame:
    """Return the advertiser and price per view for each campaign."""
    charge = F.col("bid_cents").cast("bigint") * (MICROS_PER_CENT // VIEWS_PER_BID)
    return campaigns.select(
        "campaign_id", "advertiser_id", charge.alias("charge_micros")
    )


def sum_deposits(campaigns: DataFrame) -> DataFrame:
    """Sum each advertiser's deposits across all their campaigns."""
    return campaigns.groupBy("advertiser_id").agg(
        (_sum_or_zero("deposit_cents") * MICROS_PER_CENT).alias("deposit_micros")
    )


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _compute_balances(campaigns: DataFrame, charges: DataFrame) -> DataFrame:
    entries = sum_deposits(campaigns).unionByName(charges, allowMissingColumns=True)
    totals = entries.groupBy("advertiser_id").agg(
        *map(_sum_or_zero, ["deposit_micros", "views", "charged_micros"])
    )
    return totals.withColumn(
        "balance_micros", F.col("deposit_micros") - F.col("charged_micros")
    )


def start_balances(
    events: DataFrame, campaigns: DataFrame, output: str, **options
) -> StreamJob:
    """Start a stream that charges each view to its advertiser exactly once, however late duplicates arrive.

    Version 0 of the ``balances`` table holds the deposits. Each micro-batch derives the next version
    from the previous one and its deduplicated views, so retrying a batch is idempotent.
    """
    spark = events.sparkSession
    views = deduplicate_stream(
        events.filter(is_view()).select("event_id", "campaign_id"), "event_id"
    )
    schema = "advertiser_id bigint, deposit_micros bigint, views bigint, charged_micros bigint, balance_micros bigint"
    balances = SnapshotTable(spark, f"{output}/balances", schema)

    def read_charges_as_of(version: int) -> DataFrame:
        return balances.read(version).select("advertiser_id", "views", "charged_micros")

    def apply_charges(batch_df: DataFrame, batch_id: int) -> None:
        if balances.version() > batch_id:
            return force_evaluation(batch_df)
        # Materialize first: if campaigns is empty, the join would skip the batch and leave streaming state uncommitted.
        campaign_views = materialize(
            batch_df.groupBy("campaign_id").agg(F.count("*").alias("views"))
        )
        priced = campaign_views.join(get_view_prices(campaigns), "campaign_id")
        new_charges = priced.select(
            "advertiser_id",
            "views",
            (F.col("views") * F.col("charge_micros")).alias("charged_micros"),
        )
        balances.publish(
            _compute_balances(
                campaigns, read_charges_as_of(batch_id).unionByName(new_charges)
            ),
            batch_id + 1,
        )

    if balances.version() < 0:
        balances.publish(_compute_balances(campaigns, read_charges_as_of(-1)), 0)
    return StreamJob(
        for_each_batch(views, apply_charges, output, **options), balances.read
    )


def build_statements(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return each charged view with its advertiser's running balance, computed in event-time order."""
    views = deduplicate_events(events.filter(is_view()), "campaign_id", "occurred_at")
    charges = join_lookup(views, get_view_prices(campaigns), "campaign_id").drop(
        "campaign_id"
    )
    running_spend = add_running_sum(
        charges,
        "charge_micros",
        ["occurred_at", "event_id"],
        "spent",
        group=["advertiser_id"],
    )
    balance = F.col("deposit_micros") - F.col("spent")
    return join_lookup(running_spend, sum_deposits(campaigns), "advertiser_id").select(
        "event_id",
        "advertiser_id",
        "occurred_at",
        "charge_micros",
        balance.alias("balance_micros"),
        (balance < 0).alias("overdrawn"),
    )


def get_published_works(
    claims: DataFrame, articles: DataFrame, members: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the best works that have a matching article and campaign, with their party IDs and price per view."""
    best_works = select_best_works(claims, members).select(
        "claim_id", "article_id", "reformer_id", "campaign_id"
    )
    works_with_authors = best_works.join(
        articles.select("article_id", "author_id"), "article_id"
    )
    return join_lookup(works_with_authors, get_view_prices(campaigns), "campaign_id")


def count_daily_views(events: DataFrame) -> DataFrame:
    """Return the distinct view ``count`` per ``settle_date`` and work. Pre-aggregating avoids join skew on popular works."""
    views = deduplicate_events(
        events.filter(is_view()),
        F.col("occurred_at").cast("date").alias("settle_date"),
        "claim_id",
    )
    return views.groupBy("settle_date", "claim_id").count()


def compute_view_charges(daily_views: DataFrame, works: DataFrame) -> DataFrame:
    """Join :func:`count_daily_views` output to published works and return ``views``, charges and revenue shares."""
    charges = daily_views.join(works, "claim_id").withColumn(
        "charge_micros", F.col("count") * F.col("charge_micros")
    )
    id_cols = ["article_id", "advertiser_id", "author_id", "reformer_id"]
    shares = [
        _revenue_share(kind).alias(f"{kind}_micros")
        for kind, percent in PARTY_PERCENTS.items()
        if percent > 0
    ]
    return charges.select(
        "settle_date",
        "claim_id",
        *id_cols,
        F.col("count").alias("views"),
        "charge_micros",
        *shares,
    )


def _revenue_share(party_kind: str) -> Column:
    return F.expr(f"charge_micros * {PARTY_PERCENTS[party_kind]} DIV 100")


def build_ledger_entries(charges: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_view_charges` output into each party's debit or credit per date."""
    shares = [
        F.struct(
            F.lit(kind).alias("party_kind"),
            F.col(f"{kind}_id").alias("party_id"),
            _revenue_share(kind).alias("share"),
        )
        for kind in PARTY_PERCENTS
    ]
    return (
        charges.withColumn("platform_id", F.lit(PLATFORM_ID).cast("bigint"))
        .select("settle_date", "views", F.inline(F.array(*shares)))
        .groupBy("settle_date", "party_kind", "party_id")
        .agg(F.sum("views").alias("views"), F.sum("share").alias("amount_micros"))
    )


def check_balanced(ledger: DataFrame) -> None:
    """Raise ``ValueError`` unless the ledger amounts sum to zero for every date."""
    totals = ledger.groupBy("settle_date").agg(F.sum("amount_micros").alias("total"))
    if unbalanced := totals.filter(F.col("total") != 0).first():
        raise ValueError(
            f"the ledger of {unbalanced.settle_date} is off by {unbalanced.total} micro-dollars"
        )


def _run_billing(
    claims: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    output: str,
) -> DataFrame:
    """Publish the ``works`` and ``unbilled`` tables, and return the materialized :func:`compute_view_charges` output."""
    spark = events.sparkSession
    views = events.filter(is_view()).select(
        "event_id", "claim_id", "campaign_id", "occurred_at"
    )
    works, daily_views = run_concurrently(
        spark,
        lambda: publish(
            get_published_works(claims, articles, members, campaigns), f"{output}/works"
        ),
        lambda: materialize(count_daily_views(events)),
    )
    unbilled = join_lookup(
        views, works.select("claim_id"), "claim_id", "left_anti"
    ).distinct()
    charges, _ = run_concurrently(
        spark,
        lambda: materialize(compute_view_charges(daily_views, works)),
        lambda: publish(unbilled, f"{output}/unbilled"),
    )
    return charges


def _publish_ledger(charges: DataFrame, output: str) -> DataFrame:
    ledger = build_ledger_entries(charges)
    check_balanced(ledger)
    return publish(ledger, f"{output}/ledger", partition_by=["settle_date"])


def settle(
    claims: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    output: str,
) -> DataFrame:
    """Publish the ``works`` and ``unbilled`` tables, then publish and return the ``ledger`` if it balances.

    Each run replaces the whole ledger instead of appending to it, so reruns never duplicate payments.
    """
    return _publish_ledger(
        _run_billing(claims, articles, members, campaigns, events, output), output
    )


def settle_screened(
    claims: DataFrame,
    articles: DataFrame,
    members: DataFrame,
    campaigns: DataFrame,
    events: DataFrame,
    output: str,
) -> DataFrame:
    """Like :func:`settle`, but only for claims that pass all blocklist and standards checks. Return the ``billed`` table.

    Rejected claims are published to ``barred`` with their rejection reason and do not count towards an article's claim limit.
    """
    verdicts = screen_claims(claims, articles, members, campaigns)
    rejected_claims = publish(
        verdicts.filter(F.col("verdict") != "ok"), f"{output}/barred"
    )
    charges = _run_billing(
        claims.join(rejected_claims, "claim_id", "left_anti"),
        articles,
        members,
        campaigns,
        events,
        output,
    )
    _publish_ledger(charges, output)
    return publish(charges, f"{output}/billed")

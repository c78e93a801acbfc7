"""Claim processing: enforce the per-article claim limit, screen claims, and select the best work."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.ads.standards import is_blacklisted, meets_minimum
from tidemill.functions.times import micros_between
from tidemill.operators.joins import join_lookup, build_key_range_filter
from tidemill.operators.ranking import top_per_group
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import KeyedTable, last_write_wins
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import for_each_batch

MAX_CLAIMANTS_PER_ARTICLE = 3
CLAIM_ORDER = ["claimed_at", "claim_id"]
CLAIMANT_KEY = ["article_id", "reformer_id"]
SCORE_TIE_TOLERANCE = 1e-9
MICROS_PER_HOUR = 3_600_000_000


def get_first_claims(claims: DataFrame) -> DataFrame:
    """Return each reformer's earliest claim on each article."""
    return top_per_group(claims, CLAIMANT_KEY, CLAIM_ORDER, 1).drop("place")


def get_accepted_claims(
    claims: DataFrame, limit: int = MAX_CLAIMANTS_PER_ARTICLE
) -> DataFrame:
    """Return the earliest claims of each article's first ``limit`` reformers, with a 1-based ``slot``."""
    return top_per_group(
        get_first_claims(claims), ["article_id"], CLAIM_ORDER, limit
    ).withColumnRenamed("place", "slot")


def assign_claim_verdicts(
    claims: DataFrame, limit: int = MAX_CLAIMANTS_PER_ARTICLE
) -> DataFrame:
    """Add a ``verdict`` (accepted, full or repeat) to every claim, and a ``slot`` to accepted claims.

    Accepted claims are joined back by claim id, so a heavily claimed article does not skew a single task.
    """
    candidates = claims.select(*CLAIMANT_KEY, *CLAIM_ORDER)
    first_claims = get_first_claims(candidates).select(
        "claim_id", F.lit(True).alias("is_first")
    )
    slots = get_accepted_claims(candidates, limit).select("claim_id", "slot")
    verdict = (
        F.when(F.col("slot").isNotNull(), "accepted")
        .when(F.col("is_first"), "full")
        .otherwise("repeat")
    )
    joined = claims.join(first_claims, "claim_id", "left").join(
        slots, "claim_id", "left"
    )
    return joined.select(*claims.columns, verdict.alias("verdict"), "slot")


def _get_competing_claims(stored_claims: DataFrame, new_claims: DataFrame) -> DataFrame:
    """Return the stored claims that can affect or be affected by the new claims, with their ``stored`` verdict.

    A repeat verdict is final, and a full verdict never becomes accepted. Only the articles' accepted
    claims and each incoming reformer's own first claim therefore matter, which avoids reprocessing
    all claims of a heavily claimed article on every trigger.
    """

    def get_latest_matches(
        df: DataFrame, join_keys: list[str], dedup_keys: list[str]
    ) -> DataFrame:
        return last_write_wins(
            join_lookup(
                df, new_claims.select(*join_keys).distinct(), join_keys, "left_semi"
            ),
            dedup_keys,
        )

    verdict = F.col("verdict")
    accepted = get_latest_matches(
        stored_claims.filter(verdict == "accepted"),
        ["article_id"],
        ["article_id", "slot"],
    )
    rejected = get_latest_matches(
        stored_claims.filter(verdict != "repeat"), CLAIMANT_KEY, CLAIMANT_KEY
    ).filter(verdict == "full")
    return accepted.unionByName(rejected).select(
        *new_claims.columns, F.struct("verdict", "slot").alias("stored")
    )


def start_claim_limit(
    claims: DataFrame, output: str, limit: int = MAX_CLAIMANTS_PER_ARTICLE, **options
) -> StreamJob:
    """Start a stream that stores every claim's verdict and updates verdicts when an earlier claim arrives late.

    Each micro-batch is evaluated together with the competing stored claims, and only new or changed
    verdicts are upserted. The table is sorted by article, so only the key ranges in the batch are read.
    """
    claims = claims.select(*CLAIMANT_KEY, *CLAIM_ORDER)
    schema = assign_claim_verdicts(claims, limit).schema
    verdict_table = KeyedTable(
        claims.sparkSession,
        output,
        schema,
        ["claim_id"],
        order=[*CLAIMANT_KEY, "claim_id"],
    )

    def upsert_verdicts(batch_df: DataFrame, batch_id: int) -> None:
        if not verdict_table.has_applied(batch_id):
            stored_claims = verdict_table.unfolded().filter(
                build_key_range_filter(batch_df, "article_id")
            )
            candidates = _get_competing_claims(stored_claims, batch_df).unionByName(
                batch_df, allowMissingColumns=True
            )
            verdicts = assign_claim_verdicts(materialize(candidates), limit)
            verdict_table.upsert(
                verdicts.filter(
                    ~F.col("stored").eqNullSafe(F.struct("verdict", "slot"))
                ),
                batch_id,
            )

    return StreamJob(
        for_each_batch(claims, upsert_verdicts, output, **options), verdict_table.read
    )


def get_open_articles(
    articles: DataFrame, claims: DataFrame, limit: int = MAX_CLAIMANTS_PER_ARTICLE
) -> DataFrame:
    """Return the articles that allow ads and can still be claimed, with their number of ``free_slots``."""
    claimant_counts = claims.groupBy("article_id").agg(
        F.count_distinct("reformer_id").alias("claimers")
    )
    eligible_articles = articles.filter(
        F.col("max_ads").isNull() | (F.col("max_ads") > 0)
    )
    joined = eligible_articles.select("article_id", "author_id", "submitted_at").join(
        claimant_counts, "article_id", "left"
    )
    free_slots = limit - F.coalesce("claimers", F.lit(0))
    return (
        joined.filter(free_slots > 0)
        .withColumn("free_slots", free_slots.cast("int"))
        .drop("claimers")
    )


def screen_claims(
    claims: DataFrame, articles: DataFrame, members: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return each claim's ``verdict``: the first blacklist or eligibility check it fails, otherwise ``ok``."""

    def join_prefixed(
        df: DataFrame,
        join_key: str,
        lookup_df: DataFrame,
        lookup_key: str,
        *columns: str,
    ) -> DataFrame:
        prefix = join_key.removesuffix("_id")
        prefixed_columns = [F.col(name).alias(f"{prefix}_{name}") for name in columns]
        return join_lookup(
            df,
            lookup_df.select(F.col(lookup_key).alias(join_key), *prefixed_columns),
            join_key,
            "left",
        )

    enriched = claims.select("claim_id", "article_id", "reformer_id", "campaign_id")
    enriched = join_lookup(
        enriched,
        articles.select("article_id", "author_id", "max_ads"),
        "article_id",
        "left",
    )
    enriched = join_prefixed(
        enriched, "reformer_id", members, "member_id", "handle", "rating"
    )
    enriched = join_prefixed(
        enriched,
        "author_id",
        members,
        "member_id",
        "handle",
        "readers",
        "blocked_handles",
        "blocked_ads",
    )
    enriched = join_prefixed(
        enriched,
        "campaign_id",
        campaigns,
        "campaign_id",
        "ad_name",
        "min_readers",
        "min_ability",
        "blocked_handles",
    )
    verdict = (
        F.when(
            F.expr(
                "reformer_handle IS NULL OR author_handle IS NULL OR campaign_ad_name IS NULL"
            ),
            "unknown_party",
        )
        .when(F.col("max_ads") <= 0, "no_ads")
        .when(
            is_blacklisted("reformer_handle", "author_blocked_handles"),
            "author_blocks_reformer",
        )
        .when(
            is_blacklisted("campaign_ad_name", "author_blocked_ads"), "author_blocks_ad"
        )
        .when(
            is_blacklisted("author_handle", "campaign_blocked_handles"),
            "advertiser_blocks_author",
        )
        .when(
            is_blacklisted("reformer_handle", "campaign_blocked_handles"),
            "advertiser_blocks_reformer",
        )
        .when(
            ~meets_minimum("author_readers", "campaign_min_readers"), "too_few_readers"
        )
        .when(
            ~meets_minimum("reformer_rating", "campaign_min_ability"), "ability_too_low"
        )
        .otherwise("ok")
    )
    return enriched.select("claim_id", verdict.alias("verdict"))


def get_submitted_works(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return submitted claims with the ``hours`` they took and their reformer's ``rating`` and ``past_works``."""
    hours = micros_between(F.col("claimed_at"), F.col("submitted_at")) / MICROS_PER_HOUR
    works = claims.filter(F.col("submitted_at").isNotNull()).withColumn("hours", hours)
    reformers = members.select(
        F.col("member_id").alias("reformer_id"), "rating", "past_works"
    )
    return join_lookup(works, reformers, "reformer_id", "left")


def work_score() -> Column:
    """Score a work: the rating, plus one point per 20 past works (capped at 5), minus one per 10 hours taken."""
    rating, past_works = (
        F.coalesce(name, F.lit(0)) for name in ("rating", "past_works")
    )
    return rating + F.least(past_works, F.lit(100)) / 20 - F.col("hours") / 10


def select_best_works(claims: DataFrame, members: DataFrame) -> DataFrame:
    """Return each article's highest-scoring claim, with its ``score`` and the number of ``candidates``.

    Candidates are the accepted claims that were submitted and passed the author's check, so there
    are at most three per article. Ties within ``SCORE_TIE_TOLERANCE`` go to the smallest claim id.
    """
    candidates = get_submitted_works(
        get_accepted_claims(claims).filter("passed"), members
    ).withColumn("score", work_score())
    window = Window.partitionBy("article_id")
    with_stats = candidates.withColumns(
        {"candidates": F.count("*").over(window), "top": F.max("score").over(window)}
    )
    top_candidates = with_stats.filter(
        F.col("score") >= F.col("top") - SCORE_TIE_TOLERANCE
    )
    return top_per_group(top_candidates, ["article_id"], ["claim_id"], 1).select(
        *claims.columns, "score", "candidates"
    )

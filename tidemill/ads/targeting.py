"""Match campaigns to eligible members and relevant articles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.ads.standards import is_blacklisted, meets_minimum
from tidemill.operators.joins import join_lookup
from tidemill.plans.parallelism import compute_heavy_partitions

BANDS_PER_DOUBLING = 4
MAX_BAND = 32 * BANDS_PER_DOUBLING


def _compute_band(readers_col: str, rating_col: str) -> Column:
    """Bucket an author's readers or a reformer's rating into monotonic log-scale bands; null maps to the lowest."""
    metric = F.when(F.col("member_role") == "author", F.col(readers_col)).otherwise(
        F.col(rating_col)
    )
    return F.least(
        F.floor(BANDS_PER_DOUBLING * F.log2(F.greatest(metric, F.lit(1.0)))),
        F.lit(MAX_BAND),
    )


def find_eligible_members(campaigns: DataFrame, members: DataFrame) -> DataFrame:
    """Return the authors and reformers who meet each campaign's minimum and pass the blacklist checks.

    The range join is rewritten as an equi-join on bands: each campaign is exploded to the band of its
    minimum and all higher bands. Only matches in that lowest band can fail the exact threshold check.
    """
    campaign_bands = (
        campaigns.select(
            "campaign_id", "ad_name", "min_readers", "min_ability", "blocked_handles"
        )
        .withColumn("member_role", F.explode(F.lit(["author", "reformer"])))
        .withColumn(
            "band",
            F.explode(
                F.sequence(_compute_band("min_readers", "min_ability"), F.lit(MAX_BAND))
            ),
        )
    )
    candidates = members.select(
        "member_id", "member_role", "handle", "readers", "rating", "blocked_ads"
    )
    joined = join_lookup(
        candidates.withColumn("band", _compute_band("readers", "rating")),
        campaign_bands,
        ["member_role", "band"],
    )
    author_qualifies = meets_minimum("readers", "min_readers") & ~is_blacklisted(
        "ad_name", "blocked_ads"
    )
    qualifies = F.when(F.col("member_role") == "author", author_qualifies).otherwise(
        meets_minimum("rating", "min_ability")
    )
    eligible = joined.filter(qualifies & ~is_blacklisted("handle", "blocked_handles"))
    return eligible.select("campaign_id", "member_id", "member_role")


def _explode_tags(*tag_columns: str) -> Column:
    """Explode tag arrays into one row per distinct lowercased, trimmed ``tag``, dropping null and empty tags."""
    tags = F.concat(*(F.coalesce(name, F.array()) for name in tag_columns))
    normalized = F.filter(
        F.transform(tags, lambda tag: F.lower(F.trim(tag))), lambda tag: tag != ""
    )
    return F.explode(F.array_distinct(normalized)).alias("tag")


def select_ads(
    articles: DataFrame, members: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Select the campaigns that share the most tags with each article and its author, up to its ad limit.

    Ties go to the higher bid. Articles and campaigns are joined on tag, and each article ranks at
    most one row per campaign. Articles are repartitioned by id before their tags are exploded, so
    the matches can be aggregated and ranked without another shuffle.
    """
    authors = members.selectExpr(
        "member_id AS author_id", "tag_list AS author_tags", "blocked_ads"
    )
    article_tags = (
        join_lookup(
            articles.select("article_id", "author_id", "tag_list", "max_ads"),
            authors,
            "author_id",
            "left",
        )
        .repartition(compute_heavy_partitions(articles.sparkSession), "article_id")
        .select(
            "article_id",
            "max_ads",
            "blocked_ads",
            _explode_tags("tag_list", "author_tags"),
        )
    )
    campaign_tags = campaigns.select(
        "campaign_id", "ad_name", "bid_cents", _explode_tags("tag_list")
    )
    matches = (
        join_lookup(article_tags, campaign_tags, "tag")
        .filter(~is_blacklisted("ad_name", "blocked_ads"))
        .groupBy("article_id", "max_ads", "campaign_id", "bid_cents")
        .agg(F.count("*").cast("int").alias("shared_tags"))
    )
    rank_window = Window.partitionBy("article_id").orderBy(
        F.desc("shared_tags"), F.desc("bid_cents"), "campaign_id"
    )
    ranked = matches.withColumn("place", F.row_number().over(rank_window))
    selected = ranked.filter(F.col("place") <= F.coalesce("max_ads", F.lit(1)))
    return selected.select("article_id", "campaign_id", "shared_tags", "place")

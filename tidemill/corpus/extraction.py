"""Regex-based extraction of prices and dates from text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MENTION_PATTERNS = {
    "price": r"[$¥][0-9]++(?:,[0-9]{3})*+(?:\.[0-9]{2})?",
    "date": r"(?<![0-9])[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?![0-9])",
}


def extract_mentions(articles: DataFrame) -> DataFrame:
    """Extract and parse the prices and dates in each article body, numbered per kind. Invalid dates parse to null."""
    match_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("body", F.lit(pattern), 0).alias("mentions"),
        )
        for kind, pattern in MENTION_PATTERNS.items()
    ]
    matches_by_kind = articles.select("article_id", F.inline(F.array(*match_structs)))
    mentions = matches_by_kind.select(
        "article_id", "kind", F.posexplode("mentions").alias("mention_no", "mention")
    )
    is_price = F.col("kind") == "price"
    mention = F.col("mention")
    return mentions.withColumns(
        {
            "amount": F.when(
                is_price, F.translate(mention, "$¥,", "").try_cast("double")
            ),
            "mention_date": F.when(
                ~is_price & ~mention.startswith("0000"), mention.try_cast("date")
            ),
        }
    )

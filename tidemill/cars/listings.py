"""Listing views derived from the immutable facts. Duplicate facts do not affect the results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import utc_time
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import add_lead_value, latest_per_key
from tidemill.sinks.facts import FactColumns

FEATURES = ["build_year", "engine_cc", "power_kw", "length_mm", "seats", "price"]
FACT_COLUMNS = FactColumns(id="fact_id", time="changed_at", date="fact_date")
FACT_ORDER = ["changed_at", "fact_id"]


def is_live() -> Column:
    return F.col("op") != "delete"


def is_reviewed() -> Column:
    return F.col("writer") == "review"


def is_complete() -> Column:
    """True if a listing has a brand, a label and all features."""
    return F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in ["brand", "car_model", *FEATURES]
        )
    )


def get_live_listings(facts: DataFrame) -> DataFrame:
    """Return the latest fact for each listing, excluding deleted listings."""
    return latest_per_key(facts, ["listing"], FACT_ORDER).filter(is_live())


def filter_labelled_listings(live_listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Return complete live listings whose brand is in ``brands``, regardless of label source."""
    return join_lookup(
        live_listings.filter(is_complete()),
        brands.select("brand"),
        "brand",
        "left_semi",
    )


def filter_training_listings(live_listings: DataFrame, brands: DataFrame) -> DataFrame:
    """Return labelled listings that came from the listings database rather than from a review."""
    return filter_labelled_listings(live_listings, brands).filter(~is_reviewed())


def get_state_as_of(facts: DataFrame, timestamp: str) -> DataFrame:
    """Return the live listings as of ``timestamp`` (exclusive), each with its ``versions`` count at that time."""
    prior_facts = facts.filter(F.col("changed_at") < utc_time(timestamp)).distinct()
    return latest_per_key(
        prior_facts, ["listing"], FACT_ORDER, F.count("*").alias("versions")
    ).filter(is_live())


def build_listing_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from ``changed_at`` to ``valid_until`` (null if current).

    A version is closed by the listing's next fact, whether an update or a delete. Each version retains its
    fact ID and writer, so an incorrect value in any view can be traced to its source.
    """
    versions = add_lead_value(
        facts.distinct(), "changed_at", FACT_ORDER, "valid_until", group=["listing"]
    )
    return versions.filter(is_live())


def compare_views(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the listings that differ between two live views, with their old and new fact IDs and prices."""

    def project(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "listing",
            F.col("fact_id").alias(f"{prefix}_fact_id"),
            F.col("price").alias(f"{prefix}_price"),
        )

    old_fact = F.col("old_fact_id")
    new_fact = F.col("new_fact_id")
    change_kind = (
        F.when(old_fact.isNull(), "restored")
        .when(new_fact.isNull(), "removed")
        .otherwise("corrected")
    )
    changed = (
        project(old, "old")
        .join(project(new, "new"), "listing", "full")
        .filter(~old_fact.eqNullSafe(new_fact))
    )
    return changed.select(
        "listing",
        change_kind.alias("change_kind"),
        old_fact,
        "old_price",
        new_fact,
        "new_price",
    )

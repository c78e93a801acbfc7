"""The serving layer: the views that business users query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.cars.listings import is_reviewed
from tidemill.cars.messages import ACCEPTED, UNKNOWN_BRAND, filter_by_status
from tidemill.cars.scoring import REVIEW, SET_ASIDE, WAREHOUSE
from tidemill.operators.ranking import latest_per_key


def _get_reviewed_listings(facts: DataFrame) -> DataFrame:
    return facts.filter(is_reviewed()).select("listing").distinct()


def review_queue(routed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return unreviewed listings that have at least one well-formed request without a confident prediction.

    Each row has the count of those ``requests``, the earliest request time, and the brand, prediction and
    ``reason`` from the latest one.
    """
    reason = (
        F.when(F.col("status") == UNKNOWN_BRAND, UNKNOWN_BRAND)
        .when(F.col("predicted_model").isNull(), "no_prediction")
        .otherwise("low_confidence")
    )
    order_by = ["received_at", "message_id"]
    uncovered = (
        filter_by_status(routed, ACCEPTED, UNKNOWN_BRAND)
        .filter((F.col("route") != WAREHOUSE) & F.col("listing").isNotNull())
        .select(
            "listing",
            *order_by,
            "brand",
            "predicted_model",
            "confidence",
            reason.alias("reason"),
        )
    )
    aggregates = [
        F.count("*").alias("requests"),
        F.min("received_at").alias("waiting_since"),
    ]
    latest = latest_per_key(uncovered, ["listing"], order_by, *aggregates).drop(
        *order_by
    )
    return latest.join(_get_reviewed_listings(facts), "listing", "left_anti")


def model_gaps(routed: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each brand's request counts by route, coverage, and number of uncovered listings pending review."""
    routes = {
        "unknown_brand": SET_ASIDE,
        "to_review": REVIEW,
        "to_warehouse": WAREHOUSE,
    }
    route_counts = [
        F.count_if(F.col("route") == route).alias(name)
        for name, route in routes.items()
    ]
    well_formed = filter_by_status(routed, ACCEPTED, UNKNOWN_BRAND)
    per_listing = well_formed.groupBy("brand", "listing").agg(
        F.count("*").alias("messages"), *route_counts
    )
    reviewed = _get_reviewed_listings(facts).withColumn("reviewed", F.lit(True))
    is_open = (
        F.col("listing").isNotNull()
        & (F.col("to_warehouse") < F.col("messages"))
        & F.col("reviewed").isNull()
    )
    return (
        per_listing.join(reviewed, "listing", "left")
        .groupBy("brand")
        .agg(
            *(F.sum(name).alias(name) for name in ("messages", *routes)),
            (F.sum("to_warehouse") / F.sum("messages")).alias("coverage"),
            F.count_if(is_open).alias("open_listings"),
        )
    )

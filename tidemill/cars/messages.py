"""Validation of prediction requests, whose payload is a JSON object with a brand and the six features."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.cars.listings import FEATURES
from tidemill.operators.joins import join_lookup
from tidemill.sources.connectors import parse_topics

REQUEST_TOPICS = "cars_web,cars_dealer"
ACCEPTED = "accepted"
UNKNOWN_BRAND = "unknown_brand"
MALFORMED = "malformed"

# Parse the brand as a variant because a string field would coerce numbers and objects to text.
_REQUEST_FIELDS = ", ".join(
    ["brand: variant", *(f"{name}: int" for name in FEATURES), "_end: string"]
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_json_object(payload: Column) -> Column:
    """Parse ``payload`` into a one-element array; the element is null unless the payload is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is parsed as
    the first of two array elements and accepted only if the second is parsed intact. The second holds a
    freshly generated random sentinel, which senders cannot forge.
    """
    sentinel = secrets.token_hex(16)
    wrapped = F.concat(F.lit("["), payload, F.lit(f',{{"_end":"{sentinel}"}}]'))
    parsed = F.array(
        F.from_json(wrapped, f"array<struct<{_REQUEST_FIELDS}>>", _STRICT_JSON_OPTIONS)
    )
    return F.transform(
        parsed,
        lambda items: F.when(
            (F.size(items) == 2) & (items[1]["_end"] == sentinel), items[0]
        ),
    )


def validate_requests(
    messages: DataFrame, brands: DataFrame, topics: str = REQUEST_TOPICS
) -> DataFrame:
    """Parse the brand and features of each message in the comma-separated ``topics`` and assign a ``status``.

    All parsed fields are null for malformed messages. Additional ``brands`` columns are included in the result.
    """
    topic_messages = messages.filter(F.col("topic").isin(parse_topics(topics)))
    # A generator is evaluated once, whereas a plain column would be parsed again by every filter.
    parsed = topic_messages.withColumn(
        "_car", F.explode(_parse_json_object(F.col("msg_value")))
    )
    is_well_formed = F.expr(
        " AND ".join(
            [
                "schema_of_variant(_car.brand) = 'STRING'",
                *(f"_car.{name} IS NOT NULL" for name in FEATURES),
            ]
        )
    )
    requests = parsed.withColumn("_car", F.when(is_well_formed, F.col("_car"))).select(
        "message_id",
        F.col("msg_key").alias("listing"),
        "received_at",
        "msg_value",
        F.col("_car.brand").cast("string").alias("brand"),
        *(f"_car.{name}" for name in FEATURES),
    )
    joined = join_lookup(
        requests, brands.withColumn("status", F.lit(ACCEPTED)), "brand", "left"
    )
    rejection_status = F.when(F.col("brand").isNull(), MALFORMED).otherwise(
        UNKNOWN_BRAND
    )
    return joined.withColumn("status", F.coalesce("status", rejection_status))


def filter_by_status(requests: DataFrame, *statuses: str) -> DataFrame:
    return requests.filter(F.col("status").isin(*statuses))

"""The speed layer: streaming jobs for prediction requests and new facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.cars import listings, scoring
from tidemill.cars.listings import FACT_ORDER, FEATURES
from tidemill.cars.messages import ACCEPTED, MALFORMED, UNKNOWN_BRAND, filter_by_status
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize
from tidemill.sinks.database import DatabaseTable
from tidemill.sinks.tables import (
    BATCH,
    AppendTable,
    KeyedTable,
    SplitTables,
    keep_latest_by,
    read_keyed,
)
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import for_each_batch

_REQUEST_SCHEMA = (
    "message_id bigint, listing string, received_at timestamp_ntz, status string"
)
_CAR_SCHEMA = (
    f"{_REQUEST_SCHEMA}, brand string, {', '.join(f'{name} int' for name in FEATURES)}"
)
_PREDICTION_SCHEMA = f"{_CAR_SCHEMA}, predicted_model string, confidence double, learned_from bigint, route string"
_INGESTION_SCHEMAS = {
    ACCEPTED: _CAR_SCHEMA,
    UNKNOWN_BRAND: _CAR_SCHEMA,
    MALFORMED: f"{_REQUEST_SCHEMA}, msg_value string",
}


def _get_ingestion_tables(
    spark: SparkSession, output: str, *statuses: str
) -> SplitTables:
    return SplitTables(
        spark,
        output,
        "status",
        {status: _INGESTION_SCHEMAS[status] for status in statuses},
    )


def _get_route_tables(spark: SparkSession, output: str) -> SplitTables:
    return SplitTables(
        spark,
        output,
        "route",
        dict.fromkeys([scoring.WAREHOUSE, scoring.REVIEW], _PREDICTION_SCHEMA),
    )


def start_ingestion(requests: DataFrame, output: str, **options) -> StreamJob:
    """Split validated requests by status into the ``accepted``, ``unknown_brand`` and ``malformed`` tables."""
    tables = _get_ingestion_tables(
        requests.sparkSession, output, ACCEPTED, UNKNOWN_BRAND, MALFORMED
    )
    return StreamJob(
        for_each_batch(requests, tables.append, output, **options), tables.read
    )


def start_prediction(
    requests: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    output: str,
    threshold: float = scoring.CONFIDENCE_THRESHOLD,
    database: DatabaseTable | None = None,
    **options,
) -> StreamJob:
    """Score and route validated requests. The job's result contains the rows from all routes.

    Each micro-batch is parsed once and split into ``accepted``, ``unknown_brand`` and ``malformed``;
    only malformed requests keep their raw payload. Predictions are written to ``serving``, then copied
    to ``warehouse`` or ``review`` and to the optional ``database``. Copying from the stored batch
    keeps the sinks consistent even if a retry runs with newer models.
    """
    spark = requests.sparkSession
    ingestion = _get_ingestion_tables(spark, output, *_INGESTION_SCHEMAS)
    routes = _get_route_tables(spark, output)
    serving = AppendTable(spark, f"{output}/serving", _PREDICTION_SCHEMA)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingestion.append(batch_df, batch_id)
        predictions = scoring.route(
            predict(ingestion.tables[ACCEPTED].read([batch_id])), threshold
        )
        serving.append(predictions.to(serving.schema), batch_id)
        routes.append(serving.read([batch_id]), batch_id)
        if database:
            database.append(serving.read([batch_id]), batch_id)

    return StreamJob(
        for_each_batch(requests, score_batch, output, **options),
        lambda: read_routed(spark, output),
    )


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read all requests written so far by :func:`start_prediction`, each with its ``route``."""
    unscored = _get_ingestion_tables(spark, output, UNKNOWN_BRAND, MALFORMED).read()
    scored = _get_route_tables(spark, output).read()
    return scored.unionByName(
        unscored.withColumn("route", F.lit(scoring.SET_ASIDE)), allowMissingColumns=True
    )


def compute_coverage_per_trigger(spark: SparkSession, output: str) -> DataFrame:
    """Compute the request count and coverage per ``batch`` and brand from the output of :func:`start_prediction`."""
    predictions = AppendTable(
        spark, f"{output}/serving", _PREDICTION_SCHEMA
    ).read_numbered()
    covered = (F.col("route") == scoring.WAREHOUSE).cast("int")
    return predictions.groupBy(BATCH, "brand").agg(
        F.count("*").alias("requests"), F.avg(covered).alias("coverage")
    )


def add_market_features(requests: DataFrame, facts: DataFrame) -> DataFrame:
    """Enrich well-formed requests with the count and mean price of live listings of the same brand and build year."""
    join_keys = ["brand", "build_year"]
    live = listings.get_live_listings(
        facts.select("listing", *FACT_ORDER, "op", *join_keys, "price")
    )
    stats = live.groupBy(*join_keys).agg(
        F.count("price").alias("peer_listings"), F.avg("price").alias("peer_avg_price")
    )
    enriched = join_lookup(
        filter_by_status(requests, ACCEPTED, UNKNOWN_BRAND),
        materialize(stats),
        join_keys,
        "left",
    )
    return enriched.withColumn("known_brand", F.col("status") == ACCEPTED).fillna(
        {"peer_listings": 0}
    )


def start_listing_upserts(facts: DataFrame, output: str, **options) -> StreamJob:
    """Merge inserts, updates and deletes into a table of live listings.

    Deletes are kept as tombstones so that an older, late-arriving fact cannot restore a deleted listing.
    """
    keep_latest = keep_latest_by(*FACT_ORDER)
    table = KeyedTable(
        facts.sparkSession, output, facts.schema, ["listing"], keep_latest
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(keep_latest(batch_df, ["listing"]), batch_id)

    return StreamJob(
        for_each_batch(facts, upsert, output, **options),
        lambda: table.read().filter(listings.is_live()),
    )


def read_serving_listings(spark: SparkSession, output: str) -> DataFrame:
    """Read the live listings written so far by :func:`start_listing_upserts`. Works from any Spark session."""
    return read_keyed(spark, output, ["listing"], keep_latest_by(*FACT_ORDER)).filter(
        listings.is_live()
    )

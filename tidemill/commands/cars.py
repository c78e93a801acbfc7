"""Commands for the batch, speed and serving layers of the car model predictor.

FACTS and BRANDS are a Parquet path, table:<name>, or <JDBC URL>#<table>.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.cars import (
    batch_layer,
    feedback,
    forests,
    listings,
    messages,
    scoring,
    serving_layer,
    speed_layer,
    totals,
)
from tidemill.sinks.database import DatabaseTable
from tidemill.sinks.tables import publish
from tidemill.sources.connectors import KAFKA_PREFIX, read_location, stream_kafka
from tidemill.sources.tables import stream_table
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob


def _read_labelled_listings(spark: SparkSession, facts: str, brands: str) -> DataFrame:
    live_listings = listings.get_live_listings(read_location(spark, facts))
    return listings.filter_labelled_listings(
        live_listings, read_location(spark, brands)
    )


def _stream_requests(
    spark: SparkSession, source: str, brands: str, topics: str
) -> DataFrame:
    if source.startswith(KAFKA_PREFIX):
        records = stream_kafka(spark, source.removeprefix(KAFKA_PREFIX), topics)
    else:
        records = stream_table(spark, source, "car_messages")
    return messages.validate_requests(records, read_location(spark, brands), topics)


def load(spark: SparkSession, facts: str, warehouse: str) -> None:
    """Incrementally load new facts from a change log into the warehouse; intended to run on a schedule."""
    batch_layer.load_new_facts(read_location(spark, facts), warehouse)


def refresh(spark: SparkSession, facts: str, brands: str, output: str) -> DataFrame:
    """Recompute the live view, the training table and its summary from all facts; intended to run on a schedule."""
    return batch_layer.refresh_views(
        read_location(spark, facts), read_location(spark, brands), output
    )


def repair(
    spark: SparkSession, facts: str, output: str, writers: list[str]
) -> DataFrame:
    """Rebuild the live view excluding facts from faulty writers, and show the differences."""
    return batch_layer.repair_live_view(
        read_location(spark, facts), F.col("writer").isin(writers), output
    )


def as_of(spark: SparkSession, facts: str, moment: str, output: str) -> DataFrame:
    """Publish a snapshot of the listings that were live just before a UTC timestamp."""
    return publish(
        listings.get_state_as_of(read_location(spark, facts), moment), output
    )


def train(spark: SparkSession, facts: str, brands: str, output: str) -> DataFrame:
    """Train a random forest per brand, save it to OUTPUT/models and report its accuracy on held-out listings."""
    forests.train_and_test(
        _read_labelled_listings(spark, facts, brands).filter(~listings.is_reviewed()),
        output,
    )
    return read_location(spark, f"{output}/report")


def intake(
    spark: SparkSession,
    source: str,
    brands: str,
    output: str,
    *,
    topics: str = messages.REQUEST_TOPICS,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Validate requests and route them to accepted, unknown_brand or malformed.

    SOURCE is kafka://<brokers> or a folder of tables containing car_messages.
    """
    return speed_layer.start_ingestion(
        _stream_requests(spark, source, brands, topics), output, trigger=trigger
    )


def predict(
    spark: SparkSession,
    source: str,
    brands: str,
    models: str,
    output: str,
    *,
    topics: str = messages.REQUEST_TOPICS,
    threshold: float = scoring.CONFIDENCE_THRESHOLD,
    database: str | None = None,
    trigger: str = "10 seconds",
) -> StreamJob:
    """Score requests with the saved models, routing confident predictions to the warehouse and the rest to review.

    SOURCE is kafka://<brokers> or a folder of tables containing car_messages. With --database, every
    prediction is also appended to table:<name> or <JDBC URL>#<table>. Retrained models take
    effect on the next trigger.
    """
    saved_models = forests.PublishedForests(spark, models)
    requests = _stream_requests(spark, source, brands, topics)
    if saved_models.is_empty():
        raise FileNotFoundError(f"no forests have been published at {models}")
    table = DatabaseTable(spark, database) if database else None
    return speed_layer.start_prediction(
        requests, saved_models.predict, output, threshold, table, trigger=trigger
    )


def review_queue(
    spark: SparkSession, facts: str, predictions: str, output: str
) -> DataFrame:
    """Publish the listings awaiting manual review, based on the output of predict."""
    routed_predictions = speed_layer.read_routed(spark, predictions)
    return publish(
        serving_layer.review_queue(routed_predictions, read_location(spark, facts)),
        output,
    )


def retrain(
    spark: SparkSession, facts: str, brands: str, predictions: str, output: str
) -> DataFrame:
    """Merge reviews and the high-confidence output of predict into OUTPUT/training, and retrain OUTPUT/models.

    Only brands whose listings have changed are retrained.
    """
    training_table = feedback.TrainingTable(spark, f"{output}/training")
    training_table.merge_listings(_read_labelled_listings(spark, facts, brands))
    training_table.merge_predictions(speed_layer.read_routed(spark, predictions))
    forests.PublishedForests(spark, f"{output}/models").retrain(training_table.read())
    return training_table.read().groupBy("origin").count()


def serve_listings(
    spark: SparkSession, tables: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Upsert the car_facts stream into a table of live listings."""
    return speed_layer.start_listing_upserts(
        stream_table(spark, tables, "car_facts"), output, trigger=trigger
    )


def batch_totals(
    spark: SparkSession,
    facts: str,
    cut_off: str,
    output: str,
    *,
    speed_view: str | None = None,
) -> DataFrame:
    """Publish totals by date and brand for the facts committed before a UTC cut-off.

    To advance the cut-off to a later hour boundary, pass the output of speed-totals as --speed-view.
    Its stream can keep running.
    """
    batch_view = totals.BatchView(spark, output)
    if speed_view:
        totals.advance_cut_off(
            read_location(spark, facts),
            cut_off,
            batch_view,
            totals.SpeedView(spark, speed_view),
        )
    else:
        batch_view.publish(read_location(spark, facts), cut_off)
    return batch_view.read()[0]


def speed_totals(
    spark: SparkSession,
    tables: str,
    cut_off: str,
    output: str,
    *,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Maintain running totals by date and brand for the car_facts stream, starting at the initial cut-off."""
    return totals.SpeedView(spark, output).start(
        stream_table(spark, tables, "car_facts"), cut_off, trigger=trigger
    )


def merged_totals(spark: SparkSession, batch_view: str, speed_view: str) -> DataFrame:
    """Answer from the outputs of batch-totals and speed-totals together."""
    return totals.merged_totals(
        totals.BatchView(spark, batch_view), totals.SpeedView(spark, speed_view)
    )

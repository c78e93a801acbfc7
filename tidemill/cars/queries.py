"""Queries that run the car jobs to completion on ``car_facts``, ``car_messages`` and ``car_brands``."""

from functools import partial, reduce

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
)
from tidemill.cars.archive import MessageArchive
from tidemill.cars.listings import FEATURES
from tidemill.cars.totals import BatchView, SpeedView, advance_cut_off, merged_totals
from tidemill.folders import create_scratch_folder
from tidemill.functions.times import utc_time
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import repartition_if_small
from tidemill.sinks.tables import BATCH, publish
from tidemill.sources.connectors import parse_topics
from tidemill.sources.replay import Replay, period_number, replay_table
from tidemill.sources.tables import read_table, read_tables, stream_table
from tidemill.streaming.control import UNTIL_STOPPED
from tidemill.streaming.outputs import append_to_files

MID_MARCH = "2024-03-15 00:00:00"
EARLY_LOAD_TIMES = ("2024-03-11 00:00:00", "2024-03-21 00:00:00")
CUT_OFFS = ("2024-03-08 00:00:00", MID_MARCH, "2024-03-22 00:00:00")
FIRST_ARRIVALS_END = "2024-03-18 00:00:00"
FAULTY_RELEASE = "sync-1.4"
LISTING_COLUMNS = ["listing", "fact_id", "changed_at", "brand", "car_model", "price"]


def _read_labelled_listings(spark: SparkSession, tables: str) -> DataFrame:
    facts, brands = read_tables(spark, tables, "car_facts", "car_brands")
    return listings.filter_labelled_listings(
        listings.get_live_listings(facts.drop("committed_at")), brands
    )


def _read_training_listings(spark: SparkSession, tables: str) -> DataFrame:
    return _read_labelled_listings(spark, tables).filter(~listings.is_reviewed())


def _stream_requests(spark: SparkSession, tables: str) -> DataFrame:
    raw_messages, brands = read_tables(spark, tables, "car_messages", "car_brands")
    return messages.validate_requests(
        repartition_if_small(
            stream_table(spark, tables, "car_messages"),
            "message_id",
            stored=raw_messages,
        ),
        brands,
    )


def _route_with_baseline(
    spark: SparkSession, tables: str, training: DataFrame
) -> DataFrame:
    raw_messages, brands = read_tables(spark, tables, "car_messages", "car_brands")
    requests = messages.validate_requests(
        repartition_if_small(raw_messages, "message_id"), brands
    ).drop("msg_value")
    return scoring.route(scoring.FrequencyBaseline(training).predict(requests))


def _create_totals_views(spark: SparkSession) -> tuple[BatchView, SpeedView]:
    folder = create_scratch_folder(spark, "fact-totals")
    return BatchView(spark, f"{folder}/batch"), SpeedView(spark, f"{folder}/speed")


def car_fact_incremental_load(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fact warehouse after three incremental loads, each reading the source as of its load time."""
    source = read_table(spark, tables, "car_facts")
    warehouse = create_scratch_folder(spark, "fact-warehouse")
    for load_time in EARLY_LOAD_TIMES:
        batch_layer.load_new_facts(
            source.filter(F.col("committed_at") < utc_time(load_time)), warehouse
        )
    loaded_facts = batch_layer.load_new_facts(source, warehouse)
    return loaded_facts.select(
        "fact_id",
        "listing",
        "op",
        "changed_at",
        "car_model",
        "price",
        "fact_date",
        "load_no",
    )


def car_batch_layer_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the training table and return each car model's listing count, mean price and share of its brand."""
    facts, brands = read_tables(spark, tables, "car_facts", "car_brands")
    return batch_layer.refresh_views(
        facts, brands, create_scratch_folder(spark, "car-views")
    )


def car_state_as_of(spark: SparkSession, tables: str) -> DataFrame:
    """Return the live listings as of the start of 15 March 2024."""
    facts = read_table(spark, tables, "car_facts").select(*LISTING_COLUMNS, "op")
    return listings.get_state_as_of(facts, MID_MARCH).select(
        *LISTING_COLUMNS, "versions"
    )


def car_listing_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every version of each listing with its validity interval and writer."""
    facts = read_table(spark, tables, "car_facts").select(
        *LISTING_COLUMNS, "writer", "op"
    )
    return listings.build_listing_history(facts).drop("op")


def car_view_repair(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listings that change when the live view is rebuilt without the facts from a faulty release."""
    facts = read_table(spark, tables, "car_facts")
    output = create_scratch_folder(spark, "car-views")
    return batch_layer.repair_live_view(
        facts, F.col("writer") == FAULTY_RELEASE, output
    )


def car_serving_upsert_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the facts into the serving table in micro-batches and return the live listings."""
    start_job = partial(
        speed_layer.start_listing_upserts,
        output=create_scratch_folder(spark, "serving-listings"),
    )
    return replay_table(
        spark, tables, "car_facts", start_job, "committed_at", [*LISTING_COLUMNS, "op"]
    ).drop("op")


def car_merged_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return fact count and mean price per date and brand, merging batch and speed views at a mid-March cut-off."""
    batch_view, speed_view = _create_totals_views(spark)
    batch_view.publish(read_table(spark, tables, "car_facts"), MID_MARCH)
    speed_view.start(stream_table(spark, tables, "car_facts"), MID_MARCH).finish()
    return merged_totals(batch_view, speed_view)


def car_view_handover(spark: SparkSession, tables: str) -> DataFrame:
    """Return the merged totals at four stages, alternately streaming new facts and advancing the batch cut-off."""
    facts, (batch_view, speed_view) = read_table(
        spark, tables, "car_facts"
    ), _create_totals_views(spark)
    replay_facts = facts.select(
        "fact_id", "changed_at", "committed_at", "brand", "price"
    )
    replay = Replay(replay_facts, period_number("committed_at", [FIRST_ARRIVALS_END]))
    snapshots = []
    batch_view.publish(facts, CUT_OFFS[0])
    with speed_view.start(replay.stream, CUT_OFFS[0], trigger=UNTIL_STOPPED) as job:
        for period, cut_off in enumerate(CUT_OFFS[1:], 1):
            replay.release_through(period)
            job.query.processAllAvailable()
            snapshots.append(materialize(merged_totals(batch_view, speed_view)))
            advance_cut_off(facts, cut_off, batch_view, speed_view)
            snapshots.append(materialize(merged_totals(batch_view, speed_view)))
    per_stage = (
        snapshot.select(F.lit(stage).alias("stage"), "*")
        for stage, snapshot in enumerate(snapshots, 1)
    )
    return reduce(DataFrame.unionByName, per_stage)


def stream_source_status(spark: SparkSession, tables: str) -> DataFrame:
    """Return read progress and throughput for each partition of two topics, per trigger and across a restart."""
    raw_messages = read_table(spark, tables, "car_messages")
    topics = parse_topics(messages.REQUEST_TOPICS)
    period = period_number("received_at", EARLY_LOAD_TIMES)
    replays = {
        topic: Replay(raw_messages.filter(F.col("topic") == topic), period)
        for topic in topics
    }
    triggers = sorted(
        {trigger for replay in replays.values() for trigger in replay.waiting}
    )
    archive = MessageArchive(spark, create_scratch_folder(spark, "archive"), topics)
    archive.replay(replays, triggers[:-1])
    archive.replay(replays, triggers[-1:])
    trigger_no = F.lit(triggers).cast("array<int>")[F.col(BATCH).cast("int")]
    return archive.status().select(trigger_no.alias("trigger_no"), "*").drop(BATCH)


def car_message_intake_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return every streamed request with its validation status: accepted, unknown brand or malformed."""
    ingested = speed_layer.start_ingestion(
        _stream_requests(spark, tables), create_scratch_folder(spark, "intake")
    ).finish()
    return ingested.select("message_id", "listing", "status", "brand", *FEATURES)


def car_feature_enrich_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich well-formed streamed requests with the brand tier and the count and mean price of comparable listings."""
    requests = _stream_requests(spark, tables)
    facts = read_table(spark, tables, "car_facts")
    features = speed_layer.add_market_features(requests, facts).select(
        "message_id",
        "brand",
        "build_year",
        "price",
        "known_brand",
        "market_tier",
        "peer_listings",
        "peer_avg_price",
    )
    return append_to_files(
        features, create_scratch_folder(spark, "car-features")
    ).finish()


def car_confidence_routing_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Score accepted requests with the frequency baseline and route them to the warehouse or to review."""
    baseline = scoring.FrequencyBaseline(_read_training_listings(spark, tables))
    requests = _stream_requests(spark, tables)
    output = create_scratch_folder(spark, "routing")
    routed = speed_layer.start_prediction(requests, baseline.predict, output).finish()
    accepted = routed.filter(F.col("route") != scoring.SET_ASIDE)
    return accepted.select(
        "message_id", "listing", "brand", "predicted_model", "confidence", "route"
    )


def car_model_predict_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return every streamed request with its route and the prediction from its brand's saved forest."""
    folder = create_scratch_folder(spark, "prediction")
    forests.BrandForests.train(_read_training_listings(spark, tables)).save(
        spark, f"{folder}/models"
    )
    models = forests.BrandForests.load(spark, f"{folder}/models")
    routed = speed_layer.start_prediction(
        _stream_requests(spark, tables), models.predict, f"{folder}/routes"
    ).finish()
    return routed.select(
        "message_id", "listing", "status", "predicted_model", "confidence", "route"
    )


def car_model_refresh_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Score accepted requests in one running stream while the forests are retrained twice with new reviews."""
    facts, brands, raw_messages = read_tables(
        spark, tables, "car_facts", "car_brands", "car_messages"
    )
    labelled = materialize(
        listings.filter_labelled_listings(listings.get_live_listings(facts), brands)
    )
    available_from = F.when(
        listings.is_reviewed(), period_number("committed_at", EARLY_LOAD_TIMES) + 1
    ).otherwise(1)
    folder = create_scratch_folder(spark, "refresh")
    trigger_no = period_number("received_at", EARLY_LOAD_TIMES)
    models = forests.PublishedForests(spark, f"{folder}/models")
    replay = Replay(raw_messages, trigger_no)
    requests = messages.validate_requests(replay.stream, brands)
    with speed_layer.start_prediction(
        requests, models.predict, f"{folder}/routes", trigger=UNTIL_STOPPED
    ) as job:
        for period in list(replay.waiting):
            models.retrain(labelled.filter(available_from <= period))
            replay.release()
            job.query.processAllAvailable()
    publish(
        speed_layer.compute_coverage_per_trigger(spark, f"{folder}/routes"),
        f"{folder}/coverage",
    )
    scored = (
        job.read()
        .filter(F.col("route") != scoring.SET_ASIDE)
        .fillna({"learned_from": 0})
    )
    prediction_columns = ["learned_from", "predicted_model", "confidence", "route"]
    return scored.select(
        "message_id",
        trigger_no.alias("trigger_no"),
        "listing",
        "brand",
        *prediction_columns,
    )


def car_forest_per_brand(spark: SparkSession, tables: str) -> DataFrame:
    """Return per-brand random forest predictions for the held-out 20% of the training listings."""
    return forests.train_and_test(
        _read_training_listings(spark, tables), create_scratch_folder(spark, "forests")
    )


def car_coverage_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Return the baseline's coverage and accuracy on reviewed listings at each confidence threshold."""
    labelled = materialize(
        _read_labelled_listings(spark, tables).select(
            *scoring.FrequencyBaseline.KEY, "car_model", "writer"
        )
    )
    baseline = scoring.FrequencyBaseline(labelled.filter(~listings.is_reviewed()))
    return scoring.compute_coverage_by_threshold(
        baseline.predict(labelled.filter(listings.is_reviewed()))
    )


def car_feedback_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Return the training table after merging in reviews and confident predictions."""
    table = feedback.TrainingTable(
        spark, create_scratch_folder(spark, "training-table")
    )
    labelled = materialize(_read_labelled_listings(spark, tables))
    table.merge_listings(labelled)
    table.merge_predictions(
        _route_with_baseline(spark, tables, labelled.filter(~listings.is_reviewed()))
    )
    return table.read().select("listing", "brand", "car_model", "price", "origin")


def car_feedback_retrain(spark: SparkSession, tables: str) -> DataFrame:
    """Return predictions for held-out reviewed listings before and after retraining with the remaining reviews."""
    return feedback.evaluate_retraining(
        _read_labelled_listings(spark, tables),
        create_scratch_folder(spark, "retraining"),
    )


def car_model_gap_view(spark: SparkSession, tables: str) -> DataFrame:
    """Return the baseline's request coverage and the number of listings pending manual review per brand."""
    routed = _route_with_baseline(spark, tables, _read_training_listings(spark, tables))
    gaps = serving_layer.model_gaps(routed, read_table(spark, tables, "car_facts"))
    return publish(gaps, create_scratch_folder(spark, "model-gaps"))


def car_review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Return unreviewed listings not covered by the baseline, each with the reason it needs review."""
    routed = _route_with_baseline(spark, tables, _read_training_listings(spark, tables))
    pending_reviews = serving_layer.review_queue(
        routed, read_table(spark, tables, "car_facts")
    )
    return publish(pending_reviews, create_scratch_folder(spark, "review-queue"))

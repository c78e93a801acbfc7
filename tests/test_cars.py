import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    get_query_plan,
    read_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.streams import create_replay, delete_last_commit
from tidemill.cars import (
    batch_layer,
    feedback,
    forests,
    listings,
    messages,
    queries,
    scoring,
    speed_layer,
    sql,
)
from tidemill.cars.totals import BatchView, SpeedView, advance_cut_off, merged_totals
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import (
    read_table,
    read_tables,
    create_small_dataframe,
    stream_table,
)

SQL_PARITY_CASES = [
    (queries.car_fact_incremental_load, sql.LOADED_FACTS),
    (queries.car_state_as_of, sql.STATE_IN_MID_MARCH),
    (queries.car_listing_history, sql.LISTING_VERSIONS),
    (queries.car_review_queue, sql.WAITING_FOR_REVIEW),
    (queries.car_view_repair, sql.REPAIRED_LISTINGS),
    (queries.car_serving_upsert_stream, sql.LIVE_LISTINGS),
    (queries.car_merged_view, sql.FACT_TOTALS),
    (queries.car_view_handover, sql.TOTALS_PER_STAGE),
    (queries.car_message_intake_stream, sql.VALIDATED_REQUESTS),
    (queries.car_batch_layer_refresh, sql.TRAINING_SUMMARY),
    (queries.car_feedback_merge, sql.MERGED_TRAINING_TABLE),
]
JOIN_CASES = [
    (queries.car_feature_enrich_stream, sql.MARKET_FEATURES),
    (queries.car_confidence_routing_stream, sql.BASELINE_ROUTES),
    (queries.car_coverage_accuracy, sql.COVERAGE_BY_THRESHOLD),
    (queries.car_model_gap_view, sql.MODEL_GAPS),
]


@pytest.mark.parametrize(
    ("query", "statement"), SQL_PARITY_CASES + JOIN_CASES, ids=by_query_name
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


@pytest.mark.parametrize(("query", "statement"), JOIN_CASES, ids=by_query_name)
def test_query_matches_sql_without_broadcast(
    spark, without_broadcasts, odd_tables, query, statement
):
    assert_same_rows(query(spark, odd_tables), run_sql(statement, odd_tables))


class Labels:
    """Per-brand counts of the car model labels in the training data."""

    def __init__(self, training_rows: list[dict]):
        self.counts = defaultdict(Counter)
        for row in training_rows:
            self.counts[row["brand"]][row["car_model"]] += 1

    def commonest(self, brand: str) -> str | None:
        return max(self.counts[brand], key=self.counts[brand].get, default=None)

    def check(self, brand: str | None, row) -> None:
        if self.counts[brand]:
            assert row.predicted_model in self.counts[brand] and 0 < row.confidence <= 1
        else:
            assert row.predicted_model is None and row.confidence is None


def split_labelled(tables: str) -> tuple[list[dict], list[dict]]:
    labelled = run_sql(sql.LABELLED_LISTINGS, tables).to_pylist()
    reviewed = [row for row in labelled if row["writer"] == "review"]
    return [row for row in labelled if row["writer"] != "review"], reviewed


def test_forests_beat_majority_class_baseline_on_held_out_listings(
    spark, tables, sample_tables
):
    training, _ = split_labelled(tables)
    labels = Labels([row for row in training if row["fact_id"] % 5])
    rows = queries.car_forest_per_brand(spark, tables).collect()
    assert sorted(row.listing for row in rows) == sorted(
        row["listing"] for row in training if not row["fact_id"] % 5
    )
    for row in rows:
        labels.check(row.brand, row)
    if tables == sample_tables:
        forest_correct = sum(row.predicted_model == row.car_model for row in rows)
        baseline_correct = sum(
            labels.commonest(row.brand) == row.car_model for row in rows
        )
        assert forest_correct - baseline_correct >= 0.3 * len(rows)


def test_streaming_forest_predictions_match_later_reviews(spark, tables, sample_tables):
    training, reviewed = split_labelled(tables)
    labels = Labels(training)
    ground_truth = {row["listing"]: row["car_model"] for row in reviewed}
    requests = {
        row["message_id"]: row
        for row in run_sql(sql.VALIDATED_REQUESTS, tables).to_pylist()
    }
    payloads = {
        row["message_id"]: row["msg_value"] for row in read_rows(tables, "car_messages")
    }
    rows = queries.car_model_predict_stream(spark, tables).collect()
    assert sorted(row.message_id for row in rows) == sorted(requests)

    results_by_payload, gains = {}, []
    for row in rows:
        request = requests[row.message_id]
        is_accepted = row.status == "accepted"
        assert (row.listing, row.status) == (request["listing"], request["status"])
        labels.check(request["brand"] if is_accepted else None, row)
        assert row.route == (
            "warehouse"
            if (row.confidence or 0) > 0.8
            else "review" if is_accepted else "set_aside"
        )
        assert (
            results_by_payload.setdefault(payloads[row.message_id], row[3:]) == row[3:]
        )
        if row.predicted_model and row.listing in ground_truth:
            predictions = row.predicted_model, labels.commonest(request["brand"])
            gains.append(
                (predictions[0] == ground_truth[row.listing])
                - (predictions[1] == ground_truth[row.listing])
            )
    if tables == sample_tables:
        assert sum(gains) >= 0.3 * len(gains) > 0


def test_retraining_on_reviews_improves_accuracy(spark, tables, sample_tables):
    training, reviewed = split_labelled(tables)
    labels = {
        "before": Labels(training),
        "after": Labels(training + [row for row in reviewed if row["fact_id"] % 2]),
    }
    held_out = [row["listing"] for row in reviewed if not row["fact_id"] % 2]
    rows = queries.car_feedback_retrain(spark, tables).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (listing, stage) for listing in held_out for stage in labels
    )
    for row in rows:
        labels[row.stage].check(row.brand, row)
        assert row.covered is ((row.confidence or 0) > 0.8)
    if tables == sample_tables:
        num_correct = Counter(
            row.stage for row in rows if row.predicted_model == row.car_model
        )
        assert (
            num_correct["after"] >= 0.6 * len(held_out)
            and num_correct["after"] > num_correct["before"]
        )


def test_running_stream_reloads_retrained_forests(spark, tables, sample_tables):
    training, reviewed = split_labelled(tables)
    cutoffs = [datetime(2024, 3, 11), datetime(2024, 3, 21)]
    review_snapshots = (
        [row for row in reviewed if row["committed_at"] < cutoff]
        for cutoff in [datetime.min, *cutoffs]
    )
    labels = [Labels(training + rows) for rows in review_snapshots]
    ground_truth = {row["listing"]: row["car_model"] for row in reviewed}
    arrival_times = {
        row["message_id"]: row["received_at"]
        for row in read_rows(tables, "car_messages")
    }
    statement = f"SELECT message_id, listing, brand FROM ({sql.VALIDATED_REQUESTS}) WHERE status = 'accepted'"
    accepted = run_sql(statement, tables)
    result = queries.car_model_refresh_stream(spark, tables)
    assert_same_rows(result.select(*accepted.column_names), accepted)

    is_correct = []
    for row in result.collect():
        assert row.trigger_no == 1 + sum(
            arrival_times[row.message_id] >= cutoff for cutoff in cutoffs
        )
        assert row.learned_from == labels[row.trigger_no - 1].counts[row.brand].total()
        assert row.route == ("warehouse" if (row.confidence or 0) > 0.8 else "review")
        labels[row.trigger_no - 1].check(row.brand, row)
        if row.trigger_no == 3 and row.listing in ground_truth:
            is_correct.append(row.predicted_model == ground_truth[row.listing])
    if tables == sample_tables:
        assert (
            sum(is_correct)
            >= (0.85 if len(arrival_times) > 10_000 else 0.6) * len(is_correct)
            > 0
        )


def test_retrains_only_changed_brands_and_scores_in_single_scan(
    spark, odd_tables, output, request
):
    facts, brands = read_tables(spark, odd_tables, "car_facts", "car_brands")
    labelled = materialize(
        listings.filter_labelled_listings(listings.get_live_listings(facts), brands)
    )
    serving_forests = forests.PublishedForests(spark, output)
    model_dirs = []
    for training in (labelled.filter(~listings.is_reviewed()), labelled):
        forests.PublishedForests(spark, output).retrain(training)
        model_dirs.append(
            {
                forest.brand: forest.folder
                for forest in serving_forests.current().forests
            }
        )
    assert (
        model_dirs[0]["Alfa"] != model_dirs[1]["Alfa"]
        and model_dirs[0]["Beta"] == model_dirs[1]["Beta"]
    )

    predictions = serving_forests.predict(labelled)
    assert get_query_plan(predictions).count(") Scan parquet") == 1
    request.getfixturevalue("without_broadcasts")
    assert_same_rows(serving_forests.predict(labelled), predictions)


def test_offsets_resume_after_restart(spark, tables):
    status = queries.stream_source_status(spark, tables)
    assert_same_rows(
        status.drop("input_rate", "processed_rate"),
        run_sql(sql.OFFSETS_PER_TRIGGER, tables),
    )
    assert all(
        0 <= row.input_rate < math.inf and 0 < row.processed_rate < math.inf
        for row in status.collect()
    )


def test_interrupted_or_repeated_cut_off_advance_preserves_totals(
    spark, odd_tables, output
):
    facts = read_table(spark, odd_tables, "car_facts")
    batch_view = BatchView(spark, f"{output}/batch")
    speed_view = SpeedView(spark, f"{output}/speed")
    batch_view.publish(facts, "2024-03-01 00:00:01")
    speed_view.start(
        stream_table(spark, odd_tables, "car_facts"), "2024-03-01 00:00:01"
    ).finish()
    expected = run_sql(sql.FACT_TOTALS, odd_tables)

    batch_view.publish(facts, "2024-03-15")
    assert_same_rows(merged_totals(batch_view, speed_view), expected)
    advance_cut_off(facts, "2024-03-15", batch_view, speed_view)
    assert_same_rows(merged_totals(batch_view, speed_view), expected)
    assert speed_view.read().agg(F.sum("facts")).first()[0] == sum(
        expected["speed_facts"].to_pylist()
    )
    for invalid_cut_off in ("2024-03-14", "2024-03-16 00:30"):
        with pytest.raises(ValueError, match="full hour after"):
            advance_cut_off(facts, invalid_cut_off, batch_view, speed_view)


def test_incremental_feedback_merge_matches_full_rebuild(spark, odd_tables, output):
    facts, brands = read_tables(spark, odd_tables, "car_facts", "car_brands")
    table = feedback.TrainingTable(spark, output)
    for snapshot in (
        facts.filter("day(changed_at) < 10"),
        facts,
        facts.filter("writer <> 'sync-1.4'"),
    ):
        labelled = listings.filter_labelled_listings(
            listings.get_live_listings(snapshot), brands
        )
        table.merge_listings(labelled)
        merged = table.read().drop("origin")
        assert_same_rows(merged, labelled.select(*merged.columns))


def test_reloaded_forests_reproduce_predictions(spark, odd_tables, output):
    facts, brands = read_tables(spark, odd_tables, "car_facts", "car_brands")
    training = listings.filter_training_listings(
        listings.get_live_listings(facts), brands
    )
    predictions = forests.train_and_test(training, output)
    rescored = forests.BrandForests.load(spark, f"{output}/models").predict(
        training.filter("fact_id % 5 = 0")
    )
    assert_same_rows(rescored.select(*predictions.columns), predictions)
    assert collect_sorted_rows(
        read_published(spark, f"{output}/report"), "brand", "accuracy"
    ) == [("Alfa", 1.0), ("Beta", 0.0)]


def test_incremental_load_includes_facts_at_high_watermark_without_duplicates(
    spark, output
):
    def create_facts(*fact_ids: int):
        rows = [
            (fact_id, datetime(2024, 3, fact_id), datetime(2024, 3, 10, 2, 30))
            for fact_id in fact_ids
        ]
        return create_small_dataframe(
            spark,
            rows,
            "fact_id bigint, changed_at timestamp_ntz, committed_at timestamp_ntz",
        )

    for snapshot in (
        create_facts(1, 1),
        create_facts(1, 1),
        create_facts(1, 2),
        create_facts(1, 2),
    ):
        stored = batch_layer.load_new_facts(snapshot, output)
    assert collect_sorted_rows(stored, "fact_id", "load_no") == [(1, 1), (2, 3)]


def test_repair_overwrites_live_view_and_publishes_discarded_facts(
    spark, odd_tables, output
):
    facts, brands = read_tables(spark, odd_tables, "car_facts", "car_brands")
    batch_layer.refresh_views(facts, brands, output)
    assert collect_sorted_rows(
        read_published(spark, f"{output}/incomplete"), "listing"
    ) == [("overpriced",), ("tie",)]
    batch_layer.repair_live_view(facts, F.col("writer") == "sync-1.4", output)
    live_listings = {
        listing
        for (listing,) in collect_sorted_rows(
            read_published(spark, f"{output}/live"), "listing"
        )
    }
    assert "falsely deleted" in live_listings and "invented" not in live_listings
    assert read_published(spark, f"{output}/discarded").count() == 3


def test_out_of_order_fact_does_not_override_newer_delete(spark, output):
    def create_fact(fact_id: int, listing: str, op: str) -> tuple:
        return fact_id, listing, op, datetime(2024, 3, fact_id)

    replay = create_replay(
        spark,
        "fact_id bigint, listing string, op string, changed_at timestamp_ntz",
        [create_fact(5, "stays gone", "delete"), create_fact(6, "returns", "delete")],
        [create_fact(4, "stays gone", "insert")],
        [create_fact(7, "returns", "update"), create_fact(6, "returns", "delete")],
    )
    live_listings = replay.play(
        lambda facts, trigger: speed_layer.start_listing_upserts(
            facts, output, trigger=trigger
        )
    )
    assert collect_sorted_rows(live_listings, "listing", "fact_id") == [("returns", 7)]


def test_replayed_batch_preserves_original_predictions_in_all_sinks(
    spark, odd_tables, output
):
    brands = read_table(spark, odd_tables, "car_brands")
    requests = messages.validate_requests(
        stream_table(spark, odd_tables, "car_messages"), brands
    )

    def run_prediction(confidence: float) -> list[tuple]:
        prediction_columns = {
            "predicted_model": F.lit("A"),
            "confidence": F.lit(confidence),
        }
        job = speed_layer.start_prediction(
            requests, lambda df: df.withColumns(prediction_columns), output
        )
        return collect_sorted_rows(job.finish(), "message_id", "route")

    original_routes = run_prediction(0.9)
    delete_last_commit(output)
    assert run_prediction(0.1) == original_routes
    assert (
        spark.read.parquet(f"{output}/serving").count()
        == spark.read.parquet(f"{output}/warehouse").count()
        > 0
    )
    assert ("null",) in collect_sorted_rows(
        spark.read.parquet(f"{output}/malformed"), "msg_value"
    )


def test_review_overrides_prediction_regardless_of_merge_order(
    spark, odd_tables, output
):
    facts, brands, raw_messages = read_tables(
        spark, odd_tables, "car_facts", "car_brands", "car_messages"
    )
    labelled = listings.filter_labelled_listings(
        listings.get_live_listings(facts), brands
    )
    baseline = scoring.FrequencyBaseline(labelled.filter(~listings.is_reviewed()))
    routed = scoring.route(
        baseline.predict(messages.validate_requests(raw_messages, brands))
    )
    table = feedback.TrainingTable(spark, output)
    table.merge_predictions(routed)
    assert ("R1", "predicted") in collect_sorted_rows(table.read(), "listing", "origin")
    for _ in range(2):
        table.merge_listings(labelled)
        table.merge_predictions(routed)
    merged = table.read().select("listing", "brand", "car_model", "price", "origin")
    assert_same_rows(merged, run_sql(sql.MERGED_TRAINING_TABLE, odd_tables))

from datetime import date
from functools import partial
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    get_query_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.odd_rows import at, write_tables
from tests.streams import create_replay, delete_last_commit
from tidemill.ads import billing, claims, delivery, queries, ratings, sql
from tidemill.session import session_settings
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import read_table, read_tables, create_small_dataframe
from tidemill.streaming.control import COUNT_STATE_ROWS, UNTIL_STOPPED
from tidemill.streaming.outputs import append_to_files

SQL_PARITY_CASES = [
    (queries.claim_pool, sql.OPEN_ARTICLES),
    (queries.best_work, sql.BEST_WORKS),
    (queries.ad_event_dedup_stream, sql.DISTINCT_EVENTS),
    (queries.ad_delivery_stats_stream, sql.HOURLY_DELIVERY),
    (queries.ad_view_click_join_stream, sql.ATTRIBUTED_CLICKS),
    (queries.advertiser_balance_stream, sql.FINAL_BALANCES),
]
JOIN_CASES = [
    (queries.claim_limit_stream, sql.CLAIM_VERDICTS),
    (queries.claim_screening, sql.SCREENED_CLAIMS),
    (queries.member_rating_update, sql.UPDATED_RATINGS),
    (queries.campaign_eligible_members, sql.ELIGIBLE_MEMBERS),
    (queries.article_ad_targeting, sql.SELECTED_ADS),
    (queries.advertiser_running_balance, sql.RUNNING_BALANCES),
    (queries.ad_settlement, sql.LEDGER),
    (queries.ad_screened_settlement, sql.SCREENED_CHARGES),
]
EVENTS_SCHEMA = "event_id long, campaign_id long, claim_id long, reader_id long, kind string, occurred_at timestamp_ntz"


def event(event_id: int, kind: str = "view", minutes: int = 0, days: int = 0) -> tuple:
    return event_id, 1, 1, 1, kind, at(minutes, days)


@pytest.mark.parametrize(
    ("query", "statement"), SQL_PARITY_CASES + JOIN_CASES, ids=by_query_name
)
def test_query_matches_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


@pytest.mark.parametrize(("query", "statement"), JOIN_CASES, ids=by_query_name)
def test_query_matches_sql_without_broadcast_joins(
    spark, without_broadcasts, odd_tables, query, statement
):
    assert_same_rows(query(spark, odd_tables), run_sql(statement, odd_tables))


def test_approximate_reach_is_close_to_exact_distinct_count(spark, tables):
    exact_sql = """
        SELECT campaign_id, count(DISTINCT reader_id) AS readers, max(occurred_at) AS last_view_at FROM ad_events
        WHERE kind = 'view' AND campaign_id IS NOT NULL AND reader_id IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    expected = run_sql(exact_sql, tables)
    estimated = queries.ad_reach_approx_stream(spark, tables).toArrow()
    assert_same_rows(
        estimated.drop_columns("readers"), expected.drop_columns("readers")
    )
    pairs = list(
        zip(
            estimated.sort_by("campaign_id")["readers"].to_pylist(),
            expected["readers"].to_pylist(),
        )
    )
    assert all(
        abs(estimate - exact) <= max(0.1 * exact, 3) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.9 * len(pairs)


def test_works_with_higher_predicted_ctr_have_higher_observed_ctr(
    spark, tables, sample_tables
):
    performance_sql = """
        SELECT claim_id, count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'view') AS views
        FROM claims LEFT JOIN (SELECT DISTINCT * FROM ad_events) USING (claim_id)
        WHERE submitted_at IS NOT NULL GROUP BY ALL
    """
    stats_by_claim = {
        row["claim_id"]: row for row in run_sql(performance_sql, tables).to_pylist()
    }
    predictions = queries.work_performance_model(spark, tables).collect()
    assert sorted(row.claim_id for row in predictions) == sorted(stats_by_claim)
    best_claim_by_article = {}
    for row in sorted(predictions, key=lambda row: (-row.predicted_rate, row.claim_id)):
        assert 0 <= row.predicted_rate <= 1 and row.held_out == (row.claim_id % 5 == 0)
        assert row.is_best == (
            best_claim_by_article.setdefault(row.article_id, row.claim_id)
            == row.claim_id
        )

    def compute_ctr(rows) -> float:
        clicks, views = (
            sum(stats_by_claim[row.claim_id][metric] for row in rows)
            for metric in ("clicks", "views")
        )
        return clicks / views

    if tables == sample_tables:
        holdout_rows = [row for row in predictions if row.held_out]
        median_rate = median(row.predicted_rate for row in holdout_rows)
        upper_half, lower_half = (
            [
                row
                for row in holdout_rows
                if (row.predicted_rate > median_rate) == is_above
            ]
            for is_above in (True, False)
        )
        assert compute_ctr(upper_half) >= 1.5 * compute_ctr(lower_half)


def run_with_late_duplicates(spark, start_job, output: str):
    """Stream two views, a click and duplicates up to weeks late, restarting between batches and reprocessing one."""
    batches = (
        [event(1)],
        [event(2, days=20), event(1)],
        [event(3, "click"), event(1), event(2, days=20)],
    )
    replay = create_replay(spark, EVENTS_SCHEMA, *batches)
    for batch_id in range(len(batches)):
        replay.release()
        result = start_job(replay.stream.drop("drop_no"), output=output).finish()
        if batch_id == 1:
            delete_last_commit(output)
    return result


def test_event_store_deduplicates_across_restarts(spark, output):
    stored_events = run_with_late_duplicates(spark, delivery.start_event_store, output)
    expected = [(1, date(2024, 3, 10)), (2, date(2024, 3, 30)), (3, date(2024, 3, 10))]
    assert collect_sorted_rows(stored_events, "event_id", "event_date") == expected
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{output}/events"), "event_id", "event_date"
        )
        == expected
    )


def test_late_click_updates_its_event_time_window(spark, output):
    hourly_stats = run_with_late_duplicates(spark, delivery.start_hourly_stats, output)
    assert collect_sorted_rows(hourly_stats, "hour_start", "views", "clicks") == [
        (at(-30), 1, 1),
        (at(-30, days=20), 1, 0),
    ]


def test_views_are_billed_exactly_once(spark, odd_tables, output):
    start_job = partial(
        billing.start_balances, campaigns=read_table(spark, odd_tables, "campaigns")
    )
    assert collect_sorted_rows(run_with_late_duplicates(spark, start_job, output))[
        0
    ] == (1, 10_000, 2, 20_000, -10_000)


def test_attribution_join_buffers_unmatched_events_and_evicts_expired_state(
    spark, output
):
    watermark_advancing_batch = [event(8, days=30), event(9, "click", days=31)]
    replay = create_replay(
        spark,
        EVENTS_SCHEMA,
        [event(2, "click", 45)],
        [event(1), event(2, "click", 45)],
        watermark_advancing_batch,
    )
    while replay.waiting:
        replay.release()
        job = append_to_files(
            delivery.attribute_clicks(replay.stream, salts=1),
            output,
            settings=COUNT_STATE_ROWS,
        )
        attributed_clicks = job.finish()
    assert collect_sorted_rows(
        attributed_clicks, "view_id", "click_id", "delay_ms"
    ) == [(1, 2, 45 * 60_000)]
    (join_state,) = (
        state
        for state in job.query.lastProgress.stateOperators
        if "Join" in state.operatorName
    )
    assert join_state.numRowsTotal == 3


def test_event_store_does_not_read_output_of_earlier_micro_batches(spark, output):
    replay = create_replay(
        spark, EVENTS_SCHEMA, *([event(event_id), event(0)] for event_id in range(30))
    )
    with (
        session_settings(spark, {"spark.sql.shuffle.partitions": "1"}),
        delivery.start_event_store(
            replay.stream.drop("drop_no"), output, trigger=UNTIL_STOPPED
        ) as job,
    ):
        original_contents = {}
        while replay.waiting:
            replay.release()
            job.query.processAllAvailable()
            for file in (
                set(Path(output).glob("events/*/*.parquet")) - original_contents.keys()
            ):
                original_contents[file] = file.read_bytes()
                file.write_text(
                    "deliberately corrupted for the test, so that reading it would fail"
                )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert len(original_contents) == 30 and collect_sorted_rows(
        job.read(), "event_id"
    ) == list(zip(range(30)))


def test_attribution_writes_late_events_to_side_output(spark, output):
    watermark_advancing_batches = [
        [event(10 + days, days=days), event(20 + days, "click", days=days)]
        for days in (5, 6)
    ]
    replay = create_replay(
        spark,
        EVENTS_SCHEMA,
        [event(1)],
        *watermark_advancing_batches,
        [event(2, "click", 10), event(3, "click", 10, days=5)],
    )
    attributed_clicks = replay.play(
        partial(delivery.start_attribution, output=output, salts=1)
    )
    assert collect_sorted_rows(attributed_clicks, "view_id", "click_id") == [
        (15, 3),
        (15, 25),
        (16, 26),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/late"), "event_id", "kind"
    ) == [(2, "click")]


def test_blocked_claim_takes_no_slot_and_is_not_paid(spark, tmp_path, output):
    tables = write_tables(
        tmp_path,
        members=[
            (1, "author", "author", 10, None, None, None, ["barred"], None),
            (2, "barred", "reformer", None, 10.0, 0, None, None, None),
            *(
                (n, f"r{n}", "reformer", None, float(n), 0, None, None, None)
                for n in (3, 4, 5)
            ),
        ],
        campaigns=[(1, 9, "ad", 100, None, None, None, None, None, None)],
        articles=[(1, 1, at(), None, None, None, None, None)],
        claims=[(n, 1, n, 1, at(n), at(n), True) for n in (2, 3, 4, 5)],
        ad_events=[
            (event_id, 1, claim_id, 1, "view", at(), at())
            for event_id, claim_id in enumerate([2, 5, 5, 4])
        ],
    )
    inputs = read_tables(
        spark, tables, "claims", "articles", "members", "campaigns", "ad_events"
    )
    assert collect_sorted_rows(billing.settle_screened(*inputs, output)) == [
        (at().date(), 5, 1, 9, 1, 5, 2, 2000, 800, 600, 600)
    ]
    assert collect_sorted_rows(read_published(spark, f"{output}/barred")) == [
        (2, "author_blocks_reformer")
    ]
    assert collect_sorted_rows(
        read_published(spark, f"{output}/unbilled"), "claim_id"
    ) == [(2,), (4,)]
    assert collect_sorted_rows(
        read_published(spark, f"{output}/ledger"), "amount_micros"
    ) == [(-2000,), (600,), (600,), (800,)]


def test_incremental_rating_run_scans_only_unprocessed_days(spark, odd_tables, output):
    events, members, *claims_and_articles = read_tables(
        spark, odd_tables, "ad_events", "members", "claims", "articles"
    )
    initial_events = ratings.filter_unrated_events(events, date(2024, 3, 10), output)
    ratings.update_ratings(
        members,
        ratings.compute_daily_performance(initial_events, *claims_and_articles),
        output,
    )
    plan = get_query_plan(
        ratings.filter_unrated_events(events, date(2024, 3, 20), output)
    )
    assert (
        "GreaterThanOrEqual(occurred_at,2024-03-11" in plan
        and "LessThan(occurred_at,2024-03-21" in plan
    )


def test_late_arriving_earlier_claim_displaces_later_claim(spark, output):
    def make_claim(claim_id: int, reformer_id: int, minutes: int) -> tuple:
        return claim_id, 1, reformer_id, at(minutes)

    replay = create_replay(
        spark,
        "claim_id bigint, article_id bigint, reformer_id bigint, claimed_at timestamp_ntz",
        [
            make_claim(1, 1, 10),
            make_claim(2, 2, 20),
            make_claim(3, 3, 30),
            make_claim(4, 4, 40),
        ],
        [make_claim(5, 4, 15)],
    )
    verdicts = replay.play(partial(claims.start_claim_limit, output=output))
    assert collect_sorted_rows(verdicts, "claim_id", "verdict", "slot") == [
        (1, "accepted", 1),
        (2, "accepted", 3),
        (3, "full", None),
        (4, "repeat", None),
        (5, "accepted", 2),
    ]
    assert (1,) not in collect_sorted_rows(
        spark.read.parquet(f"{output}/changes/batch=1"), "claim_id"
    )


def test_rating_updates_apply_each_day_once_across_runs(spark, odd_tables, output):
    members = read_table(spark, odd_tables, "members")
    daily_performance = ratings.compute_daily_performance(
        *read_tables(spark, odd_tables, "ad_events", "claims", "articles")
    )
    for run_input in (
        daily_performance.filter(F.col("day") <= date(2024, 3, 10)),
        daily_performance,
        daily_performance,
    ):
        stored_ratings = ratings.update_ratings(members, run_input, output)
    assert_same_rows(
        stored_ratings.drop("rated_until"), run_sql(sql.UPDATED_RATINGS, odd_tables)
    )


def test_settlement_is_idempotent_and_accounts_for_every_view(
    spark, odd_tables, output
):
    inputs = read_tables(
        spark, odd_tables, "claims", "articles", "members", "campaigns", "ad_events"
    )
    for _ in range(2):
        ledger = billing.settle(*inputs, output)
    assert_same_rows(ledger, run_sql(sql.LEDGER, odd_tables))
    billed_views = (
        ledger.filter("party_kind = 'platform'").agg(F.sum("views")).first()[0]
    )
    unbilled_views = read_published(spark, f"{output}/unbilled").count()
    assert (
        billed_views + unbilled_views
        == inputs[-1].filter("kind = 'view'").distinct().count()
    )


def test_check_balanced_raises_on_unbalanced_ledger(spark):
    ledger = create_small_dataframe(
        spark,
        [(date(2024, 3, 1), 5), (date(2024, 3, 1), -4)],
        "settle_date date, amount_micros long",
    )
    with pytest.raises(ValueError, match="2024-03-01 is off by 1"):
        billing.check_balanced(ledger)

"""Tests for data sources. No test opens a connection, and all addresses are dummy values."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    collect_sorted_rows,
    run_sql,
)
from tidemill.ads import sql as ads_sql
from tidemill.cars import sql as cars_sql
from tidemill.commands.tables import QUERIES
from tidemill.corpus import sql as corpus_sql
from tidemill.games import sql as games_sql
from tidemill.sinks.tables import publish
from tidemill.sources import connectors, lines
from tidemill.sources.replay import replay_table
from tidemill.sources.tables import read_table, create_small_dataframe
from tidemill.streaming.outputs import append_to_files

REPLAY_CASES = [
    (QUERIES["claim_limit_stream"], ads_sql.CLAIM_VERDICTS),
    (QUERIES["ad_event_dedup_stream"], ads_sql.DISTINCT_EVENTS),
    (QUERIES["ad_delivery_stats_stream"], ads_sql.HOURLY_DELIVERY),
    (QUERIES["advertiser_balance_stream"], ads_sql.FINAL_BALANCES),
    (QUERIES["car_serving_upsert_stream"], cars_sql.LIVE_LISTINGS),
    (QUERIES["cooccurrence_global_stream"], corpus_sql.HARMONIC_WEIGHTS),
    (QUERIES["replay_memory_stream"], games_sql.RECENT_TRANSITIONS),
    (QUERIES["episode_scores_stream"], games_sql.EPISODE_SCORES),
]


def test_socket_address_is_parsed_into_source_options():
    options = lines.socket_options("socket://feed.example:9999")
    assert options == {
        "host": "feed.example",
        "port": "9999",
        "includeTimestamp": "true",
    }
    with pytest.raises(ValueError, match="host:port"):
        lines.socket_options("socket://feed.example")


def test_socket_and_file_streams_have_same_schema(spark, tmp_path):
    streams = [
        lines.stream_lines(spark, source)
        for source in ("socket://feed.example:9999", str(tmp_path))
    ]
    assert all(stream.isStreaming for stream in streams)
    assert (
        streams[0].dtypes
        == streams[1].dtypes
        == [("line_text", "string"), ("received_at", "timestamp_ntz")]
    )


def test_numbered_read_keeps_unnumbered_lines_intact(spark, tmp_path):
    (tmp_path / "a.txt").write_text("7\td1\tcar\nd2\tcar\n8\n")
    lines_df = lines.read_lines(spark, str(tmp_path), numbered=True)
    assert collect_sorted_rows(lines_df) == [
        (None, "8"),
        (None, "d2\tcar"),
        (7, "d1\tcar"),
    ]


def test_topics_are_parsed_from_comma_separated_list():
    options = connectors.kafka_options(
        "broker.example:9092", " web, dealer,,web", records_per_trigger=500
    )
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "web,dealer",
        "500",
    )
    with pytest.raises(ValueError, match="topic"):
        connectors.parse_topics(" , ")


def test_kafka_records_map_to_stored_message_schema(spark, empty_tables):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records = create_small_dataframe(
        spark,
        [(b"L1", b"{}", "web", 3, 17, datetime(2024, 3, 10, 2, 30, tzinfo=UTC))],
        schema,
    )
    messages = connectors.kafka_messages(records)
    assert messages.dtypes == read_table(spark, empty_tables, "car_messages").dtypes
    assert collect_sorted_rows(messages.drop("message_id")) == [
        ("web", 3, 17, "L1", "{}", datetime(2024, 3, 10, 2, 30))
    ]


def test_jdbc_location_is_parsed_into_table_and_options():
    options = connectors.jdbc_options(
        "jdbc:mysql://db.example/cars?ssl=true#facts&numPartitions=8"
    )
    assert options == {
        "url": "jdbc:mysql://db.example/cars?ssl=true",
        "dbtable": "facts",
        "numPartitions": "8",
    }
    with pytest.raises(ValueError, match="table"):
        connectors.jdbc_options("jdbc:mysql://db.example/cars")


def test_location_resolves_to_catalog_table_path_or_latest_version(spark, output):
    spark.range(1).createOrReplaceTempView("one")
    for count in (2, 3):
        publish(spark.range(count, numPartitions=1), output)
    locations = ["table:one", f"{output}/version=0", output]
    assert [
        connectors.read_location(spark, location).count() for location in locations
    ] == [1, 2, 3]


@pytest.mark.parametrize(("files", "triggers"), [(1, 3), (4, 4), (12, 3)])
def test_replay_runs_micro_batches_and_restarts_for_any_file_count(
    spark, sample_tables, tmp_path, monkeypatch, files, triggers
):
    source_df = read_table(spark, sample_tables, "claims")
    start_calls = []
    source_df.repartition(files).write.parquet(str(tmp_path / "claims.parquet"))
    if files > 1:
        monkeypatch.delattr("tidemill.sources.replay.Replay")

    def start(stream, trigger):
        start_calls.append(trigger)
        return append_to_files(stream, str(tmp_path / "copy"), trigger=trigger)

    assert_same_rows(
        replay_table(spark, str(tmp_path), "claims", start, "claim_id"), source_df
    )
    assert (
        len(start_calls) == 2
        and len(list(tmp_path.glob("copy/_checkpoint/commits/[0-9]*"))) == triggers
    )


@pytest.fixture(scope="module")
def scattered_tables(odd_tables, tmp_path_factory) -> str:
    """Split each edge-case table round-robin into four Parquet files."""
    folder = tmp_path_factory.mktemp("scattered")
    for file in Path(odd_tables).glob("*.parquet"):
        (folder / file.name).mkdir()
        table = pq.read_table(file)
        for part in range(4):
            pq.write_table(table[part::4], folder / file.name / f"{part}.parquet")
    return str(folder)


@pytest.mark.parametrize(("query", "statement"), REPLAY_CASES, ids=by_query_name)
def test_replayed_query_matches_sql_on_multi_file_tables(
    spark, scattered_tables, query, statement
):
    assert_same_rows(
        query(spark, scattered_tables), run_sql(statement, scattered_tables)
    )

from datetime import date

import pytest

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    collect_sorted_rows,
    run_sql,
)
from tests.streams import create_replay, delete_last_commit
from tidemill.devices import analysis, jobs, queries, sql
from tidemill.devices.parsing import SOCKET_SEPARATOR, parse_readings
from tidemill.sinks.tables import read_published
from tidemill.sources.tables import create_small_dataframe, stream_feed
from tidemill.streaming.control import UNTIL_STOPPED
from tidemill.streaming.outputs import publish_snapshots

SQL_PARITY_CASES = [
    (queries.device_file_report, sql.TYPE_REPORT),
    (queries.device_line_rejects, sql.REJECTED_LINES),
    (queries.device_count_stream, sql.DEVICE_COUNTS),
    (queries.device_adhoc_sql, sql.HEAVY_SENDERS),
    (queries.device_type_average_stream, sql.TYPE_AVERAGES),
    (queries.device_signal_file_sink, sql.STRONG_SIGNALS),
    (queries.device_row_writer_export, sql.EXPORTED_READINGS),
    (queries.device_events_per_minute, sql.MINUTE_COUNTS),
    (queries.device_peak_minute_stream, sql.PEAK_MINUTES),
]
JOIN_CASES = [
    (queries.device_type_join_stream, sql.ALARM_FLAGS),
    (queries.device_unlisted_types_stream, sql.UNLISTED_TYPE_AVERAGES),
    (queries.device_type_right_join, sql.READINGS_WITH_DEVICE_TYPES),
]
READINGS_SCHEMA = "device string, device_type string, signal double"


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


@pytest.fixture
def log_folder(tmp_path) -> str:
    raw_dates = ["2024-1-5", "2024-02-30", "2023-13-05", "2024-3-0"]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "a.log").write_text(
        "".join(f"d{i}\tcar\t1\t{raw_date}\n" for i, raw_date in enumerate(raw_dates))
        + "oops\n"
    )
    return str(tmp_path / "logs")


def test_load_rolls_over_out_of_range_dates_and_quarantines_malformed_lines(
    spark, log_folder, output
):
    assert collect_sorted_rows(
        jobs.load_logs(spark, log_folder, output), "device", "reading_date"
    ) == [
        ("d0", date(2024, 1, 5)),
        ("d1", date(2024, 3, 1)),
        ("d2", date(2024, 1, 5)),
        ("d3", date(2024, 2, 29)),
    ]
    assert collect_sorted_rows(read_published(spark, f"{output}/quarantine")) == [
        (None, "oops", "too_few_fields")
    ]


def test_strict_load_rejects_invalid_dates(spark, log_folder, output):
    assert collect_sorted_rows(
        jobs.load_logs(spark, log_folder, output, roll_over=False), "device"
    ) == [("d0",)]


def test_report_lists_device_for_each_strong_reading(spark, output):
    lines = [
        (f"{device}\tcar\t{signal}\t2024-1-1",)
        for device, signal in [("a", 2.2), ("b", 2.3), ("b", 9)]
    ]
    jobs.publish_log_report(
        create_small_dataframe(spark, lines, "line_text string"), output
    )
    assert collect_sorted_rows(read_published(spark, f"{output}/strong_devices")) == [
        ("b",),
        ("b",),
    ]


def test_device_counts_view_updates_after_each_batch(spark, output):
    replay = create_replay(
        spark,
        READINGS_SCHEMA,
        [("a", "car", 1.0)],
        [("a", "car", 1.0), ("b", "car", 1.0)],
    )
    query = jobs.start_device_counts(replay.stream, output, trigger=UNTIL_STOPPED).query
    try:
        for expected in ([], [("a", 1)], [("a", 2), ("b", 1)]):
            assert (
                collect_sorted_rows(spark.sql("SELECT * FROM aggregates")) == expected
            )
            replay.release()
            query.processAllAvailable()
    finally:
        query.stop()
    result = jobs.query_device_counts(
        replay.stream, output, "SELECT max(readings) AS most FROM aggregates"
    )
    assert collect_sorted_rows(result) == [(2,)]


def test_type_averages_write_only_changed_rows_and_are_idempotent_on_batch_replay(
    spark, output
):
    first_batch = [("a", "car", 1.0), ("a", "phone", 5.0)]
    replay = create_replay(
        spark, READINGS_SCHEMA, first_batch, [("a", "car", 2.0)], [("a", "car", 6.0)]
    )
    for _ in range(2):
        replay.release()
        jobs.start_type_averages(replay.stream, output).finish()
    delete_last_commit(output)
    replay.release()
    assert collect_sorted_rows(
        jobs.start_type_averages(replay.stream, output).finish()
    ) == [("car", 3, 3.0), ("phone", 1, 5.0)]
    assert collect_sorted_rows(spark.read.parquet(f"{output}/changes/batch=1")) == [
        ("car", 2, 1.5)
    ]


def test_strong_signals_file_sink_rejects_complete_output_mode(spark, output):
    with pytest.raises(ValueError, match="append"):
        jobs.start_strong_signals(
            create_replay(spark, READINGS_SCHEMA).stream, output, mode="complete"
        )


def test_streaming_minute_counts_match_batch(spark, odd_tables, output):
    readings = parse_readings(
        stream_feed(spark, odd_tables, "device_socket"), SOCKET_SEPARATOR
    )
    minute_counts = analysis.count_readings_per_minute(readings)
    assert_same_rows(
        publish_snapshots(minute_counts, output).finish(),
        queries.device_events_per_minute(spark, odd_tables),
    )

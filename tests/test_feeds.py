from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_rows,
    by_query_name,
    collect_sorted_rows,
    run_sql,
)
from tests.streams import create_replay, delete_last_commit
from tidemill.feeds import monitoring, people, queries, sql, word_counts, word_windows
from tidemill.feeds.word_windows import WindowConfig
from tidemill.sources.lines import stream_lines
from tidemill.sources.tables import create_small_dataframe
from tidemill.streaming.progress import ProgressLog

SQL_PARITY_CASES = [
    (queries.word_count_stream, sql.WORD_COUNTS),
    (queries.word_count_at_rest, sql.WORD_COUNTS),
    (queries.top_words_stream, sql.TOP_WORDS),
    (queries.word_count_restart, sql.WORD_COUNTS_AROUND_STOP),
    (queries.word_window_count_stream, sql.ARRIVAL_WINDOW_COUNTS),
    (queries.word_window_watermark_stream, sql.EVENT_WINDOW_COUNTS),
    (queries.word_window_append_stream, sql.FINALIZED_WINDOW_COUNTS),
    (queries.word_window_update_stream, sql.WINDOW_COUNT_UPDATES),
    (queries.watermark_audit, sql.WATERMARK_LOSSES),
    (queries.people_csv_stream, sql.TYPED_PEOPLE),
]
TIMESTAMPED_LINES_SCHEMA = "line_text string, sent_at timestamp_ntz"


def minutes_after_noon(minutes: int) -> datetime:
    return datetime(2024, 1, 1, 12, minutes)


LATE_EVENT_BATCHES = [
    [("dog", minutes_after_noon(7)), ("owl", minutes_after_noon(8))],
    [("dog", minutes_after_noon(14)), ("cat", minutes_after_noon(9))],
    [
        ("cat", minutes_after_noon(15)),
        ("dog", minutes_after_noon(8)),
        ("owl", minutes_after_noon(13)),
        ("owl", minutes_after_noon(21)),
    ],
    [("owl", minutes_after_noon(17)), ("donkey", minutes_after_noon(4))],
]


@pytest.mark.parametrize(("query", "statement"), SQL_PARITY_CASES, ids=by_query_name)
def test_query_matches_reference_sql(spark, tables, query, statement):
    assert_same_rows(query(spark, tables), run_sql(statement, tables))


def test_progress_log_matches_input_batches(spark, tables):
    progress_df = queries.stream_progress_log(spark, tables)
    assert_same_rows(
        progress_df.drop("duration_ms"), run_sql(sql.LINES_PER_BATCH, tables)
    )
    assert all(
        duration >= 0 for (duration,) in collect_sorted_rows(progress_df, "duration_ms")
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("ab \t ", max_size=8), min_size=20, max_size=50))
def test_only_trailing_empty_words_are_dropped(session, lines):
    expected = Counter(
        word
        for line in lines
        if line.strip(" ") or not line
        for word in line.rstrip(" ").split(" ")
    )
    counts_df = word_counts.count_words(
        create_small_dataframe(session, zip(lines), "line_text string")
    )
    assert dict(counts_df.collect()) == expected


def test_file_stream_word_count_is_idempotent_across_restarts_and_batch_replay(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run_word_count():
        return collect_sorted_rows(
            word_counts.start_word_count(
                stream_lines(spark, str(input_dir)), output
            ).finish()
        )

    (input_dir / "first.txt").write_text("dog owl\ndog\n")
    assert run_word_count() == run_word_count() == [("dog", 2), ("owl", 1)]
    (input_dir / "first.txt").write_text("an old file is never read again\n")
    (input_dir / "second.txt").write_text("owl cat\n")
    assert run_word_count() == [("cat", 1), ("dog", 2), ("owl", 2)]
    delete_last_commit(output)
    (input_dir / "third.txt").write_text("cat\n")
    assert run_word_count() == [("cat", 2), ("dog", 2), ("owl", 2)]


def test_word_is_counted_in_every_overlapping_window(spark):
    lines_df = create_small_dataframe(
        spark,
        [("dog", minutes_after_noon(7)), ("owl", minutes_after_noon(10))],
        TIMESTAMPED_LINES_SCHEMA,
    )
    counts_df = word_windows.count_words_by_window(lines_df, queries.LONG_EVENT_WINDOWS)
    assert collect_sorted_rows(counts_df, "word", "window_start", "window_end") == [
        ("dog", minutes_after_noon(0), minutes_after_noon(10)),
        ("dog", minutes_after_noon(5), minutes_after_noon(15)),
        ("owl", minutes_after_noon(5), minutes_after_noon(15)),
        ("owl", minutes_after_noon(10), minutes_after_noon(20)),
    ]


def test_ordered_output_is_sorted_by_window_start(spark, tmp_path):
    window_config = queries.LONG_EVENT_WINDOWS
    start_query = partial(
        word_windows.start_all_windows,
        output=str(tmp_path),
        windows=window_config,
        ordered=True,
    )
    create_replay(spark, TIMESTAMPED_LINES_SCHEMA, sum(LATE_EVENT_BATCHES, [])).play(
        start_query
    )
    files = sorted(tmp_path.glob("version=0/*.parquet"))
    window_starts = [
        start
        for file in files
        for start in pq.read_table(file)["window_start"].to_pylist()
    ]
    assert len(set(window_starts)) == 6 and window_starts == sorted(window_starts)


def test_append_mode_counts_late_events_only_within_watermark(spark, tmp_path, output):
    replay = create_replay(spark, TIMESTAMPED_LINES_SCHEMA, *LATE_EVENT_BATCHES)
    start_query = partial(
        word_windows.start_finished_windows,
        output=output,
        windows=queries.LONG_EVENT_WINDOWS,
        name="late",
    )
    with ProgressLog(
        spark, str(tmp_path / "log"), ["late"], flush_every=3
    ) as progress_log:
        finalized_df = replay.play(start_query)
    assert collect_sorted_rows(finalized_df, "window_start", "word", "word_count") == [
        (minutes_after_noon(0), "cat", 1),
        (minutes_after_noon(0), "dog", 2),
        (minutes_after_noon(0), "owl", 1),
    ]

    triggers = (
        progress_log.read().filter("input_rows > 0").orderBy("trigger_no").collect()
    )
    assert [trigger.watermark[11:16] for trigger in triggers[1:]] == [
        "11:58",
        "12:04",
        "12:11",
    ]
    assert triggers[3].state_rows < triggers[2].state_rows
    input_rows = [
        (*line, batch_id)
        for batch_id, batch in enumerate(LATE_EVENT_BATCHES)
        for line in batch
    ]
    lines_df = create_small_dataframe(
        spark, input_rows, f"{TIMESTAMPED_LINES_SCHEMA}, drop_no int"
    )
    audit_df = word_windows.audit_watermark(lines_df, queries.LONG_EVENT_WINDOWS)
    assert collect_sorted_rows(audit_df, "drop_no", "ignored_pairs") == [
        (row.trigger_no, row.late_rows_dropped) for row in triggers
    ]


def test_update_mode_returns_latest_window_counts(spark, output):
    start_query = partial(
        word_windows.start_changed_windows,
        output=output,
        windows=queries.LONG_EVENT_WINDOWS,
    )
    latest_df = create_replay(
        spark, TIMESTAMPED_LINES_SCHEMA, *LATE_EVENT_BATCHES
    ).play(start_query)
    filtered_df = latest_df.filter(F.col("word").startswith("do"))
    assert collect_sorted_rows(filtered_df, "window_start", "word_count") == [
        (minutes_after_noon(0), 2),
        (minutes_after_noon(5), 3),
        (minutes_after_noon(10), 1),
    ]


def test_append_mode_requires_watermark(spark, output):
    stream_df = create_replay(spark, TIMESTAMPED_LINES_SCHEMA).stream
    with pytest.raises(AnalysisException, match="watermark"):
        word_windows.start_finished_windows(
            stream_df, output, WindowConfig("sent_at", "10 minutes", "5 minutes")
        )


def test_people_ingestion_reads_only_new_files_after_restart(spark, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    for line in ("amy,30", "bob,x"):
        people.write_csv_files_atomically(
            create_small_dataframe(spark, [(line,)], "line_text string"), input_dir
        )
        ingested_df = people.start_people_ingestion(spark, input_dir, output).finish()
    assert collect_sorted_rows(ingested_df) == [("amy", 30), ("bob", None)]


def test_stream_failure_is_logged_and_stops_other_streams(spark, output):
    replays = {
        name: create_replay(spark, "line_text string", [("x",)], [("y",)])
        for name in ("sound", "broken")
    }
    replays["broken"].stream = replays["broken"].stream.filter(
        F.raise_error("line_text").isNull()
    )
    with pytest.raises(StreamingQueryException):
        monitoring.replay_concurrently(spark, replays, output)
    terminations_df = spark.read.parquet(f"{output}/progress").filter("event = 'ended'")
    assert collect_sorted_rows(
        terminations_df.select(
            "query_name", F.col("failure").isNotNull().alias("failed")
        )
    ) == [
        ("broken", True),
        ("sound", False),
    ]

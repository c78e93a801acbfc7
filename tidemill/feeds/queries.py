"""Queries that run the feed jobs to completion on the ``feed_lines`` table in a tables directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.feeds import monitoring, people, word_counts, word_windows
from tidemill.feeds.word_windows import WindowConfig
from tidemill.folders import create_scratch_folder
from tidemill.sources.replay import Replay
from tidemill.sources.tables import read_feed, stream_feed

ARRIVAL_WINDOWS = WindowConfig("received_at", "10 seconds", "5 seconds")
SHORT_EVENT_WINDOWS = WindowConfig(
    "sent_at", "10 seconds", "5 seconds", delay="1 minute"
)
LONG_EVENT_WINDOWS = WindowConfig(
    "sent_at", "10 minutes", "5 minutes", delay="10 minutes"
)
LAST_BATCH_BEFORE_STOP = 2
MONITORED_FEEDS = ("words", "device_socket")


def _build_feed_replay(
    spark: SparkSession, tables: str, feed: str, *columns: str
) -> Replay:
    return Replay(
        read_feed(spark, tables, feed).select("drop_no", *columns), F.col("drop_no")
    )


def word_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``words`` feed and return the running count of each word."""
    lines = stream_feed(spark, tables, "words")
    return word_counts.start_word_count(
        lines, create_scratch_folder(spark, "word-count")
    ).finish()


def word_count_at_rest(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in batch mode, to validate or replace the streaming result."""
    return word_counts.count_words(read_feed(spark, tables, "words"))


def top_words_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``words`` feed and maintain a ranking of its 100 most frequent words."""
    lines = stream_feed(spark, tables, "words")
    return word_counts.start_top_words(
        lines, create_scratch_folder(spark, "top-words")
    ).finish()


def word_count_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Stop the job after the first batches, restart it, and return each word's count after both runs."""
    lines = read_feed(spark, tables, "words").select("drop_no", "line_text")
    replay = Replay(lines, (F.col("drop_no") > LAST_BATCH_BEFORE_STOP).cast("int"))
    output = create_scratch_folder(spark, "word-count")
    replay.release_through(0)
    counts_at_stop = word_counts.start_word_count(replay.stream, output).finish()
    replay.release_through(1)
    final_counts = word_counts.start_word_count(replay.stream, output).finish()
    joined = final_counts.join(
        counts_at_stop.withColumnRenamed("word_count", "count_at_stop"), "word", "left"
    )
    return joined.fillna({"count_at_stop": 0}).select(
        "word", "count_at_stop", "word_count"
    )


def word_window_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in 10-second sliding arrival-time windows, writing the output sorted by window."""
    lines = stream_feed(spark, tables, "words")
    output = create_scratch_folder(spark, "word-windows")
    return word_windows.start_all_windows(
        lines, output, ARRIVAL_WINDOWS, ordered=True
    ).finish()


def word_window_watermark_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Count words in 10-second event-time windows, in complete mode so that late data is still counted."""
    output = create_scratch_folder(spark, "word-windows")
    replay = _build_feed_replay(spark, tables, "words", "line_text", "sent_at")
    return replay.play(
        partial(
            word_windows.start_all_windows, output=output, windows=SHORT_EVENT_WINDOWS
        )
    )


def word_window_append_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return word counts for the 10-minute windows finalized by the watermark, excluding dropped late data."""
    output = create_scratch_folder(spark, "finished-windows")
    replay = _build_feed_replay(spark, tables, "words", "line_text", "sent_at")
    return replay.play(
        partial(
            word_windows.start_finished_windows,
            output=output,
            windows=LONG_EVENT_WINDOWS,
        )
    )


def word_window_update_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the change log of the 10-minute window counts updated by each input batch."""
    output = create_scratch_folder(spark, "changed-windows")
    replay = _build_feed_replay(spark, tables, "words", "line_text", "sent_at")
    replay.play(
        partial(
            word_windows.start_changed_windows,
            output=output,
            windows=LONG_EVENT_WINDOWS,
        )
    )
    _, table = word_windows.build_window_count_updates(
        replay.stream, output, LONG_EVENT_WINDOWS
    )
    return table.changes.read().select("drop_no", "window_start", "word", "word_count")


def watermark_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Report each input batch's watermark and its late and dropped word counts for a 10-minute delay."""
    return word_windows.audit_watermark(
        read_feed(spark, tables, "words"), LONG_EVENT_WINDOWS
    )


def people_csv_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the ``people_csv`` feed into typed rows from CSV files that arrive before and after a restart."""
    lines = read_feed(spark, tables, "people_csv")
    folder = create_scratch_folder(spark, "people")
    before_stop = F.col("drop_no") <= LAST_BATCH_BEFORE_STOP
    for batch_filter in (before_stop, ~before_stop):
        people.write_csv_files_atomically(lines.filter(batch_filter), f"{folder}/inbox")
        ingested = people.start_people_ingestion(
            spark, f"{folder}/inbox", f"{folder}/people"
        ).finish()
    return ingested


def stream_progress_log(spark: SparkSession, tables: str) -> DataFrame:
    """Report input rows, cumulative rows and duration per trigger for two concurrently streamed feeds."""
    replays = {
        feed: _build_feed_replay(spark, tables, feed) for feed in MONITORED_FEEDS
    }
    events = monitoring.replay_concurrently(
        spark, replays, create_scratch_folder(spark, "progress")
    )
    return monitoring.get_nonempty_triggers(events)

"""Commands for word counts and CSV ingestion on text feeds.

SOURCE is a folder of text files, socket://host:port, or feed:<tables>#<name>.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemill.feeds import word_counts, word_windows
from tidemill.feeds.people import start_people_ingestion
from tidemill.feeds.word_windows import WindowConfig
from tidemill.sinks.tables import publish
from tidemill.sources.lines import read_lines, stream_lines
from tidemill.sources.tables import read_feed
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.streaming.outputs import show_on_console


def count(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    trigger: str = UNTIL_STOPPED,
    console: bool = False,
) -> StreamJob | StreamingQuery:
    """Maintain a running count per word, or print it after every trigger with --console."""
    lines = stream_lines(spark, source)
    if console:
        return show_on_console(
            word_counts.count_words(lines), output, "complete", trigger=trigger
        )
    return word_counts.start_word_count(lines, output, trigger=trigger)


def count_at_rest(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run a batch word count over a folder of text files."""
    return publish(word_counts.count_words(read_lines(spark, folder)), output)


def top_words(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    words: int = word_counts.TOP_WORDS,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Maintain a sorted list of the most frequent words."""
    return word_counts.start_top_words(
        stream_lines(spark, source), output, words, trigger=trigger
    )


def count_windows(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    length: str = "10 seconds",
    slide: str = "5 seconds",
    delay: str | None = None,
    time: Literal["received_at", "sent_at"] = "received_at",
    mode: Literal["complete", "append", "update"] = "complete",
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Count words in sliding windows, with an optional watermark delay set by --delay.

    complete  publishes all windows in order after every trigger, and never drops late data
    append    writes each window once, when the watermark has passed its end
    update    logs and upserts the counts that changed in each micro-batch
    """
    lines = stream_lines(spark, source)
    window_config = WindowConfig(time, length, slide, delay)
    if mode == "complete":
        return word_windows.start_all_windows(
            lines, output, window_config, ordered=True, trigger=trigger
        )
    start_stream = (
        word_windows.start_finished_windows
        if mode == "append"
        else word_windows.start_changed_windows
    )
    return start_stream(lines, output, window_config, trigger=trigger)


def audit_watermark(
    spark: SparkSession,
    tables: str,
    *,
    feed: str = "words",
    length: str = "10 minutes",
    slide: str = "5 minutes",
    delay: str = "10 minutes",
) -> DataFrame:
    """Show how many words in a stored feed would be late or dropped with a given watermark delay."""
    window_config = WindowConfig("sent_at", length, slide, delay)
    return word_windows.audit_watermark(
        read_feed(spark, tables, feed), window_config
    ).orderBy("drop_no")


def people(
    spark: SparkSession, folder: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Ingest name,age records from CSV files as they arrive in a folder, appending them to OUTPUT."""
    return start_people_ingestion(spark, folder, output, trigger=trigger)

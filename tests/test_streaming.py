"""Tests for starting and monitoring streaming queries, and for rejecting unsupported ones."""

from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.streams import create_replay
from tidemill.session import session_settings
from tidemill.sinks.row_writer import JsonFolderWriter
from tidemill.sources.tables import create_small_dataframe
from tidemill.streaming.control import STATE_DEFAULTS, await_termination, start_query
from tidemill.streaming.outputs import (
    append_to_files,
    write_rows_exactly_once,
    publish_snapshots,
    show_on_console,
)
from tidemill.streaming.progress import ProgressLog

WORDS_SCHEMA = "word string, sent timestamp, received timestamp"
NOON = datetime(2024, 1, 1, 12)


def with_watermark(words, time_col: str = "sent"):
    return words.withWatermark(time_col, "10 minutes")


def per_window(words):
    return words.groupBy(F.window("sent", "10 minutes"), "word").count()


def create_word_lookup(words):
    return create_small_dataframe(
        words.sparkSession, [("dog",), ("cat",)], "word string"
    )


# Maps each query type to its builder and supported output modes.
SUPPORTED_MODES = {
    "selection": (
        lambda words: words.select("word").filter("sent IS NOT NULL"),
        {"append", "update"},
    ),
    "aggregate": (per_window, {"complete", "update"}),
    "watermarked aggregate": (
        lambda words: per_window(with_watermark(words)),
        {"append", "complete", "update"},
    ),
    "watermark on another time": (
        lambda words: per_window(with_watermark(words, "received")),
        {"complete", "update"},
    ),
    "watermark after the aggregate": (
        lambda words: with_watermark(words.groupBy("sent").count()),
        {"complete", "update"},
    ),
    "sorted aggregate": (
        lambda words: per_window(words).orderBy("window"),
        {"complete"},
    ),
    "sorted rows": (lambda words: words.orderBy("word"), set()),
    "limit": (lambda words: words.limit(2), {"append"}),
    "join that keeps the stream": (
        lambda words: create_word_lookup(words).join(words, "word", "right"),
        {"append", "update"},
    ),
    "join that keeps the table": (
        lambda words: words.join(create_word_lookup(words), "word", "right"),
        set(),
    ),
}


@pytest.fixture
def words(spark):
    replay = create_replay(
        spark, WORDS_SCHEMA, [(word, NOON, NOON) for word in ("dog", "owl", "dog")]
    )
    replay.release()
    return replay.stream


@pytest.mark.parametrize("kind", SUPPORTED_MODES)
def test_query_starts_only_in_supported_output_modes(spark, tmp_path, kind):
    build_query, expected_modes = SUPPORTED_MODES[kind]
    (tmp_path / "empty").mkdir()
    result_df = build_query(
        spark.readStream.schema(WORDS_SCHEMA).parquet(str(tmp_path / "empty"))
    )
    started_modes = set()
    for mode in ("append", "complete", "update"):
        with suppress(AnalysisException):
            await_termination(
                start_query(
                    result_df,
                    lambda writer: writer.format("noop"),
                    str(tmp_path / mode),
                    mode,
                )
            )
            started_modes.add(mode)
    assert started_modes == expected_modes


def test_counting_stream_requires_aggregation_instead_of_action(words, output):
    with pytest.raises(AnalysisException, match="writeStream"):
        words.count()
    assert collect_sorted_rows(
        publish_snapshots(words.groupBy().count(), output).finish()
    ) == [(3,)]


def test_file_sink_partitions_by_column(spark, words, output):
    written_df = append_to_files(words, output, partition_by=["word"]).finish()
    assert (
        written_df.count() == 3
        and spark.read.parquet(f"{output}/rows/word=dog").count() == 2
    )


def test_console_sink_limits_rows_per_batch(words, output, capsys):
    await_termination(
        show_on_console(
            words.groupBy("word").count().orderBy("word"), output, "complete", rows=1
        )
    )
    stdout = capsys.readouterr().out
    assert "Batch 0: 2 rows" in stdout and "dog" in stdout and "owl" not in stdout


def test_rows_are_written_exactly_once_after_mid_batch_failure(
    spark, words, tmp_path, output
):
    class FailingWriter(JsonFolderWriter):
        def process(self, row):
            super().process(row)
            if row.word == "owl":
                raise OSError("made-up outage")

    stream = words.select("word")
    sink_path = str(tmp_path / "store")
    with pytest.raises(StreamingQueryException, match="outage"):
        await_termination(
            write_rows_exactly_once(stream, FailingWriter(sink_path), output)
        )
    assert ("owl",) not in collect_sorted_rows(
        JsonFolderWriter(sink_path).read(spark, stream.schema)
    )
    await_termination(
        write_rows_exactly_once(stream, JsonFolderWriter(sink_path), output)
    )
    assert collect_sorted_rows(
        JsonFolderWriter(sink_path).read(spark, stream.schema)
    ) == [("dog",), ("dog",), ("owl",)]


def test_named_query_runs_on_processing_time_trigger_until_stopped(
    spark, words, tmp_path, output
):
    with ProgressLog(spark, str(tmp_path / "log")) as log:
        query = append_to_files(
            words, output, name="animals", trigger="100 milliseconds"
        ).query
        try:
            query.processAllAvailable()
            assert spark.streams.get(query.id).name == "animals" and query.isActive
        finally:
            query.stop()
    assert query.exception() is None
    assert collect_sorted_rows(
        log.read().filter("input_rows IS DISTINCT FROM 0"),
        "query_name",
        "event",
        "input_rows",
    ) == [
        ("animals", "ended", None),
        ("animals", "progress", 3),
        ("animals", "started", None),
    ]


def test_state_store_defaults_do_not_override_or_leak_into_session_config(
    spark, words, output
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with session_settings(spark, {provider_key: hdfs_provider}):
        job = publish_snapshots(words.groupBy("word").count(), output)
        job.finish()
    assert not any(
        "rocksdb" in name
        for name in job.query.lastProgress.stateOperators[0].customMetrics
    )
    assert all(spark.conf.get(setting, None) is None for setting in STATE_DEFAULTS)

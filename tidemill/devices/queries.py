"""Queries that run the device jobs to completion on the ``feed_lines`` table in the ``tables`` directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tidemill.devices import analysis, jobs
from tidemill.devices.parsing import (
    FILE_SEPARATOR,
    SOCKET_SEPARATOR,
    parse_readings,
    get_rejected_lines,
)
from tidemill.folders import create_scratch_folder
from tidemill.sinks.tables import publish
from tidemill.sources.replay import Replay
from tidemill.sources.tables import read_feed, read_table, stream_feed
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import append_to_files, publish_snapshots

FEED_SEPARATORS = {"device_file": FILE_SEPARATOR, "device_socket": SOCKET_SEPARATOR}
EXPORTED_COLUMNS = ["line_id", "device", "device_type", "signal"]


def _load_readings(spark: SparkSession, tables: str, feed: str) -> DataFrame:
    return parse_readings(read_feed(spark, tables, feed), FEED_SEPARATORS[feed])


def _stream_readings(spark: SparkSession, tables: str) -> DataFrame:
    return parse_readings(stream_feed(spark, tables, "device_socket"), SOCKET_SEPARATOR)


def _replay_readings(
    spark: SparkSession, tables: str, start_job: partial[StreamJob]
) -> DataFrame:
    """Replay readings through a job in several micro-batches, stopping and restarting it before the last one."""
    lines = read_feed(spark, tables, "device_socket").select(
        "line_id", "line_text", "received_at"
    )
    replay = Replay.by_arrival(lines, "received_at")
    return replay.play(
        lambda stream, trigger: start_job(
            parse_readings(stream, SOCKET_SEPARATOR), trigger=trigger
        )
    )


def device_file_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count, mean signal and number of strong readings per device type in the ``device_file`` feed."""
    return jobs.publish_log_report(
        read_feed(spark, tables, "device_file"),
        create_scratch_folder(spark, "device-report"),
    )


def device_line_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return the invalid lines from both device feeds, each with its rejection reason."""
    rejects = (
        get_rejected_lines(
            read_feed(spark, tables, feed).select("line_id", "feed", "line_text"),
            separator,
        )
        for feed, separator in FEED_SEPARATORS.items()
    )
    return publish(
        reduce(DataFrame.unionByName, rejects),
        create_scratch_folder(spark, "device-rejects"),
    )


def device_count_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the running count of readings per device, also exposed as the ``aggregates`` SQL view."""
    readings = _stream_readings(spark, tables)
    return jobs.start_device_counts(
        readings, create_scratch_folder(spark, "device-counts")
    ).finish()


def device_adhoc_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Query the stream's SQL view for devices with more than twice the mean reading count."""
    return jobs.query_device_counts(
        _stream_readings(spark, tables), create_scratch_folder(spark, "device-counts")
    )


def device_type_average_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and mean signal per device type, upserted on each micro-batch."""
    output = create_scratch_folder(spark, "type-averages")
    return _replay_readings(
        spark, tables, partial(jobs.start_type_averages, output=output)
    )


def device_signal_file_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Return readings with a signal above 10, appended to a file sink exactly once across a restart."""
    output = create_scratch_folder(spark, "strong-signals")
    strong_readings = _replay_readings(
        spark, tables, partial(jobs.start_strong_signals, output=output)
    )
    return strong_readings.select("line_id", "device")


def device_row_writer_export(spark: SparkSession, tables: str) -> DataFrame:
    """Write the same micro-batch to an external store twice, row by row, and return the store's contents."""
    readings = _stream_readings(spark, tables).select(*EXPORTED_COLUMNS)
    scratch_dir = create_scratch_folder(spark, "row-export")
    jobs.start_row_export(
        readings, f"{scratch_dir}/store", f"{scratch_dir}/first"
    ).finish()
    return jobs.start_row_export(
        readings, f"{scratch_dir}/store", f"{scratch_dir}/again"
    ).finish()


def device_events_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the reading count and maximum signal per device type and event-time minute in batch mode."""
    return analysis.count_readings_per_minute(
        _load_readings(spark, tables, "device_socket")
    )


def device_peak_minute_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Chain two streaming aggregations to get the peak per-minute count per type and finalized ten-minute window."""
    peaks = analysis.peak_minutes(_stream_readings(spark, tables))
    return append_to_files(peaks, create_scratch_folder(spark, "peak-minutes")).finish()


def device_type_join_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich readings with a type group and alarm flag using a stream-static join to ``device_types``."""
    readings = _stream_readings(spark, tables).select(*EXPORTED_COLUMNS)
    flagged = analysis.flag_alarms(readings, read_table(spark, tables, "device_types"))
    return append_to_files(flagged, create_scratch_folder(spark, "alarms")).finish()


def device_unlisted_types_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Return the count and mean signal of streamed types that are missing from ``device_types`` and so raise no alarms."""
    unlisted = analysis.filter_unlisted_types(
        _stream_readings(spark, tables), read_table(spark, tables, "device_types")
    )
    return publish_snapshots(
        analysis.summarize_by_device_type(unlisted),
        create_scratch_folder(spark, "unlisted-types"),
    ).finish()


def device_type_right_join(spark: SparkSession, tables: str) -> DataFrame:
    """Right outer join logged readings to ``device_types``, keeping types without readings."""
    readings = _load_readings(spark, tables, "device_file").select(*EXPORTED_COLUMNS)
    device_types = read_table(spark, tables, "device_types").select(
        "device_type", "type_group"
    )
    return analysis.join_device_types(readings, device_types).select(
        *EXPORTED_COLUMNS, "type_group"
    )

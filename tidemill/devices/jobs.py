"""Batch and streaming jobs that write device readings and their aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.devices import analysis
from tidemill.devices.parsing import FILE_SEPARATOR, parse_readings, get_rejected_lines
from tidemill.sinks.row_writer import JsonFolderWriter
from tidemill.sinks.tables import KeyedTable, publish_all
from tidemill.sources.lines import read_lines
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import (
    append_to_files,
    write_rows_exactly_once,
    publish_snapshots,
    upsert_changes,
)

# Signals above these thresholds count as strong in the log report and the live stream, respectively.
REPORT_SIGNAL_THRESHOLD = 2.2
STREAM_SIGNAL_THRESHOLD = 10.0

COUNTS_VIEW = "aggregates"
HEAVY_SENDERS = f"""
    SELECT device, readings, readings / (SELECT sum(readings) FROM {COUNTS_VIEW}) AS share
    FROM {COUNTS_VIEW}
    WHERE readings > (SELECT 2 * avg(readings) FROM {COUNTS_VIEW})
"""


def load_logs(
    spark: SparkSession,
    input_dir: str,
    output: str,
    with_line_numbers: bool = False,
    roll_over: bool = True,
) -> DataFrame:
    """Parse tab-separated logs, publish the ``readings`` and ``quarantine`` tables, and return the readings."""
    lines = read_lines(spark, input_dir, with_line_numbers)
    readings = parse_readings(lines, FILE_SEPARATOR, roll_over)
    rejects = get_rejected_lines(lines, FILE_SEPARATOR, roll_over)
    return publish_all(output, readings=readings, quarantine=rejects)["readings"]


def publish_log_report(
    lines: DataFrame, output: str, strong: float = REPORT_SIGNAL_THRESHOLD
) -> DataFrame:
    """Publish the device of each reading with a signal above ``strong`` and a per-type summary; return the summary."""
    readings = parse_readings(lines, FILE_SEPARATOR)
    strong_devices = analysis.filter_strong_signals(readings, strong).select("device")
    type_summary = analysis.summarize_by_device_type(
        readings, F.count_if(F.col("signal") > strong).alias("strong_readings")
    )
    return publish_all(output, strong_devices=strong_devices, types=type_summary)[
        "types"
    ]


def start_device_counts(
    readings: DataFrame, output: str, view: str = COUNTS_VIEW, **options
) -> StreamJob:
    """Maintain a running count per device and expose it to the session as the SQL view ``view``."""
    return publish_snapshots(
        analysis.count_per_device(readings), output, view=view, **options
    )


def query_device_counts(
    readings: DataFrame, output: str, query: str = HEAVY_SENDERS
) -> DataFrame:
    """Update the per-device counts, then run a SQL query against the ``aggregates`` view."""
    start_device_counts(readings, output).finish()
    return readings.sparkSession.sql(query)


def start_type_averages(readings: DataFrame, output: str, **options) -> StreamJob:
    """Maintain the count and mean signal per device type, upserting only the types changed by each micro-batch."""
    summary = analysis.summarize_by_device_type(readings)
    table = KeyedTable(readings.sparkSession, output, summary.schema, ["device_type"])
    return upsert_changes(summary, table, output, **options)


def start_strong_signals(
    readings: DataFrame, output: str, strong: float = STREAM_SIGNAL_THRESHOLD, **options
) -> StreamJob:
    """Append readings with a signal above ``strong`` to a Parquet directory."""
    return append_to_files(
        analysis.filter_strong_signals(readings, strong), output, **options
    )


def start_row_export(
    readings: DataFrame, export_dir: str, output: str, **options
) -> StreamJob:
    """Write readings row by row to ``export_dir``, which simulates an external system."""
    writer = JsonFolderWriter(export_dir)
    query = write_rows_exactly_once(readings, writer, output, **options)
    return StreamJob(query, lambda: writer.read(readings.sparkSession, readings.schema))

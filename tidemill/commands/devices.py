"""Commands for device readings from tab-separated logs and streams of space-separated lines.

SOURCE is a folder of text files, socket://host:port, or feed:<tables>#<name>.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemill.devices import analysis, jobs
from tidemill.devices.parsing import SOCKET_SEPARATOR, parse_readings
from tidemill.sources.connectors import read_location
from tidemill.sources.lines import read_lines, stream_lines
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.streaming.outputs import append_to_files, show_on_console


def _stream_readings(spark: SparkSession, source: str) -> DataFrame:
    return parse_readings(stream_lines(spark, source), SOCKET_SEPARATOR)


def load(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    numbered: bool = False,
    strict_dates: bool = False
) -> DataFrame:
    """Load logs as typed readings and quarantine malformed lines.

    With --numbered, each line starts with its id and a tab. With --strict-dates, lines with invalid
    dates are quarantined instead of having their dates rolled over.
    """
    return jobs.load_logs(spark, folder, output, numbered, roll_over=not strict_dates)


def report(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    strong: float = jobs.REPORT_SIGNAL_THRESHOLD
) -> DataFrame:
    """Report the reading count and mean signal per device type in logs, and list devices with strong signals."""
    return jobs.publish_log_report(read_lines(spark, folder), output, strong)


def count(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    trigger: str = UNTIL_STOPPED,
    console: bool = False
) -> StreamJob | StreamingQuery:
    """Maintain a running count per device, or print it after every trigger with --console."""
    readings = _stream_readings(spark, source)
    if console:
        return show_on_console(
            analysis.count_per_device(readings), output, "complete", trigger=trigger
        )
    return jobs.start_device_counts(readings, output, trigger=trigger)


def ask(
    spark: SparkSession, source: str, output: str, *, question: str = jobs.HEAVY_SENDERS
) -> DataFrame:
    """Update the per-device counts and query them with SQL through a view named aggregates."""
    return jobs.query_device_counts(_stream_readings(spark, source), output, question)


def type_averages(
    spark: SparkSession, source: str, output: str, *, trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Maintain a running count and mean signal per device type."""
    return jobs.start_type_averages(
        _stream_readings(spark, source), output, trigger=trigger
    )


def strong_signals(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    above: float = jobs.STREAM_SIGNAL_THRESHOLD,
    trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Append readings with a signal above the threshold to Parquet files."""
    return jobs.start_strong_signals(
        _stream_readings(spark, source), output, above, trigger=trigger
    )


def alarms(
    spark: SparkSession,
    source: str,
    sheet: str,
    output: str,
    *,
    trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Append readings enriched with a group and an alarm flag, using SHEET as the device type lookup table."""
    flagged_readings = analysis.flag_alarms(
        _stream_readings(spark, source), read_location(spark, sheet)
    )
    return append_to_files(flagged_readings, output, trigger=trigger)


def export(
    spark: SparkSession,
    source: str,
    store: str,
    output: str,
    *,
    trigger: str = UNTIL_STOPPED
) -> StreamJob:
    """Export readings row by row to a folder of JSON Lines files, with exactly-once semantics."""
    return jobs.start_row_export(
        _stream_readings(spark, source), store, output, trigger=trigger
    )

"""Readers for text lines from directories and sockets, using the column names of the stored feeds."""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import to_utc_time
from tidemill.sources.bounds import file_stream
from tidemill.sources.tables import stream_feed

SOCKET_SCHEME = "socket"
FEED_PREFIX = "feed:"


def socket_options(address: str) -> dict[str, str]:
    """Parse a ``socket://host:port`` address into socket source options."""
    parts = urlsplit(address)
    if parts.scheme != SOCKET_SCHEME or not parts.hostname or parts.port is None:
        raise ValueError(f"expected {SOCKET_SCHEME}://host:port, got {address}")
    return {"host": parts.hostname, "port": str(parts.port), "includeTimestamp": "true"}


def stream_lines(
    spark: SparkSession, source: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``line_text`` and ``received_at`` from a directory of text files or ``socket://host:port``.

    For files, ``received_at`` is the modification time, which is stable across micro-batch retries.
    Sockets are not replayable, so only file sources give exactly-once results after a failure.
    ``feed:<tables_dir>#<name>`` streams a stored feed instead, which also has a ``sent_at`` column.
    """
    if source.startswith(FEED_PREFIX):
        tables_dir, _, feed = source.removeprefix(FEED_PREFIX).rpartition("#")
        return stream_feed(spark, tables_dir, feed, files_per_trigger)
    if urlsplit(source).scheme == SOCKET_SCHEME:
        lines = (
            spark.readStream.format("socket").options(**socket_options(source)).load()
        )
        received_at = F.col("timestamp")
    else:
        lines = file_stream(spark, "value string", files_per_trigger).text(source)
        received_at = F.col("_metadata.file_modification_time")
    return lines.select(
        F.col("value").alias("line_text"), to_utc_time(received_at).alias("received_at")
    )


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read text files as ``line_id`` and ``line_text``.

    With ``numbered``, parse a leading ID and tab from each line, as written by ``nl``. Otherwise,
    or if a line has no such prefix, ``line_id`` is null.
    """
    lines = spark.read.text(path)
    if not numbered:
        return lines.select(
            F.lit(None).cast("bigint").alias("line_id"),
            F.col("value").alias("line_text"),
        )
    parts = F.split("value", "\t", 2)
    line_id = F.when(F.size(parts) == 2, parts[0].try_cast("bigint"))
    text = F.when(line_id.isNotNull(), parts[1]).otherwise(F.col("value"))
    return lines.select(line_id.alias("line_id"), text.alias("line_text"))


def stream_csv(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Stream headerless CSV files that are added atomically to a directory. Malformed fields become null.

    Only empty and space-only lines are skipped. Spark's CSV source would also skip tab-only lines.
    """
    lines = file_stream(spark, "value string").text(path).filter(F.trim("value") != "")
    record = F.from_csv(
        "value", schema, {"sep": separator, "escape": '"', "mode": "PERMISSIVE"}
    )
    return lines.select(F.inline(F.array(record)))

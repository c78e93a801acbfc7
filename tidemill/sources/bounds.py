"""Per-trigger rate limits, so that a backlog is processed over several micro-batches."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

FILES_SETTING = "spark.tidemill.filesPerTrigger"
RECORDS_SETTING = "spark.tidemill.recordsPerTrigger"

# CLI defaults, used when neither an option nor the session config sets a limit.
CLI_TRIGGER_LIMITS = {FILES_SETTING: 1000, RECORDS_SETTING: 10_000_000}


def file_stream(
    spark: SparkSession, schema: str, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader limited to ``files_per_trigger``, falling back to the session's limit, if any."""
    reader = spark.readStream.schema(schema)
    max_files = files_per_trigger or spark.conf.get(FILES_SETTING, None)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader

"""Streaming ingestion of ``name,age`` records from CSV files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.lines import stream_csv
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import append_to_files

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def write_csv_files_atomically(lines: DataFrame, landing_dir: str) -> None:
    """Append lines to ``landing_dir`` as files that become visible only once fully written."""
    lines.select("line_text").write.mode("append").text(landing_dir)


def stream_people(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream typed rows from ``landing_dir``. Rows whose age is not a valid 32-bit integer are kept with a null age."""
    raw_records = stream_csv(spark, landing_dir, "name string, age string")
    age = F.when(F.col("age").rlike(INTEGER_PATTERN), F.col("age").try_cast("int"))
    return raw_records.select(
        F.nullif("name", F.lit("")).alias("name"), age.alias("age")
    )


def start_people_ingestion(
    spark: SparkSession, landing_dir: str, output: str, **options
) -> StreamJob:
    """Append records from each new file to ``output``. Files already processed are skipped after a restart."""
    return append_to_files(stream_people(spark, landing_dir), output, **options)

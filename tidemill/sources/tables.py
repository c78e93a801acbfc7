"""Batch and streaming readers for named Parquet tables. A table is a single file or a directory of files."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemill.sources.bounds import file_stream
from tidemill.sources.schemas import SCHEMAS


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame of known size from a few rows on the driver, such as a report."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(1)


def select_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, quoting names so that they may contain dots."""
    return df.select(*(f"`{name.replace('`', '``')}`" for name in schema.names))


def read_partitions(
    spark: SparkSession, path: str, partition_paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partitions of the table at ``path`` without listing files in the others."""
    if not partition_paths:
        return spark.createDataFrame([], schema).limit(0)
    return select_fields(
        spark.read.schema(schema).option("basePath", path).parquet(*partition_paths),
        schema,
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a table in place, reading its existing files and then any new ones."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return file_stream(spark, SCHEMAS[name], files_per_trigger).parquet(
        f"{tables_dir}/{{{name}.parquet}}"
    )


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """Read the stored lines of one feed."""
    return read_table(spark, tables_dir, "feed_lines").where(F.col("feed") == feed)


def stream_feed(
    spark: SparkSession,
    tables_dir: str,
    feed: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the lines of one feed."""
    return stream_table(spark, tables_dir, "feed_lines", files_per_trigger).where(
        F.col("feed") == feed
    )

"""Readers for Kafka topics, JDBC tables and catalog tables. Kafka and JDBC need their JARs on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import find_latest_version
from tidemill.functions.times import to_utc_time
from tidemill.sources.bounds import RECORDS_SETTING

CATALOG_PREFIX = "table:"
JDBC_PREFIX = "jdbc:"
KAFKA_PREFIX = "kafka://"


def parse_topics(topics: str) -> list[str]:
    """Parse a comma-separated topic list, removing duplicates and preserving order."""
    names = list(
        dict.fromkeys(name.strip() for name in topics.split(",") if name.strip())
    )
    if not names:
        raise ValueError("name at least one topic")
    return names


def kafka_options(
    brokers: str, topics: str, records_per_trigger: int | None = None
) -> dict[str, str]:
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(parse_topics(topics)),
        "startingOffsets": "earliest",
    }
    if records_per_trigger:
        options["maxOffsetsPerTrigger"] = str(records_per_trigger)
    return options


def kafka_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the stored message schema. The ID is a hash of topic, partition and offset."""
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        to_utc_time(F.col("timestamp")).alias("received_at"),
    )


def stream_kafka(
    spark: SparkSession,
    brokers: str,
    topics: str,
    records_per_trigger: int | None = None,
) -> DataFrame:
    """Stream messages from a comma-separated list of topics, using the session's rate limit by default."""
    options = kafka_options(
        brokers, topics, records_per_trigger or spark.conf.get(RECORDS_SETTING, None)
    )
    return kafka_messages(spark.readStream.format("kafka").options(**options).load())


def jdbc_options(location: str) -> dict[str, str]:
    """Parse ``<JDBC URL>#<table>[&option=value...]`` into connection options.

    Add ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` to read a large
    table over parallel connections.
    """
    url, _, fragment = location.rpartition("#")
    table, *options = fragment.split("&")
    if not url.startswith(JDBC_PREFIX) or not table:
        raise ValueError("expected <JDBC URL>#<table>")
    return {
        "url": url,
        "dbtable": table,
        **dict(option.split("=", 1) for option in options),
    }


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read ``jdbc:...#<table>`` from a database, ``table:<name>`` from the catalog, or a Parquet path.

    If the path holds a snapshot table, its latest version is read.
    """
    if location.startswith(JDBC_PREFIX):
        return (
            spark.read.format("jdbc")
            .options(preferTimestampNTZ="true", **jdbc_options(location))
            .load()
        )
    if location.startswith(CATALOG_PREFIX):
        return spark.table(location.removeprefix(CATALOG_PREFIX))
    return spark.read.parquet(find_latest_version(spark, location) or location)

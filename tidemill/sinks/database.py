"""Exactly-once appends to a JDBC or catalog table."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.sources.connectors import (
    CATALOG_PREFIX,
    JDBC_PREFIX,
    jdbc_options,
    read_location,
)
from tidemill.sources.tables import create_small_dataframe

COMMITS_SCHEMA = "batch_no bigint, attempt string"


def commits_location(location: str) -> str:
    """Return the location of a table's commit log, ``<table>_commits`` in the same database."""
    if location.startswith(CATALOG_PREFIX):
        return f"{location}_commits"
    options = jdbc_options(location)
    table = options.pop("dbtable")
    connection_params = (
        f"{name}={options[name]}"
        for name in ("driver", "user", "password")
        if name in options
    )
    return f"{options['url']}#{'&'.join([f'{table}_commits', *connection_params])}"


def _insert(rows: DataFrame, location: str) -> None:
    writer = rows.write.mode("append")
    if location.startswith(JDBC_PREFIX):
        writer.format("jdbc").options(**jdbc_options(location)).save()
    else:
        writer.saveAsTable(location.removeprefix(CATALOG_PREFIX))


class DatabaseTable:
    """A sink that appends numbered batches to ``jdbc:...#<table>`` or ``table:<name>``.

    Each task inserts through its own connection, so a failed batch can leave partial writes. Rows are
    therefore tagged with an ``attempt`` id and are only read once it is recorded in ``<table>_commits``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._rows = location
        self._commits = commits_location(location)
        _insert(create_small_dataframe(spark, [], COMMITS_SCHEMA), self._commits)

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        """Insert a batch and return ``True``, or return ``False`` if it is already committed."""
        if (
            not read_location(self._spark, self._commits)
            .filter(F.col("batch_no") == batch_id)
            .isEmpty()
        ):
            return False
        attempt_id = uuid4().hex
        _insert(rows.withColumn("attempt", F.lit(attempt_id)), self._rows)
        _insert(
            create_small_dataframe(
                self._spark, [(batch_id, attempt_id)], COMMITS_SCHEMA
            ),
            self._commits,
        )
        return True

    def read(self, *key: str) -> DataFrame:
        """Read committed rows, deduplicated by ``key`` because a retried task may have inserted them twice."""
        data_df, commits_df = (
            read_location(self._spark, location)
            for location in (self._rows, self._commits)
        )
        return (
            data_df.join(commits_df, "attempt", "left_semi")
            .drop("attempt")
            .dropDuplicates(list(key))
        )

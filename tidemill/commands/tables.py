"""Commands for running predefined queries on the TABLES folder and ad hoc SQL on any stored result."""

from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tidemill.commands.discovery import get_public_functions
from tidemill.sinks.tables import publish
from tidemill.sources.connectors import read_location

_PACKAGES = [
    "feeds",
    "devices",
    "cars",
    "ads",
    "corpus",
    "vectors",
    "training",
    "classifiers",
    "games",
]
QUERIES = {
    name: query_fn
    for package in _PACKAGES
    for name, query_fn in get_public_functions(
        import_module(f"tidemill.{package}.queries")
    ).items()
}


def list_queries(spark: SparkSession) -> None:
    """Print the name and description of every query."""
    for name, query_fn in QUERIES.items():
        print(f"{name:<32}{query_fn.__doc__}")


def query(
    spark: SparkSession, name: str, tables: str, *, output: str | None = None
) -> DataFrame:
    """Run a query to completion, and publish its result if --output is set."""
    if name not in QUERIES:
        raise ValueError(f"there is no query {name}; see list-queries")
    result = QUERIES[name](spark, tables)
    return publish(result, output) if output else result


def sql(
    spark: SparkSession, statement: str, views: list[str], *, output: str | None = None
) -> DataFrame:
    """Run SQL over views given as <name>=<location>, and publish its result if --output is set.

    A location is a Parquet path, table:<name>, or <JDBC URL>#<table>. For a published table, such as
    the output of a running count, the latest version is read.
    """
    for view in views:
        name, _, location = view.partition("=")
        read_location(spark, location).createOrReplaceTempView(name)
    result = spark.sql(statement)
    return publish(result, output) if output else result

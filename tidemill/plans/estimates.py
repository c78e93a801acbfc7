"""Size and cost estimates read from a DataFrame's optimized plan without executing it."""

from pyspark.sql import DataFrame


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _has_operator(df: DataFrame, *names: str) -> bool:
    plan_text = _optimized_plan(df).toString()
    return any(f"{name} " in plan_text for name in names)


def is_expensive_to_recompute(df: DataFrame) -> bool:
    """Return whether recomputing ``df`` would repeat a join, an aggregation or a window."""
    return _has_operator(df, "Join", "Aggregate", "Window")


def is_known_small(df: DataFrame) -> bool:
    """Return whether the file-based size estimate is within Spark's ``autoBroadcastJoinThreshold``.

    The estimate ignores the rows added by ``explode``, so it is not trusted for plans with a generator.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return _optimized_plan(df).stats().sizeInBytes() <= threshold and not _has_operator(
        df, "Generate"
    )

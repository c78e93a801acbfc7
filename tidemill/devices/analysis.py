"""Transformations on parsed readings. All support both batch and streaming input unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import to_instant, to_utc_time
from tidemill.operators.joins import join_lookup


def filter_strong_signals(readings: DataFrame, threshold: float) -> DataFrame:
    return readings.filter(F.col("signal") > threshold)


def count_per_device(readings: DataFrame) -> DataFrame:
    return readings.groupBy("device").agg(F.count("*").alias("readings"))


def summarize_by_device_type(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the reading count and mean signal per device type."""
    return readings.groupBy("device_type").agg(
        F.count("*").alias("readings"), F.avg("signal").alias("avg_signal"), *extra_aggs
    )


def _aggregate_by_minute(
    readings: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    timestamped = readings.filter(F.col("sent_at").isNotNull()).withColumn(
        "instant", to_instant(F.col("sent_at"))
    )
    if watermark_delay:
        timestamped = timestamped.withWatermark("instant", watermark_delay)
    return timestamped.groupBy(F.window("instant", "1 minute"), "device_type").agg(
        F.count("*").alias("readings"), F.max("signal").alias("max_signal")
    )


def count_readings_per_minute(readings: DataFrame) -> DataFrame:
    """Compute the reading count and maximum signal per device type in one-minute tumbling windows on ``sent_at``."""
    minute_start = to_utc_time(F.col("window.start")).alias("minute_start")
    return _aggregate_by_minute(readings).select(
        minute_start, "device_type", "readings", "max_signal"
    )


def peak_minutes(
    readings: DataFrame,
    window_duration: str = "10 minutes",
    watermark_delay: str = "10 minutes",
) -> DataFrame:
    """Roll up per-minute counts into active minutes, peak count and total per window and device type.

    On a stream, both aggregations run in one append-mode query. A window is emitted once the watermark,
    which trails the latest event time by ``watermark_delay``, passes the end of the window.
    """
    windowed = _aggregate_by_minute(readings, watermark_delay).groupBy(
        F.window("window", window_duration), "device_type"
    )
    peaks = windowed.agg(
        F.count("*").alias("active_minutes"),
        F.max("readings").alias("peak_readings"),
        F.sum("readings").alias("readings"),
    )
    return peaks.select(
        to_utc_time(F.col("window.start")).alias("window_start"), "*"
    ).drop("window")


def flag_alarms(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Join readings to ``device_types`` and flag signals above the alarm threshold of each matching row."""
    joined = join_lookup(readings, device_types, "device_type")
    return joined.select(
        *readings.columns,
        "type_group",
        (F.col("signal") > F.col("alarm_above")).alias("alarm")
    )


def filter_unlisted_types(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Return the readings that :func:`flag_alarms` drops because their type is missing from ``device_types``."""
    return join_lookup(
        readings, device_types.select("device_type"), "device_type", "left_anti"
    )


def join_device_types(readings: DataFrame, device_types: DataFrame) -> DataFrame:
    """Right outer join readings to ``device_types``, keeping types without readings. Batch only.

    Spark cannot broadcast the preserved side of an outer join and would shuffle all readings on a
    low-cardinality key. An inner join unioned with the unmatched device types avoids that shuffle.
    """
    matched = join_lookup(readings, device_types, "device_type")
    unmatched = device_types.join(
        readings.select("device_type").distinct(), "device_type", "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)

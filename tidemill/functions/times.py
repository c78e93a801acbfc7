"""Timestamp expressions that are independent of the session time zone.

Timestamps are stored as ``timestamp_ntz`` in UTC, but watermarks require instants. A plain cast
between the two would apply the session's offset and conflate hours at daylight saving transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def utc_time(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` values; ``timestamp_diff`` would use the session time zone."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(utc_time(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, utc_time(EPOCH))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant."""
    return F.timestamp_micros(epoch_micros(timestamp))


def to_utc_time(instant: Column) -> Column:
    """Convert an instant to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(instant))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def duration_micros(duration: str) -> Column:
    """Convert a duration string such as ``10 minutes`` to microseconds."""
    return epoch_micros(utc_time(EPOCH) + F.lit(duration).cast("interval"))

"""Blacklist and minimum-threshold predicates for author and advertiser eligibility rules. Neither returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blacklisted(name: str, blacklist: str) -> Column:
    """Return true if the name is in the blacklist. Null lists and null entries never match."""
    return F.coalesce(F.array_contains(blacklist, F.col(name)), F.lit(False))


def meets_minimum(value: str, minimum: str) -> Column:
    """Return true if the minimum is null, or if the value is non-null and at least the minimum."""
    return F.col(minimum).isNull() | F.coalesce(
        F.col(value) >= F.col(minimum), F.lit(False)
    )

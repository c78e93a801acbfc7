"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(id_col: str, one_in: int = 5) -> Column:
    """Return true for ids in the test set. The assignment is stable as the table grows."""
    return F.col(id_col) % one_in == 0

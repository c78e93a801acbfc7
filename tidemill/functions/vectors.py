"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_double_array(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>")


def add(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x - y)


def dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def divide(vector: Column, divisor: Column) -> Column:
    """Divide a vector by a scalar, evaluating the divisor once per row rather than once per element."""
    return F.zip_with(
        vector, F.array_repeat(divisor, F.size(vector)), lambda x, y: x / y
    )


def unit(vector: Column) -> Column:
    """Normalize a nonzero vector to unit length."""
    return divide(vector, F.sqrt(dot(vector, vector)))


def is_nonzero_vector(vector: Column) -> Column:
    """Return whether any element is nonzero, or null for a null or empty vector."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def vector_sum(vector_col: str, dim: int, weight_expr: str = "1D") -> Column:
    """Aggregate a vector column into its element-wise sum, optionally weighted by ``weight_expr``.

    Using one built-in ``sum`` per element preserves hash aggregation and its map-side combine.
    """
    return F.expr(
        f"array({', '.join(f'sum({weight_expr} * {vector_col}[{i}])' for i in range(dim))})"
    )


def get_vector_dimension(df: DataFrame, vector_col: str) -> int:
    """Return the dimension of a column of equal-length vectors, or 1 if it has no non-null values."""
    first_row = (
        df.filter(F.col(vector_col).isNotNull()).select(F.size(vector_col)).first()
    )
    return first_row[0] if first_row else 1

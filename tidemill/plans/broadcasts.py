"""Size checks to run before broadcasting data of unbounded size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from tidemill.plans.estimates import is_known_small

LIMIT_SETTING = "spark.tidemill.broadcastBytes"
DEFAULT_LIMIT = 64 << 20
FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 48


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(LIMIT_SETTING, str(DEFAULT_LIMIT)))


def check_broadcast_size(
    spark: SparkSession, size_bytes: int, description: str
) -> None:
    """Raise ``ValueError`` if ``size_bytes`` exceeds the broadcast limit."""
    if size_bytes > broadcast_limit(spark):
        raise ValueError(
            f"{description} takes {size_bytes} bytes, more than {LIMIT_SETTING} allows"
        )


def _payload_bytes(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes, excluding its fixed-width field."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        item_size_sql = _payload_bytes("item", data_type.elementType)
        return f"coalesce(aggregate({expr}, 0L, (bytes, item) -> bytes + {FIELD_BYTES} + {item_size_sql}), 0)"
    if isinstance(data_type, StructType | MapType | VariantType):
        return f"coalesce(octet_length(to_json({expr})), 0)"
    return "0"


def row_bytes(schema: StructType) -> Column:
    """Return a column that estimates each row's in-memory size in bytes."""
    fixed_bytes = ROW_OVERHEAD_BYTES + FIELD_BYTES * len(schema)
    payload_exprs = [
        _payload_bytes(f"`{field.name}`", field.dataType) for field in schema
    ]
    return F.expr(" + ".join([f"{fixed_bytes}L", *payload_exprs]))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the broadcast limit, in one pass that shuffles a single number per task."""
    total_bytes = df.agg(F.sum(row_bytes(df.schema))).first()[0] or 0
    return total_bytes <= broadcast_limit(df.sparkSession)


def fits_broadcast_join(df: DataFrame) -> bool:
    """Like :func:`fits_broadcast`, but skip the scan if Spark would broadcast ``df`` automatically."""
    return is_known_small(df) or fits_broadcast(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, or a sort-merge join hint otherwise."""
    return F.broadcast(df) if fits_broadcast_join(df) else df.hint("merge")

"""Skew-safe latest-row, top-k, row number, running sum and lead operators that spread large groups across tasks."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import shuffle_partitions

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key, along with any ``extra_aggs``.

    This is an aggregation rather than a window, so a hot key is reduced before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest, *extra_aggs)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a constant limit on a row number in every task before the shuffle (for limits up
    to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort into range partitions of similar size, adding the partition id (``_range``) and index in it (``_place``).

    The range bounds come from a sample, so the result is materialized before anything depends on it.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), "_place": row_index})
    )


def _repartition_by_range(df: DataFrame) -> DataFrame:
    """Repartition by range id, as a window's hash partitioning could put several ranges of a group in one task."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "_range")


def _sum_preceding_ranges(df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over the ranges preceding each row's range, collecting one total per range."""
    totals_df = df.groupBy("_range").agg(F.sum(value).alias("total"))
    totals = dict(totals_df.collect())
    data_type = totals_df.schema["total"].dataType.simpleString()
    ordered_totals = (
        totals.get(range_id) or 0 for range_id in range(max(totals, default=0))
    )
    offsets = ", ".join(
        f"CAST('{offset}' AS {data_type})"
        for offset in accumulate(ordered_totals, initial=0)
    )
    return F.expr(f"array({offsets})[_range]")


def add_row_numbers(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add consecutive 0-based row numbers following the total ordering ``order_by``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_number = _sum_preceding_ranges(sorted_df, F.lit(1)) + F.col("_place")
    return sorted_df.select(*df.columns, row_number.alias(name))


def add_running_sum(
    df: DataFrame, value_col: str, order_by: Order, name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add an inclusive running sum of ``value_col`` within each ``group``. Group keys must be non-null.

    A large group is split into sorted ranges. Each range is summed independently and then offset by the
    totals of the group's preceding ranges.
    """
    sorted_df = _range_partition_and_sort(df, [*group, *order_by])
    range_key = [*group, "_range"]
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed_df = _repartition_by_range(sorted_df).withColumn(
        name, F.sum(value_col).over(running_window)
    )
    if group:
        offset_window = (
            Window.partitionBy(*group)
            .orderBy("_range")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals_df = sorted_df.groupBy(*range_key).agg(F.sum(value_col).alias(value_col))
        # Only a range's first group can start in an earlier range, so there is at most one row per range to broadcast.
        offsets_df = totals_df.select(
            *range_key, F.sum(value_col).over(offset_window).alias("_offset")
        ).dropna(subset="_offset")
        summed_df = summed_df.join(F.broadcast(offsets_df), range_key, "left").fillna(
            {"_offset": 0}
        )
    else:
        summed_df = summed_df.withColumn(
            "_offset", _sum_preceding_ranges(sorted_df, F.col(value_col))
        )
    return summed_df.select(*df.columns, (F.col("_offset") + F.col(name)).alias(name))


def add_lead_value(
    df: DataFrame, value_col: str, order_by: Order, name: str, group: Sequence[str]
) -> DataFrame:
    """Add the next row's ``value_col`` within each group, as ``lead`` does; null in a group's last row.

    A large group is split into sorted ranges, and each range is extended with a copy of the next range's first row.
    """
    sorted_df = _range_partition_and_sort(df, [*group, *order_by])
    previous_range_end = {
        "_range": F.lag("_range").over(Window.orderBy("_range")),
        "_place": F.lit(_ROW_INDEX_MASK),
    }
    boundary_df = sorted_df.filter(F.col("_place") == 0).withColumns(previous_range_end)
    lead_value = F.lead(value_col).over(
        Window.partitionBy(*group, "_range").orderBy("_place")
    )
    extended_df = _repartition_by_range(sorted_df.unionByName(boundary_df)).withColumn(
        name, lead_value
    )
    return extended_df.filter(F.col("_place") != _ROW_INDEX_MASK).select(
        *df.columns, name
    )

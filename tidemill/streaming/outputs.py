"""Helpers for writing streaming results to sinks. ``options`` are forwarded to ``start_query``."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.folders import Folder, scratch_scope
from tidemill.operators.copies import deduplicate_stream
from tidemill.plans.lineage import cached, materialize
from tidemill.plans.parallelism import cores
from tidemill.sinks.row_writer import TransactionalWriter
from tidemill.sinks.tables import KeyedTable, SnapshotTable, add_up
from tidemill.streaming.control import StreamJob, start_query


def for_each_batch(
    rows: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output: str,
    mode: str = "append",
    **options,
) -> StreamingQuery:
    """Call ``batch_fn(rows, batch_id)`` for each micro-batch. After a failure, the same batch is redelivered.

    Scratch tables created by ``batch_fn`` are scoped to that micro-batch.
    """
    return start_query(
        rows,
        lambda writer: writer.foreachBatch(scratch_scope()(batch_fn)),
        output,
        mode,
        **options,
    )


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate an already written batch, because a stateful query commits its state only on evaluation."""
    rows.write.format("noop").mode("append").save()


def publish_snapshots(
    stream_df: DataFrame,
    output: str,
    view: str | None = None,
    order: Sequence[str] = (),
    present: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **options,
) -> StreamJob:
    """Publish the complete result to a snapshot table after every trigger.

    With ``order``, the batch is cached before sorting, because a sort reads its input twice and would
    otherwise update the state twice. ``present`` is a final transformation for operations that
    streaming DataFrames do not support.

    With ``view``, the latest result is registered as a temp view of that name. Unlike with the memory
    sink, the rows stay in distributed storage.
    """
    table = SnapshotTable(stream_df.sparkSession, output, present(stream_df).schema)

    def refresh_view() -> None:
        if view:
            table.read().createOrReplaceTempView(view)

    def publish_batch(rows: DataFrame, batch_id: int) -> None:
        with cached(rows) if order else nullcontext():
            if not table.publish(
                present(rows.orderBy(*order) if order else rows), batch_id
            ):
                force_evaluation(rows)
        refresh_view()

    refresh_view()
    return StreamJob(
        for_each_batch(stream_df, publish_batch, output, "complete", **options),
        table.read,
    )


def upsert_changes(
    stream_df: DataFrame, table: KeyedTable, output: str, **options
) -> StreamJob:
    """Upsert the result rows that changed in each micro-batch into ``table``."""

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        if not table.upsert(rows, batch_id):
            force_evaluation(rows)

    return StreamJob(
        for_each_batch(stream_df, upsert_batch, output, "update", **options), table.read
    )


def accumulate_deduplicated(
    facts: DataFrame,
    id_col: str,
    aggregate: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    output: str,
    **options,
) -> StreamJob:
    """Maintain running totals per ``key``, counting each fact exactly once even if it is late or duplicated.

    ``aggregate`` computes counts and sums per key. It receives only the previously unseen facts in
    each micro-batch, and its output is added to the stored totals.
    """
    totals = KeyedTable(
        facts.sparkSession, f"{output}/totals", aggregate(facts).schema, key, add_up
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if not totals.upsert(aggregate(batch_df), batch_id):
            force_evaluation(batch_df)

    return StreamJob(
        for_each_batch(
            deduplicate_stream(facts, id_col), update_totals, output, **options
        ),
        totals.read,
    )


def append_to_files(
    rows: DataFrame,
    output: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    folder: str = "rows",
    **options,
) -> StreamJob:
    """Append new rows as Parquet to ``<output>/<folder>`` with exactly-once semantics."""
    if mode != "append":
        raise ValueError(
            f"files cannot be changed once written, so the output mode must be append, not {mode}"
        )
    path = f"{output}/{folder}"
    query = start_query(
        rows,
        lambda writer: writer.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        output,
        mode,
        **options,
    )
    return StreamJob(
        query, lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def write_rows_exactly_once(
    rows: DataFrame, writer: TransactionalWriter, output: str, **options
) -> StreamingQuery:
    """Write each row exactly once through a transactional writer.

    A retried micro-batch must have the same rows in each partition, so rows are hash-partitioned on
    all columns and the first run's partition count is persisted for later runs.
    """
    spark = rows.sparkSession
    saved_counts = Folder(spark, f"{output}/_layout").numbered("partitions")
    num_partitions = saved_counts[0] if saved_counts else cores(spark)
    Folder(spark, f"{output}/_layout/partitions={num_partitions}").create()
    partitioned_df = rows.repartition(num_partitions, *rows.columns)
    return start_query(
        partitioned_df,
        lambda stream: stream.foreach(writer),
        output,
        "append",
        **options,
    )


def show_on_console(
    stream_df: DataFrame, output: str, mode: str, rows: int = 20, **options
) -> StreamingQuery:
    """Print the first rows of each micro-batch, untruncated, for manual inspection.

    Spark's console sink collects the entire batch to the driver; this fetches only the displayed rows.
    """

    def show_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(
            batch_df.withColumn("_place", F.monotonically_increasing_id())
        )
        print(f"Batch {batch_id}: {materialized_df.count()} rows")
        materialized_df.orderBy("_place").drop("_place").show(rows, truncate=False)

    return for_each_batch(stream_df, show_batch, output, mode, **options)

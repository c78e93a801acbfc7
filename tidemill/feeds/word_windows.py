"""Sliding-window word counts and an audit of how watermarks affect late data."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.feeds.word_counts import explode_words
from tidemill.functions.text import split_at_spaces
from tidemill.functions.times import (
    duration_micros,
    epoch_micros,
    from_epoch_micros,
    to_instant,
    to_utc_time,
)
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize
from tidemill.sinks.tables import KeyedTable
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import (
    append_to_files,
    publish_snapshots,
    upsert_changes,
)

# By default Spark filters late rows using the previous trigger's watermark, as chained stateful
# operators require. These jobs have a single stateful operator and use the current trigger's watermark.
CURRENT_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
COUNT_KEY_COLUMNS = ["window_start", "word"]


@dataclass(frozen=True)
class WindowConfig:
    """Epoch-aligned windows of ``length`` that start every ``slide``; equal values give tumbling windows.

    ``time`` is the timestamp column name. If ``delay`` is set, the watermark lags the latest word by that duration.
    """

    time: str
    length: str
    slide: str
    delay: str | None = None


def count_words_by_window(
    lines: DataFrame, windows: WindowConfig, *extra_aggs: Column
) -> DataFrame:
    """Count each word in every window containing its timestamp, skipping lines with a null timestamp."""
    timestamped = lines.filter(F.col(windows.time).isNotNull()).withColumn(
        "instant", to_instant(F.col(windows.time))
    )
    words = explode_words(timestamped, *timestamped.columns)
    if windows.delay:
        # Set the watermark after the explode so that lines without words do not advance it.
        words = words.withWatermark("instant", windows.delay)
    counts = words.groupBy(
        F.window("instant", windows.length, windows.slide), "word"
    ).agg(F.count("*").alias("word_count"), *extra_aggs)
    bounds = [
        to_utc_time(F.col(f"window.{bound}")).alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return counts.select(*bounds, "*").drop("window")


def start_all_windows(
    lines: DataFrame,
    output: str,
    windows: WindowConfig,
    ordered: bool = False,
    **options,
) -> StreamJob:
    """Publish all windows after every trigger. Windows are never finalized, so late data is always counted."""
    return publish_snapshots(
        count_words_by_window(lines, windows),
        output,
        order=COUNT_KEY_COLUMNS if ordered else (),
        **options,
    )


def start_finished_windows(
    lines: DataFrame, output: str, windows: WindowConfig, **options
) -> StreamJob:
    """Append each window once, when the watermark passes its end, and evict its state."""
    return append_to_files(
        count_words_by_window(lines, windows),
        output,
        settings=CURRENT_WATERMARK_CONF,
        **options,
    )


def build_window_count_updates(
    lines: DataFrame, output: str, windows: WindowConfig
) -> tuple[DataFrame, KeyedTable]:
    """Return the streaming counts and the table that :func:`start_changed_windows` upserts them into.

    If ``lines`` has a ``drop_no`` column, each count records the latest input batch that updated it.
    """
    extra_aggs = (
        [F.max("drop_no").alias("drop_no")] if "drop_no" in lines.columns else []
    )
    counts = count_words_by_window(lines, windows, *extra_aggs)
    return counts, KeyedTable(
        lines.sparkSession, output, counts.schema, COUNT_KEY_COLUMNS, keep_changes=True
    )


def start_changed_windows(
    lines: DataFrame, output: str, windows: WindowConfig, **options
) -> StreamJob:
    """Log and upsert the counts updated by each trigger; late data updates windows that are still open."""
    counts, table = build_window_count_updates(lines, output, windows)
    return upsert_changes(
        counts, table, output, settings=CURRENT_WATERMARK_CONF, **options
    )


def audit_watermark(lines: DataFrame, windows: WindowConfig) -> DataFrame:
    """Compute in batch mode how much data a watermark delay would drop, assuming one trigger per ``drop_no``.

    Returns each trigger's watermark and its counts of words, words older than the watermark, and
    (word, window) pairs dropped because the window has closed. No streaming query runs, so many delays
    can be evaluated quickly. The global sort covers only one row per trigger.
    """
    length, slide, delay = map(
        duration_micros, (windows.length, windows.slide, windows.delay)
    )
    event_time = F.col("time")
    word_count = F.col("words")
    watermark = F.col("watermark")
    line_stats = lines.withColumn("time", epoch_micros(F.col(windows.time))).withColumn(
        "words",
        F.when(
            event_time.isNotNull(), F.size(split_at_spaces(F.col("line_text")))
        ).otherwise(0),
    )

    truncated_to_millis = event_time - F.pmod(event_time, F.lit(1000))
    max_event_times = line_stats.groupBy("drop_no").agg(
        F.max(F.when(word_count > 0, truncated_to_millis)).alias("newest")
    )
    prior_triggers = Window.orderBy("drop_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    trigger_watermarks = materialize(
        max_event_times.select(
            "drop_no", (F.max("newest").over(prior_triggers) - delay).alias("watermark")
        )
    )

    def last_closed_window_index(timestamp: Column) -> Column:
        latest_start = timestamp - length - F.pmod(timestamp - length, slide)
        return F.call_function("div", latest_start, slide)

    def sum_if_late(value: Column) -> Column:
        return F.sum(F.when(event_time < watermark, value).otherwise(0))

    num_closed_windows = last_closed_window_index(
        F.least(event_time + length, watermark)
    ) - last_closed_window_index(event_time)
    return (
        join_lookup(
            line_stats.select("drop_no", "time", "words"), trigger_watermarks, "drop_no"
        )
        .groupBy("drop_no", "watermark")
        .agg(
            F.sum(word_count).alias("words"),
            sum_if_late(word_count).alias("late_words"),
            sum_if_late(word_count * num_closed_windows).alias("ignored_pairs"),
        )
        .withColumn("watermark", from_epoch_micros(watermark))
    )

"""Running word counts over batch or streaming DataFrames with a ``line_text`` column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.text import split_at_spaces
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import publish_snapshots

TOP_WORDS = 100


def explode_words(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each line into one row per ``word``, keeping ``passthrough_cols``."""
    return lines.select(
        F.explode(split_at_spaces(F.col("line_text"))).alias("word"), *passthrough_cols
    )


def count_words(lines: DataFrame) -> DataFrame:
    return explode_words(lines).groupBy("word").agg(F.count("*").alias("word_count"))


def start_word_count(lines: DataFrame, output: str, **options) -> StreamJob:
    """Publish running word counts to ``output``. On restart, the job resumes from its checkpoint."""
    return publish_snapshots(count_words(lines), output, **options)


def start_top_words(
    lines: DataFrame, output: str, top_n: int = TOP_WORDS, **options
) -> StreamJob:
    """Publish the ``top_n`` most frequent non-empty words to ``output``, with their rank in ``place``."""
    sort_cols = [F.desc("word_count"), "word"]
    top_words = (
        count_words(lines).filter(F.col("word") != "").orderBy(*sort_cols).limit(top_n)
    )
    # The unpartitioned window is safe because it processes at most ``top_n`` rows.
    rank = F.row_number().over(Window.orderBy(*sort_cols)).alias("place")
    return publish_snapshots(
        top_words, output, present=lambda df: df.select(rank, "*"), **options
    )

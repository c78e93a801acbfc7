"""Article tokenization. ``tokens`` holds the letter sequences of the lowercased body, in their original order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.text import letter_tokens
from tidemill.plans.parallelism import repartition_if_small
from tidemill.sources.tables import read_table


def tokenize(articles: DataFrame, *extra_cols: str) -> DataFrame:
    """Tokenize articles for the corpus jobs, returning ``article_id``, any ``extra_cols`` and ``tokens``."""
    partitioned = repartition_if_small(
        articles.select("article_id", "body", *extra_cols), "article_id"
    )
    return partitioned.select(
        "article_id", *extra_cols, letter_tokens(F.col("body")).alias("tokens")
    )


def read_texts(spark: SparkSession, tables: str, *extra_cols: str) -> DataFrame:
    """Read and tokenize the ``articles`` table in the ``tables`` directory."""
    return tokenize(read_table(spark, tables, "articles"), *extra_cols)


def with_word_counts(texts: DataFrame) -> DataFrame:
    """Replace ``tokens`` with each text's distinct non-null ``words`` and their ``counts``, without a shuffle."""
    with_sorted_tokens = texts.withColumn(
        "tokens", F.sort_array(F.array_compact("tokens"))
    )
    run_ends = F.expr(
        "array_compact(transform(tokens, (word, i) -> IF(word <=> get(tokens, i + 1), NULL, i + 1L)))"
    )
    run_lengths = F.expr(
        "transform(ends, (last, i) -> last - coalesce(get(ends, i - 1), 0))"
    )
    with_run_ends = with_sorted_tokens.withColumn("ends", run_ends)
    return with_run_ends.withColumns(
        {"words": F.array_distinct("tokens"), "counts": run_lengths}
    ).drop("tokens", "ends")


def word_counts_per_text(texts: DataFrame) -> DataFrame:
    """Return the sparse term-document matrix as ``word``, ``article_id`` and ``occurrences``."""
    term_counts = with_word_counts(texts).select(
        "article_id", F.inline(F.arrays_zip("words", "counts"))
    )
    return term_counts.select(
        F.col("words").alias("word"), "article_id", F.col("counts").alias("occurrences")
    )

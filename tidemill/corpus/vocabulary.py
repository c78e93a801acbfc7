"""Corpus vocabulary, word frequencies and lookup table coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.lookup import encode
from tidemill.corpus.tokens import word_counts_per_text
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import add_row_numbers
from tidemill.plans.lineage import materialize
from tidemill.sources.tables import create_small_dataframe

COMMON_WORD_COUNT = 1000
MIN_OCCURRENCES = 5


def frequency_sort_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("word")]


def count_words(texts: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word."""
    # explode_outer prevents the optimizer from inferring a filter that would tokenize every text again.
    words = texts.select(F.explode_outer("tokens").alias("word")).dropna()
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def compute_word_statistics(texts: DataFrame) -> DataFrame:
    """Compute each word's ``occurrences``, ``article_count`` and ``idf`` with one scan and one shuffle.

    Each text emits its tokens followed by its distinct words. Every non-empty text has exactly one
    token at position 0, so the same aggregation also yields the document count for the IDF.
    """
    tokens_and_distinct = F.concat("tokens", F.array_distinct("tokens"))
    word_arrays = texts.select(
        F.size("tokens").alias("length"), tokens_and_distinct.alias("words")
    )
    exploded = word_arrays.select(
        "length", F.posexplode_outer("words").alias("pos", "word")
    ).dropna(subset="word")
    counts = materialize(
        exploded.groupBy("word").agg(
            F.count_if(F.col("pos") < F.col("length")).alias("occurrences"),
            F.count_if(F.col("pos") >= F.col("length")).alias("article_count"),
            F.count_if(F.col("pos") == 0).alias("openings"),
        )
    )
    num_nonempty_texts = counts.agg(F.sum("openings")).first()[0]
    return counts.drop("openings").withColumn(
        "idf", F.log(F.lit(num_nonempty_texts) / F.col("article_count"))
    )


def index_words(word_counts: DataFrame, min_occurrences: int = 1) -> DataFrame:
    """Keep words that meet ``min_occurrences`` and add a zero-based ``word_index`` by descending frequency."""
    return add_row_numbers(
        word_counts.filter(F.col("occurrences") >= min_occurrences),
        frequency_sort_order(),
        "word_index",
    )


def encode_common_words(
    texts: DataFrame, vocab_size: int = COMMON_WORD_COUNT
) -> DataFrame:
    """Encode texts as ``word_indexes`` over the ``vocab_size`` most frequent words and count ``dropped`` tokens."""
    top_words = count_words(texts).orderBy(*frequency_sort_order()).take(vocab_size)
    vocabulary = create_small_dataframe(
        texts.sparkSession,
        enumerate(row.word for row in top_words),
        "word_index int, word string",
    )
    encoded = encode(texts, vocabulary).withColumn(
        "word_indexes", F.array_compact("tokens")
    )
    dropped_count = (F.size("tokens") - F.size("word_indexes")).cast("bigint")
    return encoded.select("article_id", "word_indexes", dropped_count.alias("dropped"))


def compute_tf_idf(texts: DataFrame) -> DataFrame:
    """Return the term-document matrix with a TF-IDF ``weight`` (occurrences times IDF)."""
    term_counts = join_lookup(
        word_counts_per_text(texts),
        compute_word_statistics(texts).select("word", "idf"),
        "word",
    )
    return term_counts.withColumn("weight", F.col("occurrences") * F.col("idf")).drop(
        "idf"
    )


def table_coverage(
    texts: DataFrame, lookup_table: DataFrame, tasks: Mapping[str, Column]
) -> DataFrame:
    """Compute each task's coverage of a lookup table's words, and the table's coverage of the task's tokens.

    Word vectors should be fine-tuned on a task only if it covers most of the table, because words
    missing from the task are never updated. All tasks are counted in one scan.
    """
    task_flags = [
        F.coalesce(predicate, F.lit(False)).alias(task)
        for task, predicate in tasks.items()
    ]
    words = (
        texts.select(*task_flags, "tokens")
        .select(*tasks, F.explode_outer("tokens").alias("word"))
        .dropna(subset="word")
    )
    word_counts = words.groupBy("word").agg(
        *(F.count_if(task).alias(task) for task in tasks)
    )
    flagged_counts = word_counts.join(
        lookup_table.select("word", F.lit(True).alias("known")), "word", "left"
    )

    def build_task_totals(task: str) -> Column:
        in_task = F.col(task) > 0
        is_known = F.col("known")
        return F.struct(
            F.lit(task).alias("task"),
            F.coalesce(F.sum(task), F.lit(0)).alias("tokens"),
            F.count_if(in_task).alias("words"),
            F.count_if(in_task & is_known).alias("known_words"),
            F.sum(F.when(is_known, F.col(task)).otherwise(0)).alias("known_tokens"),
        )

    coverage_ratios = {
        "table_coverage": F.try_divide(
            "known_words", lookup_table.agg(F.count("*")).scalar()
        ),
        "token_coverage": F.try_divide("known_tokens", "tokens"),
    }
    report = flagged_counts.agg(
        F.array(*map(build_task_totals, tasks)).alias("tasks")
    ).select(F.inline("tasks"))
    return report.withColumns(coverage_ratios).drop("known_tokens")

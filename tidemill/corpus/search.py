"""Keyword search over an inverted index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.tokens import word_counts_per_text
from tidemill.functions.text import letter_tokens
from tidemill.operators.joins import join_lookup
from tidemill.operators.ranking import top_per_group
from tidemill.plans.parallelism import compute_heavy_partitions
from tidemill.sinks.tables import publish

MAX_HITS = 10
MAX_PUSHED_KEYWORDS = 1000


def write_index(texts: DataFrame, output: str) -> DataFrame:
    """Publish an inverted index that maps words to articles.

    Each file is sorted by word, so a search can skip most of its pages. The index is not partitioned by
    word, as that would require a shuffle and put all postings for the most frequent word in one file.
    """
    return publish(word_counts_per_text(texts).sortWithinPartitions("word"), output)


def _lookup_postings(index: DataFrame, words: DataFrame) -> DataFrame:
    """Return the postings for the given distinct words, using predicate pushdown if there are few enough."""
    word_rows = words.take(MAX_PUSHED_KEYWORDS + 1)
    if len(word_rows) > MAX_PUSHED_KEYWORDS:
        return join_lookup(index, words, "word", "left_semi")
    return index.filter(F.col("word").isin([row.word for row in word_rows]))


def search(
    index: DataFrame,
    queries: DataFrame,
    key_col: str,
    phrase_col: str,
    max_hits: int = MAX_HITS,
) -> DataFrame:
    """Return the top articles for each query, ranked by ``matched_words`` and then by total occurrences.

    Postings are repartitioned by article before the join fans them out to matching queries, so hits are
    scored within each partition and only each task's top hits are shuffled.
    """
    keywords = queries.select(
        key_col,
        F.explode(F.array_distinct(letter_tokens(F.col(phrase_col)))).alias("word"),
    )
    postings = _lookup_postings(index, keywords.select("word").distinct())
    scored = (
        join_lookup(
            postings.repartition(
                compute_heavy_partitions(index.sparkSession), "article_id"
            ),
            keywords,
            "word",
        )
        .groupBy(key_col, "article_id")
        .agg(F.count("*").alias("matched_words"), F.sum("occurrences").alias("score"))
    )
    top_hits = top_per_group(
        scored,
        [key_col],
        [F.desc("matched_words"), F.desc("score"), "article_id"],
        max_hits,
    )
    return top_hits.select(key_col, "place", "article_id", "matched_words", "score")

"""Commands for search, co-occurrence and matrix decomposition on the articles in the TABLES folder."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.corpus import search
from tidemill.corpus.cooccurrence import GLOBAL_WINDOW_RADIUS, start_global_statistics
from tidemill.corpus.tokens import read_texts
from tidemill.sinks.tables import publish, read_published
from tidemill.sources.tables import read_table, create_small_dataframe, stream_table
from tidemill.streaming.control import UNTIL_STOPPED, StreamJob
from tidemill.vectors import decomposition


def build_index(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Publish an inverted index from words to articles."""
    return search.write_index(read_texts(spark, tables), output)


def find(
    spark: SparkSession, index: str, phrases: list[str], *, hits: int = search.MAX_HITS
) -> DataFrame:
    """Show the top-ranked articles for each phrase, using the output of build-index."""
    search_queries = create_small_dataframe(spark, zip(set(phrases)), "phrase string")
    return search.search(
        read_published(spark, index), search_queries, "phrase", "phrase", hits
    ).orderBy("phrase", "place")


def track_cooccurrence(
    spark: SparkSession,
    tables: str,
    output: str,
    *,
    reach: int = GLOBAL_WINDOW_RADIUS,
    trigger: str = UNTIL_STOPPED,
) -> StreamJob:
    """Incrementally update the stored distance-weighted co-occurrence matrix as articles arrive."""
    return start_global_statistics(
        stream_table(spark, tables, "articles"), output, reach, trigger=trigger
    )


def decompose(
    spark: SparkSession, tables: str, output: str, *, rank: int = decomposition.RANK
) -> DataFrame:
    """Publish word vectors from the singular value decomposition of the co-occurrence matrix."""
    return decomposition.svd_word_vectors(read_texts(spark, tables), output, rank)


def find_topics(
    spark: SparkSession, tables: str, output: str, *, rank: int = decomposition.RANK
) -> DataFrame:
    """Publish the latent topics of the corpus and each article's coordinates in topic space."""
    function_words = read_table(spark, tables, "word_vectors").filter(
        "is_function_word"
    )
    article_topics = decomposition.article_topics(
        read_texts(spark, tables), function_words, output, rank
    )
    return publish(article_topics, f"{output}/articles")

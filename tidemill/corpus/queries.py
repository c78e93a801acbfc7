"""Predefined corpus queries on the body text of the ``articles`` table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.corpus import cooccurrence, extraction, sampling, search, spelling
from tidemill.corpus import vocabulary as words
from tidemill.corpus.tokens import read_texts
from tidemill.folders import create_scratch_folder
from tidemill.plans.parallelism import repartition_if_small
from tidemill.sinks.tables import publish
from tidemill.sources.replay import replay_table
from tidemill.sources.tables import read_table


def vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the vocabulary with each word's one-hot index, counts and inverse document frequency."""
    indexed_words = words.index_words(
        words.compute_word_statistics(read_texts(spark, tables))
    )
    columns = ["word", "word_index", "occurrences", "article_count", "idf"]
    return publish(
        indexed_words.select(*columns), create_scratch_folder(spark, "vocabulary")
    )


def common_word_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each article's tokens as indexes into the 1,000 most frequent words."""
    return words.encode_common_words(read_texts(spark, tables))


def word_document_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Build the sparse term-document matrix with counts and TF-IDF weights."""
    return words.compute_tf_idf(read_texts(spark, tables))


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how much of the word vector table is covered by the text of each training task."""
    task_filters = {
        "sentiment": F.col("sentiment").isNotNull(),
        "names": F.col("token_labels").isNotNull(),
        "corpus": F.lit(True),
    }
    texts = read_texts(spark, tables, "sentiment", "token_labels")
    return words.table_coverage(
        texts, read_table(spark, tables, "word_vectors"), task_filters
    )


def cooccurrence_window(spark: SparkSession, tables: str) -> DataFrame:
    """Count left, right and total word co-occurrences within a radius of five tokens."""
    return cooccurrence.compute_directional_counts(read_texts(spark, tables))


def cooccurrence_function_words(spark: SparkSession, tables: str) -> DataFrame:
    """Compute co-occurrence counts capped at 100, alongside counts with function words removed."""
    function_words = read_table(spark, tables, "word_vectors").filter(
        "is_function_word"
    )
    return cooccurrence.compute_capped_and_filtered_counts(
        read_texts(spark, tables), function_words
    )


def cooccurrence_ramped(spark: SparkSession, tables: str) -> DataFrame:
    """Compute Gaussian-weighted co-occurrence counts, giving closer words more weight."""
    return cooccurrence.compute_gaussian_weighted_counts(read_texts(spark, tables))


def cooccurrence_pearson(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the positive Pearson correlations between words and their contexts."""
    return cooccurrence.compute_positive_correlations(read_texts(spark, tables))


def cooccurrence_global_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay all articles as a stream and return the final distance-weighted co-occurrence matrix."""
    start_stream = partial(
        cooccurrence.start_global_statistics,
        output=create_scratch_folder(spark, "cooccurrence"),
    )
    return replay_table(
        spark, tables, "articles", start_stream, "submitted_at", ["article_id", "body"]
    )


def keyword_search(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top ten articles for each campaign's search phrase using a stored inverted index."""
    index = search.write_index(
        read_texts(spark, tables), create_scratch_folder(spark, "word-index")
    )
    return search.search(
        index, read_table(spark, tables, "campaigns"), "campaign_id", "search_phrase"
    )


def spelling_suggestions(spark: SparkSession, tables: str) -> DataFrame:
    """For each rare word, suggest the most frequent common word at an edit distance of one."""
    return spelling.suggest_spellings(words.count_words(read_texts(spark, tables)))


def price_date_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Extract every price and date mentioned in the articles."""
    articles = read_table(spark, tables, "articles").select("article_id", "body")
    return extraction.extract_mentions(repartition_if_small(articles, "article_id"))


def skipgram_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Build skip-gram pairs of each token with its previous and next tokens."""
    return sampling.build_skip_gram_pairs(read_texts(spark, tables))


def noise_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the noise distribution used for negative sampling."""
    return sampling.compute_noise_distribution(read_texts(spark, tables))


def negative_samples(spark: SparkSession, tables: str) -> DataFrame:
    """Draw five reproducible negative samples for each skip-gram pair."""
    texts = read_texts(spark, tables)
    return sampling.add_negative_samples(
        sampling.build_skip_gram_pairs(texts), words.count_words(texts)
    )

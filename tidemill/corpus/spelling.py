"""Spell checking against the corpus vocabulary, using equi-joins instead of pairwise word comparison.

The join key is a pattern: a word with at most one letter replaced by the wildcard ``*``. Only the most
frequent word per pattern can be suggested, so each pattern matches one row however many words share it.
Patterns are shuffled as hashes and words as indexes, to avoid copying a long word once per letter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.vocabulary import MIN_OCCURRENCES, index_words
from tidemill.operators.joins import join_lookup

# For each kind of typo at position ``i`` of ``word``, the pattern that matches the intended word.
_EDIT_PATTERNS = {
    "wrong letter": "overlay(word, '*', i, 1)",
    "extra letter": "overlay(word, '', i, 1)",
    "letter missing before": "overlay(word, '*', i, 0)",
    "letter missing after": "overlay(word, '*', i + 1, 0)",
    "swapped with the next": "overlay(word, reverse(substr(word, i, 2)), i, 2)",
}


def _explode_patterns(*patterns: str) -> Column:
    hashes = ", ".join(f"xxhash64({pattern})" for pattern in patterns)
    hashes_per_position = F.expr(
        f"transform(sequence(1, length(word)), i -> array({hashes}))"
    )
    return F.explode(F.array_distinct(F.flatten(hashes_per_position))).alias("pattern")


def suggest_spellings(
    word_counts: DataFrame, min_occurrences: int = MIN_OCCURRENCES
) -> DataFrame:
    """Return a ``suggestion``, where one exists, for each word occurring fewer than ``min_occurrences`` times.

    The suggestion is the most frequent word that meets the threshold and differs by one substitution,
    insertion, deletion or adjacent transposition. Ties are broken by code point order.
    """
    vocabulary = index_words(word_counts)
    is_known = F.col("occurrences") >= min_occurrences
    known_words = vocabulary.filter(is_known)
    candidates = known_words.select(
        "word_index", _explode_patterns("word", _EDIT_PATTERNS["wrong letter"])
    )
    top_candidates = candidates.groupBy("pattern").agg(
        F.min("word_index").alias("offered")
    )

    # Any longer word is more than one edit away from every known word.
    max_length = known_words.agg(F.max(F.length("word")) + 1).scalar()
    rare_words = vocabulary.filter(~is_known & (F.length("word") <= max_length))
    # Spark estimates the patterns' size from the source file, so without the hint it would broadcast millions of rows.
    matches = rare_words.select(
        "word_index", _explode_patterns(*_EDIT_PATTERNS.values())
    ).join(top_candidates.hint("merge"), "pattern")
    best_matches = matches.groupBy("word_index").agg(F.min("offered").alias("offered"))
    corrections = best_matches.join(vocabulary.hint("merge"), "word_index")
    suggestion_cols = ["suggestion", "suggestion_occurrences"]
    suggestions = known_words.select("word_index", "word", "occurrences").toDF(
        "offered", *suggestion_cols
    )
    return join_lookup(corrections, suggestions, "offered").select(
        "word", "occurrences", *suggestion_cols
    )

"""Document vectors and per-token context vectors, built from a table of word vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.lookup import TokenBatch, map_tokens
from tidemill.corpus.vocabulary import compute_word_statistics
from tidemill.functions.matrices import rowwise_dot, to_vectors, normalize_rows
from tidemill.functions.vectors import to_double_array, get_vector_dimension
from tidemill.plans.lineage import materialize

CONTEXT_RADIUS = 5
OCCURRENCE_SCHEMA = "article_id bigint, pos int, word string"


def _build_idf_weighted_table(
    word_stats: DataFrame, word_vectors: DataFrame, vector: Column
) -> tuple[DataFrame, int]:
    """Build a lookup of ``[*(vector * idf), idf, 1]`` per word; sums of its rows give a weighted mean and a count."""
    vectors_with_stats = word_vectors.select("word", vector.alias("vector")).join(
        word_stats, "word"
    )
    values = F.concat(
        F.transform("vector", lambda x: x * F.col("idf")), F.array("idf", F.lit(1.0))
    )
    lookup = materialize(vectors_with_stats.select("word", values.alias("values")))
    return lookup, max(get_vector_dimension(lookup, "values"), 2)


def _counts_and_means(sums: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return counts and means from summed :func:`_build_idf_weighted_table` rows; zero total weight gives a null mean."""
    weights = sums[:, -2:-1]
    return sums[:, -1], to_vectors(
        sums[:, :-2] / np.where(weights > 0, weights, 1), missing=weights[:, 0] <= 0
    )


def document_vectors(
    texts: DataFrame, word_vectors: DataFrame, vector: Column | None = None
) -> DataFrame:
    """Return each text's ``known_tokens`` count and their IDF-weighted mean ``vector`` (the input vector by default)."""

    def compute_means(tokens: TokenBatch) -> list:
        return [
            tokens.texts["article_id"],
            *_counts_and_means(tokens.sums_per_text(tokens.values())),
        ]

    vector = to_double_array("in_vec") if vector is None else vector
    lookup, width = _build_idf_weighted_table(
        compute_word_statistics(texts), word_vectors, vector
    )
    return map_tokens(
        texts,
        lookup,
        width,
        compute_means,
        "article_id bigint, known_tokens bigint, vector array<double>",
    )


def context_vectors(
    texts: DataFrame, word_vectors: DataFrame, reach: int = CONTEXT_RADIUS
) -> DataFrame:
    """Return the count and IDF-weighted mean vector of the in-vocabulary words in each token's context window."""

    def compute_means(tokens: TokenBatch) -> list:
        return [*tokens.occurrences(), *_counts_and_means(tokens.context_sums(reach))]

    lookup, width = _build_idf_weighted_table(
        compute_word_statistics(texts), word_vectors, to_double_array("in_vec")
    )
    return map_tokens(
        texts,
        lookup,
        width,
        compute_means,
        f"{OCCURRENCE_SCHEMA}, context_words int, vector array<double>",
    )


def context_directions(
    texts: DataFrame,
    word_vectors: DataFrame,
    word_stats: DataFrame,
    reach: int = CONTEXT_RADIUS,
) -> DataFrame:
    """Return the non-zero :func:`context_vectors`, normalised to unit length, using precomputed word statistics."""

    def compute_unit_vectors(tokens: TokenBatch) -> list:
        sums = tokens.context_sums(reach)[:, :-2]
        is_nonzero = sums.any(axis=1)
        return [
            *tokens.occurrences(is_nonzero),
            to_vectors(normalize_rows(sums[is_nonzero]).astype(np.float32)),
        ]

    lookup, width = _build_idf_weighted_table(
        word_stats, word_vectors, to_double_array("in_vec")
    )
    return map_tokens(
        texts,
        lookup,
        width,
        compute_unit_vectors,
        f"{OCCURRENCE_SCHEMA}, vector array<float>",
    )


def context_sums(
    texts: DataFrame, word_vectors: DataFrame, reach: int = CONTEXT_RADIUS
) -> DataFrame:
    """Sum the input vectors around each in-vocabulary token; ``score`` is the sum's dot product with the token's output vector."""
    dim = get_vector_dimension(word_vectors, "in_vec")

    def score_contexts(tokens: TokenBatch) -> list:
        sums = tokens.context_sums(reach, dim)[tokens.known]
        scores = rowwise_dot(sums, tokens.values()[tokens.known, dim:])
        return [*tokens.occurrences(tokens.known), to_vectors(sums), scores]

    lookup = word_vectors.select(
        "word",
        F.concat(to_double_array("in_vec"), to_double_array("out_vec")).alias("values"),
    )
    return map_tokens(
        texts,
        lookup,
        2 * dim,
        score_contexts,
        f"{OCCURRENCE_SCHEMA}, context_sum array<double>, score double",
    )

"""Word co-occurrence matrices computed over context windows.

Pairs are generated within each text's row and aggregated before the shuffle; their number is linear
in the text length. All matrices are symmetric, so only the upper triangle (``low <= high``) is
shuffled or stored, and :func:`symmetrize` restores the full matrix as the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.corpus.lookup import TokenBatch, map_tokens
from tidemill.corpus.tokens import tokenize
from tidemill.operators.joins import join_lookup
from tidemill.plans.lineage import materialize
from tidemill.plans.parallelism import compute_heavy_partitions
from tidemill.sinks.tables import KeyedTable, add_up
from tidemill.streaming.control import StreamJob
from tidemill.streaming.outputs import for_each_batch

WINDOW_RADIUS = 5
GLOBAL_WINDOW_RADIUS = 10
COUNT_CAP = 100
GAUSSIAN_SIGMA = 2.0
CELL_KEY = ["low", "high"]


def build_forward_pairs(texts: DataFrame, reach: int, *extra_cols: str) -> DataFrame:
    """Pair each token (``first``, at ``pos``) with each later token (``second``) at a ``distance`` up to ``reach``.

    Null tokens keep their position but are excluded from pairs.
    """
    # Zip shifted copies so that each position carries only its own window rather than the whole text.
    field_names = [f"at_{distance}" for distance in range(reach + 1)]
    shifted = [
        F.slice("tokens", start, F.size("tokens")).alias(name)
        for start, name in enumerate(field_names, 1)
    ]
    zipped = texts.select(*extra_cols, F.arrays_zip(*shifted).alias("windows"))
    windows = zipped.select(
        *extra_cols, F.posexplode_outer("windows").alias("pos", "window")
    )
    first, *following = (F.col("window")[name] for name in field_names)
    pairs = windows.select(
        *extra_cols,
        "pos",
        first.alias("first"),
        F.posexplode(F.array(*following)).alias("gap", "second"),
    )
    non_null_pairs = pairs.filter(
        F.col("first").isNotNull() & F.col("second").isNotNull()
    )
    return non_null_pairs.withColumn("distance", F.col("gap") + 1).drop("gap")


def _build_cell_pairs(texts: DataFrame, reach: int, *extra_cols: str) -> DataFrame:
    """Build forward pairs with their cell key. Same-word pairs count in both directions, so ``orders`` is 2."""
    first, second = F.col("first"), F.col("second")
    key_cols = {"low": F.least(first, second), "high": F.greatest(first, second)}
    multiplicity = F.when(first == second, 2).otherwise(1)
    return build_forward_pairs(texts, reach, *extra_cols).withColumns(
        {**key_cols, "orders": multiplicity}
    )


def build_triangular_matrix(
    texts: DataFrame, reach: int, **weights: Column
) -> DataFrame:
    """Sum each named weight over the pairs in each upper-triangle cell. Weights may depend on ``distance``."""
    weight_sums = [
        F.sum(weight * F.col("orders")).alias(name) for name, weight in weights.items()
    ]
    return _build_cell_pairs(texts, reach).groupBy(*CELL_KEY).agg(*weight_sums)


def symmetrize(upper_triangle: DataFrame, **swapped_cols: str) -> DataFrame:
    """Expand an upper triangle into the full matrix, keyed by ``word`` and ``context``.

    ``swapped_cols`` maps an output column to the column that supplies its value in transposed cells.
    """
    low, high = F.col("low"), F.col("high")
    transpose_flags = F.when(low == high, F.lit([False])).otherwise(
        F.lit([False, True])
    )

    def swap_if_transposed(original_col: str, transposed_col: str) -> Column:
        return F.when(F.col("flip"), F.col(transposed_col)).otherwise(
            F.col(original_col)
        )

    value_cols = [
        swap_if_transposed(name, swapped_cols.get(name, name)).alias(name)
        for name in upper_triangle.columns
        if name not in CELL_KEY
    ]
    exploded = upper_triangle.withColumn("flip", F.explode(transpose_flags))
    return exploded.select(
        swap_if_transposed("low", "high").alias("word"),
        swap_if_transposed("high", "low").alias("context"),
        *value_cols,
    )


def compute_directional_counts(
    texts: DataFrame, reach: int = WINDOW_RADIUS
) -> DataFrame:
    """Count how often each context word occurs to the left of each word, to its right, and in total."""
    first, second = F.col("first"), F.col("second")
    count_exprs = [
        F.count_if(first >= second).alias("left_count"),
        F.count_if(first <= second).alias("right_count"),
    ]
    counts = symmetrize(
        _build_cell_pairs(texts, reach).groupBy(*CELL_KEY).agg(*count_exprs),
        left_count="right_count",
        right_count="left_count",
    )
    return counts.withColumn("pair_count", F.col("left_count") + F.col("right_count"))


def compute_gaussian_weighted_counts(
    texts: DataFrame, reach: int = WINDOW_RADIUS, sigma: float = GAUSSIAN_SIGMA
) -> DataFrame:
    """Compute raw and Gaussian-weighted co-occurrence counts. ``sigma`` is the standard deviation in tokens."""
    gaussian_weight = F.exp(-F.col("distance") * F.col("distance") / (2 * sigma**2))
    return symmetrize(
        build_triangular_matrix(
            texts, reach, pair_count=F.lit(1), weight=gaussian_weight
        )
    )


def compute_capped_and_filtered_counts(
    texts: DataFrame,
    function_words: DataFrame,
    reach: int = WINDOW_RADIUS,
    cap: int = COUNT_CAP,
) -> DataFrame:
    """Compute two counts that limit the effect of function words: capped at ``cap``, and with those words removed."""

    def build_token_variants(tokens: TokenBatch) -> list:
        return [
            tokens.texts["tokens"],
            tokens.lists_per_text(tokens.words, ~tokens.known),
        ]

    lookup_table = function_words.select("word", F.lit([0]).alias("values"))
    variants = map_tokens(
        texts,
        lookup_table,
        1,
        build_token_variants,
        "whole array<string>, content array<string>",
    )
    exploded = variants.select(
        F.posexplode(F.array("whole", "content")).alias("is_content", "tokens")
    )
    content_count = F.col("orders") * F.col("is_content")
    upper_triangle = (
        _build_cell_pairs(exploded, reach, "is_content")
        .groupBy(*CELL_KEY)
        .agg(
            F.least(F.sum(F.col("orders") - content_count), F.lit(cap)).alias(
                "capped_count"
            ),
            F.sum(content_count).alias("content_count"),
        )
    )
    return symmetrize(upper_triangle)


def compute_positive_correlations(
    texts: DataFrame, reach: int = WINDOW_RADIUS
) -> DataFrame:
    """Compute the Pearson ``correlation`` of word and context, keeping positive values (Rohde et al. 2006).

    A cell with no pairs is never positive, so the matrix stays sparse. The numerator uses decimal
    arithmetic because its products can overflow 64 bits and its sign determines which rows are kept.
    """
    upper_triangle = materialize(
        build_triangular_matrix(texts, reach, pair_count=F.lit(1))
    )
    marginals = materialize(
        symmetrize(upper_triangle)
        .groupBy("word")
        .agg(F.sum("pair_count").alias("margin"))
    )
    total = marginals.agg(F.sum("margin")).first()[0] or 0
    cells = upper_triangle
    for key_col in CELL_KEY:
        cells = join_lookup(
            cells, marginals.toDF(key_col, f"{key_col}_margin"), key_col
        )

    def to_decimal(column: Column) -> Column:
        return column.cast("decimal(19,0)")

    def compute_variance_term(marginal: Column) -> Column:
        return marginal.cast("double") * (total - marginal)

    row_total = F.col("low_margin")
    column_total = F.col("high_margin")
    numerator = to_decimal(F.lit(total)) * to_decimal(F.col("pair_count")) - to_decimal(
        row_total
    ) * to_decimal(column_total)
    correlation = (
        numerator.cast("double")
        / F.sqrt(compute_variance_term(row_total) * compute_variance_term(column_total))
    ).alias("correlation")
    return symmetrize(
        cells.filter(numerator > 0).select(*CELL_KEY, "pair_count", correlation)
    )


def compute_harmonic_weights(
    texts: DataFrame, reach: int = GLOBAL_WINDOW_RADIUS
) -> DataFrame:
    """Build the upper-triangular matrix in which a pair at distance d contributes a ``weight`` of 1/d."""
    return build_triangular_matrix(texts, reach, weight=1 / F.col("distance"))


def start_global_statistics(
    articles: DataFrame, output: str, reach: int = GLOBAL_WINDOW_RADIUS, **options
) -> StreamJob:
    """Start a stream that adds each micro-batch to the stored harmonic weights without rereading old articles."""
    spark = articles.sparkSession
    matrix = KeyedTable(
        spark, output, "low string, high string, weight double", CELL_KEY, add_up
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        texts = tokenize(
            batch_df.repartition(compute_heavy_partitions(spark), "article_id")
        )
        matrix.upsert(compute_harmonic_weights(texts, reach), batch_id)

    query = for_each_batch(
        articles.select("article_id", "body"), upsert_batch, output, **options
    )
    return StreamJob(query, lambda: symmetrize(matrix.read()))

"""Training data for skip-gram models: centre-context pairs and negative samples."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.corpus.cooccurrence import build_forward_pairs
from tidemill.corpus.vocabulary import frequency_sort_order, count_words
from tidemill.functions.matrices import to_contiguous_array, to_numpy
from tidemill.operators.ranking import add_running_sum
from tidemill.plans.broadcasts import broadcast_limit, fits_broadcast, row_bytes
from tidemill.plans.lineage import materialize

# Noise distribution exponent and number of negative samples, from Mikolov et al. 2013.
NOISE_POWER = 0.75
NUM_NEGATIVES = 5

MIN_SAMPLING_WEIGHT = 4096

_PAIR_KEY = ["article_id", "pos", "context_pos"]


def build_skip_gram_pairs(texts: DataFrame, window_size: int = 1) -> DataFrame:
    """Pair each ``centre`` token with every ``context`` token within ``window_size`` positions on either side."""
    symmetric_pairs = F.expr("""inline(array(
            struct(pos AS centre_pos, pos + distance AS context_pos, first AS centre, second AS context),
            struct(pos + distance AS centre_pos, pos AS context_pos, second AS centre, first AS context)
        ))""")
    pairs = build_forward_pairs(texts, window_size, "article_id").select(
        "article_id", symmetric_pairs
    )
    return pairs.withColumnRenamed("centre_pos", "pos")


def compute_noise_distribution(texts: DataFrame) -> DataFrame:
    """Compute each word's noise ``probability`` and ``cumulative`` probability in descending frequency order."""
    weighted = materialize(
        count_words(texts).withColumn("weight", F.pow("occurrences", NOISE_POWER))
    )
    total_weight = weighted.agg(F.sum("weight")).scalar()
    return add_running_sum(
        weighted, "weight", frequency_sort_order(), "cumulative"
    ).select(
        "word",
        "occurrences",
        (F.col("weight") / total_weight).alias("probability"),
        F.least(F.col("cumulative") / total_weight, F.lit(1.0)).alias("cumulative"),
    )


def _collect_frequent_ranges(ranges: DataFrame) -> pa.Table:
    if not fits_broadcast(ranges):
        sized = add_running_sum(
            ranges.withColumn("bytes", row_bytes(ranges.schema)),
            "bytes",
            ["until"],
            "bytes_so_far",
        )
        ranges = sized.filter(
            F.col("bytes_so_far") <= broadcast_limit(ranges.sparkSession)
        )
    return ranges.select("word", "until").toArrow().sort_by("until")


def _build_range_lookup(
    spark: SparkSession, ranges: pa.Table
) -> Callable[[Column], Column]:
    """Build a UDF that maps an array of sampled integers to words, with null for values past the last range."""
    broadcast_ranges = spark.sparkContext.broadcast(ranges.combine_chunks())

    @F.arrow_udf("array<string>")
    def lookup_words(samples: pa.Array) -> pa.Array:
        indices = np.searchsorted(
            to_numpy(broadcast_ranges.value["until"]),
            to_numpy(samples.flatten()),
            "right",
        )
        words = to_contiguous_array(broadcast_ranges.value["word"]).take(
            pa.array(indices, mask=indices == len(broadcast_ranges.value))
        )
        return pa.ListArray.from_arrays(
            pc.subtract(samples.offsets, samples.offsets[0]), words
        )

    return lookup_words


def _join_sampled_words(
    samples: DataFrame, ranges: DataFrame, bin_size: int
) -> DataFrame:
    """Match samples to word ranges, using equal-width bins to turn the range join into a skew-free equi-join."""
    overlapping_bins = F.expr(
        f"sequence((until - tickets) DIV {bin_size}, (until - 1) DIV {bin_size})"
    )
    binned_ranges = ranges.withColumn("slot", F.explode(overlapping_bins))
    binned_samples = samples.withColumn("slot", F.expr(f"ticket DIV {bin_size}"))
    return binned_samples.join(binned_ranges, "slot").filter(
        "until - tickets <= ticket AND ticket < until"
    )


def add_negative_samples(
    pairs: DataFrame,
    word_counts: DataFrame,
    num_negatives: int = NUM_NEGATIVES,
    seed: int = 0,
) -> DataFrame:
    """Add ``num_negatives`` independent samples from the noise distribution of ``word_counts`` to each pair.

    Each word is assigned an integer range proportional to its weight, most frequent first. Samples are
    hashes of the seed, sample index and pair key, so the result does not depend on input partitioning.
    As many ranges as fit within the broadcast limit are looked up map-side. Only the remaining samples
    go through a join on a few columns, after which the pairs are shuffled once to join the results.
    """
    weighted = word_counts.withColumn(
        "tickets",
        (F.pow("occurrences", NOISE_POWER) * MIN_SAMPLING_WEIGHT).cast("bigint"),
    )
    ranges = materialize(
        add_running_sum(weighted, "tickets", frequency_sort_order(), "until").select(
            "word", "tickets", "until"
        )
    )
    vocab_size, total_weight = ranges.agg(
        F.count("*"), F.coalesce(F.max("until"), F.lit(1))
    ).first()
    samples = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(seed), F.lit(i), *_PAIR_KEY), F.lit(total_weight))
            for i in range(num_negatives)
        )
    )

    frequent_ranges = _collect_frequent_ranges(ranges)
    with_negatives = pairs.withColumn(
        "negatives", _build_range_lookup(pairs.sparkSession, frequent_ranges)(samples)
    )
    if len(frequent_ranges) == vocab_size:
        return with_negatives
    rare_start = frequent_ranges["until"][-1].as_py() if len(frequent_ranges) else 0
    rare_samples = pairs.select(
        *_PAIR_KEY, F.posexplode(samples).alias("draw", "ticket")
    ).filter(F.col("ticket") >= rare_start)
    bin_size = math.ceil(
        (total_weight - rare_start) / (vocab_size - len(frequent_ranges))
    )
    rare_words = _join_sampled_words(
        rare_samples, ranges.filter(F.col("until") > rare_start), bin_size
    )
    rare_by_pair = rare_words.groupBy(*_PAIR_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("draw", "word"))).alias("rare")
    )
    negatives = F.transform(
        "negatives", lambda word, i: F.coalesce(word, F.col("rare")[i])
    )
    return with_negatives.join(rare_by_pair, _PAIR_KEY, "left").select(
        *pairs.columns, negatives.alias("negatives")
    )

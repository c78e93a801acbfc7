"""Prepare a corpus for training.

DOCUMENTS and the other inputs accept a Parquet path, table:<name>, or the OUTPUT of an earlier command.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import (
    licenses,
    lines,
    mixing,
    packing,
    passages,
    quality_rules,
    resampling,
    search,
    simhash,
)
from tidemill.llm.token_counts import count_tokens
from tidemill.sinks.tables import publish
from tidemill.sources.connectors import read_location


def filter_quality(
    spark: SparkSession, documents: str, output: str, *, rules: str | None = None
) -> DataFrame:
    """Keep the documents that pass the quality rules.

    --rules is a CSV file with the header name,measure,per,least,most that replaces the built-in rules.
    """
    rule_set = (
        quality_rules.read_rules(spark, rules) if rules else quality_rules.DEFAULT_RULES
    )
    return publish(
        quality_rules.filter_by_quality(read_location(spark, documents), rule_set),
        output,
    )


def resample(
    spark: SparkSession, documents: str, target: str, output: str, *, share: float = 0.5
) -> DataFrame:
    """Weight the documents by similarity to the TARGET documents, and flag a fraction of them as kept."""
    docs = read_location(spark, documents)
    log_ratios = resampling.fit_log_ratios(read_location(spark, target), docs)
    return publish(resampling.resample(docs, log_ratios, share), output)


def scan_licenses(
    spark: SparkSession, documents: str, output: str, *, known: str | None = None
) -> DataFrame:
    """List each document's licenses. --known adds a directory of <license>.txt files to the built-in licenses."""
    catalog = licenses.built_in_licenses(spark)
    if known:
        catalog = catalog.union(licenses.read_licenses(spark, known))
    return publish(
        licenses.scan_licenses(read_location(spark, documents), catalog), output
    )


def dedup_lines(
    spark: SparkSession, documents: str, output: str, *, max_edits: int = 2
) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within a small edit distance."""
    return publish(
        lines.drop_repeated_lines(read_location(spark, documents), max_edits), output
    )


def dedup_passages(
    spark: SparkSession, documents: str, output: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return publish(
        passages.remove_repeated_passages(
            read_location(spark, documents), min_bytes
        ).drop("kept"),
        output,
    )


def dedup_documents(
    spark: SparkSession, documents: str, output: str, *, max_distance: int = 3
) -> DataFrame:
    """Keep one document per cluster of near-duplicates, based on SimHash Hamming distance."""
    return publish(
        simhash.drop_near_duplicates(
            read_location(spark, documents), max_distance=max_distance
        ),
        output,
    )


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    *,
    schedules: str | None = None,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Write the documents in training order with their positions, one row for each time a document is sampled.

    --schedules is a table of source and weights, giving each source's weights at evenly spaced points in training.
    """
    docs = read_location(spark, documents)
    weights = (
        read_location(spark, schedules)
        if schedules
        else mixing.assign_schedules_round_robin(docs)
    )
    plan = mixing.plan_curriculum(docs, weights, budget_share, max_epochs, seed)
    return publish(mixing.order_for_training(docs, plan), output)


def count(
    spark: SparkSession, documents: str, tokenizer: str, output: str
) -> DataFrame:
    """Count each document's tokens with a .json or .model vocabulary."""
    return publish(count_tokens(read_location(spark, documents), tokenizer), output)


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    *,
    length: int = 1024,
    end_id: int = 0,
    phase_words: int | None = None,
) -> DataFrame:
    """Pack the documents into padded sequences of token ids, grouping similar documents together.

    With --phase-words, the output of mix is reordered only within training phases of that many words.
    """
    docs = read_location(spark, documents)
    phase = F.floor(docs["position"] / phase_words) if phase_words else None
    return publish(
        packing.pack_along_curve(docs, tokenizer, length, end_id, phase).sequences(
            end_id
        ),
        output,
    )


def nearest(
    spark: SparkSession, queries: str, candidates: str, output: str, *, hits: int = 20
) -> DataFrame:
    """Run a maximum inner product search between two tables of vec_id and embedding."""
    query_vectors, candidate_vectors = (
        search.quantize(read_location(spark, location))
        for location in (queries, candidates)
    )
    return publish(
        search.top_inner_products(
            query_vectors, candidate_vectors, hits, exclude_own=queries == candidates
        ),
        output,
    )

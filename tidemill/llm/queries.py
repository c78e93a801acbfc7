"""Predefined queries that run each operator with its production settings on a directory of tables."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.licenses import scan_licenses
from tidemill.llm.lines import remove_repeated_lines
from tidemill.llm.mixing import plan_curriculum, assign_schedules_round_robin
from tidemill.llm.packing import Packing, pack_along_curve
from tidemill.llm.passages import remove_repeated_passages
from tidemill.llm.quality_rules import BASE_RULES, evaluate_quality
from tidemill.llm.resampling import fit_log_ratios, resample
from tidemill.llm.search import quantize, top_inner_products
from tidemill.llm.simhash import near_duplicate_groups
from tidemill.llm.token_counts import count_tokens
from tidemill.plans.broadcasts import broadcast_if_small
from tidemill.plans.parallelism import repartition_if_small

SEQUENCE_LENGTH = 1024
QUERY_SAMPLE_INTERVAL = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few files to use all cores."""
    return repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )


def with_checksums(packing: Packing) -> DataFrame:
    """Return the packed pieces with a CRC-32 of their token ids, encoded as little-endian 32-bit integers."""
    id_type = packing.id_type

    @F.arrow_udf("long")
    def checksum(pieces: pa.Array) -> pa.Array:
        uint32_ids = (
            np.frombuffer(ids.as_buffer(), id_type).astype("<u4") for ids in pieces
        )
        return pa.array(map(zlib.crc32, uint32_ids), pa.int64())

    other_cols = ["doc_tokens", "sequence_id", "offset", "copy", "curve_key", "ids"]
    return packing.pieces.select(
        "doc_id", "start", "length", checksum("ids").alias("ids_crc32"), *other_cols
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a curriculum over the sources and return how much of each document it uses, ordered by first use."""
    docs = read_documents(spark, data_dir)
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs))
    mix = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and ``kept`` flag."""
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *metric_cols, base_failed, "kept", failed_rules
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences along a Hilbert curve and return the position of each piece."""
    return with_checksums(
        pack_along_curve(
            read_documents(spark, data_dir), sequence_length=SEQUENCE_LENGTH
        )
    ).drop("ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of two."""
    deduplicated = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents towards those labelled high quality, using the positive label rate as the sample fraction."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_high_quality = F.col("quality") == 1
    fraction = labels.agg(
        F.coalesce(F.avg(is_high_quality.cast("double")), F.lit(1.0))
    ).first()[0]
    target = docs.join(
        broadcast_if_small(labels.filter(is_high_quality).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return resample(docs, fit_log_ratios(target, docs), fraction)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = quantize(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training sequence length."""
    return count_tokens(read_documents(spark, data_dir)).withColumn(
        "over_limit", F.col("n_tokens") > SEQUENCE_LENGTH
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; return removal counts and a digest of the remainder."""
    return remove_repeated_passages(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

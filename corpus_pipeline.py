"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's full output, and the table directory.
All stages except the last preserve their input columns. Edge cases are handled as documented by each operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.folders import Folder, create_scratch_folder, scratch_scope
from tidemill.llm.documents import storage_order_key
from tidemill.llm.lines import drop_repeated_lines
from tidemill.llm.mixing import (
    order_for_training,
    plan_curriculum,
    assign_schedules_round_robin,
)
from tidemill.llm.packing import pack_along_curve
from tidemill.llm.quality_rules import filter_by_quality
from tidemill.llm.queries import SEQUENCE_LENGTH, with_checksums
from tidemill.llm.simhash import drop_near_duplicates
from tidemill.plans.parallelism import repartition_if_small

CURRICULUM_PHASES = 20


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(repartition_if_small(docs, "doc_id"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left empty as a result, and recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_lines(repartition_if_small(docs, "doc_id"))
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(
        repartition_if_small(docs, "doc_id"), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row for each time the curriculum samples a document, in training order."""
    plan = plan_curriculum(
        repartition_if_small(docs, "doc_id"), assign_schedules_round_robin(docs)
    )
    return order_for_training(docs, plan, position_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each sampled document into training sequence chunks, with token ids and checksums.

    The input is stored in training order. Sorting by curve key only reorders rows within a phase, preserving the curriculum.
    """
    samples_df = repartition_if_small(
        docs.select("doc_id", "text", storage_order_key().alias("turn")), "doc_id"
    )
    return with_checksums(
        pack_along_curve(
            samples_df,
            sequence_length=SEQUENCE_LENGTH,
            phase=F.col("turn"),
            phase_count=CURRICULUM_PHASES,
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each output is written as Parquet and read by the next stage.

    When a stage completes, its scratch tables and the previous stage's output are deleted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_folder = None
    for name, stage in STAGES:
        output_folder = Folder(spark, create_scratch_folder(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output_folder.path}/rows")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(f"{output_folder.path}/rows")
        previous_folder = output_folder
    return docs

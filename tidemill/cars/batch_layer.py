"""The batch layer: an append-only fact warehouse and views that are fully recomputed from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.cars import listings
from tidemill.cars.listings import FACT_COLUMNS
from tidemill.functions.times import utc_time
from tidemill.sinks.facts import FactStore
from tidemill.sinks.tables import BATCH, publish, publish_all


def _get_last_commit_time(store: FactStore) -> str | None:
    """Return the high-water mark: the maximum commit time in the latest non-empty load."""
    for batch_id in reversed(store.batches()):
        max_commit_time = (
            store.added_by(batch_id)
            .agg(F.max("committed_at").cast("string"))
            .first()[0]
        )
        if max_commit_time:
            return max_commit_time
    return None


def load_new_facts(source: DataFrame, warehouse_path: str) -> DataFrame:
    """Append new facts to the warehouse as one incremental load and return all facts with their ``load_no``.

    Only source rows at or after the last loaded commit time are read, using a filter that Parquet and JDBC
    push down. The bound is inclusive because more facts may have been committed with that same timestamp.
    """
    store = FactStore(source.sparkSession, warehouse_path, source.schema, FACT_COLUMNS)
    store.recover()
    last_commit_time = _get_last_commit_time(store)
    recent_facts = (
        source.filter(F.col("committed_at") >= utc_time(last_commit_time))
        if last_commit_time
        else source
    )
    store.add(recent_facts, max(store.batches(), default=0) + 1)
    return (
        store.read_numbered()
        .withColumn("load_no", F.col(BATCH).cast("int"))
        .drop(BATCH)
    )


def refresh_views(facts: DataFrame, brands: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``live``, ``incomplete``, ``training`` and ``summary`` views and return the summary."""
    live = publish(listings.get_live_listings(facts), f"{output}/live")
    incomplete = live.filter(~listings.is_complete())
    training = listings.filter_training_listings(live, brands)
    training = publish_all(output, incomplete=incomplete, training=training)["training"]
    model_stats = training.groupBy("brand", "car_model").agg(
        F.count("*").alias("listings"), F.avg("price").alias("avg_price")
    )
    brand_share = F.col("listings") / F.sum("listings").over(
        Window.partitionBy("brand")
    )
    return publish(
        model_stats.withColumn("brand_share", brand_share), f"{output}/summary"
    )


def repair_live_view(facts: DataFrame, is_invalid: Column, output: str) -> DataFrame:
    """Rebuild the ``live`` view without the invalid facts and return the resulting changes.

    The facts themselves are not modified; the excluded ones are written to ``discarded``.
    """
    is_invalid = F.coalesce(is_invalid, F.lit(False))
    discarded = facts.filter(is_invalid).distinct()
    repaired_view = listings.get_live_listings(facts.filter(~is_invalid))
    published = publish_all(output, discarded=discarded, live=repaired_view)
    original_view = listings.get_live_listings(
        facts.select("listing", *listings.FACT_ORDER, "op", "price")
    )
    return listings.compare_views(original_view, published["live"])

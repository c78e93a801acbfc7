"""Helpers for creating Spark sessions and temporarily overriding their configuration."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CODEC_SETTING = "spark.sql.parquet.compression.codec"
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches and iterations repeat the same plans, so cache and reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tidemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with SQL config overrides that do not affect jobs on other threads."""
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - clone.conf.getAll.items():
        # Spark rejects changes to static, application-wide settings.
        with suppress(AnalysisException):
            clone.conf.set(key, value)
    clone.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    if (database := spark.catalog.currentDatabase()) != clone.catalog.currentDatabase():
        clone.catalog.setCurrentDatabase(database)
    return clone


def move_to(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind the plan of ``df`` to another session in the same application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_zstd_compression(df: DataFrame) -> DataFrame:
    """Bind ``df`` to a cloned session that writes Parquet with Zstandard, unless a codec is already configured.

    Spark's default, Snappy, only compresses repeated byte sequences, which computed doubles lack. Zstandard
    also exploits the low entropy of their signs and exponents.
    """
    if df.sparkSession.conf.get(CODEC_SETTING, None):
        return df
    return move_to(clone_session(df.sparkSession, {CODEC_SETTING: "zstd"}), df)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside the ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

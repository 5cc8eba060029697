"""Spark session setup."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Performance tuning for these jobs. None of these settings affects results.
RECOMMENDED_SETTINGS = {
    # Sketch aggregations have a few hundred groups per task, exceeding the default threshold of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Splitting skewed join partitions is worthwhile even if it adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Listing a year of daily partitions is faster on the driver than in a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def build_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Build a session with the web UI disabled, using the recommended settings as defaults."""
    spark = (
        (builder or SparkSession.builder.appName("eventmart"))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    _apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings without overriding explicitly configured values."""
    applied_keys = _apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys

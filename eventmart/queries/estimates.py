"""Approximate reports that trade a small, bounded error for bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import sketches
from eventmart.plans.sketches import store_user_sketches
from eventmart.queries.common import load_events, load_log, scratch_table_names
from eventmart.sources.readers import DataFolder


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily user and session counts per platform and app version."""
    return sketches.approx_active_users(load_events(spark, data_dir))


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches, and estimate rolling and all-time user counts from the sketches alone."""
    (table,) = scratch_table_names(spark, "daily_user_sketches")
    daily_sketches = store_user_sketches(
        spark, DataFolder(spark, data_dir).log_source, table
    )
    return sketches.rolling_users_from_sketches(daily_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles per arrival day and platform."""
    return sketches.approx_delay_quantiles(load_events(spark, data_dir))


def approx_frequent_param_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that account for about 1% or more of each parameter key's occurrences."""
    return sketches.approx_frequent_param_values(load_log(spark, data_dir))

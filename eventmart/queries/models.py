"""Reports from models trained on the event log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.models import abnormal, churn, forecast, root_causes, segments
from eventmart.queries.common import load_events, load_log, load_catalog_rules
from eventmart.sources.readers import DataFolder, read_event_log


def churn_scores(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 1, 18)
) -> DataFrame:
    """Predict each recently active user's probability of churn (no activity in the next two weeks)."""
    return churn.predict_churn(load_events(spark, data_dir), as_of)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five groups by their event type distribution."""
    return segments.cluster_users(load_log(spark, data_dir))


def active_user_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 1),
    last_day: date = date(2024, 1, 24),
) -> DataFrame:
    """Return forecast and actual daily active users per platform for the week after ``last_day``."""
    return forecast.active_user_forecast(
        load_events(spark, data_dir), first_day, last_day
    )


def abnormal_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user IDs for automated or shared use so that abnormal IDs can be excluded from the indicators."""
    return abnormal.detect_abnormal_users(load_log(spark, data_dir))


def abnormal_gateway_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user IDs for automated or shared use in the public collector's mixed bot and human traffic."""
    return abnormal.detect_abnormal_users(
        read_event_log(spark, DataFolder(spark, data_dir).source("gateway_event_log"))
    )


def wrong_log_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a small set of rules over platform, version, event type and time that explain malformed logs."""
    validated_df = load_catalog_rules(spark, data_dir).judge(load_log(spark, data_dir))
    return root_causes.find_wrong_log_root_causes(
        validated_df, DataFolder(spark, data_dir).releases()
    )

"""Operators that apply edits to the manually maintained event catalog and reconcile it with the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import SESSION_ID_KEY, TIME, USER
from eventmart.functions.params import (
    expected_param_count,
    first_param_event_id,
    param_keys,
)
from eventmart.schemas import EVENT_CATALOG

UPSERT = "upsert"
DELETE = "delete"


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the catalog columns and ``edit_kind`` of each id's latest edit, breaking ties by highest ``edit_id``."""
    return _get_latest_edits_by_key(edits, "event_id").select(
        *EVENT_CATALOG.names, "edit_kind"
    )


def build_validity_periods(edits: DataFrame) -> DataFrame:
    """Build each id's SCD Type 2 history (``valid_from``, ``valid_to``). ``params`` is null after a delete."""
    history_window = Window.partitionBy("event_id").orderBy("edited_at")
    return _get_latest_edits_by_key(edits, "event_id", "edited_at").select(
        "event_id",
        F.col("edited_at").alias("valid_from"),
        F.lead("edited_at").over(history_window).alias("valid_to"),
        F.when(F.col("edit_kind") == UPSERT, F.col("params")).alias("params"),
    )


def _get_latest_edits_by_key(edits: DataFrame, *keys: str) -> DataFrame:
    valid_edits = edits.filter(
        F.col("event_id").isNotNull() & F.col("edit_kind").isin(UPSERT, DELETE)
    )
    latest = F.max_by(F.struct(*edits.columns), F.struct("edited_at", "edit_id"))
    return valid_edits.groupBy(*keys).agg(latest.alias("edit")).select("edit.*")


def catalog_coverage(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each event id as ``used``, ``unused`` (only in the catalog) or ``unlisted`` (only in the log)."""
    log_stats = (
        _filter_with_event_id(log)
        .groupBy("event_id", USER)
        .agg(F.count("*").alias("events"), F.max(TIME).alias("last_seen"))
        .groupBy("event_id")
        .agg(
            F.sum("events").alias("events"),
            F.count(USER).alias("users"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    catalog_stats = (
        catalog.dropna(subset=["event_id"])
        .groupBy("event_id")
        .agg(
            F.count("*").alias("catalog_rows"),
            F.min(expected_param_count()).alias("min_expected"),
            F.max(expected_param_count()).alias("max_expected"),
        )
    )
    status = (
        F.when(F.isnull("events"), "unused")
        .when(F.isnull("catalog_rows"), "unlisted")
        .otherwise("used")
    )
    return (
        catalog_stats.join(log_stats, "event_id", "full")
        .select(
            "event_id",
            status.alias("status"),
            *catalog_stats.columns[1:],
            *log_stats.columns[1:]
        )
        .fillna(0, ["catalog_rows", "events", "users"])
    )


def infer_catalog(log: DataFrame) -> DataFrame:
    """Infer each event id's name and parameter list from the most frequent values in the log."""
    param_list = F.array_join(F.array_remove(param_keys(), SESSION_ID_KEY), ",")
    observed = _filter_with_event_id(log).select(
        "event_id", "event_name", param_list.alias("params")
    )
    frequencies = observed.groupingSets(
        [["event_id", "params"], ["event_id", "event_name"]], *observed.columns
    ).count()
    list_frequency = F.when(F.col("params").isNotNull(), F.col("count"))
    return frequencies.groupBy("event_id").agg(
        _most_frequent("event_name").alias("event_name"),
        _most_frequent("params").alias("params"),
        F.sum(list_frequency).alias("events"),
        F.max(list_frequency).alias("matching_events"),
        (F.max(list_frequency) / F.sum(list_frequency)).alias("share"),
        F.count("params").alias("variants"),
    )


def _most_frequent(column: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min_by(
        column, F.when(F.col(column).isNotNull(), F.struct(-F.col("count"), column))
    )


def _filter_with_event_id(log: DataFrame) -> DataFrame:
    return log.withColumn("event_id", first_param_event_id()).filter(
        F.col("event_id").isNotNull()
    )

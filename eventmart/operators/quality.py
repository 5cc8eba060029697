"""Log quality metrics, based on validating each event's id and parameter count against the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SEGMENT, TIME, USER
from eventmart.functions.params import (
    expected_param_count,
    first_param_event_id,
    params_count,
)
from eventmart.functions.ratios import wrong_log_percent, wrong_log_ratio
from eventmart.operators.catalog import build_validity_periods
from eventmart.operators.events import with_version
from eventmart.operators.joins import join_lookup
from eventmart.operators.versions import release_times


class CatalogRules:
    """Validation rules for each event type, derived from the catalog.

    An event is invalid (``is_wrong``) if its first parameter is not its id, or if any catalog row for that id
    expects a different parameter count. Ids missing from the catalog or listed without parameters pass.
    """

    def __init__(self, catalog: DataFrame):
        self.catalog_rows = catalog.count()
        expected_counts = catalog.select(
            "event_id", expected_param_count().alias("expected")
        ).dropna()
        self._by_id = (
            expected_counts.groupBy("event_id", "expected")
            .count()
            .groupBy("event_id")
            .agg(
                F.sum("count").alias("_definitions"),
                F.map_from_entries(F.collect_list(F.struct("expected", "count"))).alias(
                    "_by_expected"
                ),
            )
        )

    def judge(self, events: DataFrame) -> DataFrame:
        """Validate events, adding ``event_id``, ``params_count``, ``mismatches`` (mismatched catalog rows) and ``is_wrong``."""
        enriched = events.withColumns(
            {"event_id": first_param_event_id(), "params_count": params_count()}
        )
        match_count = F.zeroifnull(F.try_element_at("_by_expected", "params_count"))
        return (
            join_lookup(enriched, self._by_id, "event_id", self.catalog_rows)
            .withColumn("mismatches", F.zeroifnull("_definitions") - match_count)
            .withColumn(
                "is_wrong", F.col("event_id").isNull() | (F.col("mismatches") > 0)
            )
            .drop("_definitions", "_by_expected")
        )

    def pair_with_catalog(self, events: DataFrame) -> DataFrame:
        """Validate each event and add ``pairs`` and ``wrong_pairs``, its contribution to the marts' two log counts.

        The marts count (event, catalog row) pairs. All pairs are invalid for an event without an id;
        otherwise only the mismatched ones are. Both counts can therefore be derived without a cross join.
        """
        pairs = F.lit(self.catalog_rows).cast("long")
        wrong_pairs = F.when(F.col("event_id").isNull(), pairs).otherwise(
            F.col("mismatches")
        )
        return self.judge(events).withColumns(
            {"pairs": pairs, "wrong_pairs": wrong_pairs}
        )


def log_quality(paired_events: DataFrame) -> DataFrame:
    """Compute the marts' four quality metrics per segment from events with catalog pair counts."""
    totals = paired_events.groupBy(*SEGMENT).agg(
        F.sum("pairs").alias("pairs"), F.sum("wrong_pairs").alias("wrong_pairs")
    )
    return compute_quality_metrics(totals)


def compute_quality_metrics(totals: DataFrame) -> DataFrame:
    """Derive the four metrics from each segment's ``pairs`` and ``wrong_pairs``. An empty catalog yields no rows."""
    total_pairs = F.col("pairs")
    wrong_pairs = F.col("wrong_pairs")
    return totals.filter(total_pairs > 0).select(
        *SEGMENT,
        total_pairs.alias("log_count"),
        wrong_pairs.alias("wrong_log_count"),
        wrong_log_ratio(wrong_pairs, total_pairs).alias("wrong_log_ratio"),
        wrong_log_percent(wrong_pairs, total_pairs).alias("wrong_log_percent"),
    )


def wrong_reason() -> Column:
    """Return the reason an event failed validation, or null if it passed."""
    return F.when(F.col("event_id").isNull(), "missing_id").when(
        F.col("is_wrong"), "param_count"
    )


def event_count_aggregates() -> list[Column]:
    """Return the ``events`` and ``wrong_events`` aggregate expressions for validated events."""
    return [F.count("*").alias("events"), F.count_if("is_wrong").alias("wrong_events")]


def log_quality_as_of(validated_events: DataFrame, edits: DataFrame) -> DataFrame:
    """Count invalid events per day and platform against both the catalog as of event time and the unedited catalog."""
    periods = build_validity_periods(edits).select(
        "event_id", "valid_from", "valid_to", expected_param_count().alias("expected")
    )
    is_effective = (F.col("valid_from") <= F.col(TIME)) & (
        F.col("valid_to").isNull() | (F.col(TIME) < F.col("valid_to"))
    )
    is_wrong_as_of = F.when(F.col("valid_from").isNull(), F.col("is_wrong")).otherwise(
        F.col("expected") != F.col("params_count")
    )
    return (
        join_lookup(validated_events, periods, "event_id", edits.count(), is_effective)
        .groupBy(DAY, "platform")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_wrong_as_of).alias("wrong_as_of"),
            F.count_if("is_wrong").alias("wrong_unedited"),
        )
    )


def compare_release_quality(
    validated_events: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute each logged release's invalid event rate and its change from the platform's previous release."""
    event_counts = (
        with_version(validated_events)
        .groupBy("platform", "version")
        .agg(*event_count_aggregates())
    )
    release_window = Window.partitionBy("platform").orderBy("released_at", "version")
    return (
        release_times(releases)
        .join(event_counts, ["platform", "version"])
        .withColumn("wrong_rate", F.col("wrong_events") / F.col("events"))
        .withColumn("previous_version", F.lag("version").over(release_window))
        .withColumn(
            "rate_change",
            F.col("wrong_rate") - F.lag("wrong_rate").over(release_window),
        )
    )


def find_top_wrong_event_types(
    validated_events: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` event names with the most invalid events per day and platform."""
    keys = [DAY, "platform", "event_name"]
    per_user = validated_events.groupBy(
        *keys, F.when(F.col("is_wrong"), F.col(USER)).alias("affected")
    ).agg(*event_count_aggregates())
    per_name = per_user.groupBy(*keys).agg(
        F.sum("events").alias("events"),
        F.sum("wrong_events").alias("wrong_events"),
        F.count("affected").alias("affected_users"),
    )
    rank_window = Window.partitionBy(DAY, "platform").orderBy(
        F.desc("wrong_events"), F.asc_nulls_last("event_name")
    )
    ranked = per_name.filter(F.col("wrong_events") > 0).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("rank") <= top_n).select(
        DAY,
        "platform",
        F.col("rank").cast("long"),
        "event_name",
        "events",
        "wrong_events",
        "affected_users",
    )

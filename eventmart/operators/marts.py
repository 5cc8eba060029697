"""Indicator marts: active users, sessions and malformed-log rates by day, platform and app version.

The log is scanned once and aggregated in three stages, each much smaller than the previous one:

* *facts*: one row per segment, user and session;
* *members*: the distinct users and sessions of each day and segment;
* *counts*: one row per segment and one per day, from which the marts are built.

The streaming mart persists the members it has counted and reuses all downstream stages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.conventions import (
    DAY,
    SEGMENT,
    SESSION,
    TIME_ZONE,
    USER,
    VERSIONLESS_PLATFORM,
)
from eventmart.functions.dates import (
    calendar_month,
    calendar_year,
    local_load_time,
    sunday_week_of_year,
)
from eventmart.functions.params import session_candidates
from eventmart.operators.events import explode_events_with_sessions
from eventmart.operators.grouping import group_by_each
from eventmart.operators.quality import (
    CatalogRules,
    event_count_aggregates,
    compute_quality_metrics,
)
from eventmart.operators.session_counts import count_week_to_date_sessions

ANOMALY_HISTORY_DAYS = 14
ANOMALY_MIN_HISTORY = 7
ANOMALY_Z_SCORE = 3

_FACT_KEYS = (*SEGMENT, *SESSION, "is_mention")
_MEMBER_GROUPINGS = {
    "segment": SEGMENT,
    "segment_user": (*SEGMENT, USER),
    "day_user": (DAY, USER),
    "day_session": (DAY, *SESSION, "is_mention"),
}


def build_event_facts(events: DataFrame, rules: CatalogRules) -> DataFrame:
    """Build narrow, unaggregated fact rows in which every event is counted exactly once."""
    measures = {
        "events": F.lit(1),
        "wrong_events": F.col("is_wrong").cast("int"),
        "pairs": F.col("pairs"),
        "wrong_pairs": F.col("wrong_pairs"),
    }
    # Extract the required fields from the parameter arrays before the join, or Spark would also read their string values.
    paired_events = rules.pair_with_catalog(
        events.withColumn("candidates", session_candidates())
    )
    return explode_events_with_sessions(paired_events, F.col("candidates")).select(
        *_FACT_KEYS,
        *(
            F.when(F.col("is_event"), value).otherwise(0).alias(name)
            for name, value in measures.items()
        ),
    )


def build_activity_facts(events: DataFrame, rules: CatalogRules) -> DataFrame:
    """Aggregate event and catalog pair counts by segment, user and session id."""
    facts = build_event_facts(events, rules)
    return facts.groupBy(*_FACT_KEYS).agg(
        *(F.sum(name).alias(name) for name in facts.columns[len(_FACT_KEYS) :])
    )


def build_mart_members(facts: DataFrame) -> DataFrame:
    """Aggregate facts into segment totals and distinct users and sessions."""
    return group_by_each(
        facts,
        _MEMBER_GROUPINGS,
        *(F.sum(name).alias(name) for name in ("pairs", "wrong_pairs")),
    )


def count_members(members: DataFrame) -> DataFrame:
    """Compute ``users``, ``sessions`` and pair totals per segment and, in ``is_day`` rows, per day.

    ``sessions`` is null if there are no session parameters, and 0 if none of them holds an integer.
    """
    grouping = F.col("grouping")
    return members.groupBy(
        *SEGMENT, grouping.isin("day_user", "day_session").alias("is_day")
    ).agg(
        F.count(F.when(grouping.isin("segment_user", "day_user"), F.col(USER))).alias(
            "users"
        ),
        F.sum(
            F.when(F.col("is_mention"), F.col("session_id").isNotNull().cast("int"))
        ).alias("sessions"),
        F.max(F.when(grouping == "segment", F.col("pairs"))).alias("pairs"),
        F.max(F.when(grouping == "segment", F.col("wrong_pairs"))).alias("wrong_pairs"),
    )


def compute_mart_counts(events: DataFrame, rules: CatalogRules) -> DataFrame:
    """Compute all counts needed by the two indicator marts in a single pass over ``events``."""
    return count_members(build_mart_members(build_activity_facts(events, rules)))


def version_join_key(versionless_platform: str = VERSIONLESS_PLATFORM) -> Column:
    """Return the version join key for quality metrics, which is constant on ``versionless_platform``."""
    return F.when(F.col("platform") == versionless_platform, "").otherwise(
        F.col("version")
    )


def join_quality_metrics(
    segments: DataFrame,
    quality: DataFrame,
    versionless_platform: str = VERSIONLESS_PLATFORM,
) -> DataFrame:
    """Left-join quality metrics to each segment on day, platform and version.

    The version is ignored on ``versionless_platform``, so each of its segments fans out to one row per
    version that has metrics. Elsewhere a null platform or version has no match and gets null metrics.
    """
    version_key = version_join_key(versionless_platform)
    metrics = quality.withColumn("_version_key", version_key).drop("version")
    joined = segments.withColumn("_version_key", version_key).join(
        metrics, [DAY, "platform", "_version_key"], "left"
    )
    return joined.drop("_version_key")


def join_session_metrics(segments: DataFrame, session_metrics: DataFrame) -> DataFrame:
    """Left-join each day's session metrics to all its segments; days without metrics get nulls."""
    return segments.join(session_metrics, DAY, "left")


def indicator_mart(
    counts: DataFrame, tz: str = TIME_ZONE, now: datetime | None = None
) -> DataFrame:
    """Build the 15-column mart, computing each day of ``counts`` independently.

    Dashboards depend on its quirks, which :func:`build_segment_mart` does not have: log counts are
    multiplied by the catalog size, web rows repeat per web version, the weekly session count equals
    the daily one, and ``year`` and ``week`` are null on days without session parameters.
    """
    calendar_columns = {
        "year": _when_has_sessions(calendar_year(DAY)),
        "month": calendar_month(DAY),
    }
    return (
        _build_indicators(counts, tz, now)
        .withColumns(calendar_columns)
        .select(*schemas.INDICATOR_MART.names)
    )


def user_indicator_mart(
    counts: DataFrame, tz: str = TIME_ZONE, now: datetime | None = None
) -> DataFrame:
    """Build the 14-column mart: ``year`` is omitted, and ``month`` is also null on days without session parameters."""
    month = _when_has_sessions(calendar_month(DAY))
    return (
        _build_indicators(counts, tz, now)
        .withColumn("month", month)
        .select(*schemas.USER_INDICATOR_MART.names)
    )


def _build_indicators(counts: DataFrame, tz: str, now: datetime | None) -> DataFrame:
    segments = counts.filter(~F.col("is_day"))
    active_devices = segments.select(
        *SEGMENT, F.col("users").alias("daily_active_device")
    )
    daily_metrics = counts.filter("is_day").select(
        DAY,
        F.col("users").alias("daily_active_user"),
        F.col("sessions").alias("daily_session_count"),
        F.col("sessions").alias("weekly_session_count"),
    )
    joined = join_session_metrics(
        join_quality_metrics(active_devices, compute_quality_metrics(segments)),
        daily_metrics,
    )
    return joined.withColumns(
        {
            "week": _when_has_sessions(sunday_week_of_year(DAY)),
            "loaded_at": local_load_time(tz, now),
        }
    )


def _when_has_sessions(value: Column) -> Column:
    return F.when(F.col("daily_session_count").isNotNull(), value)


def compare_marts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """For each day in either mart, classify the stored data as ``current``, ``outdated``, ``missing`` or ``orphaned``.

    Rows are compared on all columns except the load timestamp, and duplicate counts must match.
    """
    columns = [name for name in expected.columns if name != "loaded_at"]
    is_stored = F.col("is_stored")
    combined = stored.withColumn("is_stored", F.lit(True)).unionByName(
        expected.withColumn("is_stored", F.lit(False))
    )
    row_counts = combined.groupBy(*columns).agg(
        F.count_if(is_stored).alias("stored"), F.count_if(~is_stored).alias("expected")
    )
    status = (
        F.when(F.bool_and(F.col("stored") == F.col("expected")), "current")
        .when(F.sum("stored") == 0, "missing")
        .when(F.sum("expected") == 0, "orphaned")
        .otherwise("outdated")
    )
    sides = ("stored", "expected")
    return row_counts.groupBy(DAY).agg(
        status.alias("status"),
        *(F.sum(side).alias(f"{side}_rows") for side in sides),
        *(
            F.max(F.when(F.col(side) > 0, F.col("daily_active_user"))).alias(
                f"{side}_users"
            )
            for side in sides
        ),
    )


def build_segment_mart(facts: DataFrame) -> DataFrame:
    """Build a mart with one row per segment, each event counted once, and week-to-date session counts."""
    segments = facts.groupBy(*SEGMENT).agg(
        F.count_distinct(USER).alias("daily_active_device"),
        F.sum("events").alias("log_count"),
        F.sum("wrong_events").alias("wrong_log_count"),
        (F.sum("wrong_events") / F.sum("events")).alias("wrong_log_ratio"),
    )
    daily_users = facts.groupBy(DAY).agg(
        F.count_distinct(USER).alias("daily_active_user")
    )
    joined = join_session_metrics(
        segments.join(daily_users, DAY), count_week_to_date_sessions(facts)
    )
    return joined.select(*schemas.SEGMENT_MART.names)


def detect_indicator_anomalies(validated_events: DataFrame) -> DataFrame:
    """Flag anomalies in each platform's daily users, events and invalid events by z-score against the prior two weeks."""
    daily = validated_events.groupBy(DAY, "platform").agg(
        F.count_distinct(USER).alias("users"), *event_count_aggregates()
    )
    indicators = daily.unpivot([DAY, "platform"], None, "indicator", "value")
    series_window = Window.partitionBy("platform", "indicator").orderBy(
        F.unix_date(DAY)
    )
    history_window = series_window.rangeBetween(-ANOMALY_HISTORY_DAYS, -1)
    baseline = F.when(
        F.count("value").over(history_window) >= ANOMALY_MIN_HISTORY,
        F.avg("value").over(history_window),
    )
    has_variance = F.min("value").over(history_window) < F.max("value").over(
        history_window
    )
    z_score = F.when(
        has_variance,
        (F.col("value") - baseline) / F.stddev_samp("value").over(history_window),
    )
    is_anomaly = F.coalesce(
        F.round(F.abs("z_score"), 6) > ANOMALY_Z_SCORE, F.lit(False)
    )
    return indicators.withColumns(
        {"baseline": baseline, "z_score": z_score}
    ).withColumn("is_anomaly", is_anomaly)

"""Exact counts of active users.

Every count first reduces the events to distinct rows on a key that includes the user. This keeps the shuffle
balanced despite skew by day or platform, and map-side aggregation collapses a heavy user's rows before it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SEGMENT, TIME, TIME_ZONE, USER
from eventmart.functions.dates import (
    calendar_month,
    day_of_week,
    local_hour,
    week_start,
)
from eventmart.operators.events import explode_events_with_sessions
from eventmart.operators.grouping import group_by_each

ROLLING_WINDOW_DAYS = (1, 7, 28)


def get_active_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct (user, day) pairs with activity."""
    return events.filter(F.col(USER).isNotNull()).select(USER, DAY).distinct()


def active_users(events: DataFrame) -> DataFrame:
    """Count active users per segment, alongside the total for the day (``daily_active_user``).

    The segment count is named ``daily_active_device`` although it also counts users; no device id is logged.
    """
    distinct_users = group_by_each(
        events, {"segment": [*SEGMENT, USER], "day": [DAY, USER]}
    )
    counts = distinct_users.groupBy(*SEGMENT, "grouping").agg(
        F.count(USER).alias("users")
    )
    daily_users = F.max(F.when(F.col("grouping") == "day", F.col("users"))).over(
        Window.partitionBy(DAY)
    )
    segments = counts.withColumn("daily_active_user", daily_users).filter(
        F.col("grouping") == "segment"
    )
    return segments.select(
        calendar_month(DAY).alias("month"),
        *SEGMENT,
        "daily_active_user",
        F.col("users").alias("daily_active_device"),
    )


def active_users_rollup(events: DataFrame) -> DataFrame:
    """Count users and events by day, week and month, at the overall, platform and version levels."""
    daily = events.groupBy(*SEGMENT, USER).count()
    period_starts = {
        "day": F.col(DAY),
        "week": week_start(DAY),
        "month": F.trunc(DAY, "month"),
    }
    periods = daily.withColumns(period_starts).unpivot(
        ["platform", "version", USER, "count"],
        list(period_starts),
        "grain",
        "period_start",
    )
    base_keys = ["grain", "period_start", USER]
    levels = {
        "all": base_keys,
        "platform": [*base_keys, "platform"],
        "version": [*base_keys, "platform", "version"],
    }
    per_user = group_by_each(periods, levels, F.sum("count").alias("events"))
    return per_user.groupBy(
        "grain", "period_start", F.col("grouping").alias("level"), "platform", "version"
    ).agg(F.count(USER).alias("active_users"), F.sum("events").alias("events"))


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute rolling 1-, 7- and 28-day active users and stickiness (1-day / 28-day) for each day with activity.

    Only a user's most recent active day contributes to a later day's count. Users can therefore be aggregated by
    active day and gap to their next one, and only those counts need to be exploded across days.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    gap_days = F.datediff(F.lead(DAY).over(Window.partitionBy(USER).orderBy(DAY)), DAY)
    gaps = get_active_user_days(events).select(
        DAY, F.least(gap_days, F.lit(max_window_days)).alias("days")
    )
    exploded = (
        gaps.groupBy(DAY, "days")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days") - 1)))
    )
    return (
        exploded.groupBy(F.date_add(DAY, "age").alias(DAY))
        .agg(
            *(
                F.sum(F.when(F.col("age") < days, F.col("count"))).alias(
                    f"users_{days}d"
                )
                for days in ROLLING_WINDOW_DAYS
            )
        )
        .filter(F.col("users_1d").isNotNull())
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_window_days}d")
        )
    )


def hourly_activity(events: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Count events and users by platform, local weekday and local hour."""
    hourly = events.groupBy(
        "platform",
        day_of_week(DAY).alias("week_num"),
        local_hour(TIME, tz).alias("hour"),
    ).agg(F.count("*").alias("events"), F.count_distinct(USER).alias("users"))
    return hourly.withColumn(
        "event_share",
        F.col("events") / F.sum("events").over(Window.partitionBy("platform")),
    )


def heavy_users(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` user ids by event count, to surface shared ids and abnormal event volumes."""
    per_user = (
        explode_events_with_sessions(events.filter(F.col(USER).isNotNull()))
        .groupBy(DAY, USER)
        .agg(
            F.count_if("is_event").alias("events"),
            F.count_distinct("session_id").alias("sessions"),
        )
    )
    # Spark applies the rank filter in each task before the shuffle, so no task receives all of a day's users.
    rank_window = Window.partitionBy(DAY).orderBy(F.desc("events"), USER)
    top_users = per_user.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )
    daily_totals = events.groupBy(DAY).agg(F.count("*").alias("day_events"))
    share = F.col("events") / F.col("day_events")
    return top_users.join(daily_totals, DAY).select(
        DAY,
        F.col("rank").cast("long"),
        USER,
        "events",
        "sessions",
        share.alias("event_share"),
    )


def platform_overlap(events: DataFrame) -> DataFrame:
    """Count the users on each platform and on both, per month and platform pair.

    Users are first aggregated to counts per platform combination, so pairs are generated from platform
    names only, never from user or event rows.
    """
    valid_events = events.filter(
        F.col(USER).isNotNull() & F.col("platform").isNotNull()
    )
    user_platforms = valid_events.select(
        F.trunc(DAY, "month").alias("month_start"), USER, "platform"
    ).distinct()
    combinations = (
        user_platforms.groupBy("month_start", USER)
        .agg(F.sort_array(F.collect_list("platform")).alias("platforms"))
        .groupBy("month_start", "platforms")
        .count()
        .withColumn("platform_a", F.explode("platforms"))
    )
    counts_a = combinations.groupBy("month_start", "platform_a").agg(
        F.sum("count").alias("users_a")
    )
    counts_b = counts_a.withColumnsRenamed(
        {"platform_a": "platform_b", "users_a": "users_b"}
    )
    pair_keys = ["month_start", "platform_a", "platform_b"]
    grouped_pairs = combinations.withColumn(
        "platform_b", F.explode("platforms")
    ).groupBy(*pair_keys)
    return (
        counts_a.join(counts_b, "month_start")
        .filter(F.col("platform_a") < F.col("platform_b"))
        .join(
            grouped_pairs.agg(F.sum("count").alias("shared_users")), pair_keys, "left"
        )
        .fillna(0, ["shared_users"])
        .withColumn(
            "jaccard",
            F.col("shared_users")
            / (F.col("users_a") + F.col("users_b") - F.col("shared_users")),
        )
    )

"""User growth accounting, cohort retention and activity profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date, week_start
from eventmart.operators.activity import get_active_user_days


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and those who churned since the previous week."""
    week = F.col("week_start")
    user_weeks = (
        events.filter(F.col(USER).isNotNull())
        .select(USER, week_start(DAY).alias("week_start"))
        .distinct()
    )
    gap_days = F.datediff(
        week, F.lag(week).over(Window.partitionBy(USER).orderBy(week))
    )
    kind = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == 7, "retained")
        .otherwise("returned")
    )
    counts = user_weeks.select(week, kind.alias("kind")).groupBy(week, "kind").count()

    # Carry each count forward to the following week, so that week has a row even with no active users.
    exploded_counts = counts.withColumn(
        "is_carried", F.explode(F.array(F.lit(False), F.lit(True)))
    ).select(
        F.when(F.col("is_carried"), F.date_add(week, 7))
        .otherwise(week)
        .alias("week_start"),
        F.when(F.col("is_carried"), "last_week").otherwise(F.col("kind")).alias("kind"),
        "count",
    )

    def count_users(*kinds: str) -> Column:
        return F.sum(F.when(F.col("kind").isin(*kinds), F.col("count")).otherwise(0))

    return exploded_counts.groupBy(week).agg(
        count_users("new", "retained", "returned").alias("active_users"),
        count_users("new").alias("new_users"),
        count_users("retained").alias("retained_users"),
        count_users("returned").alias("returned_users"),
        (count_users("last_week") - count_users("retained")).alias("lost_users"),
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts defined by each user's first active day."""
    user_days = get_active_user_days(events).withColumn(
        "cohort_date", F.min(DAY).over(Window.partitionBy(USER))
    )
    grouped = user_days.groupBy(
        "cohort_date", F.datediff(DAY, "cohort_date").cast("long").alias("day_offset")
    )
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_date").orderBy("day_offset")
    )
    return (
        grouped.agg(F.count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def first_events(log: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return the timestamp, platform and local date (``first_date``) of each user's earliest event."""
    # min() over structs requires a sort, so pre-aggregate with a scalar min() per platform to reduce the rows.
    per_platform = (
        log.dropna(subset=[USER, TIME])
        .groupBy(USER, "platform")
        .agg(F.min(TIME).alias(TIME))
    )
    per_user = per_platform.groupBy(USER).agg(
        F.min(first_event_sort_key()).alias("first")
    )
    return per_user.select(USER, f"first.{TIME}", "first.platform").withColumn(
        "first_date", local_date(TIME, tz)
    )


def first_event_sort_key() -> Column:
    """Return a sort key that orders events by timestamp, then by platform with nulls last."""
    return F.struct(
        TIME, F.col("platform").isNull().alias("lacks_platform"), "platform"
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build one activity profile per user, in a form that :func:`merge_profiles` can merge.

    Two columns exist to support merging: ``active_dates``, with at most one entry per calendar day, and
    ``last_platform_at``.
    """
    platform_timestamp = F.when(F.col("platform").isNotNull(), F.col(TIME))
    daily = (
        events.filter(F.col(USER).isNotNull())
        .groupBy(USER, DAY, F.col("platform").alias("last_platform"))
        .agg(
            F.min(TIME).alias("first_seen"),
            F.max(TIME).alias("last_seen"),
            F.count("*").alias("events"),
            F.max(platform_timestamp).alias("last_platform_at"),
        )
    )
    return merge_profiles(daily.withColumn("active_dates", F.array(DAY)))


def merge_profiles(partial_profiles: DataFrame) -> DataFrame:
    """Merge each user's partial profiles, which must cover disjoint log rows."""
    merged = partial_profiles.groupBy(USER).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
        F.max(F.struct("last_platform_at", "last_platform")).alias("latest"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("active_dates")))).alias(
            "active_dates"
        ),
    )
    return merged.select(
        USER,
        "first_seen",
        "last_seen",
        "events",
        F.array_size("active_dates").cast("long").alias("active_days"),
        _longest_streak(F.col("active_dates")).alias("longest_streak"),
        "latest.last_platform",
        "latest.last_platform_at",
        "active_dates",
    )


def _longest_streak(dates: Column) -> Column:
    """Return the length of the longest streak of consecutive days in a sorted array of distinct dates."""

    def build_state(previous_day: Column, streak: Column, max_streak: Column) -> Column:
        return F.struct(
            previous_day.alias("previous"),
            streak.alias("current"),
            max_streak.alias("best"),
        )

    def update_state(acc: Column, day: Column) -> Column:
        streak = F.when(
            F.datediff(day, acc["previous"]) == 1, acc["current"] + 1
        ).otherwise(1)
        return build_state(day, streak, F.greatest(acc["best"], streak))

    return F.aggregate(
        dates, build_state(F.lit(None).cast("date"), F.lit(0), F.lit(0)), update_state
    )["best"].cast("long")

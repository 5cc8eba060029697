"""Session counts as defined by the marts.

A session is a distinct (user, session id) pair within one day. An id shared by two users counts twice,
as does a session that crosses midnight, and events with a null user are treated as one user. The input
has one row per session parameter, as returned by :func:`eventmart.operators.events.explode_session_params`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SESSION, USER
from eventmart.functions.dates import (
    calendar_month,
    calendar_year,
    sunday_week_of_year,
    week_start,
)


def count_user_sessions(session_params: DataFrame) -> DataFrame:
    """Count each user's distinct sessions per day; 0 if none of their session parameters holds an integer."""
    return session_params.groupBy(DAY, USER).agg(
        F.count_distinct("session_id").alias("user_session_count")
    )


def count_daily_sessions(session_params: DataFrame) -> DataFrame:
    """Count sessions for each day that has a session parameter, and add calendar columns."""
    sessions = session_params.select(DAY, *SESSION).distinct()
    daily_counts = sessions.groupBy(DAY).agg(
        F.count("session_id").alias("daily_session_count")
    )
    return daily_counts.select(
        calendar_year(DAY).alias("year"),
        calendar_month(DAY).alias("month"),
        sunday_week_of_year(DAY).alias("week"),
        "*",
    )


def with_weekly_totals(
    daily_counts: DataFrame, *, across_years: bool = False
) -> DataFrame:
    """Add the session total per year and week, or per week number alone if ``across_years`` is set."""
    week_window = (
        Window.partitionBy("week")
        if across_years
        else Window.partitionBy("year", "week")
    )
    return daily_counts.withColumn(
        "weekly_session_count", F.sum("daily_session_count").over(week_window)
    )


def count_week_to_date_sessions(df: DataFrame) -> DataFrame:
    """Count daily and week-to-date distinct sessions for each day in ``df``. Weeks start on Sunday."""
    sessions = (
        df.select(DAY, *SESSION).distinct().withColumn("week_start", week_start(DAY))
    )
    first_day = F.min(DAY).over(Window.partitionBy("week_start", *SESSION))
    daily_counts = (
        sessions.withColumn(
            "new_session", F.when(F.col(DAY) == first_day, F.col("session_id"))
        )
        .groupBy("week_start", DAY)
        .agg(
            F.count("session_id").alias("daily_session_count"),
            F.count("new_session").alias("new_sessions"),
        )
    )
    week_to_date = F.sum("new_sessions").over(
        Window.partitionBy("week_start").orderBy(DAY)
    )
    return daily_counts.select(
        DAY, "daily_session_count", week_to_date.alias("weekly_session_count")
    )

"""Reports on session counts, computed per user and day to match the marts."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.conventions import DAY
from eventmart.operators import session_counts as counts
from eventmart.operators.events import explode_session_params
from eventmart.queries.common import load_events, with_shared_ctes


def _daily_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_daily_sessions(
        explode_session_params(load_events(spark, data_dir))
    )


def user_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct sessions per user and day."""
    return counts.count_user_sessions(
        explode_session_params(load_events(spark, data_dir))
    )


USER_SESSION_COUNTS_SQL = with_shared_ctes("""
    SELECT event_date, user_pseudo_id, count(DISTINCT int_value) AS user_session_count FROM mentions GROUP BY ALL
""")


def daily_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day."""
    return _daily_session_counts(spark, data_dir).select(DAY, "daily_session_count")


DAILY_SESSION_COUNT_SQL = f"""
    SELECT event_date, sum(user_session_count)::BIGINT AS daily_session_count
    FROM ({USER_SESSION_COUNTS_SQL}) GROUP BY ALL
"""


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's calendar fields with its daily and weekly session counts."""
    return counts.with_weekly_totals(_daily_session_counts(spark, data_dir))


SESSION_COUNTS_SQL = f"""
    SELECT year(event_date) AS year, month(event_date) AS month, strftime(event_date, '%U')::BIGINT AS week, *,
        (sum(daily_session_count) OVER (PARTITION BY strftime(event_date, '%Y %U')))::BIGINT AS weekly_session_count
    FROM ({DAILY_SESSION_COUNT_SQL})
"""


def weekly_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and weekly session counts, splitting calendar weeks at the year boundary."""
    return session_counts(spark, data_dir).drop("month")


WEEKLY_SESSION_COUNTS_SQL = f"SELECT * EXCLUDE (month) FROM ({SESSION_COUNTS_SQL})"


def weekly_session_counts_any_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and weekly session counts, summing each week number across years as in the user mart."""
    return counts.with_weekly_totals(
        _daily_session_counts(spark, data_dir), across_years=True
    ).drop("year")


WEEKLY_SESSION_COUNTS_ANY_YEAR_SQL = f"""
    SELECT month, week, event_date, daily_session_count,
        (sum(daily_session_count) OVER (PARTITION BY week))::BIGINT AS weekly_session_count
    FROM ({SESSION_COUNTS_SQL})
"""


def sessions_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per year and week."""
    return (
        session_counts(spark, data_dir)
        .select("year", "week", "weekly_session_count")
        .distinct()
    )


SESSIONS_PER_WEEK_SQL = f"""
    SELECT year, week, sum(daily_session_count)::BIGINT AS weekly_session_count FROM ({SESSION_COUNTS_SQL}) GROUP BY ALL
"""


def sessions_per_week_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per week number across all years."""
    return (
        weekly_session_counts_any_year(spark, data_dir)
        .select("week", "weekly_session_count")
        .distinct()
    )


SESSIONS_PER_WEEK_NUMBER_SQL = f"""
    SELECT week, sum(daily_session_count)::BIGINT AS weekly_session_count FROM ({SESSION_COUNTS_SQL}) GROUP BY ALL
"""

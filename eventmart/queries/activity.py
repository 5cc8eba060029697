"""Reports on active users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SEGMENT, USER
from eventmart.operators import activity
from eventmart.queries.common import load_events, with_shared_ctes


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active users, overall and by platform and app version."""
    return activity.active_users(load_events(spark, data_dir))


ACTIVE_USERS_SQL = with_shared_ctes("""
    SELECT month(event_date) AS month, event_date, platform, version,
        (SELECT count(*) FROM user_days u WHERE u.event_date = d.event_date) AS daily_active_user,
        count(DISTINCT user_pseudo_id) AS daily_active_device
    FROM dated d GROUP BY event_date, platform, version
""")


def active_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of day, platform and app version that have events."""
    return load_events(spark, data_dir).select(*SEGMENT).distinct()


ACTIVE_SEGMENTS_SQL = with_shared_ctes(
    "SELECT event_date, platform, version FROM dated GROUP BY ALL"
)


def daily_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day."""
    return (
        load_events(spark, data_dir)
        .groupBy(DAY)
        .agg(F.count_distinct(USER).alias("daily_active_user"))
    )


DAILY_ACTIVE_USER_SQL = with_shared_ctes("""
    SELECT event_date, count(DISTINCT user_pseudo_id) AS daily_active_user FROM dated GROUP BY ALL
""")


def daily_active_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day, platform and app version."""
    return (
        load_events(spark, data_dir)
        .groupBy(*SEGMENT)
        .agg(F.count_distinct(USER).alias("daily_active_device"))
    )


DAILY_ACTIVE_DEVICE_SQL = with_shared_ctes("""
    SELECT event_date, platform, version, count(DISTINCT user_pseudo_id) AS daily_active_device FROM dated GROUP BY ALL
""")


def active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts by day, week and month: overall, per platform and per app version."""
    return activity.active_users_rollup(load_events(spark, data_dir))


ACTIVE_USERS_ROLLUP_SQL = with_shared_ctes("""
    WITH periods AS (
        SELECT 'day' AS grain, event_date AS period_start, * FROM dated
        UNION ALL SELECT 'week', event_date - dayofweek(event_date)::INT, * FROM dated
        UNION ALL SELECT 'month', date_trunc('month', event_date)::DATE, * FROM dated
    )
    SELECT grain, period_start, level,
        CASE WHEN level <> 'all' THEN platform END AS platform,
        CASE WHEN level = 'version' THEN version END AS version,
        count(DISTINCT user_pseudo_id) AS active_users, count(*) AS events
    FROM (SELECT *, unnest(['all', 'platform', 'version']) AS level FROM periods) GROUP BY 1, 2, 3, 4, 5
""")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts and stickiness for each day."""
    return activity.count_rolling_active_users(load_events(spark, data_dir))


ROLLING_ACTIVE_USERS_SQL = with_shared_ctes("""
    SELECT d.event_date,
        count(DISTINCT user_pseudo_id) FILTER (u.event_date = d.event_date) AS users_1d,
        count(DISTINCT user_pseudo_id) FILTER (u.event_date > d.event_date - 7) AS users_7d,
        count(DISTINCT user_pseudo_id) AS users_28d,
        users_1d / users_28d AS stickiness
    FROM (SELECT DISTINCT event_date FROM user_days) d
    JOIN user_days u ON u.event_date BETWEEN d.event_date - 27 AND d.event_date
    GROUP BY d.event_date
""")


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each platform's activity by local weekday and hour."""
    return activity.hourly_activity(load_events(spark, data_dir))


HOURLY_ACTIVITY_SQL = with_shared_ctes("""
    SELECT platform, dayofweek(event_date) + 1 AS week_num, hour(wall_clock) AS hour, count(*) AS events,
        count(DISTINCT user_pseudo_id) AS users, count(*) / sum(count(*)) OVER (PARTITION BY platform) AS event_share
    FROM dated GROUP BY 1, 2, 3
""")


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten user ids by event count, to detect shared ids or excessive logging."""
    return activity.heavy_users(load_events(spark, data_dir))


HEAVY_USERS_SQL = with_shared_ctes("""
    WITH per_user AS (
        SELECT event_date, user_pseudo_id, count(*) AS events,
            coalesce(len(list_distinct(flatten(list(session_ids)))), 0) AS sessions,
            count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS event_share
        FROM dated GROUP BY 1, 2
    )
    SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, user_pseudo_id) AS rank,
        user_pseudo_id, events, sessions, event_share
    FROM per_user WHERE user_pseudo_id IS NOT NULL QUALIFY rank <= 10
""")


def platform_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user overlap per platform pair, which explains why segment counts exceed the total."""
    return activity.platform_overlap(load_events(spark, data_dir))


PLATFORM_OVERLAP_SQL = with_shared_ctes("""
    WITH audiences AS (
        SELECT date_trunc('month', event_date)::DATE AS month_start, platform, list(DISTINCT user_pseudo_id) AS ids
        FROM dated WHERE user_pseudo_id IS NOT NULL AND platform IS NOT NULL GROUP BY ALL
    )
    SELECT a.month_start, a.platform AS platform_a, b.platform AS platform_b,
        len(a.ids) AS users_a, len(b.ids) AS users_b, len(list_intersect(a.ids, b.ids)) AS shared_users,
        len(list_intersect(a.ids, b.ids)) / len(list_distinct(a.ids || b.ids)) AS jaccard
    FROM audiences a JOIN audiences b ON a.month_start = b.month_start AND a.platform < b.platform
""")

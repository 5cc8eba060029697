"""Reports on late-arriving events and device clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, USER
from eventmart.functions.dates import local_date
from eventmart.operators import arrivals
from eventmart.plans import curation
from eventmart.queries.common import load_events, with_shared_ctes, scratch_table_names
from eventmart.sources.readers import DataFolder


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and users that the 07:00 run misses because of late-arriving data."""
    return arrivals.build_late_arrival_report(load_events(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = with_shared_ctes("""
    SELECT event_date, platform, count(*) AS events, count(*) FILTER (is_late) AS late_events,
        count(*) FILTER (received_at < event_timestamp) AS early_events, count(DISTINCT user_pseudo_id) AS users,
        users - count(DISTINCT user_pseudo_id) FILTER (NOT is_late) AS missed_users,
        max(epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6 AS max_delay_seconds
    FROM (SELECT *, timezone('Asia/Seoul', received_at) >= event_date + INTERVAL 31 HOUR AS is_late FROM dated)
    GROUP BY 1, 2
""")


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative completeness by days of arrival delay, to size the lookback window for mart refreshes."""
    return arrivals.compute_arrival_completeness(load_events(spark, data_dir))


ARRIVAL_COMPLETENESS_SQL = with_shared_ctes("""
    WITH waits AS (
        SELECT *, epoch_us(timezone('Asia/Seoul', received_at)) - epoch_us(event_date + INTERVAL 31 HOUR) AS overdue,
            CASE WHEN event_timestamp < received_at - INTERVAL 336 HOUR THEN 'behind' ELSE 'sound' END AS clock,
            CASE WHEN clock = 'behind' THEN NULL WHEN overdue < 0 THEN 0 ELSE 1 + overdue // 86400000000 END
                AS days_waited
        FROM dated
    ), ranked AS (
        SELECT *,
            row_number() OVER (PARTITION BY platform, clock, event_date, user_pseudo_id ORDER BY received_at) AS place
        FROM waits
    ), counted AS (
        SELECT platform, clock, days_waited, count(*) AS events, count(user_pseudo_id) FILTER (place = 1) AS user_days
        FROM ranked GROUP BY ALL
    )
    SELECT *, sum(events) OVER so_far / sum(events) OVER whole AS event_share,
        sum(user_days) OVER so_far / nullif(sum(user_days) OVER whole, 0) AS user_share
    FROM counted WHERE clock = 'sound'
    WINDOW whole AS (PARTITION BY platform), so_far AS (PARTITION BY platform ORDER BY days_waited)
    UNION ALL SELECT *, NULL, NULL FROM counted WHERE clock = 'behind'
""")


def misdated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events and users affected by clock skew, and flag days that contain only misdated events."""
    return arrivals.build_clock_skew_report(load_events(spark, data_dir))


MISDATED_DAYS_SQL = with_shared_ctes("""
    SELECT event_date, count(*) FILTER (NOT (is_ahead OR is_behind)) AS sound_events,
        count(*) FILTER (is_ahead) AS fast_events,
        count(*) FILTER (is_behind AND event_date >= '1971-01-01') AS slow_events,
        count(*) FILTER (is_behind AND event_date < '1971-01-01') AS reset_events,
        count(DISTINCT user_pseudo_id) AS users,
        users - count(DISTINCT user_pseudo_id) FILTER (NOT (is_ahead OR is_behind)) AS doubtful_users,
        bool_and(is_ahead OR is_behind) AS is_phantom
    FROM (
        SELECT *, event_date > timezone('Asia/Seoul', received_at)::DATE AS is_ahead,
            event_timestamp < received_at - INTERVAL 336 HOUR AS is_behind
        FROM dated
    ) GROUP BY 1
""")


def correct_event_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log with clock skew corrected, and return each row's original and corrected timestamps."""
    (table,) = scratch_table_names(spark, "corrected_log")
    return curation.correct_event_clocks(
        spark, DataFolder(spark, data_dir).log_source, table
    ).select(
        USER,
        "event_name",
        F.col("original_timestamp").alias(TIME),
        "received_at",
        "clock",
        F.col(TIME).alias("corrected_timestamp"),
        (~local_date("original_timestamp").eqNullSafe(F.col(DAY))).alias("day_changed"),
    )


CORRECT_EVENT_CLOCKS_SQL = with_shared_ctes("""
    SELECT user_pseudo_id, event_name, event_timestamp, received_at,
        CASE WHEN event_timestamp IS NULL THEN 'undated' WHEN shift < 0 THEN 'fast'
            WHEN shift > 14 * 86400000000 THEN 'slow' ELSE 'sound' END AS clock,
        make_timestamptz(epoch_us(event_timestamp) + CASE WHEN clock = 'sound' THEN 0 ELSE shift END)
            AS corrected_timestamp,
        timezone('Asia/Seoul', corrected_timestamp)::DATE IS DISTINCT FROM event_date AS day_changed
    FROM (
        SELECT *, CASE WHEN user_pseudo_id IS NOT NULL AND session_id <> 0
            THEN min(delay) OVER (PARTITION BY user_pseudo_id, session_id)
            ELSE min(delay) OVER (
                PARTITION BY event_timestamp, event_name, user_pseudo_id, platform, app_info, event_params
            ) END AS shift
        FROM (SELECT *, epoch_us(received_at) - epoch_us(event_timestamp) AS delay FROM logged)
    )
""")

"""Reports on session timing and duration."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import sessions
from eventmart.queries.common import load_events, with_shared_ctes


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each logged session with its start and end times, event count, and first and last events."""
    return sessions.session_summary(load_events(spark, data_dir))


SESSION_SUMMARY_SQL = with_shared_ctes("""
    SELECT user_pseudo_id, session_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
        count(*) AS events, count(DISTINCT event_date) AS active_days,
        first(event_name ORDER BY event_timestamp, event_name) FILTER (event_name IS NOT NULL) AS first_event_name,
        last(event_name ORDER BY event_timestamp, event_name) FILTER (event_name IS NOT NULL) AS last_event_name
    FROM in_session GROUP BY 1, 2
""")


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean session duration, exact duration percentiles and bounce rate per day."""
    return sessions.session_length_stats(load_events(spark, data_dir))


SESSION_LENGTH_STATS_SQL = f"""
    SELECT event_date, len(lengths) AS sessions, list_avg(lengths) AS mean_seconds,
        lengths[(50 * sessions + 99) // 100] AS p50_seconds,
        lengths[(90 * sessions + 99) // 100] AS p90_seconds,
        lengths[(99 * sessions + 99) // 100] AS p99_seconds,
        len([seconds FOR seconds IN lengths IF seconds = 0]) / sessions AS bounce_rate
    FROM (
        SELECT timezone('Asia/Seoul', started_at)::DATE AS event_date, list_sort(list(duration_seconds)) AS lengths
        FROM ({SESSION_SUMMARY_SQL}) GROUP BY 1
    )
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day."""
    return sessions.peak_concurrent_sessions(load_events(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
    WITH spans AS ({SESSION_SUMMARY_SQL}), starts AS (
        SELECT started_at,
            (SELECT count(*) FROM spans other WHERE s.started_at BETWEEN other.started_at AND other.ended_at) AS open
        FROM spans s
    )
    SELECT timezone('Asia/Seoul', started_at)::DATE AS event_date, count(*) AS sessions_started,
        max(open) AS peak_sessions, first(started_at ORDER BY open DESC, started_at) AS peak_at
    FROM starts GROUP BY 1
"""


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a 30-minute inactivity gap and count the logged session IDs in each session."""
    return sessions.gap_sessions(load_events(spark, data_dir))


GAP_SESSIONS_SQL = with_shared_ctes("""
    WITH gaps AS (
        SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER in_order) AS gap
        FROM dated WHERE user_pseudo_id IS NOT NULL
        WINDOW in_order AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
    ), numbered AS (
        SELECT *, 1 + count(*) FILTER (gap > 1800e6) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
            AS session_number
        FROM gaps
    )
    SELECT user_pseudo_id, session_number, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
        count(*) AS events, coalesce(len(list_distinct(flatten(list(session_ids)))), 0) AS logged_session_ids
    FROM numbered GROUP BY 1, 2
""")


def fill_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a missing session ID, forward-filling it from the same user's preceding event."""
    return sessions.fill_session_ids(load_events(spark, data_dir))


FILL_SESSION_IDS_SQL = with_shared_ctes("""
    SELECT user_pseudo_id, event_timestamp, received_at, event_name,
        source.id AS session_id, source.instant AS source_timestamp
    FROM (
        SELECT *, (
            SELECT max({'instant': s.event_timestamp, 'id': s.session_id}) FROM in_session s
            WHERE s.user_pseudo_id = d.user_pseudo_id
                AND epoch_us(d.event_timestamp) - epoch_us(s.event_timestamp) BETWEEN 0 AND 1800000000
        ) AS source
        FROM dated d WHERE user_pseudo_id IS NOT NULL AND session_id IS NULL
    )
""")

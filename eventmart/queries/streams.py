"""Reports that run the streaming jobs over all available input and read back their output tables."""

from pyspark.sql import DataFrame, SparkSession

from eventmart import schemas
from eventmart.conventions import DAY
from eventmart.queries.common import (
    event_summary_columns,
    with_shared_ctes,
    scratch_table_names,
)
from eventmart.queries.ingest import PARSED_EVENT_OUTLINE, PARSED_LINES
from eventmart.queries.marts import INDICATOR_MART_BACKFILL_SQL
from eventmart.queries.sessions import GAP_SESSIONS_SQL
from eventmart.sources.readers import DataFolder, read_stream
from eventmart.sources.scratch import create_scratch_folder
from eventmart.streaming import activity, alerts, ingest, marts, sessions


def _read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(spark, DataFolder(spark, data_dir).log_source, schemas.EVENT_LOG)


def _read_output_table(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table)


def stream_indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 15-column mart from the event stream; the result matches a batch backfill."""
    (mart,), catalog_df = (
        scratch_table_names(spark, "daily_indicator_mart"),
        DataFolder(spark, data_dir).catalog(),
    )
    query = marts.stream_indicator_mart(
        _read_log_stream(spark, data_dir),
        catalog_df,
        mart,
        create_scratch_folder(spark).uri,
    )
    query.awaitTermination()
    return _read_output_table(spark, mart).select(*schemas.INDICATOR_MART.names)


STREAM_INDICATOR_MART_SQL = INDICATOR_MART_BACKFILL_SQL


def stream_load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream collector lines into an empty log table and return the deduplicated events."""
    log_table, quarantine_table = scratch_table_names(
        spark, "user_event_log", "rejected_lines"
    )
    lines_df = read_stream(
        spark, DataFolder(spark, data_dir).lines_source, schemas.EVENT_LINES
    )
    ingest.stream_event_lines(
        lines_df, log_table, quarantine_table, create_scratch_folder(spark).uri
    ).awaitTermination()
    return _read_output_table(spark, log_table).select(*event_summary_columns())


STREAM_LOAD_EVENT_LINES_SQL = f"""
    SELECT {PARSED_EVENT_OUTLINE} FROM (SELECT DISTINCT event FROM ({PARSED_LINES}) WHERE event IS NOT NULL)
"""


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly event, user and session counts per platform from the event stream."""
    (table,) = scratch_table_names(spark, "hourly_activity")
    activity.stream_active_users(
        _read_log_stream(spark, data_dir), table, create_scratch_folder(spark).uri
    ).awaitTermination()
    return _read_output_table(spark, table).drop(DAY)


STREAM_ACTIVE_USERS_SQL = with_shared_ctes("""
    SELECT hour_start, platform, sum(events)::BIGINT AS events, count(user_pseudo_id) AS active_users,
        coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM (
        SELECT event_timestamp - (wall_clock - date_trunc('hour', wall_clock)) AS hour_start, platform, user_pseudo_id,
            count(*) AS events, len(list_distinct(flatten(list(session_ids)))) AS sessions
        FROM dated GROUP BY ALL
    ) GROUP BY ALL
""")


def stream_wrong_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows in which a platform has 10 or more events, at least 25% of them malformed."""
    (table,), catalog_df = (
        scratch_table_names(spark, "wrong_log_alerts"),
        DataFolder(spark, data_dir).catalog(),
    )
    query = alerts.stream_wrong_log_alerts(
        _read_log_stream(spark, data_dir),
        catalog_df,
        table,
        create_scratch_folder(spark).uri,
    )
    query.awaitTermination()
    return _read_output_table(spark, table).drop(DAY)


STREAM_WRONG_LOG_ALERTS_SQL = with_shared_ctes("""
    SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp, 'UTC') - to_minutes(back) AS window_start, platform,
        count(*) AS events, count(*) FILTER (is_wrong) AS wrong_events, wrong_events / count(*) AS wrong_rate
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM judged WHERE event_date IS NOT NULL)
    GROUP BY 1, 2 HAVING count(*) >= 10 AND wrong_rate >= 0.25
""")


def stream_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by inactivity gap, merging sessions when late events close a gap."""
    (table,) = scratch_table_names(spark, "gap_sessions")
    sessions.stream_gap_sessions(
        _read_log_stream(spark, data_dir), table, create_scratch_folder(spark).uri
    ).awaitTermination()
    return _read_output_table(spark, table).drop("filed_under")


STREAM_GAP_SESSIONS_SQL = (
    f"SELECT user_pseudo_id, started_at, ended_at, events FROM ({GAP_SESSIONS_SQL})"
)


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new users per platform, based on each user's earliest event in the stream."""
    first_events_table, new_users_table = scratch_table_names(
        spark, "first_events", "new_users"
    )
    query = activity.stream_new_users(
        _read_log_stream(spark, data_dir),
        first_events_table,
        new_users_table,
        create_scratch_folder(spark).uri,
    )
    query.awaitTermination()
    return _read_output_table(spark, new_users_table)


STREAM_NEW_USERS_SQL = with_shared_ctes("""
    SELECT event_date AS first_date, platform, count(*) AS new_users
    FROM (
        FROM dated WHERE user_pseudo_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, platform NULLS LAST) = 1
    ) GROUP BY 1, 2
""")

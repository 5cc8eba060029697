"""Reports that build the indicator marts in scratch tables and read them back."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY
from eventmart.functions.dates import local_midnight
from eventmart.operators import marts
from eventmart.operators.arrivals import DAILY_RUN_AT
from eventmart.plans import marts as jobs
from eventmart.plans.daily import run_daily
from eventmart.queries.activity import ACTIVE_USERS_SQL, active_users
from eventmart.queries.common import (
    DEFAULT_DAY,
    load_events,
    with_shared_ctes,
    load_catalog_rules,
    scratch_table_names,
)
from eventmart.queries.quality import LOG_QUALITY_SQL, log_quality
from eventmart.queries.session_counts import (
    SESSION_COUNTS_SQL,
    WEEKLY_SESSION_COUNTS_SQL,
    weekly_session_counts,
)
from eventmart.sources.readers import DataFolder
from eventmart.sources.scratch import materialize

# Timestamp of the daily run that processes DEFAULT_DAY.
DEFAULT_RUN = local_midnight(DEFAULT_DAY + timedelta(1)) + DAILY_RUN_AT


def users_with_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join user counts to quality metrics by segment; web rows fan out per web version, as in the marts."""
    return marts.join_quality_metrics(
        active_users(spark, data_dir).drop("month"), log_quality(spark, data_dir)
    )


USERS_WITH_QUALITY_SQL = f"""
    SELECT a.* EXCLUDE (month), q.* EXCLUDE (event_date, platform, version)
    FROM ({ACTIVE_USERS_SQL}) a LEFT JOIN ({LOG_QUALITY_SQL}) q
    ON a.event_date = q.event_date AND a.platform = q.platform AND (a.platform = 'Web' OR a.version = q.version)
"""


def users_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each segment's user counts to the daily and weekly session totals across all segments."""
    return marts.join_session_metrics(
        active_users(spark, data_dir).drop("month"),
        weekly_session_counts(spark, data_dir),
    )


USERS_WITH_SESSIONS_SQL = f"""
    SELECT * EXCLUDE (month) FROM ({ACTIVE_USERS_SQL}) LEFT JOIN ({WEEKLY_SESSION_COUNTS_SQL}) USING (event_date)
"""


def indicator_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 15-column mart for every day in the log, matching the output of separate daily runs."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "daily_indicator_mart"
    )
    return jobs.backfill_indicator_mart(
        spark, folder.log_source, folder.catalog_source, mart
    )


# The mart SQL queries omit ``loaded_at`` because it is the run timestamp.
INDICATOR_MART_BACKFILL_SQL = f"""
    SELECT s.year, s.week, month(u.event_date) AS month, u.*,
        s.daily_session_count, s.daily_session_count AS weekly_session_count
    FROM ({USERS_WITH_QUALITY_SQL}) u LEFT JOIN ({SESSION_COUNTS_SQL}) s USING (event_date)
"""


def user_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the 14-column user mart for every day in the log, matching the output of separate daily runs."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "daily_user_indicator_mart"
    )
    return jobs.backfill_indicator_mart(
        spark, folder.log_source, folder.catalog_source, user_mart=mart
    )


USER_MART_BACKFILL_SQL = f"""
    SELECT CASE WHEN week IS NOT NULL THEN month END AS month, * EXCLUDE (year, month)
    FROM ({INDICATOR_MART_BACKFILL_SQL})
"""


def daily_indicator_mart(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_DAY
) -> DataFrame:
    """Build the 15-column mart of users, sessions and malformed logs by platform and version for ``run_date``."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "daily_indicator_mart"
    )
    return jobs.run_indicator_mart(
        spark, run_date, folder.log_source, folder.catalog_source, mart
    )


DAILY_INDICATOR_MART_SQL = (
    f"FROM ({INDICATOR_MART_BACKFILL_SQL}) WHERE event_date = DATE '{DEFAULT_DAY}'"
)


def daily_user_indicator_mart(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_DAY
) -> DataFrame:
    """Build the 14-column user mart for the day before ``run_date``."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "daily_user_indicator_mart"
    )
    return jobs.run_user_indicator_mart(
        spark, run_date, folder.log_source, folder.catalog_source, mart
    )


DAILY_USER_INDICATOR_MART_SQL = (
    f"FROM ({USER_MART_BACKFILL_SQL}) WHERE event_date = DATE '{DEFAULT_DAY}' - 1"
)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = (
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 1, 1),
    ),
) -> DataFrame:
    """Run the daily job for each date and summarize its output; the defaults cover a year boundary and a rerun."""
    folder = DataFolder(spark, data_dir)
    names = ("daily_indicator_mart", "daily_user_indicator_mart", "event_schema")
    tables = scratch_table_names(spark, *names)
    for run_date in run_dates:
        run_daily(
            spark,
            run_date,
            folder.log_source,
            folder.catalog_source,
            *tables,
            retry_delay=timedelta(),
        )
    mart_df, user_mart_df, snapshot_df = map(spark.table, tables)
    summaries = (
        _summarize_by_day(mart_df),
        _summarize_by_day(user_mart_df),
        snapshot_df.agg(F.count("*").alias("row_count")),
    )
    labeled_dfs = (
        df.withColumn("table_name", F.lit(name))
        for name, df in zip(names, summaries, strict=True)
    )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labeled_dfs,
    )
    return combined_df.select("table_name", DAY, "row_count", "daily_active_user")


DAILY_RUN_SQL = f"""
    WITH days AS (
        SELECT event_date, count(*) AS row_count, max(daily_active_user) AS daily_active_user
        FROM ({USERS_WITH_QUALITY_SQL}) GROUP BY 1
    )
    SELECT 'daily_indicator_mart' AS table_name, * FROM days WHERE event_date IN ('2023-12-31', '2024-01-01')
    UNION ALL SELECT 'daily_user_indicator_mart', * FROM days WHERE event_date IN ('2023-12-30', '2023-12-31')
    UNION ALL SELECT 'event_schema', NULL, least(count(*), 1000), NULL FROM event_info
"""


def _summarize_by_day(mart: DataFrame) -> DataFrame:
    return mart.groupBy(DAY).agg(
        F.count("*").alias("row_count"),
        F.max("daily_active_user").alias("daily_active_user"),
        F.max("loaded_at").alias("loaded_at"),
    )


def indicator_mart_late_refresh(
    spark: SparkSession, data_dir: str, last_run: datetime = DEFAULT_RUN
) -> DataFrame:
    """Compare a mart built as of ``last_run`` before and after refreshing it with rows received since then."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "daily_indicator_mart"
    )
    tables = (folder.log_source, folder.catalog_source, mart)
    before_df = materialize(
        _summarize_by_day(
            jobs.backfill_indicator_mart(spark, *tables, received_before=last_run)
        )
    )
    after_df = _summarize_by_day(
        jobs.refresh_late_days(spark, *tables, received_since=last_run)
    )
    return after_df.join(before_df, DAY, "left").select(
        DAY,
        (~after_df["loaded_at"].eqNullSafe(before_df["loaded_at"])).alias("refreshed"),
        before_df["daily_active_user"].alias("users_before"),
        after_df["daily_active_user"].alias("users_after"),
        before_df["row_count"].alias("rows_before"),
        after_df["row_count"].alias("rows_after"),
    )


INDICATOR_MART_LATE_REFRESH_SQL = with_shared_ctes(f"""
    WITH arrivals AS (SELECT *, received_at >= TIMESTAMPTZ '{DEFAULT_RUN}' AS is_later FROM dated),
    states AS (
        SELECT event_date, is_final, bool_or(is_later) AS refreshed, count(DISTINCT user_pseudo_id) AS users,
            count(DISTINCT (platform, version)) FILTER (platform = 'Web') AS web,
            count(DISTINCT (platform, version)) + web * (web - 1) * (EXISTS (FROM event_info))::INT AS row_count
        FROM (SELECT *, unnest([false, true]) AS is_final FROM arrivals) WHERE is_final OR NOT is_later GROUP BY 1, 2
    )
    SELECT a.event_date, a.refreshed, b.users AS users_before, a.users AS users_after,
        b.row_count AS rows_before, a.row_count AS rows_after
    FROM states a LEFT JOIN states b ON a.event_date = b.event_date AND NOT b.is_final WHERE a.is_final
""")


def segment_indicator_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with one row per segment, event counts without fan-out and true week-to-date session counts."""
    folder, (mart,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "segment_indicator_mart"
    )
    return jobs.run_segment_mart(spark, folder.log_source, folder.catalog_source, mart)


SEGMENT_INDICATOR_MART_SQL = with_shared_ctes("""
    WITH sessions AS (SELECT DISTINCT event_date, user_pseudo_id, int_value FROM mentions WHERE int_value IS NOT NULL)
    SELECT event_date, platform, version,
        (SELECT count(*) FROM user_days u WHERE u.event_date = j.event_date) AS daily_active_user,
        count(DISTINCT user_pseudo_id) AS daily_active_device, count(*) AS log_count,
        count(*) FILTER (is_wrong) AS wrong_log_count, wrong_log_count / log_count AS wrong_log_ratio,
        (SELECT count(*) FROM sessions s WHERE s.event_date = j.event_date) AS daily_session_count,
        (
            SELECT count(DISTINCT (s.user_pseudo_id, s.int_value)) FROM sessions s
            WHERE s.event_date BETWEEN j.event_date - dayofweek(j.event_date)::INT AND j.event_date
        ) AS weekly_session_count
    FROM judged j WHERE event_date IS NOT NULL GROUP BY 1, 2, 3
""")


def indicator_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in each platform's daily users, events and malformed logs against a trailing 14-day baseline."""
    return marts.detect_indicator_anomalies(
        load_catalog_rules(spark, data_dir).judge(load_events(spark, data_dir))
    )


INDICATOR_ANOMALIES_SQL = with_shared_ctes("""
    WITH series AS (
        SELECT event_date, platform, unnest(['users', 'events', 'wrong_events']) AS indicator,
            unnest([count(DISTINCT user_pseudo_id), count(*), count(*) FILTER (is_wrong)]) AS value
        FROM judged WHERE event_date IS NOT NULL GROUP BY 1, 2
    )
    SELECT s.*, CASE WHEN count(h.value) >= 7 THEN avg(h.value) END AS baseline,
        (s.value - baseline) / nullif(stddev_samp(h.value), 0) AS z_score,
        coalesce(round(abs(z_score), 6) > 3, false) AS is_anomaly
    FROM series s LEFT JOIN series h
    ON h.platform IS NOT DISTINCT FROM s.platform AND h.indicator = s.indicator
        AND s.event_date - h.event_date BETWEEN 1 AND 14
    GROUP BY 1, 2, 3, 4
""")


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily purchases and revenue to the buyer's last opened push campaign, with a 7-day lookback."""
    return jobs.run_revenue_mart(
        spark,
        DataFolder(spark, data_dir).log_source,
        *scratch_table_names(spark, "revenue_mart"),
    )


PURCHASE_ATTRIBUTION_SQL = with_shared_ctes("""
    WITH once AS (
        SELECT *,
            list_any_value([p.value.int_value FOR p IN list_reverse(event_params) IF p.key = 'price']) AS price,
            list_any_value([p.value.string_value FOR p IN list_reverse(event_params) IF p.key = 'campaign']) AS opened
        FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM dated WHERE event_name IN ('purchase', 'push_open'))
    ), credited AS (
        SELECT *, (
            SELECT t.opened FROM once t
            WHERE t.event_name = 'push_open' AND t.opened IS NOT NULL AND t.user_pseudo_id = b.user_pseudo_id
                AND t.event_timestamp BETWEEN b.event_timestamp - INTERVAL 168 HOUR AND b.event_timestamp
            ORDER BY t.event_timestamp DESC, t.opened LIMIT 1
        ) AS campaign
        FROM once b WHERE event_name = 'purchase'
    )
    SELECT event_date, platform, campaign, count(*) AS purchases, count(*) - count(price) AS unpriced_purchases,
        count(DISTINCT user_pseudo_id) AS buyers, coalesce(sum(price), 0)::DECIMAL(38, 0) AS revenue
    FROM credited GROUP BY ALL
""")

"""Table maintenance jobs, run on scratch copies of the source data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY
from eventmart.functions.dates import local_midnight
from eventmart.plans import ingest, upkeep
from eventmart.plans.delivery import deliver_lines
from eventmart.plans.marts import backfill_indicator_mart
from eventmart.queries.common import with_shared_ctes, scratch_table_names
from eventmart.queries.ingest import PARSED_LINES
from eventmart.queries.marts import INDICATOR_MART_BACKFILL_SQL
from eventmart.sources.readers import DataFolder
from eventmart.sources.scratch import materialize

DEFAULT_CUTOFF = local_midnight(date(2024, 1, 2))


def collector_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collector lines into the log table, refresh both marts and summarize each mart by day."""
    folder = DataFolder(spark, data_dir)
    mart_names = ("daily_indicator_mart", "daily_user_indicator_mart")
    log_table, quarantine_table, *marts = scratch_table_names(
        spark, "user_event_log", "rejected_lines", *mart_names
    )

    def summarize_marts() -> DataFrame:
        metrics = ("daily_active_user", "daily_session_count")
        named_dfs = zip(mart_names, map(spark.table, marts), strict=True)
        combined_df = DataFrame.union(
            *(
                df.select(F.lit(name).alias("table_name"), DAY, *metrics)
                for name, df in named_dfs
            )
        )
        agg_exprs = (F.max(metric).alias(metric) for metric in metrics)
        return combined_df.groupBy("table_name", DAY).agg(
            F.count("*").alias("row_count"), *agg_exprs
        )

    ingest.store_log_by_day(spark, folder.log_source, log_table)
    backfill_indicator_mart(
        spark, log_table, folder.catalog_source, marts[0], user_mart=marts[1]
    )
    before_df = materialize(
        summarize_marts().select(
            "table_name", DAY, F.col("daily_active_user").alias("users_before")
        )
    )
    result = deliver_lines(
        folder.lines(), log_table, quarantine_table, folder.catalog_source, *marts
    )
    summary_df = (
        summarize_marts()
        .join(before_df, ["table_name", DAY], "left")
        .withColumn("refreshed", result.refreshed.include())
    )
    return summary_df.select(
        "table_name",
        DAY,
        "refreshed",
        "row_count",
        "users_before",
        "daily_active_user",
        "daily_session_count",
    )


COLLECTOR_TO_MARTS_SQL = f"""
    WITH added AS (
        SELECT * REPLACE (make_timestamptz(event_timestamp) AS event_timestamp)
        FROM (SELECT event.* FROM ({PARSED_LINES}) WHERE event IS NOT NULL)
        EXCEPT SELECT * EXCLUDE (received_at) FROM user_event_log
    ), merged AS (
        FROM user_event_log UNION ALL BY NAME FROM added
    ), days AS (
        SELECT event_date, count(*) AS row_count, max(daily_active_user) AS daily_active_user,
            max(daily_session_count) AS daily_session_count
        FROM (WITH user_event_log AS (FROM merged) FROM ({INDICATOR_MART_BACKFILL_SQL})) GROUP BY 1
    )
    SELECT unnest(['daily_indicator_mart', 'daily_user_indicator_mart']) AS table_name, event_date,
        event_date IN (SELECT timezone('Asia/Seoul', event_timestamp)::DATE FROM added) AS refreshed,
        row_count, users_before, daily_active_user, daily_session_count
    FROM days LEFT JOIN (
        {with_shared_ctes("SELECT event_date, count(DISTINCT user_pseudo_id) AS users_before FROM dated GROUP BY 1")}
    ) USING (event_date)
"""


def erase_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Delete users inactive since ``cutoff`` from copies of the log and login tables, and return daily counts."""
    folder, (log_table, logins_table) = DataFolder(
        spark, data_dir
    ), scratch_table_names(spark, "user_event_log", "account_logins")
    ingest.store_log_by_day(spark, folder.log_source, log_table)
    ingest.store_logins_by_day(spark, folder.source("account_logins"), logins_table)
    metrics_df = upkeep.erase_inactive_users(spark, cutoff, log_table, logins_table)
    for table, date_col in ((log_table, DAY), (logins_table, "login_date")):
        by_day = spark.table(table).groupBy(
            F.lit(table).alias("table"), F.col(date_col).alias("day")
        )
        metrics_df = metrics_df.unionByName(
            by_day.agg(F.count("*").alias("rows_after")), allowMissingColumns=True
        )
    rows_erased, rows_after, users_erased = (
        F.sum(F.zeroifnull(name))
        for name in ("rows_erased", "rows_after", "users_erased")
    )
    return metrics_df.groupBy(
        F.substring_index("table", ".", -1).alias("table_name"), "day"
    ).agg(
        (rows_erased + rows_after).alias("rows_before"),
        rows_erased.alias("rows_erased"),
        rows_after.alias("rows_after"),
        users_erased.alias("users_erased"),
    )


ERASE_INACTIVE_USERS_SQL = f"""
    WITH stored AS (
        SELECT 'user_event_log' AS table_name, user_pseudo_id, event_timestamp AS filed_at, received_at AS heard_at
        FROM user_event_log
        UNION ALL SELECT 'account_logins', user_pseudo_id, logged_in_at, logged_in_at FROM account_logins
    ), judged AS (
        SELECT *, user_pseudo_id IS NOT NULL
            AND max(heard_at) OVER (PARTITION BY user_pseudo_id) < TIMESTAMPTZ '{DEFAULT_CUTOFF}' AS goes
        FROM stored
    )
    SELECT table_name, timezone('Asia/Seoul', filed_at)::DATE AS day, count(*) AS rows_before,
        count(*) FILTER (goes) AS rows_erased, count(*) FILTER (NOT goes) AS rows_after,
        count(DISTINCT user_pseudo_id) FILTER (goes) AS users_erased
    FROM judged GROUP BY ALL
"""

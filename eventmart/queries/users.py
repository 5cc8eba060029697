"""User-level reports over time: retention, profiles, app versions and accounts."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.dates import local_midnight
from eventmart.operators import identity, retention, versions
from eventmart.plans.profiles import upsert_user_profiles
from eventmart.queries.common import (
    load_events,
    load_log,
    with_shared_ctes,
    scratch_table_names,
)
from eventmart.sources.readers import DataFolder


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per week."""
    return retention.compute_growth_accounting(load_events(spark, data_dir))


USER_GROWTH_ACCOUNTING_SQL = with_shared_ctes("""
    WITH weeks AS (
        SELECT DISTINCT user_pseudo_id, event_date - dayofweek(event_date)::INT AS week_start FROM user_days
    ), present AS (
        SELECT *, week_start = min(week_start) OVER (PARTITION BY user_pseudo_id) AS is_new FROM weeks
    ), due AS (
        SELECT user_pseudo_id, week_start + 7 AS week_start, true AS was_here FROM weeks
    )
    SELECT week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
        count(is_new) FILTER (was_here) AS retained_users,
        count(*) FILTER (NOT is_new AND was_here IS NULL) AS returned_users,
        count(*) FILTER (is_new IS NULL) AS lost_users
    FROM present FULL JOIN due USING (user_pseudo_id, week_start) GROUP BY 1
""")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active date."""
    return retention.compute_cohort_retention(load_events(spark, data_dir))


COHORT_RETENTION_SQL = with_shared_ctes("""
    WITH cohorts AS (
        SELECT user_pseudo_id, min(event_date) AS cohort_date,
            count(*) OVER (PARTITION BY min(event_date)) AS cohort_size
        FROM user_days GROUP BY 1
    )
    SELECT cohort_date, event_date - cohort_date AS day_offset, count(*) AS active_users, cohort_size,
        count(*) / cohort_size AS retention
    FROM user_days JOIN cohorts USING (user_pseudo_id) GROUP BY 1, 2, 4
""")


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    batch_ends: Sequence[date] = (date(2024, 1, 1), date(2024, 1, 16)),
) -> DataFrame:
    """Upsert one activity profile per user, splitting the log into batches by arrival time at local midnights."""
    log, (table,) = load_log(spark, data_dir), scratch_table_names(
        spark, "user_profiles"
    )
    for start, end in pairwise([None, *batch_ends, None]):
        batch = (
            log
            if start is None
            else log.filter(F.col("received_at") >= local_midnight(start))
        )
        batch = (
            batch
            if end is None
            else batch.filter(F.col("received_at") < local_midnight(end))
        )
        profiles = upsert_user_profiles(batch, f"from-{start or 'the-start'}", table)
    return profiles.drop("last_platform_at", "active_dates", "last_week")


USER_PROFILE_UPSERT_SQL = with_shared_ctes("""
    WITH streaks AS (
        SELECT user_pseudo_id, count(*) AS days
        FROM (
            SELECT *, event_date - (row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_date))::INT AS streak
            FROM user_days
        ) GROUP BY user_pseudo_id, streak
    )
    SELECT user_pseudo_id, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen, count(*) AS events,
        count(DISTINCT event_date) AS active_days,
        (SELECT max(days) FROM streaks s WHERE s.user_pseudo_id = d.user_pseudo_id) AS longest_streak,
        last(platform ORDER BY event_timestamp, platform) FILTER (platform IS NOT NULL) AS last_platform
    FROM dated d WHERE user_pseudo_id IS NOT NULL GROUP BY 1
""")


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app version's daily share of its platform's users since release."""
    return versions.version_adoption(
        load_events(spark, data_dir), DataFolder(spark, data_dir).releases()
    )


VERSION_ADOPTION_SQL = with_shared_ctes("""
    WITH latest AS (
        SELECT event_date, platform, last(version ORDER BY event_timestamp, version) AS version
        FROM dated WHERE user_pseudo_id IS NOT NULL AND platform IS NOT NULL AND version IS NOT NULL
        GROUP BY event_date, platform, user_pseudo_id
    )
    SELECT event_date, platform, version, count(*) AS users,
        count(*) / sum(count(*)) OVER (PARTITION BY event_date, platform) AS share,
        event_date - (
            SELECT timezone('Asia/Seoul', min(released_at))::DATE
            FROM app_releases r WHERE r.platform = l.platform AND r.version = l.version
        ) AS days_since_release
    FROM latest l GROUP BY 1, 2, 3
""")


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's app version history as validity intervals (SCD Type 2)."""
    return versions.user_version_history(load_events(spark, data_dir))


USER_VERSION_HISTORY_SQL = with_shared_ctes("""
    WITH instants AS (
        SELECT user_pseudo_id, platform, event_timestamp AS valid_from, max(version) AS version
        FROM dated WHERE user_pseudo_id IS NOT NULL AND platform IS NOT NULL AND version IS NOT NULL GROUP BY ALL
    ), switches AS (
        SELECT *, lag(version) OVER (PARTITION BY user_pseudo_id, platform ORDER BY valid_from) AS previous_version
        FROM instants QUALIFY version IS DISTINCT FROM previous_version
    )
    SELECT user_pseudo_id, platform, valid_from,
        lead(valid_from) OVER (PARTITION BY user_pseudo_id, platform ORDER BY valid_from) AS valid_to,
        version, previous_version
    FROM switches
""")


def daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active accounts and installations, using the installation's latest login as of each event."""
    return identity.daily_active_accounts(
        load_events(spark, data_dir), DataFolder(spark, data_dir).logins()
    )


DAILY_ACTIVE_ACCOUNTS_SQL = with_shared_ctes("""
    WITH sign_ins AS (
        SELECT user_pseudo_id, logged_in_at, arg_max(account_id, login_id) AS account_id
        FROM account_logins WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
    )
    SELECT event_date, count(*) AS events, count(*) - count(account_id) AS anonymous_events,
        count(DISTINCT d.user_pseudo_id) AS active_users, count(DISTINCT account_id) AS active_accounts
    FROM dated d ASOF LEFT JOIN sign_ins s ON d.user_pseudo_id = s.user_pseudo_id AND event_timestamp >= logged_in_at
    GROUP BY 1
""")


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group installations linked by shared accounts into identity clusters."""
    return identity.identity_clusters(DataFolder(spark, data_dir).logins())


IDENTITY_CLUSTERS_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_pseudo_id, account_id FROM account_logins WHERE user_pseudo_id IS NOT NULL
    ), reached (origin, account_id) AS (
        SELECT account_id, account_id FROM links
        UNION
        SELECT origin, onward.account_id
        FROM reached JOIN links USING (account_id) JOIN links onward USING (user_pseudo_id)
        WHERE origin < onward.account_id
    ), members AS (
        SELECT user_pseudo_id, account_id, min(origin) AS cluster_id
        FROM links JOIN reached USING (account_id) GROUP BY ALL
    )
    SELECT DISTINCT user_pseudo_id, cluster_id,
        count(DISTINCT user_pseudo_id) OVER (PARTITION BY cluster_id) AS cluster_users,
        count(DISTINCT account_id) OVER (PARTITION BY cluster_id) AS cluster_accounts
    FROM members
"""

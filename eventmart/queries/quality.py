"""Reports on malformed logs."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.conventions import SEGMENT, TIME, USER
from eventmart.functions.params import first_param_event_id, params_count
from eventmart.operators import quality
from eventmart.operators.events import with_version
from eventmart.plans.curation import quarantine_wrong_events
from eventmart.queries.common import (
    load_events,
    load_log,
    with_shared_ctes,
    load_catalog_rules,
    scratch_table_names,
)
from eventmart.sources.readers import DataFolder


def is_wrong_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log row with the validation result for its event ID and parameter count."""
    validated_df = load_catalog_rules(spark, data_dir).judge(load_log(spark, data_dir))
    return validated_df.select(
        TIME, USER, "event_name", "event_id", "params_count", "is_wrong"
    )


IS_WRONG_LOG_SQL = with_shared_ctes("""
    SELECT event_timestamp, user_pseudo_id, event_name, event_id, params_count, is_wrong FROM judged
""")


def pair_with_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its total and invalid event-catalog pair counts, as the marts define them."""
    pair_counts_df = load_catalog_rules(spark, data_dir).pair_with_catalog(
        load_events(spark, data_dir)
    )
    return pair_counts_df.select(
        *SEGMENT, TIME, "event_id", "params_count", "pairs", "wrong_pairs"
    )


PAIR_WITH_CATALOG_SQL = with_shared_ctes("""
    SELECT event_date, platform, version, event_timestamp, event_id, params_count,
        (SELECT count(*) FROM listed) AS pairs,
        CASE WHEN event_id IS NULL THEN (SELECT count(*) FROM listed) ELSE mismatches END AS wrong_pairs
    FROM judged WHERE event_date IS NOT NULL
""")


def log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marts' log quality metrics per day, platform and version, even where the marts have nulls."""
    return quality.log_quality(pair_with_catalog(spark, data_dir))


LOG_QUALITY_SQL = f"""
    SELECT event_date, platform, version, sum(pairs)::BIGINT AS log_count, sum(wrong_pairs)::BIGINT AS wrong_log_count,
        (200 * wrong_log_count + log_count) // (2 * log_count) / 100 AS wrong_log_ratio,
        wrong_log_ratio * 100 AS wrong_log_percent
    FROM ({PAIR_WITH_CATALOG_SQL}) WHERE pairs > 0 GROUP BY 1, 2, 3
"""


def log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event-catalog pairs per segment."""
    return log_quality(spark, data_dir).select(*SEGMENT, "log_count")


LOG_COUNT_SQL = (
    f"SELECT event_date, platform, version, log_count FROM ({LOG_QUALITY_SQL})"
)


def wrong_log_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid event-catalog pairs per segment."""
    return log_quality(spark, data_dir).select(*SEGMENT, "wrong_log_count")


WRONG_LOG_COUNT_SQL = (
    f"SELECT event_date, platform, version, wrong_log_count FROM ({LOG_QUALITY_SQL})"
)


def wrong_log_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of invalid event-catalog pairs per segment, rounded to two decimals."""
    return log_quality(spark, data_dir).select(*SEGMENT, "wrong_log_ratio")


WRONG_LOG_RATIO_SQL = (
    f"SELECT event_date, platform, version, wrong_log_ratio FROM ({LOG_QUALITY_SQL})"
)


def wrong_log_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of invalid event-catalog pairs per segment, rounded to two decimals and multiplied by 100."""
    return log_quality(spark, data_dir).select(*SEGMENT, "wrong_log_percent")


WRONG_LOG_PERCENT_SQL = (
    f"SELECT event_date, platform, version, wrong_log_percent FROM ({LOG_QUALITY_SQL})"
)


def wrong_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into clean and quarantine tables, and return the quarantined events."""
    folder = DataFolder(spark, data_dir)
    tables = scratch_table_names(spark, "clean_events", "wrong_events")
    quarantined_df = quarantine_wrong_events(
        spark, folder.log_source, folder.catalog_source, *tables
    )
    return with_version(quarantined_df).select(
        TIME,
        "received_at",
        USER,
        "event_name",
        "platform",
        "version",
        first_param_event_id().alias("event_id"),
        params_count().alias("params_count"),
        "reason",
    )


WRONG_LOG_QUARANTINE_SQL = with_shared_ctes("""
    SELECT event_timestamp, received_at, user_pseudo_id, event_name, platform, version, event_id, params_count,
        CASE WHEN event_id IS NULL THEN 'missing_id' ELSE 'param_count' END AS reason
    FROM judged WHERE is_wrong
""")


def log_quality_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed events against both the catalog as of event time and the unedited catalog."""
    validated_df = load_catalog_rules(spark, data_dir).judge(
        load_events(spark, data_dir)
    )
    return quality.log_quality_as_of(validated_df, DataFolder(spark, data_dir).edits())


LOG_QUALITY_AS_OF_SQL = with_shared_ctes("""
    WITH edited AS (
        SELECT *, (
            SELECT last({'kind': edit_kind, 'expected': len(string_split(params, ',')) + 1} ORDER BY edited_at, edit_id)
            FROM event_info_edits e
            WHERE e.event_id = j.event_id AND edit_kind IN ('upsert', 'delete') AND edited_at <= j.event_timestamp
        ) AS edit
        FROM judged j WHERE event_date IS NOT NULL
    )
    SELECT event_date, platform, count(*) AS events,
        count(*) FILTER (
            CASE WHEN edit IS NULL THEN is_wrong ELSE edit.kind = 'upsert' AND edit.expected <> params_count END
        ) AS wrong_as_of,
        count(*) FILTER (is_wrong) AS wrong_unedited
    FROM edited GROUP BY 1, 2
""")


def release_quality_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each app release's malformed event rate with that of the previous release."""
    validated_df = load_catalog_rules(spark, data_dir).judge(load_log(spark, data_dir))
    return quality.compare_release_quality(
        validated_df, DataFolder(spark, data_dir).releases()
    )


RELEASE_QUALITY_CHANGE_SQL = with_shared_ctes("""
    WITH releases AS (
        SELECT platform, version, min(released_at) AS released_at FROM app_releases
        WHERE released_at IS NOT NULL GROUP BY ALL
    ), rates AS (
        SELECT platform, version, released_at, count(*) AS events, count(*) FILTER (is_wrong) AS wrong_events,
            wrong_events / count(*) AS wrong_rate
        FROM judged JOIN releases USING (platform, version) GROUP BY 1, 2, 3
    )
    SELECT *, lag(version) OVER in_order AS previous_version, wrong_rate - lag(wrong_rate) OVER in_order AS rate_change
    FROM rates WINDOW in_order AS (PARTITION BY platform ORDER BY released_at, version)
""")


def top_wrong_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five event names with the most malformed logs per day and platform."""
    return quality.find_top_wrong_event_types(
        load_catalog_rules(spark, data_dir).judge(load_events(spark, data_dir))
    )


TOP_WRONG_EVENT_TYPES_SQL = with_shared_ctes("""
    SELECT event_date, platform,
        row_number() OVER (PARTITION BY event_date, platform ORDER BY wrong_events DESC, event_name NULLS LAST) AS rank,
        event_name, events, wrong_events, affected_users
    FROM (
        SELECT event_date, platform, event_name, count(*) AS events, count(*) FILTER (is_wrong) AS wrong_events,
            count(DISTINCT user_pseudo_id) FILTER (is_wrong) AS affected_users
        FROM judged WHERE event_date IS NOT NULL GROUP BY ALL
    ) WHERE wrong_events > 0 QUALIFY rank <= 5
""")

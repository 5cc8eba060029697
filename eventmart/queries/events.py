"""Row-level copies and views of the log."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, EVENT_ID_KEY, SESSION_ID_KEY, TIME, USER
from eventmart.functions import params
from eventmart.functions.dates import local_date, get_target_date
from eventmart.operators import events
from eventmart.plans import curation
from eventmart.queries.common import (
    DEFAULT_DAY,
    load_events_with_undated,
    event_summary_columns,
    load_events,
    load_log,
    with_shared_ctes,
    scratch_table_names,
)
from eventmart.sources.days import DateRange
from eventmart.sources.readers import DataFolder

_OUTLINE = (
    "event_timestamp, event_name, user_pseudo_id, platform, version, params_count"
)


def _param_keys_csv() -> Column:
    return F.array_join(params.param_keys(), ",", null_replacement="").alias(
        "param_keys"
    )


def log_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log with the declared schema, and list every row with its comma-separated parameter keys."""
    return load_log(spark, data_dir).select(
        *event_summary_columns(), _param_keys_csv(), "received_at"
    )


LOG_LISTING_SQL = with_shared_ctes(f"""
    SELECT {_OUTLINE}, array_to_string([coalesce(p.key, '') FOR p IN event_params], ',') AS param_keys, received_at
    FROM logged
""")


def dated_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every event with its local date and the app version extracted from its struct."""
    return load_events(spark, data_dir).select(
        DAY, TIME, "event_name", USER, "platform", "version"
    )


DATED_LISTING_SQL = with_shared_ctes("""
    SELECT event_date, event_timestamp, event_name, user_pseudo_id, platform, version FROM dated
""")


def events_of_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the events of one local day, using a timestamp range filter pushed down to the Parquet scan."""
    return (
        DataFolder(spark, data_dir)
        .log(DateRange.one(day))
        .select(*event_summary_columns())
    )


EVENTS_OF_DAY_SQL = with_shared_ctes(
    f"SELECT {_OUTLINE} FROM dated WHERE event_date = DATE '{DEFAULT_DAY}'"
)


def daily_run_inputs(
    spark: SparkSession, data_dir: str, run_date: date | str = DEFAULT_DAY
) -> DataFrame:
    """Count events by lag and platform for the two days that the marts process on ``run_date``."""
    end_date = get_target_date(run_date)
    start_date = get_target_date(run_date, lag_days=1)
    inputs = events.get_dated_events(
        DataFolder(spark, data_dir).log(DateRange.between(start_date, end_date))
    )
    lag_days = F.datediff(F.lit(end_date), DAY).cast("long").alias("lag_days")
    return inputs.groupBy(lag_days, DAY, "platform").agg(F.count("*").alias("events"))


DAILY_RUN_INPUTS_SQL = with_shared_ctes(f"""
    SELECT DATE '{DEFAULT_DAY}' - event_date AS lag_days, event_date, platform, count(*) AS events
    FROM dated WHERE lag_days IN (0, 1) GROUP BY ALL
""")


def first_arrivals(spark: SparkSession, data_dir: str, rows: int = 1_000) -> DataFrame:
    """Preview the earliest received log rows, 1,000 by default."""
    listing = load_log(spark, data_dir).select("received_at", *event_summary_columns())
    return listing.orderBy(*listing.columns).limit(rows)


FIRST_ARRIVALS_SQL = with_shared_ctes(
    f"SELECT received_at, {_OUTLINE} FROM logged ORDER BY ALL NULLS FIRST LIMIT 1000"
)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its local calendar fields, app version, positional ids and parameter count."""
    return events.enrich_events(load_events(spark, data_dir))


ENRICH_EVENTS_SQL = with_shared_ctes("""
    SELECT year(event_date) AS year, month(event_date) AS month, event_date, event_timestamp,
        strftime(event_date, '%U')::BIGINT AS week, dayofweek(event_date) + 1 AS week_num, platform, version,
        user_pseudo_id, event_id, event_name, event_params[-1].value.int_value AS ga_session_id, params_count
    FROM dated
""")


def flatten_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode events into one row per parameter, including its value as a string."""
    return events.flatten_params(load_events(spark, data_dir))


FLATTEN_PARAMS_SQL = with_shared_ctes("""
    SELECT event_date, event_timestamp, platform, version, user_pseudo_id, event_id, event_name, params_count,
        key, value, string_value, int_value
    FROM flat WHERE event_date IS NOT NULL
""")


def session_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parameters with the session id key, regardless of position."""
    return events.explode_session_params(
        load_events_with_undated(spark, data_dir)
    ).select(DAY, TIME, USER, "session_id")


SESSION_PARAMS_SQL = with_shared_ctes("""
    SELECT event_date, event_timestamp, user_pseudo_id, int_value AS session_id FROM flat WHERE key = 'ga_session_id'
""")


def wide_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wide event table with the common parameters as typed columns."""
    (table,) = scratch_table_names(spark, "wide_events")
    return curation.publish_wide_events(
        spark, DataFolder(spark, data_dir).log_source, table
    )


WIDE_EVENTS_SQL = with_shared_ctes("""
    SELECT event_timestamp, user_pseudo_id, event_name, platform, version,
        list_any_value([p.value.int_value FOR p IN backwards IF p.key = 'event_id']) AS event_id,
        session_id AS ga_session_id,
        list_any_value([p.value.int_value FOR p IN backwards IF p.key = 'content_id']) AS content_id,
        list_any_value([p.value.int_value FOR p IN backwards IF p.key = 'engagement_ms']) AS engagement_ms,
        list_any_value([coalesce(p.value.string_value, p.value.int_value::VARCHAR) FOR p IN backwards
            IF p.key = 'page']) AS page,
        list_any_value([coalesce(p.value.string_value, p.value.int_value::VARCHAR) FOR p IN backwards
            IF p.key = 'search_term']) AS search_term,
        coalesce(params_count - len([
            p FOR p IN backwards
            IF p.key IN ('event_id', 'ga_session_id', 'content_id', 'engagement_ms', 'page', 'search_term')
        ]), 0) AS other_params
    FROM (SELECT *, list_reverse(event_params) AS backwards FROM logged)
""")


def repair_param_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log with the event id first and the session id last, and return each row's new parameter order."""
    (table,) = scratch_table_names(spark, "repaired_log")
    return curation.repair_event_log(
        spark, DataFolder(spark, data_dir).log_source, table
    ).select(
        TIME,
        "received_at",
        USER,
        "event_name",
        "moved",
        _param_keys_csv(),
        params.first_param_event_id().alias(EVENT_ID_KEY),
        params.keyed_session_id().alias(SESSION_ID_KEY),
    )


REPAIR_PARAM_ORDER_SQL = with_shared_ctes("""
    WITH located AS (
        SELECT *, range(1, params_count + 1) AS places,
            [i FOR p, i IN event_params IF p.key = 'event_id' AND p.value.int_value IS NOT NULL][:1] AS front,
            [i FOR p, i IN event_params IF p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL][-1:] AS back
        FROM logged
    ), reordered AS (
        SELECT *, front || [i FOR i IN places IF NOT list_contains(front || back, i)] || back AS new_places FROM located
    )
    SELECT event_timestamp, received_at, user_pseudo_id, event_name, coalesce(new_places <> places, false) AS moved,
        array_to_string([coalesce(event_params[i].key, '') FOR i IN new_places], ',') AS param_keys,
        event_params[front[1]].value.int_value AS event_id, session_id AS ga_session_id
    FROM reordered
""")


def dedupe_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated log, and return each event with its delivery count."""
    (table,) = scratch_table_names(spark, "distinct_events")
    deduplicated = curation.dedupe_event_log(
        spark, DataFolder(spark, data_dir).log_source, table
    )
    return deduplicated.select(*event_summary_columns(), "received_at", "deliveries")


DEDUPE_EVENT_LOG_SQL = with_shared_ctes(f"""
    SELECT {_OUTLINE}, min(received_at) AS received_at, count(*) AS deliveries
    FROM logged GROUP BY {_OUTLINE}, app_info, event_params
""")


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users, and summarize each sampled user's activity."""
    (table,) = scratch_table_names(spark, "sampled_log")
    sample = curation.publish_user_sample(
        spark, DataFolder(spark, data_dir).log_source, table
    )
    active_days = F.count_distinct(local_date(TIME))
    return sample.groupBy(USER).agg(
        F.count("*").alias("events"), active_days.alias("active_days")
    )

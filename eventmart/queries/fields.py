"""Row-level views of individual derived fields and their inputs, for debugging unexpected metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, USER
from eventmart.functions import dates, params
from eventmart.operators.events import flatten_params
from eventmart.operators.marts import version_join_key
from eventmart.queries.common import (
    load_events_with_undated,
    load_events,
    load_log,
    with_shared_ctes,
)


def _select_log_fields(
    spark: SparkSession, data_dir: str, **fields: Column
) -> DataFrame:
    return load_log(spark, data_dir).select(
        TIME, USER, *(field.alias(name) for name, field in fields.items())
    )


def _select_log_fields_sql(fields: str) -> str:
    return with_shared_ctes(
        f"SELECT event_timestamp, user_pseudo_id, {fields} FROM logged"
    )


def local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's local date."""
    return _select_log_fields(spark, data_dir, event_date=dates.local_date(TIME))


LOCAL_DATE_SQL = _select_log_fields_sql("event_date")


def local_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's local calendar year."""
    return _select_log_fields(
        spark, data_dir, year=dates.calendar_year(dates.local_date(TIME))
    )


LOCAL_YEAR_SQL = _select_log_fields_sql("year(event_date) AS year")


def local_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's local month."""
    return _select_log_fields(
        spark, data_dir, month=dates.calendar_month(dates.local_date(TIME))
    )


LOCAL_MONTH_SQL = _select_log_fields_sql("month(event_date) AS month")


def sunday_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's week of the year, with weeks starting on Sunday."""
    return _select_log_fields(
        spark, data_dir, week=dates.sunday_week_of_year(dates.local_date(TIME))
    )


SUNDAY_WEEK_SQL = _select_log_fields_sql("strftime(event_date, '%U')::BIGINT AS week")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's local day of the week (Sunday = 1)."""
    return _select_log_fields(
        spark, data_dir, week_num=dates.day_of_week(dates.local_date(TIME))
    )


DAY_OF_WEEK_SQL = _select_log_fields_sql("dayofweek(event_date) + 1 AS week_num")


def local_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's arrival time as a local load timestamp, for comparison with a mart's ``loaded_at``."""
    return _select_log_fields(
        spark, data_dir, loaded_at=dates.local_load_time(now=F.col("received_at"))
    )


LOCAL_ARRIVAL_TIME_SQL = _select_log_fields_sql(
    "timezone('Asia/Seoul', received_at) AS loaded_at"
)


def first_param_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's event id from its first parameter."""
    return _select_log_fields(spark, data_dir, event_id=params.first_param_event_id())


FIRST_PARAM_EVENT_ID_SQL = _select_log_fields_sql("event_id")


def last_param_session_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's session id from its last parameter, regardless of that parameter's key."""
    return _select_log_fields(
        spark, data_dir, ga_session_id=params.last_param_session_id()
    )


LAST_PARAM_SESSION_ID_SQL = _select_log_fields_sql(
    "event_params[-1].value.int_value AS ga_session_id"
)


def leading_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first three parameter keys, padded with nulls if there are fewer."""
    return _select_log_fields(
        spark,
        data_dir,
        **{f"key_{i + 1}": F.get(params.param_keys(), i) for i in range(3)},
    )


LEADING_PARAM_KEYS_SQL = _select_log_fields_sql(
    "event_params[1].key AS key_1, event_params[2].key AS key_2, event_params[3].key AS key_3"
)


def params_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parameter count."""
    return _select_log_fields(spark, data_dir, params_count=params.params_count())


PARAMS_COUNT_SQL = _select_log_fields_sql("params_count")


def quality_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's version join key for quality metrics, which is an empty string for web events."""
    return load_events(spark, data_dir).select(
        TIME, "platform", "version", version_join_key().alias("quality_version")
    )


QUALITY_VERSIONS_SQL = with_shared_ctes("""
    SELECT event_timestamp, platform, version, CASE WHEN platform = 'Web' THEN '' ELSE version END AS quality_version
    FROM dated
""")


def param_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parameter's value as a string."""
    return flatten_params(load_events_with_undated(spark, data_dir)).select(
        TIME, USER, "key", "value"
    )


PARAM_VALUE_TEXT_SQL = with_shared_ctes("""
    SELECT event_timestamp, user_pseudo_id, key, value FROM flat
""")


def best_known_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's event timestamp, falling back to ``received_at`` if it is null."""
    return _select_log_fields(
        spark, data_dir, best_known_time=F.coalesce(TIME, "received_at")
    )


BEST_KNOWN_TIME_SQL = _select_log_fields_sql(
    "coalesce(event_timestamp, received_at) AS best_known_time"
)


def integers_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each integer parameter value alongside its string representation."""
    int_params = flatten_params(load_events_with_undated(spark, data_dir)).filter(
        F.col("int_value").isNotNull()
    )
    return int_params.select(
        DAY, "key", "int_value", F.col("int_value").cast("string").alias("digits")
    )


INTEGERS_AS_TEXT_SQL = with_shared_ctes("""
    SELECT event_date, key, int_value, int_value::VARCHAR AS digits
    FROM flat WHERE int_value IS NOT NULL
""")

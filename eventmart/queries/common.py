"""Data loaders and SQL definitions shared by the reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import TIME, USER
from eventmart.functions.params import params_count
from eventmart.operators.events import get_dated_events, with_date_and_version
from eventmart.operators.quality import CatalogRules
from eventmart.sources.readers import DataFolder
from eventmart.sources.scratch import create_scratch_database

# Default date for single-day reports.
DEFAULT_DAY = date(2024, 1, 15)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).log()


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_dated_events(load_log(spark, data_dir))


def load_events_with_undated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events like :func:`load_events`, but include rows with a null timestamp."""
    return with_date_and_version(load_log(spark, data_dir))


def load_catalog_rules(spark: SparkSession, data_dir: str) -> CatalogRules:
    return CatalogRules(DataFolder(spark, data_dir).catalog())


def event_summary_columns() -> list[Column]:
    """Return the flat columns that summarize a log row in reports."""
    base_columns = map(
        F.col, (TIME, "event_name", USER, "platform", "app_info.version")
    )
    return [*base_columns, params_count().alias("params_count")]


def scratch_table_names(spark: SparkSession, *names: str) -> list[str]:
    """Create a scratch database and return the given table names qualified with it."""
    database = create_scratch_database(spark)
    return [f"{database}.{name}" for name in names]


_SHARED_CTES = """
WITH logged AS (
    SELECT *,
        app_info.version AS version,
        timezone('Asia/Seoul', event_timestamp) AS wall_clock,
        wall_clock::DATE AS event_date,
        CASE WHEN event_params[1].key = 'event_id' THEN event_params[1].value.int_value END AS event_id,
        len(event_params) AS params_count,
        [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL]
            AS session_ids,
        session_ids[-1] AS session_id
    FROM user_event_log
), dated AS (
    FROM logged WHERE event_timestamp IS NOT NULL
), listed AS (
    SELECT *, length(params) - length(replace(params, ',', '')) + 2 AS expected FROM event_info
), compared AS (
    SELECT *,
        (SELECT count(*) FROM listed c WHERE c.event_id = l.event_id AND c.expected <> l.params_count) AS mismatches
    FROM logged l
), judged AS (
    SELECT *, event_id IS NULL OR mismatches > 0 AS is_wrong FROM compared
), flat AS (
    SELECT *, p.key AS key, p.value.string_value AS string_value, p.value.int_value AS int_value,
        coalesce(p.value.string_value, p.value.int_value::VARCHAR) AS value
    FROM (SELECT * EXCLUDE (event_params), unnest(event_params) AS p FROM logged)
), mentions AS (
    FROM flat WHERE key = 'ga_session_id' AND event_date IS NOT NULL
), user_days AS (
    SELECT DISTINCT user_pseudo_id, event_date FROM dated WHERE user_pseudo_id IS NOT NULL
), in_session AS (
    FROM dated WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
)
"""


def with_shared_ctes(query: str) -> str:
    """Wrap ``query`` in a DuckDB statement that defines the shared log and catalog CTEs."""
    return f"{_SHARED_CTES}SELECT * FROM ({query})"

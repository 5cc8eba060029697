"""Row-level event log transformations: date derivation, enrichment, flattening, widening, repair and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import (
    DAY,
    EVENT_ID_KEY,
    SESSION_ID_KEY,
    TIME,
    TIME_ZONE,
    USER,
)
from eventmart.functions import params
from eventmart.functions.dates import (
    calendar_month,
    calendar_year,
    day_of_week,
    local_date,
    sunday_week_of_year,
)
from eventmart.functions.params import PARAMS
from eventmart.schemas import EVENT_DEDUP_KEYS

# Parameters promoted to top-level columns in the wide event table.
WIDE_INT_KEYS = (EVENT_ID_KEY, SESSION_ID_KEY, "content_id", "engagement_ms")
WIDE_TEXT_KEYS = ("page", "search_term")


def with_version(log: DataFrame) -> DataFrame:
    """Extract ``app_info.version`` into a top-level ``version`` column."""
    return log.withColumn("version", F.col("app_info.version"))


def with_date_and_version(log: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add ``version`` and ``event_date`` (in ``tz``) to every log row. The date is null if the timestamp is null."""
    return with_version(log).withColumn(DAY, local_date(TIME, tz))


def get_dated_events(log: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return the log rows that have a timestamp, adding ``event_date`` (in ``tz``) and ``version``.

    Operators that take an ``events`` argument expect this output.
    """
    return with_date_and_version(log.filter(F.col(TIME).isNotNull()), tz)


def enrich_events(events: DataFrame) -> DataFrame:
    """Enrich events with calendar fields, the ids from the first and last parameters, and the parameter count."""
    # Extract the ids in a separate projection directly above the scan so Spark can prune the other nested fields.
    with_ids = events.withColumns(
        {
            "event_id": params.first_param_event_id(),
            SESSION_ID_KEY: params.last_param_session_id(),
            "params_count": params.params_count(),
        }
    )
    return with_ids.select(
        calendar_year(DAY).alias("year"),
        calendar_month(DAY).alias("month"),
        DAY,
        TIME,
        sunday_week_of_year(DAY).alias("week"),
        day_of_week(DAY).alias("week_num"),
        "platform",
        "version",
        USER,
        "event_id",
        "event_name",
        SESSION_ID_KEY,
        "params_count",
    )


def flatten_params(events: DataFrame) -> DataFrame:
    """Explode to one row per parameter, adding its value as a string. Events without parameters are dropped."""
    projected = events.select(
        DAY,
        TIME,
        "platform",
        "version",
        USER,
        params.first_param_event_id().alias("event_id"),
        "event_name",
        params.params_count().alias("params_count"),
        PARAMS,
    )
    value = F.col("param.value")
    return (
        projected.withColumn("param", F.explode(PARAMS))
        .withColumns(
            {
                "key": F.col("param.key"),
                "value": params.param_value_text(value),
                "string_value": value["string_value"],
                "int_value": value["int_value"],
            }
        )
        .drop(PARAMS, "param")
    )


def explode_session_params(events: DataFrame) -> DataFrame:
    """Return one row per session parameter, at any position, with its integer value as ``session_id``."""
    return (
        explode_events_with_sessions(events)
        .filter("is_mention")
        .drop("is_event", "is_mention")
    )


def explode_events_with_sessions(
    events: DataFrame, candidates: Column | None = None
) -> DataFrame:
    """Explode events so that a single aggregation can count both the events and the sessions they reference.

    ``is_event`` is true on exactly one row per event. ``is_mention`` is true on one row per session parameter,
    whose integer value is ``session_id``. A well-formed event yields a single row with both flags set. Pass
    ``candidates`` to reuse session candidates that have already been extracted.
    """
    prepared = events.withColumn(
        "_candidates", params.session_candidates() if candidates is None else candidates
    )
    exploded = prepared.select(
        "*", F.posexplode_outer("_candidates").alias("_position", "_param")
    )
    is_event = F.zeroifnull("_position") == 0
    is_session_param = F.col("_param.key").eqNullSafe(SESSION_ID_KEY)
    return exploded.filter(is_event | is_session_param).select(
        *events.columns,
        is_event.alias("is_event"),
        is_session_param.alias("is_mention"),
        F.when(is_session_param, F.col("_param.int_value")).alias("session_id"),
    )


def build_wide_events(log: DataFrame) -> DataFrame:
    """Flatten each log row, extracting the common parameters into columns by key and counting the rest."""
    other_keys = params.param_keys()
    for key in (*WIDE_INT_KEYS, *WIDE_TEXT_KEYS):
        other_keys = F.array_remove(other_keys, key)
    return with_version(log).select(
        TIME,
        USER,
        "event_name",
        "platform",
        "version",
        *(params.last_int_param(key).alias(key) for key in WIDE_INT_KEYS),
        *(params.last_text_param(key).alias(key) for key in WIDE_TEXT_KEYS),
        F.coalesce(F.array_size(other_keys), F.lit(0))
        .cast("long")
        .alias("other_params"),
    )


def repair_param_order(log: DataFrame) -> DataFrame:
    """Move each parameter array's first valid event id to the front and its last valid session id to the end.

    No parameters are added, dropped or modified. The new ``moved`` column flags rows whose array was reordered.
    """
    with_positions = log.withColumns(
        {
            "_id_at": params.int_param_position(EVENT_ID_KEY),
            "_session_at": params.int_param_position(SESSION_ID_KEY, from_end=True),
        }
    )
    id_index = F.col("_id_at") - 1
    session_index = F.array_size(PARAMS) - F.col("_session_at")
    reordered = F.concat(
        F.filter(PARAMS, lambda _, index: index == id_index),
        F.filter(
            PARAMS, lambda _, index: (index != id_index) & (index != session_index)
        ),
        F.filter(PARAMS, lambda _, index: index == session_index),
    )
    moved = F.coalesce((F.col("_id_at") > 1) | (F.col("_session_at") > 1), F.lit(False))
    repaired = with_positions.withColumns(
        {PARAMS: F.when(moved, reordered).otherwise(F.col(PARAMS)), "moved": moved}
    )
    return repaired.drop("_id_at", "_session_at")


def distinct_events(log: DataFrame) -> DataFrame:
    """Return one full row per distinct event, with its earliest ``received_at`` and number of ``deliveries``."""
    return log.groupBy(*EVENT_DEDUP_KEYS).agg(
        F.min("received_at").alias("received_at"), F.count("*").alias("deliveries")
    )


def sample_users(log: DataFrame, fraction: float) -> DataFrame:
    """Return all rows for roughly ``fraction`` of the users, sampled deterministically by a hash of the user id."""
    return log.filter(F.col(USER).isNotNull() & (_unit_hash(USER) < fraction))


def _unit_hash(column: str) -> Column:
    """Hash a column to a value uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(2**53)

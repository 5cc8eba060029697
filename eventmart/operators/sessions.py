"""Time spans and metrics for sessions logged by the apps and sessions inferred from inactivity gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SESSION, TIME, TIME_ZONE, USER
from eventmart.functions.dates import (
    MICROSECOND,
    local_date,
    micros_between,
    seconds_between,
    add_duration,
    time_bucket,
)
from eventmart.functions.params import keyed_session_id
from eventmart.operators.events import explode_session_params
from eventmart.operators.joins import join_salted
from eventmart.operators.timeline import (
    TimeBucketer,
    assign_span_groups,
    with_running_total,
)
from eventmart.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
LENGTH_PERCENTILES = (50, 90, 99)


def with_session_id(events: DataFrame) -> DataFrame:
    """Filter to events with a user and add ``session_id``: the last integer session parameter, if any."""
    return events.filter(F.col(USER).isNotNull()).withColumn(
        "session_id", keyed_session_id()
    )


def session_events(events: DataFrame) -> DataFrame:
    """Return the events that belong to a logged session, identified by user and ``session_id``."""
    return with_session_id(events).filter(F.col("session_id").isNotNull())


def session_spans(events: DataFrame) -> DataFrame:
    """Return the start and end time of each logged session."""
    return session_events(events).groupBy(*SESSION).agg(*_span_bounds(TIME, TIME))


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per logged session with its time span, event count, and first and last event names."""
    named_event = F.when(F.col("event_name").isNotNull(), F.struct(TIME, "event_name"))
    daily = (
        session_events(events)
        .groupBy(*SESSION, DAY)
        .agg(
            *_span_bounds(TIME, TIME),
            F.count("*").alias("rows"),
            F.min(named_event).alias("first"),
            F.max(named_event).alias("last"),
        )
    )
    return daily.groupBy(*SESSION).agg(
        *_span_bounds("started_at", "ended_at"),
        seconds_between(F.min("started_at"), F.max("ended_at")).alias(
            "duration_seconds"
        ),
        F.sum("rows").alias("events"),
        F.count("*").alias("active_days"),
        F.min("first")["event_name"].alias("first_event_name"),
        F.max("last")["event_name"].alias("last_event_name"),
    )


def session_length_stats(events: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Compute the mean and exact percentiles of session length, and the bounce rate (length 0), by start date.

    Lengths are ranked in buckets 0.1% wide, so no single task sorts a whole day.
    """
    micros = F.col("micros")
    session_count = F.col("count")
    lengths = session_spans(events).select(
        local_date("started_at", tz).alias(DAY),
        micros_between("started_at", "ended_at").alias("micros"),
    )
    length_bucket = F.floor(F.log1p(micros) * 1000)
    cumulative = with_running_total(
        lengths.groupBy(DAY, "micros").count(), [DAY], "micros", length_bucket, "count"
    )

    def percentile(percent: int) -> Column:
        return (
            F.min(
                F.when(
                    F.col("running_total") * 100 >= F.col("grand_total") * percent,
                    micros,
                )
            )
            / 1e6
        )

    return cumulative.groupBy(DAY).agg(
        F.sum(session_count).alias("sessions"),
        (
            F.sum(micros.cast("double") * session_count) / F.sum(session_count) / 1e6
        ).alias("mean_seconds"),
        *(
            percentile(percent).alias(f"p{percent}_seconds")
            for percent in LENGTH_PERCENTILES
        ),
        (
            F.sum(F.when(micros == 0, session_count).otherwise(0))
            / F.sum(session_count)
        ).alias("bounce_rate"),
    )


def peak_concurrent_sessions(events: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Return each day's peak number of concurrent sessions and the first session start that reaches it."""
    # The end time is inclusive, so a session closes one microsecond later.
    start_delta = F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change"))
    end_delta = F.struct(
        add_duration("ended_at", MICROSECOND).alias("at"), F.lit(-1).alias("change")
    )
    deltas = (
        session_spans(events)
        .select(F.inline(F.array(start_delta, end_delta)))
        .groupBy("at")
        .agg(
            F.sum("change").alias("net_change"),
            F.count_if(F.col("change") == 1).alias("starts"),
        )
    )
    concurrency = with_running_total(
        deltas, [], "at", TimeBucketer(events).slot("at"), "net_change"
    )
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy(local_date("at", tz).alias(DAY))
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.max("running_total").alias("peak_sessions"),
            F.min(F.struct(-F.col("running_total"), "at"))["at"].alias("peak_at"),
        )
    )


def activity_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate each user's events into one span per ``gap``-sized time bucket; a span never crosses sessions."""
    buckets = events.filter(F.col(USER).isNotNull()).groupBy(
        USER, time_bucket(TIME, gap).alias("slot")
    )
    return buckets.agg(*_span_bounds(TIME, TIME), F.count("*").alias("events"))


def merge_session_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's spans that are at most ``gap`` apart into sessions, summing their ``events``."""
    span_groups = assign_span_groups(spans, [USER], gap).groupBy(USER, "run")
    return span_groups.agg(
        *_span_bounds("started_at", "ended_at"), F.sum("events").alias("events")
    ).drop("run")


def gap_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events on inactivity longer than ``gap``, and count the distinct logged ids in each session."""
    session_window = Window.partitionBy(USER, "run")
    buckets = assign_span_groups(activity_spans(events, gap), [USER], gap).select(
        "slot",
        USER,
        F.col("run").alias("session_number"),
        F.min("started_at").over(session_window).alias("started_at"),
        F.max("ended_at").over(session_window).alias("ended_at"),
        F.sum("events").over(session_window).alias("events"),
    )
    logged_ids = (
        explode_session_params(events)
        .select(USER, time_bucket(TIME, gap).alias("slot"), "session_id")
        .distinct()
    )
    return (
        buckets.join(logged_ids, [USER, "slot"], "left")
        .groupBy(*buckets.drop("slot").columns)
        .agg(F.count_distinct("session_id").alias("logged_session_ids"))
    )


def fill_session_ids(events: DataFrame, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Forward-fill events missing a session id from the user's latest event with one, at most ``max_gap`` earlier."""
    without_id = with_session_id(events).filter(F.col("session_id").isNull())
    row_id = F.monotonically_increasing_id().alias("row")
    events_to_fill = materialize(
        without_id.select(USER, TIME, "received_at", "event_name", row_id)
    )
    logged_ids = session_events(events).select(USER, TIME, "session_id")
    fill_values = (
        TimeBucketer(events)
        .count_as_of(events_to_fill.select(USER, TIME), logged_ids, [USER], by=[TIME])
        .select(
            USER,
            TIME,
            "latest.session_id",
            F.col(f"latest.{TIME}").alias("source_timestamp"),
        )
        .filter(F.col(TIME) <= add_duration("source_timestamp", max_gap))
    )
    return join_salted(events_to_fill, fill_values, [USER, TIME], ["row"], "left").drop(
        "row"
    )


def _span_bounds(start_column: str, end_column: str) -> list[Column]:
    return [
        F.min(start_column).alias("started_at"),
        F.max(end_column).alias("ended_at"),
    ]

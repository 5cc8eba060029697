"""Event arrival times at the collector, and the impact of late-arriving data and clock skew on daily metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, TIME_ZONE, USER
from eventmart.functions.dates import (
    MICROSECOND,
    local_date,
    local_time,
    micros_between,
    seconds_between,
)
from eventmart.functions.params import keyed_session_id
from eventmart.operators.joins import SALTS, join_salted
from eventmart.schemas import EVENT_BODY
from eventmart.sources.scratch import materialize

# Local time on the following day at which a day's marts are built.
DAILY_RUN_AT = timedelta(hours=7)

# An apparent arrival delay above this threshold is attributed to a device clock that is behind.
MAX_ARRIVAL_DELAY = timedelta(days=14)


def runs_missed(tz: str = TIME_ZONE, run_at: timedelta = DAILY_RUN_AT) -> Column:
    """Count the daily runs that started before the event arrived, beginning with the run for its event date."""
    latest_run_date = F.to_date(local_time("received_at", tz) - F.lit(run_at))
    return F.greatest(F.datediff(latest_run_date, DAY), F.lit(0)).cast("long")


def build_late_arrival_report(
    events: DataFrame, tz: str = TIME_ZONE, run_at: timedelta = DAILY_RUN_AT
) -> DataFrame:
    """Count the events and users that arrive too late for the next morning's run, per day and platform."""
    per_user = events.groupBy(DAY, "platform", USER).agg(
        F.count("*").alias("rows"),
        F.count_if(runs_missed(tz, run_at) > 0).alias("late"),
        F.count_if(F.col("received_at") < F.col(TIME)).alias("early"),
        F.max(seconds_between(TIME, "received_at")).alias("delay"),
    )
    return per_user.groupBy(DAY, "platform").agg(
        F.sum("rows").alias("events"),
        F.sum("late").alias("late_events"),
        F.sum("early").alias("early_events"),
        F.count(USER).alias("users"),
        F.count(F.when(F.col("late") == F.col("rows"), F.col(USER))).alias(
            "missed_users"
        ),
        F.max("delay").alias("max_delay_seconds"),
    )


def compute_arrival_completeness(
    events: DataFrame, tz: str = TIME_ZONE, run_at: timedelta = DAILY_RUN_AT
) -> DataFrame:
    """Compute per-platform completeness of a day that is rebuilt ``days_waited`` days after its scheduled run.

    ``events`` and ``user_days`` count what is first seen in that run; the two shares are cumulative. Events whose
    ``clock`` is behind do not count as late: they get a separate row with null ``days_waited`` and are excluded
    from the shares.
    """
    days_waited = F.when(~_exceeds_max_delay(), runs_missed(tz, run_at)).alias(
        "days_waited"
    )
    arrivals = events.groupBy("platform", DAY, USER, days_waited).count()
    arrivals = arrivals.withColumn(
        "clock", F.when(F.isnull("days_waited"), "behind").otherwise("sound")
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("platform", DAY, USER, "clock").orderBy("days_waited")
        )
        == 1
    )
    per_delay = (
        arrivals.withColumn("newcomer", F.when(is_first, F.col(USER)))
        .groupBy("platform", "clock", "days_waited")
        .agg(F.sum("count").alias("events"), F.count("newcomer").alias("user_days"))
    )
    window = Window.partitionBy("platform", "clock")

    def running_share(column: str) -> Column:
        share = F.try_divide(
            F.sum(column).over(window.orderBy("days_waited")),
            F.sum(column).over(window),
        )
        return F.when(F.col("clock") == "sound", share)

    return per_delay.withColumns(
        {
            "event_share": running_share("events"),
            "user_share": running_share("user_days"),
        }
    )


def build_clock_skew_report(events: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Count each day's events from fast, slow or reset clocks, and the users who have only such events.

    A clock counts as fast only if the event date is after the arrival date. ``is_phantom`` flags days with only
    clock-skewed events: the marts contain rows for them although there was no real activity.
    """
    clock_state = (
        F.when(F.col(DAY) > local_date("received_at", tz), "fast")
        .when(~_exceeds_max_delay(), "sound")
        .when(F.year(DAY) <= 1970, "reset")
        .otherwise("slow")
    )
    count_columns = {
        state: f"{state}_events" for state in ("sound", "fast", "slow", "reset")
    }
    per_user = (
        events.withColumn("clock", clock_state)
        .groupBy(DAY, USER)
        .agg(
            *(
                F.count_if(F.col("clock") == state).alias(name)
                for state, name in count_columns.items()
            )
        )
    )
    return per_user.groupBy(DAY).agg(
        *(F.sum(name).alias(name) for name in count_columns.values()),
        F.count(USER).alias("users"),
        F.count(F.when(F.col("sound_events") == 0, F.col(USER))).alias(
            "doubtful_users"
        ),
        (F.sum("sound_events") == 0).alias("is_phantom"),
    )


def correct_clock_skew(
    log: DataFrame, max_delay: timedelta = MAX_ARRIVAL_DELAY
) -> DataFrame:
    """Correct timestamps for clock skew, adding each row's ``original_timestamp`` and ``clock`` state.

    Events with the same user and session share a clock; any other event shares one only with its duplicates. A
    clock's offset is its minimum arrival delay. The clock is ``fast`` if the offset is negative and ``slow`` if it
    exceeds ``max_delay``. In both cases the offset is added, which preserves the intervals between its events.
    """
    session_id = F.nullif(keyed_session_id(), F.lit(0))
    event_hash = F.sha2(
        F.to_json(F.struct(F.unix_micros(TIME), *EVENT_BODY.names)), 256
    )
    clock_id = F.when(
        F.isnotnull(TIME),
        F.coalesce(F.concat(session_id.cast("string"), F.lit(":"), USER), event_hash),
    )
    keyed_log = log.withColumn("clock_id", clock_id)
    offset = F.col("offset")
    clock_stats = keyed_log.groupBy("clock_id").agg(
        F.min(micros_between(TIME, "received_at")).alias("offset"),
        F.count("*").alias("count"),
    )
    needs_correction = ~offset.between(0, max_delay // MICROSECOND)
    # A single pass over the log finds both the clocks to correct and the hot keys to salt in the join.
    flagged_clocks = materialize(
        clock_stats.filter(needs_correction | (F.col("count") > SALTS))
    )
    corrections = flagged_clocks.filter(needs_correction).drop("count")
    state = (
        F.when(F.isnull(TIME), "undated")
        .when(offset.isNull(), "sound")
        .when(offset < 0, "fast")
        .otherwise("slow")
    )
    corrected_time = F.timestamp_micros(F.unix_micros(TIME) + F.zeroifnull(offset))
    joined = join_salted(
        keyed_log,
        corrections,
        ["clock_id"],
        [TIME, "received_at"],
        "left",
        key_counts=flagged_clocks,
    )
    updated_columns = {
        TIME: corrected_time,
        "original_timestamp": F.col(TIME),
        "clock": state,
    }
    return joined.withColumns(updated_columns).drop("clock_id", "offset")


def _exceeds_max_delay() -> Column:
    return micros_between(TIME, "received_at") > MAX_ARRIVAL_DELAY // MICROSECOND

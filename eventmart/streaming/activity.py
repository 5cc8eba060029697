"""Streaming aggregations of hourly activity and daily new users."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.conventions import DAY, SESSION, TIME, TIME_ZONE, USER
from eventmart.functions.dates import start_of_local_hour
from eventmart.operators.events import get_dated_events, explode_events_with_sessions
from eventmart.operators.grouping import group_by_each
from eventmart.operators.joins import bloom_semi_join
from eventmart.operators.retention import first_event_sort_key, first_events
from eventmart.sources.tables import Table
from eventmart.sources.upserts import IS_DELETED, last_changed_days, upsert_once
from eventmart.streaming.members import DistinctCounts
from eventmart.streaming.runner import start_foreach_batch

_HOURLY_KEYS = (DAY, "hour_start", "platform")


def stream_active_users(
    log: DataFrame,
    hourly: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    tz: str = TIME_ZONE,
) -> StreamingQuery:
    """Maintain exact event, user and session counts per platform and local hour in the ``hourly`` table.

    Users and sessions that have already been counted are tracked in the ``<hourly>_members`` table.
    """

    def build_members(batch_df: DataFrame) -> DataFrame:
        exploded_df = explode_events_with_sessions(
            get_dated_events(batch_df, tz).withColumn(
                "hour_start", start_of_local_hour(TIME, tz)
            )
        )
        grouping_sets = {
            "hour": _HOURLY_KEYS,
            "user": (*_HOURLY_KEYS, USER),
            "session": (*_HOURLY_KEYS, *SESSION),
        }
        return group_by_each(
            exploded_df, grouping_sets, F.count_if("is_event").alias("events")
        )

    counts = DistinctCounts(
        hourly,
        build_members(log),
        _hourly_counts,
        _HOURLY_KEYS,
        totals="hour",
        measures=["events"],
    )
    return start_foreach_batch(
        log, build_members, counts.add, checkpoint, interval, upserted=counts.table
    )


def _hourly_counts(members: DataFrame) -> DataFrame:
    grouping = F.col("grouping")
    return members.groupBy(*_HOURLY_KEYS).agg(
        F.sum(F.when(grouping == "hour", F.col("events"))).alias("events"),
        F.count(F.when(grouping == "user", F.col(USER))).alias("active_users"),
        F.count("session_id").alias("sessions"),
    )


def stream_new_users(
    log: DataFrame,
    firsts: str,
    new_users: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    tz: str = TIME_ZONE,
) -> StreamingQuery:
    """Maintain each user's first event in ``firsts`` and new user counts per date and platform in ``new_users``.

    The ``firsts`` table is partitioned by date and serves as the stream's state. Existing users cause no writes
    unless a late event predates their stored first event. Each batch scans the stored users once, shuffles
    few users beyond those in the batch, and recomputes counts only for the affected dates.
    """
    events_df = log.select(USER, TIME, "platform")
    first_events_table = Table(
        log.sparkSession, firsts, first_events(events_df, tz).schema, "first_date"
    )
    counts_table = Table(
        log.sparkSession, new_users, _new_user_counts(first_events_table.read()).schema
    )

    def write_batch(arrived: DataFrame, batch_id: str) -> None:
        upsert_once(
            first_events_table, [USER], batch_id, partial(_first_event_changes, arrived)
        )
        changed_dates = last_changed_days(first_events_table)
        unchanged_df = counts_table.read().filter(~changed_dates.include("first_date"))
        counts_table.overwrite(
            unchanged_df.union(_new_user_counts(first_events_table.read(changed_dates)))
        )

    return start_foreach_batch(
        events_df,
        partial(first_events, tz=tz),
        write_batch,
        checkpoint,
        interval,
        upserted=first_events_table,
    )


def _first_event_changes(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a change set that inserts new or earlier first events and deletes the rows they supersede."""

    def build_candidates(firsts: DataFrame, side: str, is_deleted: bool) -> DataFrame:
        change = F.struct(*firsts.columns, F.lit(is_deleted).alias(IS_DELETED))
        return firsts.select(
            USER, first_event_sort_key().alias(f"{side}_order"), change.alias(side)
        )

    existing_df = bloom_semi_join(stored, arrived, [USER])
    joined_df = build_candidates(arrived, "new", False).join(
        build_candidates(existing_df, "old", True), USER, "left"
    )
    changed_df = joined_df.filter(
        F.col("old").isNull() | (F.col("new_order") < F.col("old_order"))
    )
    return changed_df.select(F.inline(F.array_compact(F.array("new", "old"))))


def _new_user_counts(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy("first_date", "platform").agg(F.count("*").alias("new_users"))

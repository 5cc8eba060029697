"""Streaming sessionization based on an inactivity gap.

Spark's built-in session windows require a watermark, which would drop late events, and process each user in
a single task. Here the sessions table serves as the stream's state: each batch is aggregated into activity
spans, which are merged with nearby stored sessions.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.conventions import TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date, add_duration
from eventmart.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    merge_session_spans,
)
from eventmart.schemas import DATE, TIMESTAMP, LONG, STRING, build_struct
from eventmart.sources.days import DateRange
from eventmart.sources.tables import Table
from eventmart.sources.upserts import build_replacement_changes, upsert_once
from eventmart.streaming.runner import start_foreach_batch

STORED_SESSIONS = build_struct(
    user_pseudo_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    events=LONG,
    filed_under=DATE,
)

# Sessions are partitioned by start date, so a batch only needs to read the partitions around its event
# dates. The few sessions longer than this threshold go in a sentinel partition that every batch reads.
LONG_SESSION_THRESHOLD = timedelta(hours=12)
LONG_SESSIONS_PARTITION = date.max


def stream_gap_sessions(
    log: DataFrame,
    sessions: str,
    checkpoint: str,
    *,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
    tz: str = TIME_ZONE,
) -> StreamingQuery:
    """Maintain each user's sessions in the ``sessions`` table; a late event can extend a session or merge two."""
    table = Table(log.sparkSession, sessions, STORED_SESSIONS, "filed_under")

    def write_batch(spans: DataFrame, batch_id: str) -> None:
        upsert_once(
            table,
            [USER, "started_at"],
            batch_id,
            partial(_session_merge_changes, spans.drop("slot"), gap=gap, tz=tz),
        )

    events_df = log.select(USER, TIME).dropna()
    return start_foreach_batch(
        events_df,
        partial(activity_spans, gap=gap),
        write_batch,
        checkpoint,
        interval,
        upserted=table,
    )


def _session_merge_changes(
    spans: DataFrame, stored: DataFrame, gap: timedelta, tz: str
) -> DataFrame:
    """Merge ``spans`` with nearby stored sessions and return the change set that replaces those sessions."""
    lookup_start = add_duration("started_at", -(gap + LONG_SESSION_THRESHOLD))
    lookup_end = add_duration("ended_at", gap)
    lookup_dates = F.array_append(
        F.sequence(local_date(lookup_start, tz), local_date(lookup_end, tz)),
        LONG_SESSIONS_PARTITION,
    )
    lookup_keys_df = spans.select(USER, F.explode(lookup_dates).alias("filed_under"))
    pruned_df = stored.filter(
        DateRange.found_in(lookup_keys_df, "filed_under").include("filed_under")
    )
    candidates_df = pruned_df.join(lookup_keys_df, [USER, "filed_under"], "semi")

    merged_df = merge_session_spans(
        spans.unionByName(candidates_df.drop("filed_under")), gap
    )
    is_long_session = F.col("ended_at") > add_duration(
        "started_at", LONG_SESSION_THRESHOLD
    )
    partition_date = F.when(is_long_session, LONG_SESSIONS_PARTITION).otherwise(
        local_date("started_at", tz)
    )
    return build_replacement_changes(
        candidates_df, merged_df.withColumn("filed_under", partition_date)
    )

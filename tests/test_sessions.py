"""Tests for session operators, covering boundary conditions and settings the reports do not use."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from eventmart.operators.journeys import session_funnel
from eventmart.operators.sessions import (
    fill_session_ids,
    gap_sessions,
    peak_concurrent_sessions,
)
from tests.builders import event, make_events_df, collect_dicts, seoul, session_param

START = seoul("2024-01-01 23:50")
TICK = timedelta(microseconds=1)


def test_session_splits_only_when_gap_exceeds_timeout(spark):
    timeout = timedelta(minutes=7)
    log = [
        event(ts)
        for ts in (
            START,
            START + timeout,
            START + 2 * timeout,
            START + 3 * timeout + TICK,
        )
    ]
    sessions_df = gap_sessions(make_events_df(spark, log), timeout).select(
        "session_number", "events", "logged_session_ids"
    )
    assert sorted(sessions_df.collect()) == [(1, 3, 0), (2, 1, 0)]


def test_missing_session_id_is_forward_filled_up_to_30_minutes_without_chaining(spark):
    lookback = timedelta(minutes=30)
    events_with_id = [
        event(START, params=[session_param(session_id)]) for session_id in (7, 9)
    ]
    events_without_id = [
        event(ts)
        for ts in (START - TICK, START, START + lookback, START + lookback + TICK)
    ]
    filled_rows = collect_dicts(
        fill_session_ids(
            make_events_df(spark, events_with_id + events_without_id)
        ).orderBy("event_timestamp")
    )
    assert [row["session_id"] for row in filled_rows] == [None, 9, 9, None]


def test_peak_concurrency_treats_session_end_as_inclusive(spark):
    boundary = START + timedelta(days=2)
    timestamps_by_session = {
        1: (START, boundary),
        2: (boundary,),
        3: (boundary + TICK,),
    }
    log = [
        event(ts, params=[session_param(session_id)])
        for session_id, timestamps in timestamps_by_session.items()
        for ts in timestamps
    ]
    peaks = collect_dicts(
        peak_concurrent_sessions(make_events_df(spark, log)).orderBy("event_date")
    )
    assert [(row["peak_sessions"], row["peak_at"]) for row in peaks] == [
        (1, START),
        (2, boundary),
    ]


def test_funnel_with_repeated_step_matches_reference_implementation(spark):
    rng = Random(2)
    steps = ["a", "b", "a", "a", "c"]
    events_by_session = defaultdict(list)
    for _ in range(1_500):
        events_by_session[rng.randrange(100)].append(
            (START - timedelta(minutes=rng.randrange(20)), rng.choice("abcd"))
        )

    expected_counts = Counter()
    for events in events_by_session.values():
        depth, last_step_ts = 0, None
        for ts, name in sorted(events):
            if steps[depth : depth + 1] == [name] and ts != last_step_ts:
                depth, last_step_ts = depth + 1, ts
                expected_counts[depth] += 1

    log = [
        event(ts, name=name, params=[session_param(session_id)])
        for session_id, events in events_by_session.items()
        for ts, name in events
    ]
    assert (
        dict(
            session_funnel(make_events_df(spark, log), steps)
            .select("step", "sessions")
            .collect()
        )
        == expected_counts
    )

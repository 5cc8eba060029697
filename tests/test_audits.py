"""Test the parameter drift, late arrival and clock skew reports against hand-computed results."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.arrivals import (
    compute_arrival_completeness,
    correct_clock_skew,
    build_clock_skew_report,
)
from eventmart.operators.attribution import attribute_revenue
from eventmart.operators.audits import detect_param_drift
from eventmart.sources.readers import DataFolder
from tests.builders import (
    row_multiset,
    event,
    event_id,
    make_events_df,
    make_df,
    param,
    seoul,
    session_param,
    tuple_multiset,
)
from tests.costs import recorded_stages

NOON = seoul("2024-01-01 12:00")


def test_param_drift_reports_every_added_and_dropped_key(spark):
    days_by_key = {
        "comes_and_goes": range(20, 35),
        "goes_and_returns": [*range(25), *range(35, 60)],
        "steady": range(60),
        "hiccup": [*range(30), *range(31, 60)],
    }
    log_rows = [
        event(
            NOON + timedelta(day),
            params=[
                event_id(1),
                *(param(key) for key in days_by_key if day in days_by_key[key]),
            ],
        )
        for day in range(60)
        for _ in range(4)
    ]
    changes = detect_param_drift(make_df(spark, log_rows)).collect()
    assert sorted(
        (row.param_key, (row.changed_on - date(2024, 1, 1)).days, row.change)
        for row in changes
    ) == [
        ("comes_and_goes", 20, "added"),
        ("comes_and_goes", 35, "dropped"),
        ("goes_and_returns", 25, "dropped"),
        ("goes_and_returns", 35, "added"),
    ]


def test_clock_skew_report_flags_fast_clock_only_across_midnight(spark):
    log_rows = [
        event(NOON + timedelta(minutes=2), "at_noon", received=NOON),
        event(
            seoul("2024-01-02 00:01"), "at_midnight", received=seoul("2024-01-01 23:59")
        ),
    ]
    report_df = build_clock_skew_report(make_events_df(spark, log_rows)).select(
        "event_date", "fast_events", "doubtful_users", "is_phantom"
    )
    assert tuple_multiset(report_df) == Counter(
        [(date(2024, 1, 1), 0, 0, False), (date(2024, 1, 2), 1, 1, True)]
    )


def test_arrival_completeness_does_not_count_slow_clock_as_late(spark):
    log_rows = [event(NOON, f"u{i}") for i in range(3)]
    log_rows += [
        event(NOON, "late", received=NOON + timedelta(2)),
        event(NOON - timedelta(365), "slow", received=NOON),
    ]
    completeness_df = compute_arrival_completeness(
        make_events_df(spark, log_rows)
    ).select("clock", "days_waited", "events", "event_share")
    assert tuple_multiset(completeness_df) == Counter(
        [("sound", 0, 3, 0.75), ("sound", 2, 1, 1.0), ("behind", None, 1, None)]
    )


def test_clock_skew_correction_preserves_gaps_and_is_idempotent(spark, messy_feeds):
    year = timedelta(365)
    minute = timedelta(minutes=1)
    timestamps = [(NOON - year, NOON), (NOON - year + minute, NOON + 3 * minute)]
    slow_clock_rows = [
        event(event_ts, "slow", params=[session_param(5)], received=received_at)
        for event_ts, received_at in timestamps
    ]
    corrected_df = correct_clock_skew(
        make_df(spark, [*slow_clock_rows, *messy_feeds["user_event_log"]])
    )
    slow_clock_df = corrected_df.filter("user_pseudo_id = 'slow'").select(
        "event_timestamp", "clock"
    )
    assert tuple_multiset(slow_clock_df) == Counter(
        [(NOON, "slow"), (NOON + minute, "slow")]
    )
    assert corrected_df.filter("event_timestamp > received_at").isEmpty()
    corrected_log_df = corrected_df.select(*schemas.EVENT_LOG.names)
    assert row_multiset(
        correct_clock_skew(corrected_log_df).select(*corrected_log_df.columns)
    ) == row_multiset(corrected_log_df)


def test_clock_skew_correction_scans_log_twice(spark, bulky_dir):
    with recorded_stages(spark) as stages:
        rows = row_multiset(correct_clock_skew(DataFolder(spark, bulky_dir).log()))
    assert rows.total() == 3000
    assert sum(stage.read_rows for stage in stages) == 2 * 3000


def test_clock_skew_correction_handles_null_timestamps_null_users_and_duplicates(spark):
    hour = timedelta(hours=1)
    log_rows = [event(None, "undated", params=[session_param(1)])] * 2
    for user_id, params in (
        (None, [session_param(1)]),
        ("zero", [session_param(0)]),
        ("bare", None),
        ("", [None, session_param(1)]),
    ):
        log_rows += [
            event(NOON, user_id, params=params, received=NOON + delay)
            for delay in (-hour, -hour, hour)
        ]
        log_rows += [event(NOON, user_id, params=params, name=None)]
    expected = Counter(
        {("undated", "view", "undated", None): 2, ("", None, "fast", NOON - hour): 1}
    )
    expected += {
        (user_id, "view", "fast", NOON - hour): 3
        for user_id in (None, "zero", "bare", "")
    }
    expected += {
        (user_id, None, "sound", NOON): 1 for user_id in (None, "zero", "bare")
    }
    corrected_df = correct_clock_skew(make_df(spark, log_rows))
    assert corrected_df.columns == [
        *schemas.EVENT_LOG.names,
        "original_timestamp",
        "clock",
    ]
    assert (
        tuple_multiset(
            corrected_df.select(
                "user_pseudo_id", "event_name", "clock", "event_timestamp"
            )
        )
        == expected
    )
    assert correct_clock_skew(make_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("stamped", "clock"),
    [(NOON, "sound"), (NOON + timedelta(1), "fast"), (None, "undated")],
)
def test_clock_skew_correction_distributes_hot_key_across_partitions(
    spark, settings, stamped, clock
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    replicated_df = spark.range(0, 8000, 1, 2).crossJoin(
        F.broadcast(make_df(spark, [event(stamped, params=[session_param(1)])]))
    )
    log_df = replicated_df.withColumn(
        "received_at", F.timestamp_add("SECOND", "id", F.lit(NOON))
    ).drop("id")
    partition_counts = (
        correct_clock_skew(log_df)
        .groupBy(F.spark_partition_id(), "clock")
        .count()
        .collect()
    )
    assert {row.clock for row in partition_counts} == {clock}
    assert sum(row["count"] for row in partition_counts) == 8000
    assert max(row["count"] for row in partition_counts) < 2000


def test_attributes_purchase_to_last_campaign_within_seven_days(spark):
    def make_push_open(event_ts, campaign, user_id="u1"):
        return event(
            event_ts,
            user_id,
            "iOS",
            params=[param("campaign", campaign)],
            name="push_open",
        )

    def make_purchase(event_ts, price, user_id="u1"):
        return event(
            event_ts, user_id, params=[param("price", number=price)], name="purchase"
        )

    week = timedelta(hours=168)
    microsecond = timedelta(microseconds=1)
    log_rows = [
        make_push_open(NOON - microsecond, "older"),
        make_push_open(NOON, "b"),
        make_push_open(NOON, "a"),
        make_push_open(NOON + microsecond, None),
    ]
    log_rows += [
        make_push_open(NOON, "nobody's", None),
        make_purchase(NOON, None, None),
    ]
    log_rows += [make_purchase(NOON, 2**63 - 1)] * 2 + [
        make_purchase(NOON + microsecond, 1)
    ]
    log_rows += [
        make_purchase(NOON + week, -5),
        make_purchase(NOON + week + microsecond, 7),
    ]
    mart_df = attribute_revenue(make_df(spark, log_rows)).drop("platform")
    jan_1, jan_8 = date(2024, 1, 1), date(2024, 1, 8)
    assert tuple_multiset(mart_df) == Counter(
        [
            (jan_1, "a", 2, 0, 1, 2**63),
            (jan_1, None, 1, 1, 0, 0),
            (jan_8, "a", 1, 0, 1, -5),
            (jan_8, None, 1, 0, 1, 7),
        ]
    )

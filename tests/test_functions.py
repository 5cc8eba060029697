from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from eventmart.functions import dates, params
from eventmart.functions.ratios import wrong_log_percent, wrong_log_ratio
from tests.builders import (
    PAGE,
    event,
    event_id,
    make_df,
    param,
    collect_dicts,
    session_param,
    utc,
)

TIMESTAMPS = [
    utc("2023-05-13 14:59:59.999999"),
    utc("2023-05-13 15:00"),
    utc("1969-12-31 14:59:59.5"),
    # These two instants have the same local time in Los Angeles (DST fall-back).
    utc("2023-11-05 08:30"),
    utc("2023-11-05 09:30"),
]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"]
)
@pytest.mark.parametrize("tz", ["Asia/Seoul", "Asia/Kathmandu", "America/Los_Angeles"])
def test_local_fields_ignore_session_time_zone(spark, settings, session_zone, tz):
    settings({"spark.sql.session.timeZone": session_zone})
    ts_col = F.col("event_timestamp")
    fields_df = make_df(spark, [event(instant) for instant in TIMESTAMPS]).select(
        dates.local_date(ts_col, tz).alias("day"),
        dates.local_time(ts_col, tz).alias("clock"),
        dates.local_hour(ts_col, tz).alias("hour"),
        F.unix_seconds(dates.start_of_local_hour(ts_col, tz)).alias("hour_start"),
        F.unix_seconds(
            dates.local_time_to_instant(dates.local_date(ts_col, tz), tz)
        ).alias("midnight"),
    )
    for instant, row in zip(TIMESTAMPS, collect_dicts(fields_df), strict=True):
        local_ts = instant.astimezone(ZoneInfo(tz))
        assert row == {
            "day": local_ts.date(),
            "clock": local_ts.replace(tzinfo=None),
            "hour": local_ts.hour,
            "hour_start": local_ts.replace(
                minute=0, second=0, microsecond=0
            ).timestamp(),
            "midnight": dates.local_midnight(local_ts.date(), tz).timestamp(),
        }


def test_weeks_start_on_sunday_across_full_calendar_cycle(spark):
    days_df = spark.range(28 * 366).select(
        F.date_add(F.lit(date(2000, 1, 1)), F.col("id").cast("int")).alias("day")
    )
    fields_df = days_df.select(
        "day",
        dates.sunday_week_of_year("day"),
        dates.day_of_week("day"),
        dates.week_start("day"),
    )
    for day, week, weekday, week_start in fields_df.collect():
        assert week == int(day.strftime("%U"))
        assert weekday == int(day.strftime("%w")) + 1
        assert week_start == day - timedelta(weekday - 1)


def test_get_target_date():
    assert dates.get_target_date("2024-03-01") == date(2024, 3, 1)
    assert dates.get_target_date(date(2024, 3, 1), lag_days=1) == date(2024, 2, 29)
    with pytest.raises(ValueError):
        dates.get_target_date("2024-02-30")


def test_load_time_uses_local_wall_clock(spark):
    load_times_df = spark.range(1).select(
        dates.local_load_time(), dates.local_load_time(now=utc("2024-01-15 22:00"))
    )
    current_ts, fixed_ts = load_times_df.first()
    assert fixed_ts == datetime(2024, 1, 16, 7)
    assert abs(
        current_ts - datetime.now(ZoneInfo("Asia/Seoul")).replace(tzinfo=None)
    ) < timedelta(minutes=5)


def test_extracts_ids_by_position_and_by_key(spark):
    cases = [
        ([event_id(1), PAGE, session_param(100)], (1, 100, 100, 3)),
        ([PAGE, event_id(1)], (None, 1, None, 2)),
        (
            [session_param(1), session_param(2), session_param(None), None],
            (None, None, 2, 4),
        ),
        (
            [param("event_id", "1"), param("ga_session_id ", number=5)],
            (None, 5, None, 2),
        ),
        ([], (None, None, None, 0)),
        (None, (None, None, None, None)),
    ]
    extracted_df = make_df(
        spark, [event(None, params=event_params) for event_params, _ in cases]
    ).select(
        params.first_param_event_id(),
        params.last_param_session_id(),
        params.keyed_session_id(),
        params.params_count(),
        params.last_int_param("ga_session_id"),
    )
    assert extracted_df.collect() == [(*expected, expected[2]) for _, expected in cases]


def test_param_value_text_prefers_string_value_even_if_empty(spark):
    event_params = [
        param("k", "x", 1),
        param("k", None, -1),
        param("k", "", 1),
        param("k"),
    ]
    exploded_df = make_df(spark, [event(None, params=event_params)]).select(
        F.inline("event_params")
    )
    assert [
        text
        for (text,) in exploded_df.select(
            params.param_value_text(F.col("value"))
        ).collect()
    ] == ["x", "-1", "", None]


def test_expected_param_count_is_entries_plus_one(spark):
    param_lists_df = spark.createDataFrame(
        [("",), ("a",), ("a,",), ("a, b",), (None,)], "params string"
    )
    assert [
        count
        for (count,) in param_lists_df.select(params.expected_param_count()).collect()
    ] == [2, 2, 3, 3, None]


def test_ratio_rounds_half_up_and_percent_scales_rounded_ratio(spark):
    total_count = F.col("id")
    fractions_df = spark.range(1, 201).withColumn(
        "wrong", F.explode(F.sequence(F.lit(0), total_count))
    )
    wrong_count = F.col("wrong")
    for row in fractions_df.select(
        "*",
        wrong_log_ratio(wrong_count, total_count),
        wrong_log_percent(wrong_count, total_count),
    ).collect():
        expected = float(
            (Decimal(row[1]) / row[0]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert row[2:] == (expected, expected * 100)

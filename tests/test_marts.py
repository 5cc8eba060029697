"""Tests for the mart jobs against manually calculated expected rows."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from eventmart import schemas
from eventmart.operators.quality import CatalogRules, log_quality
from eventmart.plans import marts
from eventmart.plans.ingest import store_log_by_day
from eventmart.sources.days import DateRange
from eventmart.sources.tables import Table, TableMismatchError
from tests.builders import (
    PAGE,
    SEOUL,
    row_multiset,
    event,
    event_id,
    make_events_df,
    make_df,
    catalog_row,
    param,
    collect_dicts,
    seoul,
    session_param,
    tuple_multiset,
    utc,
    write_rows,
)

CATALOG = [
    catalog_row(1, "event_id,page"),
    catalog_row(2, "event_id"),
    catalog_row(3, None),
]

LOG = [
    event(
        utc("2023-05-13 14:59:59"),
        "u1",
        "Android",
        "1.0",
        [event_id(1), PAGE, session_param(100)],
    ),
    event(
        utc("2023-05-13 15:00:00"),
        "u1",
        "Android",
        "1.0",
        [event_id(1), PAGE, session_param(100)],
    ),
    event(
        utc("2023-05-14 01:00:00"),
        "u1",
        "Android",
        "1.0",
        [event_id(1), session_param(101)],
    ),
    event(
        utc("2023-05-14 02:00:00"),
        "u2",
        "Android",
        "1.0",
        [PAGE, event_id(1), session_param(100)],
    ),
    event(
        utc("2023-05-14 03:00:00"),
        "u1",
        "iOS",
        "2.0",
        [event_id(9), session_param(101)],
    ),
    event(
        utc("2023-05-14 04:00:00"), "u3", "iOS", None, [event_id(2), session_param(300)]
    ),
    event(
        utc("2023-05-14 05:00:00"), "u4", "Web", None, [event_id(2), session_param(400)]
    ),
    event(utc("2023-05-14 06:00:00"), "u5", "Web", "w1", []),
    event(
        utc("2023-05-14 07:00:00"),
        None,
        "iOS",
        "2.0",
        [event_id(3), session_param(500), PAGE],
    ),
    event(
        utc("2023-05-14 08:00:00"), "u6", None, "1.0", [event_id(2), session_param(600)]
    ),
    event(utc("2023-05-14 15:00:00"), "u1", "Android", "1.0", [event_id(2), PAGE]),
    event(
        utc("2023-05-16 00:00:00"),
        "u1",
        "Android",
        "1.0",
        [event_id(2), session_param(102)],
    ),
]

SATURDAY, SUNDAY, MONDAY, TUESDAY = (date(2023, 5, day) for day in range(13, 17))

EXPECTED_MART = [
    (2023, 19, 5, SATURDAY, "Android", "1.0", 1, 1, 3, 0, 0.0, 0.0, 1, 1),
    (2023, 20, 5, SUNDAY, "Android", "1.0", 6, 2, 9, 4, 0.44, 44.0, 7, 7),
    (2023, 20, 5, SUNDAY, "iOS", "2.0", 6, 1, 6, 0, 0.0, 0.0, 7, 7),
    (2023, 20, 5, SUNDAY, "iOS", None, 6, 1, None, None, None, None, 7, 7),
    (2023, 20, 5, SUNDAY, "Web", None, 6, 1, 3, 0, 0.0, 0.0, 7, 7),
    (2023, 20, 5, SUNDAY, "Web", None, 6, 1, 3, 3, 1.0, 100.0, 7, 7),
    (2023, 20, 5, SUNDAY, "Web", "w1", 6, 1, 3, 0, 0.0, 0.0, 7, 7),
    (2023, 20, 5, SUNDAY, "Web", "w1", 6, 1, 3, 3, 1.0, 100.0, 7, 7),
    (2023, 20, 5, SUNDAY, None, "1.0", 6, 1, None, None, None, None, 7, 7),
    (None, None, 5, MONDAY, "Android", "1.0", 1, 1, 3, 0, 0.0, 0.0, None, None),
    (2023, 20, 5, TUESDAY, "Android", "1.0", 1, 1, 3, 0, 0.0, 0.0, 1, 1),
]


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes an event log and a catalog and returns their paths."""

    def write_inputs(log=LOG, catalog=CATALOG) -> tuple[str, str]:
        input_dir = tmp_path / str(len(list(tmp_path.iterdir())))
        return write_rows(input_dir / "log", log), write_rows(
            input_dir / "catalog", catalog, schemas.EVENT_CATALOG
        )

    return write_inputs


def rows_without_loaded_at(mart) -> Counter:
    return tuple_multiset(mart.select(*schemas.INDICATOR_MART.names).drop("loaded_at"))


def test_daily_runs_and_rerun_produce_expected_mart(spark, database, inputs):
    sources, mart = inputs(), f"{database}.mart"
    for day in (SATURDAY, SUNDAY, MONDAY, TUESDAY, SUNDAY):
        result_df = marts.run_indicator_mart(
            spark, str(day), *sources, mart, now=utc("2023-05-16 22:00")
        )
        assert tuple_multiset(result_df) == Counter(
            (*row, datetime(2023, 5, 17, 7)) for row in EXPECTED_MART if row[3] == day
        )
    assert result_df.schema == schemas.INDICATOR_MART
    assert rows_without_loaded_at(spark.table(mart)) == Counter(EXPECTED_MART)


def test_user_mart_loads_previous_day_and_derives_month_from_sessions(
    spark, database, inputs
):
    for day in (SUNDAY, MONDAY):
        result_df = marts.run_user_indicator_mart(
            spark, day + timedelta(1), *inputs(), f"{database}.mart"
        )
        expected = [
            (week and month, week, *rest)
            for _, week, month, *rest in EXPECTED_MART
            if rest[0] == day
        ]
        assert tuple_multiset(result_df.drop("loaded_at")) == Counter(expected)


def test_backfill_matches_daily_runs_for_partitioned_and_unpartitioned_logs(
    spark, database, inputs
):
    log_path, catalog_path = inputs()
    store_log_by_day(spark, log_path, f"{database}.log")
    mart_df = marts.backfill_indicator_mart(
        spark, f"{database}.log", catalog_path, f"{database}.mart", SUNDAY, MONDAY
    )
    assert rows_without_loaded_at(mart_df) == Counter(EXPECTED_MART[1:-1])
    assert rows_without_loaded_at(
        marts.backfill_indicator_mart(spark, log_path, catalog_path, f"{database}.mart")
    ) == Counter(EXPECTED_MART)


def test_days_without_events_are_cleared_only_when_explicitly_requested(
    spark, database, inputs
):
    mart = f"{database}.mart"
    truncated_sources = inputs(LOG[-1:])
    marts.backfill_indicator_mart(spark, *inputs(), mart)
    assert rows_without_loaded_at(
        marts.backfill_indicator_mart(spark, *truncated_sources, mart)
    ) == Counter(EXPECTED_MART)
    assert marts.run_indicator_mart(spark, SATURDAY, *truncated_sources, mart).isEmpty()
    assert rows_without_loaded_at(
        marts.backfill_indicator_mart(spark, *truncated_sources, mart, SUNDAY, SUNDAY)
    ) == Counter(EXPECTED_MART[-2:])


def test_empty_catalog_yields_null_quality_metrics_and_no_web_row_fanout(
    spark, database, inputs
):
    rows = collect_dicts(
        marts.backfill_indicator_mart(spark, *inputs(catalog=[]), f"{database}.mart")
    )
    assert len(rows) == 9
    assert {value for row in rows for name, value in row.items() if "log" in name} == {
        None
    }


def test_session_id_without_int_value_counts_zero_sessions(spark, database, inputs):
    log = [event(seoul("2024-01-01 12:00"), params=[param("ga_session_id", "17")])]
    row = marts.run_indicator_mart(
        spark, "2024-01-01", *inputs(log), f"{database}.mart"
    ).first()
    assert (row.year, row.week, row.daily_session_count, row.weekly_session_count) == (
        2024,
        0,
        0,
        0,
    )


def test_time_zone_determines_day_boundaries(spark, database, inputs):
    log_path, catalog_path = inputs()
    store_log_by_day(spark, log_path, f"{database}.log")
    row = marts.run_indicator_mart(
        spark, SATURDAY, f"{database}.log", catalog_path, f"{database}.mart", tz="UTC"
    ).first()
    assert row.log_count == 2 * len(CATALOG)


def test_user_mart_rejects_indicator_mart_table(spark, database, inputs):
    sources, mart = inputs(), f"{database}.mart"
    marts.run_indicator_mart(spark, SATURDAY, *sources, mart)
    with pytest.raises(TableMismatchError):
        marts.run_user_indicator_mart(spark, SUNDAY, *sources, mart)
    assert rows_without_loaded_at(spark.table(mart)) == Counter(EXPECTED_MART[:1])


def test_late_refresh_rebuilds_only_days_with_late_events(spark, database, inputs):
    cutoff = utc("2023-05-20 00:00")
    log = [
        {**row, "received_at": cutoff} if index in (3, 11) else row
        for index, row in enumerate(LOG)
    ]
    sources = inputs([*log, event(None, received=cutoff)])
    mart = f"{database}.mart"
    initial_df = marts.backfill_indicator_mart(
        spark, *sources, mart, received_before=cutoff
    )
    loaded_at_by_date = {
        row["event_date"]: row["loaded_at"] for row in collect_dicts(initial_df)
    }
    assert set(loaded_at_by_date) == {SATURDAY, SUNDAY, MONDAY}
    for _ in range(2):
        refreshed_df = marts.refresh_late_days(spark, *sources, mart, cutoff)
        assert rows_without_loaded_at(refreshed_df) == Counter(EXPECTED_MART)
    rewritten_dates = {
        row["event_date"]
        for row in collect_dicts(refreshed_df)
        if row["loaded_at"] != loaded_at_by_date.get(row["event_date"])
    }
    assert rewritten_dates == {SUNDAY, TUESDAY}


def test_audit_detects_missing_duplicated_and_orphaned_days(spark, database, inputs):
    mart = Table(spark, f"{database}.mart", schemas.INDICATOR_MART, "event_date")
    marts.backfill_indicator_mart(spark, *inputs(), mart.name)
    mart.delete_day(MONDAY)
    mart.append_rows(mart.read(DateRange.one(TUESDAY)))
    audit_df = marts.audit_indicator_mart(spark, *inputs(LOG[1:]), mart.name)
    assert sorted(audit_df.collect()) == [
        (SATURDAY, "orphaned", 1, 0, 1, None),
        (SUNDAY, "current", 8, 8, 6, 6),
        (MONDAY, "missing", 0, 1, None, 1),
        (TUESDAY, "outdated", 2, 1, 1, 1),
    ]


def test_single_day_segment_mart_computes_weekly_counts_over_full_week(
    spark, database, inputs
):
    sources, mart = inputs(), f"{database}.mart"
    tuesday_df = marts.run_segment_mart(spark, *sources, mart, TUESDAY, TUESDAY)
    assert tuesday_df.collect() == [(TUESDAY, "Android", "1.0", 1, 1, 1, 0, 0.0, 1, 8)]
    all_rows = row_multiset(marts.run_segment_mart(spark, *sources, mart))
    assert all_rows.total() == 9
    assert (
        row_multiset(marts.run_segment_mart(spark, *sources, mart, MONDAY, TUESDAY))
        == all_rows
    )


def test_log_counts_match_brute_force_cross_join(spark, messy_feeds):
    log = messy_feeds["user_event_log"]
    catalog = messy_feeds["event_info"]
    pair_counts, wrong_counts = Counter(), Counter()
    for row in (row for row in log if row["event_timestamp"]):
        day = row["event_timestamp"].astimezone(SEOUL).date()
        segment = (day, row["platform"], (row["app_info"] or {}).get("version"))
        first_param = (row["event_params"] or [None])[0] or {}
        event_id = (
            (first_param["value"] or {}).get("int_value")
            if first_param.get("key") == "event_id"
            else None
        )
        for entry in catalog:
            rule_applies = (
                event_id is not None
                and entry["event_id"] == event_id
                and entry["params"] is not None
            )
            param_count_mismatch = rule_applies and entry["params"].count(
                ","
            ) + 2 != len(row["event_params"])
            pair_counts[segment] += 1
            wrong_counts[segment] += event_id is None or param_count_mismatch
    rules = CatalogRules(make_df(spark, catalog, schemas.EVENT_CATALOG))
    quality_rows = log_quality(
        rules.pair_with_catalog(make_events_df(spark, log))
    ).collect()
    assert {row[:3]: row[3:5] for row in quality_rows} == {
        segment: (pair_counts[segment], wrong_counts[segment])
        for segment in pair_counts
    }

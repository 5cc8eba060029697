from datetime import date

import pytest

from eventmart import schemas
from eventmart.operators.lines import parse_lines
from eventmart.plans import ingest
from eventmart.sources.readers import DataFolder
from eventmart.sources.tables import Table, TableMismatchError
from tests.builders import EPOCH, row_multiset, make_df, collect_dicts, utc
from tests.faults import Stopped, stop_once

# Synthetic payloads, most intentionally invalid, mapped to their expected rejection reason (None if valid).
PAYLOADS = {
    '{"event_timestamp": 1}': None,
    ' {"sdk": [{}], "unfit": "x", "length": 1, "event_timestamp": -5, "event_params": [null, {}]}\n': None,
    '{"event_timestamp": 1, "event_params": [{"value": {"int_value": -9223372036854775808}}]}': None,
    None: "empty",
    " \t": "empty",
    "null": "not_an_object",
    '[{"event_timestamp": 1}]': "not_an_object",
    "<p>timed out</p>": "not_an_object",
    '{"event_timestamp": 1': "malformed_json",
    '{"event_timestamp": 1, "event_params": [': "malformed_json",
    '{"event_timestamp": 1} and more': "malformed_json",
    '{"event_timestamp": 1}{"event_timestamp": 2}': "malformed_json",
    '{"event_timestamp": 1},{"event_timestamp": 2}': "malformed_json",
    '{"event_timestamp": 1}]}': "malformed_json",
    "{'event_timestamp': 1}": "malformed_json",
    '{"event_timestamp": "1"}': "wrong_type",
    '{"event_timestamp": 1.5}': "wrong_type",
    '{"event_timestamp": 1, "app_info": ""}': "wrong_type",
    '{"event_timestamp": 1, "app_info": [{"version": "1"}]}': "wrong_type",
    '{"event_timestamp": 1, "event_params": {"key": "k"}}': "wrong_type",
    '{"event_timestamp": 1, "event_params": [[]]}': "wrong_type",
    '{"event_timestamp": 1, "event_params": [{"value": {"int_value": ""}}]}': "wrong_type",
    '{"event_timestamp": 1, "event_params": [{"value": {"int_value": 9223372036854775808}}]}': "wrong_type",
    "{}": "missing_timestamp",
    '{"Event_Timestamp": 1}': "missing_timestamp",
    '{"event_timestamp": 9223372036854775807}': "timestamp_out_of_range",
}


def make_lines_df(spark, payloads):
    rows = [
        {"line_id": line_id, "received_at": EPOCH, "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.EVENT_LINES)


def test_parse_lines_assigns_expected_rejection_reasons(spark):
    parsed_rows = collect_dicts(parse_lines(make_lines_df(spark, PAYLOADS)))
    assert (
        dict(zip(PAYLOADS, (row["reason"] for row in parsed_rows), strict=True))
        == PAYLOADS
    )
    assert all(
        (row["event_timestamp"] is None) == (row["reason"] is not None)
        for row in parsed_rows
    )


def test_text_is_unescaped_but_otherwise_unchanged(spark):
    payload = r'{"event_timestamp": 1706713199999999, "event_name": " é😀\"\n"}'
    (row,) = collect_dicts(parse_lines(make_lines_df(spark, [payload])))
    assert row["event_name"] == ' é\U0001f600"\n'
    assert row["event_timestamp"] == utc("2024-01-31 14:59:59.999999")


def test_load_writes_each_line_to_exactly_one_table_and_is_idempotent(
    spark, database, messy_dir
):
    folder = DataFolder(spark, messy_dir)
    tables = (f"{database}.loaded", f"{database}.rejected")
    for _ in range(2):
        ingest.load_event_lines(spark, folder.lines_source, *tables)
    loaded_df, rejected_df = map(spark.table, tables)
    assert loaded_df.schema == schemas.EVENT_LOG
    assert row_multiset(rejected_df.drop("reason")) < row_multiset(folder.lines())
    arrival_times = row_multiset(loaded_df.select("received_at")) + row_multiset(
        rejected_df.select("received_at")
    )
    assert arrival_times == row_multiset(folder.lines().select("received_at"))


def test_store_log_preserves_all_rows_and_is_idempotent(
    spark, database, messy_dir, messy_feeds
):
    for _ in range(2):
        stored_df = ingest.store_log_by_day(
            spark, DataFolder(spark, messy_dir).log_source, f"{database}.log"
        )
    assert row_multiset(stored_df.drop("event_date")) == row_multiset(
        messy_feeds["user_event_log"]
    )
    assert any("event_date=2024-01-15/" in path for path in stored_df.inputFiles())


@pytest.mark.parametrize("is_forgotten", [False, True])
def test_store_log_rejects_time_zone_mismatch(spark, database, messy_dir, is_forgotten):
    source = DataFolder(spark, messy_dir).log_source
    ingest.store_log_by_day(spark, source, f"{database}.log")
    if is_forgotten:
        spark.sql(f"DROP TABLE {database}.log")
    with pytest.raises(TableMismatchError, match="Asia/Seoul"):
        ingest.store_log_by_day(spark, source, f"{database}.log", tz="UTC")


def test_merge_keeps_earliest_arrival_and_distinguishes_null_from_empty_struct(
    spark, database
):
    null_struct = '{"event_timestamp": 0, "app_info": null}'
    empty_struct = '{"event_timestamp": 0, "app_info": {}}'
    arrival_times = {
        null_struct: utc("2024-02-02"),
        '{"event_timestamp": 0}': utc("2024-02-01"),
        empty_struct: utc("2024-02-03"),
    }
    lines = [
        {"line_id": len(payload), "received_at": received_at, "payload": payload}
        for payload, received_at in arrival_times.items()
    ]
    ingest.merge_event_lines(
        make_df(spark, lines, schemas.EVENT_LINES),
        f"{database}.log",
        f"{database}.rejected",
    )
    stored_rows = collect_dicts(spark.table(f"{database}.log").orderBy("received_at"))
    assert [
        (row["app_info"], row["received_at"], row["event_date"]) for row in stored_rows
    ] == [
        (None, utc("2024-02-01"), date(1970, 1, 1)),
        ({"version": None}, utc("2024-02-03"), date(1970, 1, 1)),
    ]


def test_merge_is_idempotent_after_partial_write(
    spark, database, messy_dir, monkeypatch
):
    lines_df = DataFolder(spark, messy_dir).lines()
    baseline_tables, interrupted_tables = (
        (f"{database}.{name}_log", f"{database}.{name}_rejected")
        for name in ("steady", "shaken")
    )
    ingest.merge_event_lines(lines_df, *baseline_tables)

    stop_once(
        monkeypatch,
        Table,
        "append_rows",
        instead=lambda table, df: table.append_rows(df.limit(20)),
    )
    with pytest.raises(Stopped):
        ingest.merge_event_lines(lines_df, *interrupted_tables)
    # Also simulate failing before one of the written date partitions was registered in the catalog.
    spark.sql(
        f"ALTER TABLE {interrupted_tables[0]} DROP PARTITION (event_date = '{spark.table(interrupted_tables[0]).first().event_date}')"
    )
    for _ in range(2):
        ingest.merge_event_lines(lines_df, *interrupted_tables)
    assert [row_multiset(spark.table(name)) for name in interrupted_tables] == [
        row_multiset(spark.table(name)) for name in baseline_tables
    ]

"""Tests for table maintenance jobs, including correct recovery when an interrupted job is restarted."""

from collections import Counter
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventmart import schemas
from eventmart.plans import ingest, marts, upkeep
from eventmart.plans.delivery import deliver_lines
from eventmart.sources import layout
from eventmart.sources.files import StoragePath
from eventmart.sources.readers import DataFolder, timezone_comment
from eventmart.sources.scratch import materialize
from eventmart.sources.staging import StagingArea
from eventmart.sources.tables import Table, infer_file_layout
from tests.builders import (
    row_multiset,
    event,
    make_df,
    to_epoch_micros,
    seoul,
    session_param,
    tuple_multiset,
    write_rows,
)
from tests.costs import recorded_stages
from tests.faults import Stopped, stop_after, stop_once

FIRST, SECOND, THIRD = (seoul(f"2024-01-0{day} 12:00") for day in (1, 2, 3))


def create_log_table(spark, table_name: str, *batches: list[dict]) -> Table:
    table = ingest.daily_log_table(spark, table_name)
    for rows in batches:
        table.append_rows(ingest.with_partition_date(make_df(spark, rows)))
    return table


def partition_files(table: Table, day: str) -> set[str]:
    return {uri for uri in table.read().inputFiles() if f"={day}" in uri}


def fail_after_partition_delete(monkeypatch, day: str) -> None:
    """Inject a failure after a partition's old files are deleted and before its new files are added."""
    stop_once(
        monkeypatch,
        Table,
        "_insert",
        instead=lambda table, *_, **__: table.delete_day(day),
    )


@pytest.mark.parametrize("is_stopped", [False, True])
def test_compaction_preserves_rows_and_skips_compact_partitions(
    spark, database, monkeypatch, is_stopped
):
    batch = [event(FIRST, params=[session_param(1), None]), event(None)]
    log = create_log_table(
        spark, f"{database}.log", batch, batch, [*batch, event(SECOND)]
    )
    expected_rows = row_multiset(log.read())
    unaffected_files = partition_files(log, "2024-01-02")
    if is_stopped:
        fail_after_partition_delete(monkeypatch, "2024-01-01")
        with pytest.raises(Stopped):
            upkeep.compact_table(spark, log.name)
    else:
        assert sorted(
            row.files_after
            for row in upkeep.compact_table(spark, log.name, 10).collect()
        ) == [1, 3, 3]
    assert [
        row.files_after for row in upkeep.compact_table(spark, log.name).collect()
    ] == [1, 1, 1]
    assert (row_multiset(log.read()), partition_files(log, "2024-01-02")) == (
        expected_rows,
        unaffected_files,
    )


def test_compaction_uses_one_task_per_large_partition_without_shuffle(
    spark, database, bulky_dir, monkeypatch
):
    monkeypatch.setattr(layout, "SMALL_DAY_BYTES", 0)
    log = create_log_table(spark, f"{database}.log", [event(None)], [event(None)])
    for _ in range(2):
        log.append_rows(ingest.with_partition_date(DataFolder(spark, bulky_dir).log()))
    expected_rows = row_multiset(log.read())
    with recorded_stages(spark) as stages:
        assert [
            row.files_after for row in upkeep.compact_table(spark, log.name).collect()
        ] == [1] * 4
    assert sum(stage.shuffled_bytes for stage in stages) < 100_000
    assert {
        stage.tasks for stage in stages if stage.written_rows == expected_rows.total()
    } == {4}
    assert row_multiset(log.read()) == expected_rows


def test_batched_compaction_respects_target_file_count_per_partition(
    spark, database, bulky_dir, monkeypatch
):
    monkeypatch.setattr(upkeep, "DAYS_PER_WRITE", 3)
    log = create_log_table(spark, f"{database}.log", [event(None)], [event(None)])
    for _ in range(3):
        log.append_rows(ingest.with_partition_date(DataFolder(spark, bulky_dir).log()))
    expected_rows = row_multiset(log.read())
    assert sorted(
        row.files_after
        for row in upkeep.compact_table(spark, log.name, 2 << 20).collect()
    ) == [1, 2, 2, 2]
    assert row_multiset(log.read()) == expected_rows


def test_compaction_scans_fragmented_partitions_once_and_skips_others(
    spark, database, bulky_dir
):
    log = create_log_table(spark, f"{database}.log")
    events_df = ingest.with_partition_date(DataFolder(spark, bulky_dir).log())
    log.append_rows(events_df)
    log.append_rows(events_df.filter("event_date = '2024-01-01'"))
    with recorded_stages(spark) as stages:
        file_counts = tuple_multiset(
            upkeep.compact_table(spark, log.name).select("files_before", "files_after")
        )
    assert file_counts == Counter({(2, 1): 1, (1, 1): 2})
    assert 2000 <= sum(stage.read_rows for stage in stages) < 2100


def test_compaction_counts_only_non_empty_data_files(spark, database):
    log = create_log_table(spark, f"{database}.log")
    assert upkeep.compact_table(spark, log.name).isEmpty()
    log.append_rows(
        ingest.with_partition_date(
            make_df(spark, [event(FIRST), event(FIRST), event(None, None)])
        )
    )
    table_dir = Path(log.location.removeprefix("file:"))
    dated_bytes, null_date_bytes = (
        file.stat().st_size for file in sorted(table_dir.rglob("*.parquet"))
    )
    for day in ("2024-01-01", "2024-01-01", "2024-01-02"):
        make_df(spark, []).write.parquet(str(table_dir / f"event_date={day}"), "append")
    # Simulate files and directories left behind by other writers.
    (table_dir / "event_date=2024-01-01" / "no-bytes.parquet").touch()
    (table_dir / "event_date=2024-01-01" / "upload.parquet._COPYING_").write_text(
        "PAR1"
    )
    (table_dir / "event_date=2024-01-03").mkdir()
    report_df = upkeep.compact_table(spark, log.name)
    assert tuple_multiset(report_df) == Counter(
        [(date(2024, 1, 1), 1, dated_bytes, 1), (None, 1, null_date_bytes, 1)]
    )


def test_compaction_writes_large_partitions_once_with_statistics_and_timezone(
    spark, database, bulky_dir
):
    log = create_log_table(spark, f"{database}.log")
    for _ in range(2):
        log.append_rows(ingest.with_partition_date(DataFolder(spark, bulky_dir).log()))
    expected_rows = row_multiset(log.read())
    with recorded_stages(spark) as stages:
        upkeep.compact_table(spark, log.name)
    assert sum(stage.written_rows for stage in stages) < 1.1 * expected_rows.total()
    assert row_multiset(spark.table(log.name)) == expected_rows
    footers = [
        pq.read_metadata(uri.removeprefix("file:")) for uri in log.read().inputFiles()
    ]
    assert [
        footer.row_group(0).column(0).statistics.has_min_max for footer in footers
    ] == [True] * 3
    schema, _ = infer_file_layout(spark, log.location)
    assert schema["event_timestamp"].metadata["comment"] == timezone_comment(
        "Asia/Seoul"
    )


@pytest.mark.parametrize("is_known", [True, False])
@pytest.mark.parametrize(
    "step",
    [
        (StagingArea, "write"),
        (Table, "delete_day"),
        (StoragePath, "move"),
        (StagingArea, "move_day_in"),
        (Table, "_insert"),
    ],
    ids=["staged", "day removed", "one file moved", "day moved", "all days in"],
)
def test_compaction_interrupted_during_partition_swap_completes_on_restart(
    spark, database, monkeypatch, step, is_known
):
    batch = [
        event(ts, None, params=params)
        for ts in (FIRST, None)
        for params in ([session_param(1), None], [], None)
    ]
    log = create_log_table(spark, f"{database}.log", *[batch] * 3, [event(SECOND)])
    expected_rows = row_multiset(log.read())
    unaffected_files = partition_files(log, "2024-01-02")
    target_file_bytes = 2 * max(
        Path(uri.removeprefix("file:")).stat().st_size
        for uri in log.read().inputFiles()
    )
    stop_after(monkeypatch, *step)
    with pytest.raises(Stopped):
        upkeep.compact_table(spark, log.name, target_file_bytes)
    if not is_known:
        spark.sql(f"DROP TABLE {log.name}")
    Table.existing(spark, log.name)
    assert [
        len(partition_files(log, day))
        for day in ("2024-01-01", "__HIVE_DEFAULT_PARTITION__")
    ] == [2, 2]
    assert (row_multiset(log.read()), partition_files(log, "2024-01-02")) == (
        expected_rows,
        unaffected_files,
    )


@pytest.mark.parametrize(
    ("definition", "ending"),
    [
        ("", ".snappy.parquet"),
        ("OPTIONS (compression 'gzip')", ".gz.parquet"),
        ("CLUSTERED BY (id) INTO 1 BUCKETS", "_00000.c000.snappy.parquet"),
    ],
)
def test_compaction_preserves_file_format_and_extreme_or_null_dates(
    spark, database, definition, ending
):
    table_name = f"{database}.own"
    spark.sql(
        f"CREATE TABLE {table_name} (id BIGINT, dated DATE) USING parquet {definition} PARTITIONED BY (dated)"
    )
    partition_dates = F.array(*map(F.lit, ("+10000-01-01", "-0001-12-31", None))).cast(
        "array<date>"
    )
    df = spark.range(0, 100_000, 1, 1).select(
        F.xxhash64("id"), F.explode(partition_dates)
    )
    for _ in range(2):
        df.write.insertInto(table_name)
    report_df = upkeep.compact_table(spark, table_name).select(
        F.col("dated").cast("string"), "files_before", "files_after"
    )
    assert tuple_multiset(report_df) == Counter(
        [("+10000-01-01", 2, 1), ("-0001-12-31", 2, 1), (None, 2, 1)]
    )
    assert tuple_multiset(
        spark.table(table_name).groupBy("dated").count().select("count")
    ) == Counter({(200_000,): 3})
    assert [uri.endswith(ending) for uri in spark.table(table_name).inputFiles()] == [
        True
    ] * 3


@pytest.mark.parametrize(
    "job", [partial(upkeep.replace_table, by_day=True), ingest.store_log_by_day]
)
def test_log_is_partitioned_by_date_without_shuffle_or_sort(
    spark, database, bulky_dir, job
):
    folder = DataFolder(spark, bulky_dir)
    with recorded_stages(spark) as stages:
        stored_df = job(spark, folder.log_source, f"{database}.log")
    assert {(stage.shuffled_bytes, stage.memory_bytes) for stage in stages} == {(0, 0)}
    expected_df = ingest.with_partition_date(folder.log())
    assert row_multiset(stored_df.select(*expected_df.columns)) == row_multiset(
        expected_df
    )
    assert len(stored_df.inputFiles()) == 3


@pytest.mark.parametrize("by_day", [True, False])
def test_replace_table_copies_nested_values_without_rebuilding_them(
    spark, database, monkeypatch, tmp_path, by_day
):
    param_lists = ([session_param(1), None], [{"key": None, "value": None}], [], None)
    edge_case_events = [
        event(ts, None, params=params) for ts in (FIRST, None) for params in param_lists
    ]
    rows = 2 * [
        *edge_case_events,
        *(event(FIRST) | {"app_info": info} for info in (None, {"version": None})),
    ]
    source = write_rows(tmp_path / "log", rows, schemas.EVENT_LOG)
    plans = []
    original_write = StagingArea.write

    def record_plan_and_write(staging, df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_write(staging, df, *args)

    monkeypatch.setattr(StagingArea, "write", record_plan_and_write)
    stored_df = upkeep.replace_table(spark, source, f"{database}.log", by_day=by_day)
    assert row_multiset(stored_df.drop("event_date")) == row_multiset(rows)
    assert ["lambdafunction" in plan for plan in plans] == [False]


@pytest.mark.parametrize(
    "element",
    ["named_struct('a', 1L, 'b', 'x')", "named_struct('b', 'x', 'c', 0, 'a', 1)"],
)
def test_overwrite_writes_files_with_table_schema_and_column_comments(
    spark, database, element
):
    schema = schemas.build_struct(
        items=ArrayType(schemas.build_struct(a=schemas.LONG, b=schemas.STRING))
    )
    schema.add("odd.na`me", schemas.LONG, metadata={"comment": "of the table"})
    table = Table(spark, f"{database}.own", schema)
    table.overwrite(
        materialize(
            spark.sql(
                f"SELECT 0 AS extra, 7L AS `odd.na``me`, array({element}) AS items"
            )
        )
    )
    stored_df = spark.read.parquet(table.location)
    assert stored_df.schema == schema
    assert stored_df.collect() == [([(1, "x")], 7)]


def test_interrupted_erasure_recovers_and_purges_user_from_all_files(
    spark, database, monkeypatch, tmp_path
):
    retained_events = [
        event(FIRST, "signs_in"),
        event(FIRST, None),
        event(FIRST, "late", received=THIRD),
        event(THIRD, "active"),
    ]
    log = create_log_table(
        spark,
        f"{database}.log",
        [*retained_events, *(event(ts, "gone") for ts in (FIRST, SECOND, None))],
    )
    login_rows = [
        {"logged_in_at": ts, "user_pseudo_id": user_id}
        for ts, user_id in ((THIRD, "signs_in"), (FIRST, "gone"))
    ]
    logins_table = f"{database}.logins"
    ingest.store_logins_by_day(
        spark,
        write_rows(tmp_path / "logins", login_rows, schemas.ACCOUNT_LOGINS),
        logins_table,
    )
    unaffected_files = partition_files(log, "2024-01-03")

    fail_after_partition_delete(monkeypatch, "2024-01-01")
    with pytest.raises(Stopped):
        upkeep.erase_inactive_users(spark, THIRD, log.name, logins_table)
    upkeep.erase_inactive_users(spark, THIRD, log.name, logins_table)

    assert row_multiset(log.read().drop("event_date")) == row_multiset(retained_events)
    assert partition_files(log, "2024-01-03") == unaffected_files
    files = Path(log.location.removeprefix("file:")).parent.rglob("*.parquet")
    user_ids = {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["user_pseudo_id"].to_pylist()
    }
    assert user_ids == {"signs_in", None, "late", "active"}
    assert upkeep.erase_inactive_users(spark, THIRD, log.name, logins_table).isEmpty()


@pytest.mark.parametrize(
    "stop", [stop_once, stop_after], ids=["before the marts", "between the marts"]
)
def test_delivery_retry_updates_both_marts_and_is_idempotent(
    spark, database, messy_dir, monkeypatch, stop
):
    log = create_log_table(spark, f"{database}.log", [event(FIRST), event(SECOND)])
    catalog = DataFolder(spark, messy_dir).catalog_source
    mart_tables = (f"{database}.mart", f"{database}.user_mart")
    marts.backfill_indicator_mart(
        spark, log.name, catalog, mart_tables[0], user_mart=mart_tables[1]
    )
    first_day_snapshots = [
        row_multiset(spark.table(mart).filter("event_date = '2024-01-01'"))
        for mart in mart_tables
    ]
    payloads = [
        f'{{"event_timestamp": {to_epoch_micros(SECOND)}, "user_pseudo_id": "new"}}',
        "not JSON",
    ]
    rows = [
        {"line_id": line_id, "received_at": THIRD, "payload": payload}
        for line_id, payload in enumerate(payloads)
    ]

    def deliver():
        return deliver_lines(
            make_df(spark, rows, schemas.EVENT_LINES),
            log.name,
            f"{database}.rejected",
            catalog,
            *mart_tables,
        )

    stop(monkeypatch, Table, "replace_days")
    with pytest.raises(Stopped):
        deliver()
    result = deliver()
    assert (len(result.refreshed.only), result.disagreeing) == (1, [])
    for mart_df, snapshot in zip(
        map(spark.table, mart_tables), first_day_snapshots, strict=True
    ):
        assert row_multiset(mart_df.filter("event_date = '2024-01-01'")) == snapshot
        assert tuple_multiset(
            mart_df.filter("event_date = '2024-01-02'").select("daily_active_user")
        ) == Counter({(2,): 2})

    Table.existing(spark, mart_tables[1]).delete_day("2024-01-01")
    result = deliver()
    assert (len(result.refreshed.only), result.disagreeing) == (0, ["2024-01-01"])
    assert (log.read().count(), spark.table(f"{database}.rejected").count()) == (3, 1)


def test_user_mart_backfill_with_late_data_refresh_matches_daily_runs(
    spark, database, messy_dir
):
    folder = DataFolder(spark, messy_dir)
    daily_table = f"{database}.daily"
    backfill_table = f"{database}.filled"
    inputs = (spark, folder.log_source, folder.catalog_source)
    days = (date(2024, 1, 14), date(2024, 1, 15))
    for day in days:
        marts.run_user_indicator_mart(
            spark, day + timedelta(1), *inputs[1:], daily_table
        )

    def get_audit_statuses() -> set[str]:
        return {
            row.status
            for row in marts.audit_indicator_mart(
                *inputs, backfill_table, *days
            ).collect()
        }

    last_run = seoul("2024-01-15 12:00")
    marts.backfill_indicator_mart(
        *inputs, None, *days, user_mart=backfill_table, received_before=last_run
    )
    assert get_audit_statuses() != {"current"}
    refreshed_df = marts.refresh_late_days(
        *inputs, None, last_run, user_mart=backfill_table
    )
    assert get_audit_statuses() == {"current"}
    metrics_df = refreshed_df.filter(refreshed_df.event_date.between(*days)).drop(
        "loaded_at"
    )
    assert row_multiset(metrics_df) == row_multiset(
        spark.table(daily_table).select(*metrics_df.columns)
    )

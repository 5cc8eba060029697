from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.schemas import DATE, LONG, STRING, build_struct
from eventmart.sources.days import DateRange
from eventmart.sources.readers import read_event_log
from eventmart.sources.scratch import materialized, get_checkpoint_folder
from eventmart.sources.staging import StagingArea
from eventmart.sources.tables import (
    Table,
    TableMismatchError,
    create_database,
    recover_table,
)
from eventmart.sources.upserts import build_replacement_changes, upsert_once
from tests.builders import event, make_df, tuple_multiset, utc
from tests.faults import Stopped, stop_after, stop_once

SCHEMA = build_struct(day=DATE, name=STRING, amount=LONG)
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
STORED_ROWS = [(FIRST, "a", 1), (FIRST, None, 2), (SECOND, "b", 3), (None, "c", 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in values], SCHEMA
    )


@pytest.fixture
def table(spark, database, rows) -> Table:
    return Table.holding(rows(*STORED_ROWS), f"{database}.amounts", "day")


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def test_append_matches_columns_by_name(table, rows):
    table.append_rows(rows(STORED_ROWS[0]).select("amount", "day", "name"))
    assert tuple_multiset(table.read()) == Counter([*STORED_ROWS, STORED_ROWS[0]])


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_writes_ignore_session_partition_overwrite_mode(table, rows, settings, mode):
    settings({"spark.sql.sources.partitionOverwriteMode": mode})
    for _ in range(2):
        table.refresh_day(rows((FIRST, "z", 9)), FIRST)
        assert tuple_multiset(table.read()) == Counter(
            [(FIRST, "z", 9), *STORED_ROWS[2:]]
        )
    table.overwrite(rows((THIRD, "y", 8)))
    assert tuple_multiset(table.read()) == Counter([(THIRD, "y", 8)])


def test_delete_and_empty_refresh_preserve_other_partitions(table, rows):
    table.delete_day(THIRD)
    table.delete_day(FIRST)
    assert tuple_multiset(table.read()) == Counter(STORED_ROWS[2:])
    table.refresh_day(rows(), SECOND)
    assert tuple_multiset(table.read()) == Counter(STORED_ROWS[3:])


def test_failed_or_out_of_range_refresh_preserves_existing_rows(table, rows):
    with pytest.raises(PySparkException, match="made up"):
        table.refresh_day(
            rows((FIRST, "z", 9)).withColumn(
                "amount", F.raise_error("made up").cast("long")
            ),
            FIRST,
        )
    with pytest.raises(ValueError, match="outside"):
        table.refresh_day(rows((FIRST, "z", 9), (SECOND, "z", 9)), FIRST)
    assert tuple_multiset(table.read()) == Counter(STORED_ROWS)


@pytest.mark.parametrize("day_column", [None, "day"])
def test_failed_overwrite_preserves_existing_rows_and_schema(
    spark, database, rows, day_column
):
    table_name = Table.holding(
        rows(*STORED_ROWS), f"{database}.amounts", day_column
    ).name
    for column in ("amount", "extra"):
        failing_df = rows(*STORED_ROWS).withColumn(
            column, F.when(F.col("name") == "c", F.raise_error("made up")).cast("long")
        )
        with pytest.raises(Exception, match="made up"):
            Table.holding(failing_df, table_name, day_column, redefine=True)
        assert tuple_multiset(
            Table(spark, table_name, SCHEMA, day_column).read()
        ) == Counter(STORED_ROWS)


@pytest.mark.parametrize("is_known", [True, False])
@pytest.mark.parametrize("step", ["write", "advance", "move_in"])
def test_interrupted_overwrite_rejects_reads_and_completes_on_restart(
    spark, table, rows, monkeypatch, step, is_known
):
    replacement_df = rows((THIRD, "y", 8), (None, "z", 9)).drop("name")
    stop_after(monkeypatch, StagingArea, step)
    with pytest.raises(Stopped):
        Table.holding(replacement_df, table.name, "day", redefine=True)
    if not is_known:
        spark.sql(f"DROP TABLE IF EXISTS {table.name}")
    with pytest.raises(TableMismatchError, match="half replaced"):
        recover_table(spark, table.name)
    assert tuple_multiset(
        Table(spark, table.name, replacement_df.schema, "day").read()
    ) == Counter([(THIRD, 8), (None, 9)])


def test_partitions_beyond_year_9999_can_be_replaced_and_cleared(table, rows):
    far_future_df = rows((date.max, "far", 1)).withColumn("day", F.date_add("day", 1))
    date_range = DateRange.found_in(far_future_df, "day")
    table.replace_days(far_future_df, date_range)
    assert table.read(date_range).count() == 1
    table.replace_days(rows(), date_range)
    assert tuple_multiset(table.read()) == Counter(STORED_ROWS)


@pytest.mark.parametrize(
    "definition",
    [
        "(day DATE, name STRING) USING parquet PARTITIONED BY (day)",
        "(day DATE, name STRING, amount INT) USING parquet PARTITIONED BY (day)",
        "(day DATE, name STRING, amount BIGINT) USING parquet",
        "(day DATE, name STRING, amount BIGINT) USING json PARTITIONED BY (day)",
    ],
)
def test_rejects_incompatible_table_definition(spark, database, definition):
    spark.sql(f"CREATE TABLE {database}.other {definition}")
    with pytest.raises(TableMismatchError):
        Table(spark, f"{database}.other", SCHEMA, "day")


def test_existing_managed_table_is_written_in_place(spark, database, rows):
    rows(*STORED_ROWS).write.partitionBy("day").saveAsTable(f"{database}.managed")
    table = Table(spark, f"{database}.managed", SCHEMA, "day")
    table.replace_days(rows((FIRST, "z", 9)), DateRange.between(FIRST, SECOND))
    assert tuple_multiset(table.read()) == Counter([(FIRST, "z", 9), STORED_ROWS[3]])


def test_registers_table_from_existing_files_without_deleted_partitions(
    spark, tmp_path, rows
):
    create_database(spark, "forgetful", str(tmp_path / "it's a 100% odd folder"))
    Table.holding(rows(*STORED_ROWS), "forgetful.amounts", "day").delete_day(FIRST)
    spark.sql("DROP TABLE forgetful.amounts")
    assert tuple_multiset(
        Table(spark, "forgetful.amounts", SCHEMA, "day").read()
    ) == Counter(STORED_ROWS[2:])
    assert [folder.name for folder in tmp_path.iterdir()] == ["it's a 100% odd folder"]


def test_does_not_register_table_from_incompatible_files(spark, tmp_path, rows):
    create_database(spark, "crowded", str(tmp_path))
    rows(*STORED_ROWS).write.parquet(str(tmp_path / "unpartitioned"))
    rows(*STORED_ROWS).drop("name").write.partitionBy("day").parquet(
        str(tmp_path / "narrower")
    )
    rows(*STORED_ROWS).write.json(str(tmp_path / "documents"))
    for table_name in ("unpartitioned", "narrower", "documents"):
        with pytest.raises(TableMismatchError):
            Table(spark, f"crowded.{table_name}", SCHEMA, "day")
        assert not spark.catalog.tableExists(f"crowded.{table_name}")


def test_writes_timestamp_statistics_and_restores_session_config(spark, database):
    table = Table.holding(
        make_df(spark, [event(utc("2024-01-01 00:00"))]), f"{database}.log"
    )
    metadata = pq.read_metadata(local_path(table.read().inputFiles()[0]))
    assert metadata.row_group(0).column(0).statistics.has_min_max
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_event_log_view_is_read_with_declared_schema(spark):
    log_df = make_df(spark, [event(utc("2024-01-01 00:00"))])
    extra_columns = {
        "extra": F.lit(1),
        "app_info": F.col("app_info").withField("store", F.lit("x")),
    }
    log_df.withColumns(extra_columns).createTempView("wider")
    assert (
        read_event_log(spark, "wider").schema.simpleString()
        == schemas.EVENT_LOG.simpleString()
    )
    log_df.drop("platform").createTempView("narrower")
    with pytest.raises(AnalysisException):
        read_event_log(spark, "narrower")


def add_ten_on_the_first_day(stored):
    return stored.filter(F.col("day") == FIRST).withColumn(
        "amount", F.col("amount") + 10
    )


def test_upsert_is_idempotent_per_batch_and_rewrites_only_affected_partitions(table):
    unaffected_files = {
        uri for uri in table.read().inputFiles() if str(FIRST) not in uri
    }
    applied_flags = [
        upsert_once(table, ["name"], batch_id, add_ten_on_the_first_day)
        for batch_id in ("x/1", "..", "x/1")
    ]
    assert applied_flags == [True, True, False]
    assert tuple_multiset(table.read()) == Counter(
        [(FIRST, "a", 21), (FIRST, None, 22), *STORED_ROWS[2:]]
    )
    assert unaffected_files < set(table.read().inputFiles())


def test_upsert_moves_row_and_clears_its_old_partition(table, rows):
    upsert_once(
        table,
        ["name"],
        "move",
        lambda _: build_replacement_changes(
            rows(STORED_ROWS[2]), rows((THIRD, "b", 5))
        ),
    )
    assert tuple_multiset(table.read()) == Counter(
        [*STORED_ROWS[:2], STORED_ROWS[3], (THIRD, "b", 5)]
    )


@pytest.mark.parametrize(
    "moment", ["before the copy", "with the day removed", "after the copy"]
)
def test_interrupted_upsert_is_applied_exactly_once_before_next_batch(
    table, monkeypatch, moment
):
    if moment == "after the copy":
        stop_after(monkeypatch, Table, "replace_days")
    else:
        delete_partition = (
            (lambda *_: table.delete_day(FIRST))
            if moment == "with the day removed"
            else None
        )
        stop_once(monkeypatch, Table, "replace_days", instead=delete_partition)
    with pytest.raises(Stopped):
        upsert_once(table, ["name"], "1", add_ten_on_the_first_day)
    for batch_id in ("2", "1"):
        upsert_once(table, ["name"], batch_id, add_ten_on_the_first_day)
    assert tuple_multiset(table.read()) == Counter(
        [(FIRST, "a", 21), (FIRST, None, 22), *STORED_ROWS[2:]]
    )


def test_materialized_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
        assert all(
            local_path(uri).is_relative_to(checkpoint_dir) for uri in df.inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == entries_before


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))

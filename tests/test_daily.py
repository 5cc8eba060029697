from datetime import timedelta

import pytest

from eventmart import schemas
from eventmart.plans import daily
from eventmart.plans.catalog import merge_catalog_edits, snapshot_catalog
from eventmart.sources.readers import DataFolder
from eventmart.sources.tables import Table, TableMismatchError
from tests.builders import row_multiset, catalog_row, write_rows
from tests.faults import Stopped, stop_once


@pytest.fixture
def run(spark, database, messy_dir):
    folder = DataFolder(spark, messy_dir)
    tables = [f"{database}.{name}" for name in ("mart", "user_mart", "snapshot")]
    inputs = (folder.log_source, folder.catalog_source)
    return lambda: daily.run_daily(
        spark, "2024-01-15", *inputs, *tables, retry_delay=timedelta()
    )


def test_retries_mart_after_transient_failure(spark, database, run, monkeypatch):
    stop_once(monkeypatch, Table, "replace_days")
    run()
    assert not any(
        spark.table(f"{database}.{name}").isEmpty() for name in ("mart", "user_mart")
    )


def test_schema_mismatch_does_not_block_other_jobs_and_rerun_completes(
    spark, database, run
):
    spark.sql(
        f"CREATE TABLE {database}.mart (event_date DATE, other INT) USING parquet"
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        run()
    assert [type(error) for error in exc_info.value.exceptions] == [TableMismatchError]
    first_run_outputs = [
        row_multiset(spark.table(f"{database}.{name}").drop("loaded_at"))
        for name in ("user_mart", "snapshot")
    ]
    assert all(first_run_outputs)

    spark.sql(f"DROP TABLE {database}.mart")
    run()
    assert not spark.table(f"{database}.mart").isEmpty()
    assert [
        row_multiset(spark.table(f"{database}.{name}").drop("loaded_at"))
        for name in ("user_mart", "snapshot")
    ] == first_run_outputs


def test_snapshot_applies_row_limit_and_overwrites_on_rerun(spark, database, tmp_path):
    rows = [catalog_row(i % 1_200, None) for i in range(1_500)]
    source = write_rows(tmp_path / "catalog", rows, schemas.EVENT_CATALOG)
    for _ in range(2):
        snapshot_rows = row_multiset(
            snapshot_catalog(spark, source, f"{database}.snapshot")
        )
        assert snapshot_rows.total() == 1_000
        assert snapshot_rows <= row_multiset(spark.read.parquet(source))


@pytest.mark.parametrize("is_known", [True, False])
def test_snapshot_handles_catalog_schema_evolution(
    spark, database, messy_dir, is_known
):
    catalog_df = DataFolder(spark, messy_dir).catalog()
    for source_df in (
        catalog_df,
        catalog_df.selectExpr("*", "1 AS `owner {team}`").drop("category"),
    ):
        source_df.write.saveAsTable(f"{database}.catalog", mode="overwrite")
        assert row_multiset(
            snapshot_catalog(spark, f"{database}.catalog", f"{database}.snapshot")
        ) == row_multiset(source_df)
        if not is_known:
            spark.sql(f"DROP TABLE {database}.snapshot")


def test_catalog_merge_recovers_from_interrupted_overwrite(
    spark, database, messy_dir, monkeypatch
):
    folder = DataFolder(spark, messy_dir)
    edits_source = folder.source("event_info_edits")
    baseline_table, interrupted_table = (
        Table.holding(folder.catalog(), f"{database}.{name}")
        for name in ("steady", "shaken")
    )
    merged_rows = row_multiset(
        merge_catalog_edits(spark, edits_source, baseline_table.name)
    )
    assert merged_rows != row_multiset(folder.catalog())

    stop_once(
        monkeypatch,
        Table,
        "overwrite",
        instead=lambda table, df: table.overwrite(df.limit(0)),
    )
    with pytest.raises(Stopped):
        merge_catalog_edits(spark, edits_source, interrupted_table.name)
    assert interrupted_table.read().isEmpty()
    assert (
        row_multiset(merge_catalog_edits(spark, edits_source, interrupted_table.name))
        == merged_rows
    )

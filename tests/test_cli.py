import pytest

from eventmart import cli
from eventmart.queries.marts import DAILY_INDICATOR_MART_SQL
from eventmart.queries.streams import STREAM_NEW_USERS_SQL
from eventmart.schemas import INDICATOR_MART
from eventmart.sources.readers import DataFolder
from eventmart.sources.staging import StagingArea
from tests.compare import assert_matches_sql
from tests.faults import Stopped, stop_once


@pytest.fixture
def run(spark, database):
    yield lambda *args: cli.main(["--database", database, *args])
    spark.catalog.setCurrentDatabase("default")


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert "--" in capsys.readouterr().out


def test_daily_builds_mart_and_audit_detects_missing_days(spark, run, messy_dir):
    folder = DataFolder(spark, messy_dir)
    input_args = ("--log", folder.log_source, "--catalog", folder.catalog_source)
    run("daily", "--run-date", "2024-01-15", *input_args)
    mart_df = spark.table("daily_indicator_mart").select(*INDICATOR_MART.names)
    assert_matches_sql(mart_df, DAILY_INDICATOR_MART_SQL, messy_dir)

    audit_args = (
        "audit-mart",
        *input_args,
        "--mart",
        "daily_indicator_mart",
        "--last",
        "2024-01-15",
        "--first",
    )
    run(*audit_args, "2024-01-15")
    with pytest.raises(SystemExit, match="2 days"):
        run(*audit_args, "2024-01-13")


def test_backfills_and_audits_user_mart_only(spark, run, messy_dir):
    folder = DataFolder(spark, messy_dir)
    date_args = ("--first", "2024-01-15", "--last", "2024-01-15")
    input_args = (
        "--log",
        folder.log_source,
        "--catalog",
        folder.catalog_source,
        *date_args,
    )
    run("backfill", *input_args, "--user-mart", "users")
    run("audit-mart", *input_args, "--mart", "users")
    assert len(spark.table("users").first()) == 14


def test_rerun_completes_interrupted_table_replacement(
    spark, run, messy_dir, monkeypatch
):
    folder = DataFolder(spark, messy_dir)
    run("replace-table", "--source", folder.catalog_source, "--target", "catalog")
    merge_args = (
        "merge-catalog-edits",
        "--edits",
        folder.source("event_info_edits"),
        "--catalog",
        "catalog",
    )
    snapshot_args = ("snapshot-catalog", "--catalog", "catalog", "--snapshot", "copy")
    stop_once(monkeypatch, StagingArea, "move_in")
    with pytest.raises(Stopped):
        run(*merge_args)
    with pytest.raises(SystemExit, match="half replaced"):
        run(*snapshot_args)
    run(*merge_args)
    run(*snapshot_args)
    assert spark.table("copy").count() == spark.table("catalog").count() > 0


def test_stream_processes_log_stored_by_previous_session(
    spark, run, messy_dir, tmp_path
):
    run(
        "store-log", "--log", DataFolder(spark, messy_dir).log_source, "--target", "log"
    )
    spark.sql("DROP TABLE log")
    table_args = ("--log", "log", "--firsts", "firsts", "--new-users", "counts")
    run("stream-new-users", *table_args, "--checkpoint", str(tmp_path))
    assert_matches_sql(spark.table("counts"), STREAM_NEW_USERS_SQL, messy_dir)


def test_reports_are_listed_shown_and_stored(spark, run, messy_dir, capsys):
    run("reports")
    assert "hourly_activity" in capsys.readouterr().out
    run("report", "--name", "hourly_activity", "--data-dir", messy_dir)
    assert "event_share" in capsys.readouterr().out
    run(
        "report",
        "--name",
        "hourly_activity",
        "--data-dir",
        messy_dir,
        "--table",
        "load",
    )
    assert not spark.table("load").isEmpty()


def test_rejects_timestamp_without_utc_offset(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refresh-late-days", "--received-since", "2024-01-16T07:00"])
    assert "offset" in capsys.readouterr().err

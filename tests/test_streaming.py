"""Tests that streaming jobs produce exact results despite out-of-order input and mid-batch failures."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart import schemas
from eventmart.queries import streams
from eventmart.queries.common import event_summary_columns
from eventmart.queries.ingest import PARSED_LINES
from eventmart.sources.readers import DataFolder, read_stream
from eventmart.sources.tables import Table, TableMismatchError
from eventmart.streaming.activity import stream_active_users, stream_new_users
from eventmart.streaming.alerts import stream_wrong_log_alerts
from eventmart.streaming.ingest import stream_event_lines
from eventmart.streaming.marts import stream_indicator_mart
from eventmart.streaming.sessions import stream_gap_sessions
from tests.builders import (
    event,
    event_id,
    make_df,
    catalog_row,
    collect_dicts,
    seoul,
    session_param,
    write_rows,
)
from tests.compare import assert_matches_sql
from tests.faults import stop_after, stop_once

StreamStarter = Callable[[DataFrame, str], StreamingQuery]


class FileStreamFixture:
    """Manage a file source directory with one file per micro-batch, and the checkpoint of the stream reading it."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.schema = schemas.EVENT_LOG
        self.files = 0

    def deliver(self, start_query: StreamStarter, *batches: list[dict]) -> None:
        """Write the batches, then restart the stream and wait for it to process all available input."""
        for rows in batches:
            self.files += 1
            write_rows(
                self.folder / "input" / f"{self.files}.parquet", rows, self.schema
            )
        stream_df = read_stream(
            self.spark, str(self.folder / "input"), self.schema, files_per_batch=1
        )
        start_query(stream_df, str(self.folder / "checkpoint")).awaitTermination()

    def deliver_with_a_stop(
        self, start_query: StreamStarter, rows: list[dict], write_method: str
    ) -> None:
        """Deliver the rows in three batches, injecting one failure right after the second batch calls ``write_method``."""
        self.deliver(start_query, rows[0::3])
        stop_after(self.monkeypatch, Table, write_method)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.deliver(start_query, rows[1::3])
        self.deliver(start_query, rows[2::3])

    def stored(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> FileStreamFixture:
    return FileStreamFixture(spark, tmp_path, monkeypatch)


@pytest.fixture
def table(database) -> str:
    return f"{database}.result"


@pytest.fixture
def catalog(spark, messy_dir) -> DataFrame:
    return DataFolder(spark, messy_dir).catalog()


def test_mart_matches_backfill_and_rewrites_only_affected_days(
    feed, table, catalog, messy_feeds, messy_dir
):
    def start_query(log_df, checkpoint):
        return stream_indicator_mart(log_df, catalog, table, checkpoint)

    def snapshot_mart() -> set:
        return set(
            feed.stored(table)
            .select("event_date", "loaded_at", "daily_active_user")
            .collect()
        )

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "replace_days")
    mart_df = feed.stored(table).select(*schemas.INDICATOR_MART.names)
    assert_matches_sql(mart_df, streams.STREAM_INDICATOR_MART_SQL, messy_dir)

    before = snapshot_mart()
    feed.deliver(start_query, [event(seoul("2023-12-31 12:00"), "latecomer")])
    (old_row,), (new_row,) = before - snapshot_mart(), snapshot_mart() - before
    assert (str(new_row.event_date), new_row.daily_active_user) == (
        "2023-12-31",
        old_row.daily_active_user + 1,
    )


def test_mart_keeps_initial_catalog_across_restarts(spark, feed, table):
    for catalog_size in (2, 5):
        catalog_df = make_df(
            spark,
            [catalog_row(event_id, "event_id") for event_id in range(catalog_size)],
            schemas.EVENT_CATALOG,
        )
        start_query = partial(stream_indicator_mart, catalog=catalog_df, mart=table)
        feed.deliver(
            lambda log_df, checkpoint, start_query=start_query: start_query(
                log_df, checkpoint=checkpoint
            ),
            [event(seoul("2024-01-01 10:00"))],
        )
    assert feed.stored(table).select("log_count", "daily_active_user").collect() == [
        (4, 1)
    ]


def test_members_are_partitioned_by_date_and_not_duplicated_after_failure(
    feed, table, messy_feeds, messy_dir
):
    def start_query(log_df, checkpoint):
        return stream_active_users(log_df, table, checkpoint)

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "append_rows")
    assert_matches_sql(
        feed.stored(table).drop("event_date"),
        streams.STREAM_ACTIVE_USERS_SQL,
        messy_dir,
    )
    members_df = feed.stored(f"{table}_members")
    assert members_df.count() == members_df.distinct().count()
    assert all("/event_date=" in path for path in members_df.inputFiles())
    assert not (feed.folder / "checkpoint" / "state").exists()


def test_hourly_counts_are_exact_after_failure(feed, table, messy_feeds, messy_dir):
    def start_query(log_df, checkpoint):
        return stream_active_users(log_df, table, checkpoint)

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "replace_days")
    assert_matches_sql(
        feed.stored(table).drop("event_date"),
        streams.STREAM_ACTIVE_USERS_SQL,
        messy_dir,
    )


def test_replayed_batch_counts_new_members_after_failure_before_write(
    feed, table, monkeypatch
):
    def start_query(log_df, checkpoint):
        return stream_active_users(log_df, table, checkpoint)

    existing_user_event, new_user_event = (
        event(seoul("2024-01-01 10:00"), user_id, params=[session_param(1)])
        for user_id in ("u1", "u2")
    )
    feed.deliver(start_query, [existing_user_event])
    stop_once(monkeypatch, Table, "read")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        feed.deliver(start_query, [existing_user_event, new_user_event])
    feed.deliver(start_query)
    assert feed.stored(table).select(
        "events", "active_users", "sessions"
    ).collect() == [(3, 2, 2)]


def test_alerts_are_exact_after_failure(feed, table, catalog, messy_feeds, messy_dir):
    def start_query(log_df, checkpoint):
        return stream_wrong_log_alerts(log_df, catalog, table, checkpoint)

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "replace_days")
    assert assert_matches_sql(
        feed.stored(table).drop("event_date"),
        streams.STREAM_WRONG_LOG_ALERTS_SQL,
        messy_dir,
    )


def test_alert_is_retracted_when_valid_events_arrive_late(spark, feed, table):
    def start_query(log_df, checkpoint):
        return stream_wrong_log_alerts(
            log_df, make_df(spark, [], schemas.EVENT_CATALOG), table, checkpoint
        )

    invalid_event, valid_event = (
        event(seoul("2024-01-01 00:00"), platform=None, params=params)
        for params in ([], [event_id(1)])
    )
    feed.deliver(
        start_query,
        [invalid_event] * 3 + [valid_event] * 9 + [event(seoul("2024-03-01 00:00"))],
    )
    assert [row["wrong_rate"] for row in collect_dicts(feed.stored(table))] == [
        0.25
    ] * 4
    feed.deliver(start_query, [valid_event])
    assert feed.stored(table).isEmpty()


def test_new_user_counts_are_updated_when_earlier_event_arrives(
    feed, table, messy_feeds, messy_dir
):
    def start_query(log_df, checkpoint):
        return stream_new_users(log_df, f"{table}_firsts", table, checkpoint)

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "replace_days")
    assert_matches_sql(feed.stored(table), streams.STREAM_NEW_USERS_SQL, messy_dir)
    assert (
        feed.stored(f"{table}_firsts")
        .groupBy("user_pseudo_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_sessions_are_exact_after_failure(feed, table, messy_feeds, messy_dir):
    def start_query(log_df, checkpoint):
        return stream_gap_sessions(log_df, table, checkpoint)

    feed.deliver_with_a_stop(start_query, messy_feeds["user_event_log"], "replace_days")
    assert_matches_sql(
        feed.stored(table).drop("filed_under"),
        streams.STREAM_GAP_SESSIONS_SQL,
        messy_dir,
    )


def test_late_event_merges_multi_day_session_with_next_session(feed, table):
    def start_query(log_df, checkpoint):
        return stream_gap_sessions(log_df, table, checkpoint)

    timestamps = [
        seoul("2024-01-01 00:00") + timedelta(minutes=30 * step) for step in range(200)
    ]
    log = [event(ts) for ts in timestamps]
    feed.deliver(start_query, log[:190] + log[191:])
    assert feed.stored(table).count() == 2
    feed.deliver(start_query, [log[190]])
    (merged_session,) = collect_dicts(feed.stored(table))
    assert (
        merged_session["started_at"],
        merged_session["ended_at"],
        merged_session["events"],
    ) == (timestamps[0], timestamps[-1], 200)


def test_populated_table_rejects_new_checkpoint(feed, table):
    log = [event(seoul("2024-01-01 00:00"))]
    feed.deliver(
        lambda log_df, checkpoint: stream_gap_sessions(log_df, table, checkpoint), log
    )
    with pytest.raises(TableMismatchError, match="checkpoint"):
        feed.deliver(
            lambda log_df, checkpoint: stream_gap_sessions(
                log_df, table, f"{checkpoint}-new"
            ),
            log,
        )


def test_event_lines_are_deduplicated_across_batches(
    feed, table, messy_feeds, messy_dir
):
    def start_query(lines_df, checkpoint):
        return stream_event_lines(lines_df, table, f"{table}_rejected", checkpoint)

    feed.schema = schemas.EVENT_LINES
    feed.deliver_with_a_stop(start_query, messy_feeds["event_lines"], "append_rows")
    assert_matches_sql(
        feed.stored(table).select(*event_summary_columns()),
        streams.STREAM_LOAD_EVENT_LINES_SQL,
        messy_dir,
    )
    rejected_sql = f"FROM event_lines SEMI JOIN (FROM ({PARSED_LINES}) WHERE event IS NULL) USING (line_id)"
    assert_matches_sql(
        feed.stored(f"{table}_rejected").select(*schemas.EVENT_LINES.names),
        rejected_sql,
        messy_dir,
    )

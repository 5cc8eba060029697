from math import sqrt

import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.events import distinct_events, sample_users
from eventmart.plans import curation
from eventmart.queries import events as reports
from eventmart.queries.common import with_shared_ctes
from eventmart.sources.readers import DataFolder
from tests.builders import row_multiset, event, make_df, collect_dicts
from tests.compare import run_sql
from tests.costs import recorded_stages


@pytest.fixture
def folder(spark, messy_dir) -> DataFolder:
    return DataFolder(spark, messy_dir)


def test_union_of_clean_and_quarantine_tables_equals_log(spark, database, folder):
    clean_table = f"{database}.clean"
    for _ in range(2):
        quarantined_df = curation.quarantine_wrong_events(
            spark,
            folder.log_source,
            folder.catalog_source,
            clean_table,
            f"{clean_table}_not",
        )
    assert row_multiset(spark.table(clean_table)) + row_multiset(
        quarantined_df.drop("reason")
    ) == row_multiset(folder.log())


def test_quarantine_splits_log_without_buffering_rows_in_memory(
    spark, database, bulky_dir
):
    folder = DataFolder(spark, bulky_dir)
    tables = (f"{database}.clean", f"{database}.wrong")
    with recorded_stages(spark) as stages:
        curation.quarantine_wrong_events(
            spark, folder.log_source, folder.catalog_source, *tables
        )
    assert max(stage.memory_bytes for stage in stages if stage.written_rows) < 2_000_000
    assert [spark.table(table).count() for table in tables] == [2700, 300]


def test_deduplication_keeps_earliest_arrival_per_event(
    spark, database, folder, messy_feeds
):
    latest_first = sorted(
        messy_feeds["user_event_log"], key=lambda row: row["received_at"], reverse=True
    )
    earliest_by_event = {
        repr({**row, "received_at": None}): row for row in latest_first
    }
    curation.dedupe_event_log(spark, folder.log_source, f"{database}.distinct_events")
    assert spark.table(f"{database}.distinct_events").schema == schemas.EVENT_LOG
    assert row_multiset(spark.table(f"{database}.distinct_events")) == row_multiset(
        list(earliest_by_event.values())
    )


def test_deduplication_shuffles_only_candidate_duplicates_and_handles_hash_collisions(
    spark, database, bulky_dir
):
    # Hashing skips nulls, so these events all have the same hash even where their params differ.
    colliding_rows = [
        event(None, params=params) for params in (None, [], [None], [None])
    ]
    log_df = DataFolder(spark, bulky_dir).log().union(make_df(spark, colliding_rows))
    log_df.createOrReplaceTempView("bulky_log")
    with recorded_stages(spark) as stages:
        deduplicated_rows = row_multiset(
            curation.dedupe_event_log(spark, "bulky_log", f"{database}.distinct_events")
        )
    assert sum(stage.shuffled_bytes for stage in stages) < 300_000
    assert deduplicated_rows == row_multiset(distinct_events(log_df))
    assert (
        deduplicated_rows.total()
        == spark.table(f"{database}.distinct_events").count()
        == 3003
    )


def reference_param_repair(params: list | None) -> list | None:
    def find_int_param_indices(key: str) -> list[int]:
        values = [
            element and element["key"] == key and element["value"] for element in params
        ]
        return [
            index
            for index, value in enumerate(values)
            if value and value["int_value"] is not None
        ]

    if params is None:
        return None
    params = list(params)
    if indices := find_int_param_indices("event_id"):
        params.insert(0, params.pop(indices[0]))
    if indices := find_int_param_indices("ga_session_id"):
        params.append(params.pop(indices[-1]))
    return params


def test_repair_reorders_params_intact_and_is_idempotent(
    spark, database, folder, messy_feeds
):
    expected = [
        {**row, "event_params": reference_param_repair(row["event_params"])}
        for row in messy_feeds["user_event_log"]
    ]
    assert (
        not curation.repair_event_log(spark, folder.log_source, f"{database}.once")
        .filter("moved")
        .isEmpty()
    )
    assert (
        curation.repair_event_log(spark, f"{database}.once", f"{database}.twice")
        .filter("moved")
        .isEmpty()
    )
    assert (
        row_multiset(spark.table(f"{database}.once"))
        == row_multiset(spark.table(f"{database}.twice"))
        == row_multiset(expected)
    )


def test_sampling_approximates_fraction_and_depends_only_on_user_id(spark):
    def sample_user_ids(num_users: int, num_partitions: int) -> set[str]:
        users_df = spark.range(0, num_users, 1, num_partitions).select(
            F.format_string("%06d", "id").alias("user_pseudo_id")
        )
        return {user_id for (user_id,) in sample_users(users_df, 0.1).collect()}

    large_sample = sample_user_ids(100_000, 7)
    assert abs(len(large_sample) - 10_000) <= 1 + 1.5 * sqrt(100_000)
    assert sample_user_ids(1_000, 2) == {
        user_id for user_id in large_sample if int(user_id) < 1_000
    }


def test_sampling_preserves_full_user_history(spark, large_dir):
    all_users_sql = with_shared_ctes("""
        SELECT user_pseudo_id, count(*) AS events, count(DISTINCT event_date) AS active_days
        FROM logged WHERE user_pseudo_id IS NOT NULL GROUP BY 1
    """)
    all_users = run_sql(all_users_sql, large_dir).to_pylist()
    sampled_users = collect_dicts(reports.sample_users(spark, large_dir))
    assert row_multiset(sampled_users) < row_multiset(all_users)
    assert abs(len(sampled_users) - 0.1 * len(all_users)) <= 1 + 1.5 * sqrt(
        len(all_users)
    )

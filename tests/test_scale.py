"""Tests for the physical plan properties that let jobs scale to a large, skewed event log."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators import joins, timeline
from eventmart.operators.marts import compute_mart_counts
from eventmart.plans import curation
from eventmart.plans.ingest import store_log_by_day
from eventmart.queries.common import load_events, load_catalog_rules
from eventmart.queries.registry import all_reports
from eventmart.sources.days import DateRange
from eventmart.sources.readers import DataFolder, read_event_log
from tests.compare import assert_matches_sql

REPORTS = all_reports()

# Expected number of log scans in each report's final plan. None of these reports needs the parameters' string_value field.
LOG_SCANS = {
    "active_users": 1,
    "active_users_rollup": 1,
    "approx_active_users": 1,
    "catalog_coverage": 1,
    "daily_active_accounts": 1,
    "enrich_events": 1,
    "event_transitions": 1,
    "fill_session_ids": 1,
    "gap_sessions": 2,
    "heavy_users": 2,
    "id_position_audit": 1,
    "infer_catalog": 1,
    "log_quality": 1,
    "log_quality_as_of": 1,
    "param_name_audit": 1,
    "peak_concurrent_sessions": 1,
    "platform_overlap": 1,
    "session_funnel": 1,
    "session_length_stats": 1,
    "session_summary": 1,
    "user_version_history": 1,
    "weekly_session_counts": 1,
}

# Reports that process events in time buckets.
TIME_BUCKETED_REPORTS = [
    "daily_active_accounts",
    "event_transitions",
    "fill_session_ids",
    "peak_concurrent_sessions",
    "session_funnel",
    "top_session_paths",
    "user_version_history",
]


@pytest.fixture
def executed_plan(capsys, settings):
    """Return a function that executes a DataFrame and returns its final adaptive query execution (AQE) plan."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def execute_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return execute_and_explain


def assert_efficient_plan(plan: str, log_scans: int) -> None:
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_event_log" in line
    ]
    assert len(scans) == log_scans
    assert not any("string_value" in scan.split("ReadSchema")[1] for scan in scans)
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", LOG_SCANS)
def test_report_minimizes_scans_and_avoids_cartesian_products(
    spark, small_dir, executed_plan, name
):
    assert_efficient_plan(
        executed_plan(REPORTS[name].run(spark, small_dir)), LOG_SCANS[name]
    )


def test_mart_uses_single_scan_and_no_window(spark, small_dir, executed_plan):
    plan = executed_plan(
        compute_mart_counts(
            load_events(spark, small_dir), load_catalog_rules(spark, small_dir)
        )
    )
    assert_efficient_plan(plan, log_scans=1)
    assert "Window" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, database, messy_dir, executed_plan):
    source = DataFolder(spark, messy_dir).log_source
    date_range = DateRange.one(date(2024, 1, 15))
    pushed_filters = executed_plan(read_event_log(spark, source, date_range)).split(
        "PushedFilters"
    )[1]
    assert "GreaterThanOrEqual(event_timestamp" in pushed_filters
    assert "LessThan(event_timestamp" in pushed_filters

    store_log_by_day(spark, source, f"{database}.log")
    database_uri = spark.catalog.getDatabase(database).locationUri
    for partitioned_source in (f"{database}.log", f"{database_uri}/log"):
        plan = executed_plan(read_event_log(spark, partitioned_source, date_range))
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2024-01-15[^]]*<= 2024-01-15", plan
        )
        assert "PartitionFilters: []" in executed_plan(
            read_event_log(spark, partitioned_source, date_range, "UTC")
        )


def test_distant_dates_are_pushed_down_as_separate_ranges(
    spark, messy_dir, executed_plan
):
    date_range = DateRange.found_in(
        spark.sql("VALUES DATE '1970-01-01', DATE '2024-01-14', DATE '2024-01-15'"),
        "col1",
    )
    plan = executed_plan(
        read_event_log(spark, DataFolder(spark, messy_dir).log_source, date_range)
    )
    pushed_filters = plan.split("PushedFilters")[1]
    assert "Or(And(" in pushed_filters
    assert (
        pushed_filters.count("GreaterThanOrEqual(event_timestamp")
        == pushed_filters.count("LessThan(event_timestamp")
        == 2
    )


def test_date_filter_is_exact_for_many_noncontiguous_days(spark):
    timestamps_df = spark.range(900).select(
        F.timestamp_seconds(F.col("id") * 86_400).alias("at"), "id"
    )
    selected_days = frozenset(range(0, 900, 3))
    filtered_df = timestamps_df.filter(
        DateRange(0, 897, selected_days).include_instant("at")
    )
    assert {row.id for row in filtered_df.select("id").collect()} == selected_days


@pytest.mark.parametrize(
    "job", ["dedupe_event_log", "repair_event_log", "quarantine_wrong_events"]
)
def test_curation_job_reads_each_log_row_once_across_spark_jobs(
    spark, database, messy_dir, job
):
    folder = DataFolder(spark, messy_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    folder.log().mapInArrow(count_rows, folder.log().schema).createOrReplaceTempView(
        "counted_log"
    )
    tables = [f"{database}.copy"]
    if job == "quarantine_wrong_events":
        tables = [folder.catalog_source, *tables, f"{database}.wrong"]
    assert getattr(curation, job)(spark, "counted_log", *tables).toArrow().num_rows > 0
    assert rows_read.value == folder.log().count()


def test_heavy_users_applies_group_limit_before_shuffle(
    spark, small_dir, executed_plan
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(REPORTS["heavy_users"].run(spark, small_dir)),
    )


@pytest.mark.parametrize("name", ["log_quality", "log_quality_as_of"])
def test_large_catalog_uses_salted_join(
    spark, messy_dir, settings, executed_plan, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = REPORTS[name].run(spark, messy_dir)
    assert "Broadcast" not in executed_plan(result_df)
    assert_matches_sql(result_df, REPORTS[name].sql, messy_dir)


def test_event_burst_is_split_across_time_buckets(spark):
    skewed_micros = F.when(F.col("id") % 3 == 0, F.col("id") * 100).otherwise(
        F.col("id") * 10_000_000
    )
    events_df = spark.range(300_000).select(
        F.timestamp_micros(skewed_micros).alias("event_timestamp")
    )
    bucket_sizes_df = events_df.groupBy(
        timeline.TimeBucketer(events_df).slot("event_timestamp")
    ).count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] < 1_000


@pytest.mark.parametrize("name", TIME_BUCKETED_REPORTS)
def test_result_is_independent_of_time_bucketing(spark, messy_dir, monkeypatch, name):
    monkeypatch.setattr(timeline, "SLOT", timedelta(days=1))
    monkeypatch.setattr(timeline, "CROWDED_ROWS", 0)
    monkeypatch.setattr(timeline, "FULLEST_SLOTS", 5)
    assert_matches_sql(
        REPORTS[name].run(spark, messy_dir), REPORTS[name].sql, messy_dir
    )


def test_salted_join_to_aggregate_splits_hot_key_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key"), "id"
    )
    joined_df = joins.join_salted(
        skewed_df,
        skewed_df.groupBy("key").agg(F.max("id").alias("last")),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 3_000


def test_bloom_semi_join_keeps_all_matches_with_few_false_positives(spark):
    existing_df = spark.range(500_000)
    batch_df = spark.range(0, 500_000, 100)
    candidates_df = joins.bloom_semi_join(existing_df, batch_df, ["id"])
    assert batch_df.subtract(candidates_df).isEmpty()
    assert candidates_df.count() < 5_200


@pytest.mark.parametrize("words", [joins.FILTER_WORDS, 4])
def test_anti_join_is_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    join_key = F.nullif(F.col("id") % 1000, F.lit(0)).alias("key")
    unmatched_df = joins.anti_join_batch(
        spark.range(2000).select("id", join_key),
        spark.range(0, 1000, 5).select(join_key),
        ["key"],
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        i for i in range(2000) if i % 5
    ]

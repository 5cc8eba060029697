"""Tests that every report with a reference SQL query matches the DuckDB result."""

import pytest
from pyspark.sql import SparkSession

from eventmart.queries.registry import all_reports
from tests.compare import assert_matches_sql

REPORTS = all_reports()
WITH_SQL = [name for name, report in REPORTS.items() if report.sql]

# Reports that execute eagerly: they write tables, iterate or inspect data before building the rest of the plan.
EAGER_REPORTS = [
    "daily_run",
    "indicator_mart_late_refresh",
    "segment_indicator_mart",
    "merge_event_lines",
    "merge_catalog_edits",
    "user_profile_upsert",
    "identity_clusters",
    "frequent_event_sets",
    "collector_to_marts",
    "correct_event_clocks",
    "erase_inactive_users",
    "purchase_attribution",
    "wrong_log_quarantine",
    *(name for name in WITH_SQL if name.startswith("stream_")),
]


@pytest.mark.parametrize("data", ["messy_dir", "small_dir"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_report_matches_reference_sql(
    spark: SparkSession, request: pytest.FixtureRequest, name: str, data: str
):
    data_dir = request.getfixturevalue(data)
    row_count = assert_matches_sql(
        REPORTS[name].run(spark, data_dir), REPORTS[name].sql, data_dir
    )
    assert row_count > 0 or data == "small_dir"


@pytest.mark.parametrize("name", EAGER_REPORTS)
def test_eager_report_handles_empty_input(
    spark: SparkSession, empty_dir: str, name: str
):
    assert_matches_sql(
        REPORTS[name].run(spark, empty_dir), REPORTS[name].sql, empty_dir
    )


@pytest.mark.parametrize("name", [name for name in REPORTS if name not in WITH_SQL])
def test_report_without_sql_handles_empty_input(
    spark: SparkSession, empty_dir: str, name: str
):
    assert len(REPORTS[name].run(spark, empty_dir).collect()) == (
        21 if name == "active_user_forecast" else 0
    )

"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from eventmart.queries import estimates
from eventmart.queries.activity import ROLLING_ACTIVE_USERS_SQL
from eventmart.queries.common import with_shared_ctes
from tests.compare import run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, num_key_columns: int) -> dict[tuple, tuple]:
    values_by_key = {
        tuple(row[:num_key_columns]): tuple(row[num_key_columns:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def exact_results_by_key(
    sql: str, data_dir: str, num_key_columns: int
) -> dict[tuple, tuple]:
    return index_by_key(
        [list(row.values()) for row in run_sql(sql, data_dir).to_pylist()],
        num_key_columns,
    )


def assert_close(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    for key, values in exact.items():
        assert estimated[key] == pytest.approx(values, rel=0.05, abs=2), key


def test_active_user_and_session_estimates_are_within_tolerance(spark, data_dir):
    sql = with_shared_ctes("""
        SELECT event_date, platform, version, sum(events)::BIGINT AS events,
            (SELECT count(*) FROM user_days u WHERE u.event_date = d.event_date) AS users,
            count(user_pseudo_id) AS devices, coalesce(sum(sessions), 0)::BIGINT AS sessions
        FROM (
            SELECT event_date, platform, version, user_pseudo_id, count(*) AS events,
                len(list_distinct(flatten(list(session_ids)))) AS sessions
            FROM dated GROUP BY ALL
        ) d GROUP BY 1, 2, 3
    """)
    exact = exact_results_by_key(sql, data_dir, 3)
    estimated = index_by_key(
        estimates.approx_active_users(spark, data_dir).collect(), 3
    )
    assert_close(estimated, exact)
    assert all(estimated[key][0] == exact[key][0] for key in exact)
    assert len({(key[0], values[1]) for key, values in estimated.items()}) == len(
        {key[0] for key in exact}
    )


def test_rolling_and_cumulative_user_estimates_are_within_tolerance(spark, data_dir):
    sql = with_shared_ctes(f"""
        SELECT * EXCLUDE (stickiness),
            (SELECT count(DISTINCT user_pseudo_id) FROM user_days u WHERE u.event_date <= r.event_date) AS to_date
        FROM ({ROLLING_ACTIVE_USERS_SQL}) r
    """)
    estimated = index_by_key(
        estimates.approx_rolling_active_users(spark, data_dir).collect(), 1
    )
    assert_close(estimated, exact_results_by_key(sql, data_dir, 1))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = with_shared_ctes("""
        SELECT timezone('Asia/Seoul', received_at)::DATE AS day, platform,
            list_sort(list((epoch_us(received_at) - epoch_us(event_timestamp)) / 1e6)) AS delays
        FROM dated GROUP BY ALL
    """)
    exact = exact_results_by_key(sql, data_dir, 2)
    estimated = index_by_key(
        estimates.approx_delay_quantiles(spark, data_dir).collect(), 2
    )
    assert estimated.keys() == exact.keys()
    for key, (delays,) in exact.items():
        event_count, *quantiles = estimated[key]
        assert event_count == len(delays)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert (
                min(abs(rank - probability * event_count) for rank in ranks)
                <= 0.005 * event_count + 1
            )


def test_all_frequent_values_are_reported_with_counts_within_tolerance(spark, data_dir):
    sql = with_shared_ctes("""
        SELECT key, value, count(*) AS uses, (sum(count(*)) OVER (PARTITION BY key))::BIGINT AS total
        FROM flat WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
    """)
    exact = exact_results_by_key(sql, data_dir, 2)
    estimated = index_by_key(
        estimates.approx_frequent_param_values(spark, data_dir).collect(), 2
    )
    assert {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    } <= estimated.keys()
    for key, (estimated_count, key_total) in estimated.items():
        count, total = exact[key]
        assert key_total == total
        assert abs(estimated_count - count) <= 0.005 * total <= count

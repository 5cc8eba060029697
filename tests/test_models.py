"""Tests for the model-based reports: holdout accuracy, data leakage and detection of injected patterns."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.models.abnormal import detect_abnormal_users
from eventmart.models.churn import predict_churn
from eventmart.models.forecast import active_user_forecast
from eventmart.models.root_causes import REMAINDER_LABEL, find_wrong_log_root_causes
from eventmart.models.segments import SHARE_FEATURES, cluster_users
from eventmart.operators.quality import CatalogRules
from eventmart.queries import models as reports
from eventmart.queries.common import load_events, with_shared_ctes
from tests.builders import (
    event,
    event_id,
    make_events_df,
    make_df,
    catalog_row,
    collect_dicts,
    seoul,
    session_param,
)
from tests.compare import assert_matches_sql, run_sql
from tests.messy import SHARED_USER

START = seoul("2023-12-01 00:00")

CHURN_FACTS_SQL = with_shared_ctes("""
    SELECT user_pseudo_id, count(*) FILTER (event_date < '2024-01-18') AS active_days,
        DATE '2024-01-18' - max(event_date) FILTER (event_date < '2024-01-18') AS idle_days,
        max(event_date) < '2024-01-18' AS churned
    FROM user_days WHERE event_date BETWEEN '2023-12-21' AND '2024-01-31' GROUP BY 1 HAVING active_days > 0
""")

DAILY_USERS_SQL = with_shared_ctes("""
    SELECT platform, event_date, count(DISTINCT user_pseudo_id) AS actual
    FROM dated WHERE platform IN ('Android', 'iOS', 'Web') GROUP BY ALL
""")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_score_beats_idle_days_and_constant_baselines_without_leakage(
    spark, large_dir
):
    scores_df = reports.churn_scores(spark, large_dir)
    assert_matches_sql(scores_df.drop("score"), CHURN_FACTS_SQL, large_dir)
    users = scores_df.toPandas().set_index("user_pseudo_id")
    assert area_under_curve(users.score, users.churned) > area_under_curve(
        users.idle_days, users.churned
    )
    assert ((users.score - users.churned) ** 2).mean() < users.churned.var(ddof=0)

    as_of = date(2024, 1, 18)
    point_in_time_scores_df = predict_churn(
        load_events(spark, large_dir).where(F.col("event_date") < as_of), as_of
    )
    assert (
        dict(point_in_time_scores_df.select("user_pseudo_id", "score").collect())
        == users.score.to_dict()
    )


def test_churn_is_scored_without_training_data(spark):
    log = [
        event(seoul("2024-01-17 23:59:59"), "recent"),
        event(seoul("2024-01-10 00:00"), ""),
        event(None, "never"),
    ]
    scores = dict(
        predict_churn(make_events_df(spark, log), date(2024, 1, 18))
        .select("user_pseudo_id", "score")
        .collect()
    )
    assert scores.keys() == {"recent", ""}
    assert 0 < scores["recent"] < scores[""] < 1


def test_churn_scores_cover_all_recent_users_in_messy_log(spark, messy_dir):
    scores_df = reports.churn_scores(spark, messy_dir).where("score BETWEEN 0 AND 1")
    assert_matches_sql(scores_df.drop("score"), CHURN_FACTS_SQL, messy_dir)


def assert_is_k_means(users: pd.DataFrame) -> None:
    points = users[list(SHARE_FEATURES)].to_numpy()
    centroids = users.groupby("segment")[list(SHARE_FEATURES)].mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (users.groupby(list(SHARE_FEATURES)).segment.nunique() == 1).all()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy()[None], axis=2)
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.98


def test_segments_are_k_means_clusters_of_exact_event_shares(spark, large_dir):
    segments_df = reports.user_segments(spark, large_dir)
    share_exprs = ", ".join(
        f"count(*) FILTER (event_name = '{SHARE_FEATURES[feature]}') / count(*) AS {feature}"
        for feature in SHARE_FEATURES
    )
    expected_sql = f"SELECT user_pseudo_id, {share_exprs} FROM user_event_log WHERE user_pseudo_id IS NOT NULL GROUP BY 1"
    assert_matches_sql(segments_df.drop("segment"), expected_sql, large_dir)
    assert_is_k_means(segments_df.toPandas())


def test_no_segment_is_empty_when_most_users_are_identical(spark):
    identical_user_events = [event(None, f"idle{i}", name=None) for i in range(2_000)]
    varied_user_events = [
        event(None, f"u{n}", name="search" if k < n else "other")
        for n in range(50)
        for k in range(50)
    ]
    assert_is_k_means(
        cluster_users(
            make_df(spark, identical_user_events + varied_user_events)
        ).toPandas()
    )
    assert cluster_users(make_df(spark, identical_user_events)).select(
        "segment"
    ).distinct().collect() == [(0,)]


def test_forecast_beats_mean_baseline_on_holdout_week(spark, large_dir):
    daily_users = run_sql(DAILY_USERS_SQL, large_dir).to_pandas()
    train = daily_users[
        daily_users.event_date.between(date(2023, 12, 1), date(2024, 1, 24))
    ]
    baseline = train.groupby("platform").actual.sum() / 55
    holdout = reports.active_user_forecast(spark, large_dir).toPandas()
    assert len(holdout.merge(daily_users)) == len(holdout) == 21
    assert (holdout.forecast - holdout.actual).abs().sum() < 0.6 * (
        holdout.platform.map(baseline) - holdout.actual
    ).abs().sum()


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_user_count(day: int) -> int:
        return 200 if day in (53, 58) else 30 if day % 7 in (1, 2) else 10

    log = [
        event(START + timedelta(day), f"u{user}")
        for day in range(62)
        for user in range(get_user_count(day))
    ]
    rows = collect_dicts(
        active_user_forecast(
            make_events_df(spark, log), date(2023, 12, 1), date(2024, 1, 24)
        )
    )
    assert len(rows) == 21
    for row in rows:
        expected = (
            0
            if row["platform"] != "Android"
            else 30 if row["event_date"].weekday() >= 5 else 10
        )
        assert row["forecast"] == pytest.approx(expected, rel=0.03)


def test_flags_injected_bots_and_shared_ids_but_not_heavy_user(spark):
    rng = Random(5)
    event_names = [f"name_{i}" for i in range(8)]

    def make_human_events(
        user_id: str, num_visits: int, platform: str = "Android"
    ) -> list[dict]:
        log = []
        for _ in range(num_visits):
            ts = START + timedelta(days=rng.randrange(60), hours=rng.uniform(8, 23))
            for _ in range(rng.randint(3, 15)):
                ts += timedelta(seconds=rng.lognormvariate(3, 1.2))
                log.append(event(ts, user_id, platform, name=rng.choice(event_names)))
        return log

    def make_bot_events(user_id: str, sample_gap) -> list[dict]:
        offsets = np.cumsum([sample_gap() for _ in range(300)])
        return [
            event(
                START + timedelta(seconds=float(offset)),
                user_id,
                name=rng.choice(event_names),
            )
            for offset in offsets
        ]

    log = [
        row
        for i in range(150)
        for row in make_human_events(f"u{i}", rng.randint(1, 12))
    ]
    log += make_human_events("devoted", 150) + [
        event(START, "one_event"),
        event(START, None),
    ]
    log += make_bot_events("metronome", lambda: 60) + make_bot_events(
        "hammer", lambda: rng.uniform(0.01, 0.5)
    )
    log += make_bot_events("sleepless", lambda: rng.expovariate(1 / 1500))
    log += [{**row, "event_name": "search"} for row in make_human_events("scraper", 30)]
    log += [
        {**row, "platform": rng.choice(["Android", "iOS", "Web"])}
        for row in make_human_events("shared", 30)
    ]
    log += [
        event(
            START + timedelta(n % 10),
            "bomber",
            params=[event_id(n)],
            name=event_names[n % 7],
        )
        for n in range(5_000)
    ]
    log += [
        {**row, "platform": platform}
        for row in make_human_events("twins", 30)
        for platform in ("iOS", "Web")
    ]
    log += [
        {**row, "event_params": [event_id(n)]}
        for row in make_human_events("ties", 30)
        for n in range(2)
    ]
    log += [
        {**row, "received_at": START + timedelta(60 + n)}
        for row in make_human_events("stuck_queue", 3)
        for n in range(60)
    ]
    log += [event(None, "undated")]
    scores_df = detect_abnormal_users(make_df(spark, log))
    rows_per_user = Counter(
        row["user_pseudo_id"] for row in log if row["user_pseudo_id"]
    )
    assert (
        dict(scores_df.select("user_pseudo_id", "log_rows").collect()) == rows_per_user
    )
    flagged_df = scores_df.where("is_abnormal")
    assert dict(flagged_df.select("user_pseudo_id", "main_signal").collect()) == {
        "metronome": "steady_beat",
        "hammer": "bursts",
        "sleepless": "long_hours",
        "scraper": "monotony",
        "shared": "device_switching",
        "bomber": "bursts",
        "twins": "device_switching",
    }


def test_ids_shared_across_devices_have_highest_anomaly_scores(spark, large_dir):
    users = (
        reports.abnormal_users(spark, large_dir)
        .toPandas()
        .sort_values("score", ascending=False)
    )
    assert set(users.user_pseudo_id[:2]) == {SHARED_USER, ""}
    assert users.is_abnormal[:2].all()
    assert users.is_abnormal.mean() < 0.005


@pytest.fixture
def causes_of(spark):
    """Return a function that learns root-cause rules from a synthetic log with errors sampled from ``error_probability``."""

    def learn_rules(error_probability) -> list[dict]:
        rng, log = Random(11), []
        for _ in range(20_000):
            platform = rng.choice(["Android", "iOS", "Web"])
            version = rng.choice(["1", "2", "3", None])
            name = f"name_{rng.randrange(10)}"
            day = rng.randrange(20)
            params = (
                []
                if rng.random() < error_probability(platform, version, name, day)
                else [event_id(1), session_param(1)]
            )
            log.append(
                event(START + timedelta(day), "u1", platform, version, params, name)
            )
        rules = CatalogRules(
            make_df(spark, [catalog_row(1, "event_id")], schemas.EVENT_CATALOG)
        )
        validated_df = rules.judge(make_df(spark, [*log, event(None)]))
        return collect_dicts(
            find_wrong_log_root_causes(
                validated_df, make_df(spark, [], schemas.APP_RELEASES)
            ).orderBy("rank")
        )

    return learn_rules


def test_finds_exactly_the_injected_root_causes(causes_of):
    def error_probability(platform, version, name, day) -> float:
        causes = (
            (platform, version) == ("iOS", "2"),
            name == "name_4" and day >= 12,
            platform == "Web" and day == 5,
        )
        return 0.9 if any(causes) else 0.03

    *rules, remainder = causes_of(error_probability)
    assert [rule["rule"] for rule in rules] == [
        "platform = 'iOS' and version = '2'",
        "event_name = 'name_4' and event_date >= '2023-12-13'",
        "platform = 'Web' and event_date = '2023-12-06'",
    ]
    assert [rule["wrong_rate"] for rule in rules] == pytest.approx([0.9] * 3, abs=0.05)
    assert {rule["main_reason"] for rule in rules} == {"missing_id"}
    assert 0.75 < sum(rule["explained_share"] for rule in rules) < 1
    assert sum(row["explained_share"] for row in (*rules, remainder)) == pytest.approx(
        1
    )
    assert sum(row["events"] for row in (*rules, remainder)) == 20_001


def test_uniform_error_rate_yields_no_rules(causes_of):
    assert [row["rule"] for row in causes_of(lambda *_: 0.1)] == [REMAINDER_LABEL]


def test_root_causes_include_single_day_web_error_spike(spark, large_dir):
    rules = [
        row.rule for row in reports.wrong_log_root_causes(spark, large_dir).collect()
    ]
    assert "platform = 'Web' and event_date = '2024-01-09'" in rules

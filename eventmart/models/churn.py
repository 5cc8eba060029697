"""Predict churn for recently active users with a model trained on historical activity."""

from collections.abc import Sequence
import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import DAY, USER
from eventmart.operators.activity import get_active_user_days
from eventmart.sources.scratch import materialized

HISTORY_DAYS = 28
HORIZON_DAYS = 14

# Number of historical cutoff dates used for training, spaced a week apart.
TRAINING_CUTOFFS = 2

_FEATURE_COLUMNS = ("idle_days", "active_days", "active_days_last_week", "days_known")

logger = logging.getLogger(__name__)


def predict_churn(events: DataFrame, as_of: date) -> DataFrame:
    """Score users active in the four weeks before ``as_of`` by their probability of no activity in the next two weeks.

    The score uses only events dated before ``as_of``. ``churned`` is the outcome observed in ``events``, so
    past scores can be backtested.
    """
    score = _fit(events.filter(F.col(DAY) < as_of), as_of)
    return _build_activity_features(events, [as_of]).select(
        USER, "active_days", "idle_days", "churned", score.alias("score")
    )


def _build_activity_features(events: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build activity features and a churn label for each cutoff date and user active in its lookback window."""
    in_range = F.col(DAY).between(
        min(cutoffs) - timedelta(HISTORY_DAYS), max(cutoffs) + timedelta(HORIZON_DAYS)
    )
    user_days = get_active_user_days(events.filter(in_range)).withColumn(
        "cut_off", F.explode(F.lit(list(cutoffs)))
    )
    days_before = F.datediff("cut_off", DAY).cast("long")
    age = F.when(days_before.between(1, HISTORY_DAYS), days_before)
    features = user_days.groupBy(USER, "cut_off").agg(
        F.min(age).alias("idle_days"),
        F.count(age).alias("active_days"),
        F.count_if(age <= 7).alias("active_days_last_week"),
        F.max(age).alias("days_known"),
        (~F.bool_or(days_before.between(1 - HORIZON_DAYS, 0))).alias("churned"),
    )
    return features.filter(F.col("active_days") > 0)


def _features() -> list[Column]:
    return [
        F.col("idle_days") / HISTORY_DAYS,
        *(F.log1p(column) for column in _FEATURE_COLUMNS),
    ]


def _fit(history: DataFrame, as_of: date) -> Column:
    """Fit a logistic regression on labels fully observed before ``as_of`` and return its scoring expression."""
    cutoffs = [
        as_of - timedelta(HORIZON_DAYS + 7 * weeks) for weeks in range(TRAINING_CUTOFFS)
    ]
    # Features are small integers, so any number of users aggregates to a few thousand weighted examples.
    with materialized(
        _build_activity_features(history, cutoffs)
        .groupBy(*_FEATURE_COLUMNS, "churned")
        .count()
    ) as examples:
        if examples.select("churned").distinct().count() < 2:
            logger.warning(
                "Before %s nobody stayed or nobody left; scores follow idle days alone.",
                as_of,
            )
            return F.col("idle_days") / (F.col("idle_days") + HORIZON_DAYS)
        training = examples.orderBy(*_FEATURE_COLUMNS, "churned").select(
            array_to_vector(F.array(*_features())).alias("features"),
            F.col("churned").cast("double").alias("label"),
            "count",
        )
        model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5).fit(
            training
        )
    terms = (
        feature * float(weight)
        for feature, weight in zip(_features(), model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))

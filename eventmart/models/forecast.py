"""A short-term forecast of daily active users per platform: a recent level times a weekday factor."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, USER

PLATFORMS = ("Android", "iOS", "Web")

# Daily user count at which a platform's own weekly seasonality and the pooled seasonality have equal weight.
SHRINKAGE_USERS = 100

# Daily values are clipped to within this fraction of the rolling median before averaging.
SPIKE_LIMIT = 0.3

LEVEL_HALF_LIFE_DAYS = 10


def active_user_forecast(
    events: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = 7,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Train on ``first_day`` to ``last_day`` and forecast the following days. ``actual`` is the observed count."""
    series = _count_daily_users(
        events, platforms, first_day, last_day + timedelta(horizon_days)
    )
    with_history = series.withColumn(
        "seen", F.when(F.col(DAY) <= last_day, F.col("actual"))
    )
    fitted = _with_level(
        _with_weekday_factor(with_history), F.datediff(F.lit(last_day), DAY)
    )
    forecast = F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0))
    return fitted.filter(F.col(DAY) > last_day).select(
        "platform", DAY, "actual", forecast.alias("forecast")
    )


def _count_daily_users(
    events: DataFrame, platforms: Sequence[str], first_day: date, last_day: date
) -> DataFrame:
    """Count distinct users per platform and day in the date range as ``actual``, filling missing days with 0."""
    filtered = events.filter(
        F.col("platform").isin(*platforms) & F.col(DAY).between(first_day, last_day)
    )
    daily_counts = filtered.groupBy("platform", DAY).agg(
        F.count_distinct(USER).alias("actual")
    )
    date_spine = (
        events.sparkSession.range(0, 1, numPartitions=1)
        .select(F.explode(F.lit(list(platforms))).alias("platform"))
        .withColumn(DAY, F.explode(F.sequence(F.lit(first_day), F.lit(last_day))))
    )
    return date_spine.join(daily_counts, ["platform", DAY], "left").fillna(
        0, ["actual"]
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add ``factor``: the ratio of a weekday's median to the platform baseline, shrunk towards the pooled ratio."""
    weekday = F.dayofweek(DAY)
    medians = series.withColumn(
        "usual", F.percentile("seen", 0.5).over(Window.partitionBy("platform", weekday))
    )
    with_baseline = medians.withColumn(
        "typical", F.avg("usual").over(Window.partitionBy("platform"))
    )
    day_window = Window.partitionBy(DAY)
    pooled = F.try_divide(
        F.sum("usual").over(day_window), F.sum("typical").over(day_window)
    )
    factor = (F.col("usual") + SHRINKAGE_USERS * pooled) / (
        F.col("typical") + SHRINKAGE_USERS
    )
    return with_baseline.withColumn("factor", F.coalesce(factor, F.lit(1.0)))


def _with_level(series: DataFrame, age_days: Column) -> DataFrame:
    """Add each platform's ``level``: the exponentially weighted mean of its clipped, deseasonalized daily counts."""
    platform_window = Window.partitionBy("platform")
    deseasonalized = series.withColumn("plain", F.try_divide("seen", "factor"))
    rolling_window = platform_window.orderBy(DAY).rowsBetween(-7, 7)
    with_median = deseasonalized.withColumn(
        "usual_level", F.percentile("plain", 0.5).over(rolling_window)
    )
    rolling_median = F.col("usual_level")
    clipped = F.least(
        F.greatest("plain", rolling_median * (1 - SPIKE_LIMIT)),
        rolling_median * (1 + SPIKE_LIMIT),
    )
    weight = F.when(
        F.col("plain").isNotNull(), F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    )
    level = F.try_divide(
        F.sum(weight * clipped).over(platform_window),
        F.sum(weight).over(platform_window),
    )
    return with_median.withColumn("level", level)

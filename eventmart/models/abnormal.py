"""Detect automated or shared user ids by comparing each id's behaviour with the population's.

Signals are rates rather than volumes, so legitimate heavy users are not flagged. Distinct events with
the same timestamp all count; duplicate deliveries of an event count once.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date, seconds_between, time_bucket
from eventmart.functions.params import PARAMS
from eventmart.operators.timeline import TimeBucketer
from eventmart.sources.scratch import materialize, materialized

# The numerator and denominator columns of each signal's rate.
SIGNALS = {
    "device_switching": ("device_switches", "gaps"),
    "long_hours": ("active_hours", "hours_of_active_days"),
    "steady_beat": ("even_gaps", "gaps"),
    "bursts": ("short_gaps", "gaps"),
    "monotony": ("commonest_name", "events"),
}

# Pseudo-observations at the median rate, added to every id so that small samples are not flagged.
PRIOR_OBSERVATIONS = 30

# Minimum number of events with the same timestamp that count as a burst. Two are normal.
BURST_EVENTS = 3

# Maximum relative difference for consecutive gaps to count as a regular interval.
INTERVAL_TOLERANCE = 0.15

# Lower bound on a signal's spread on the arcsine scale, for populations with very low variance.
MIN_SPREAD = 0.05


def detect_abnormal_users(
    log: DataFrame, threshold: float = 5.0, tz: str = TIME_ZONE
) -> DataFrame:
    """Return each user's signal rates and anomaly ``score``, with ``is_abnormal`` set above ``threshold``.

    The score is the Euclidean norm of the robust z-scores, counting only signals above the population
    median. ``main_signal`` names the strongest signal of an abnormal id.
    """
    counts = _compute_signal_counts(log, tz)
    rates = {
        name: F.try_divide(numerator, denominator)
        for name, (numerator, denominator) in SIGNALS.items()
    }
    medians = counts.agg(
        *(F.percentile_approx(rate, 0.5).alias(name) for name, rate in rates.items())
    ).first()
    stabilized = {
        name: _stabilized_rate(*SIGNALS[name], medians[name] or 0.0) for name in SIGNALS
    }
    quantiles = counts.agg(
        *(
            F.percentile_approx(x, [0.5, 0.84]).alias(name)
            for name, x in stabilized.items()
        )
    ).first()
    z_scores = {
        name: _clipped_z_score(stabilized[name], *(quantiles[name] or (0.0, 0.0)))
        for name in SIGNALS
    }

    score = F.sqrt(sum(z * z for z in z_scores.values()))
    top_signal = F.greatest(
        *(
            F.struct(z.alias("by"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    return counts.select(
        USER,
        "log_rows",
        "events",
        *(rate.alias(name) for name, rate in rates.items()),
        score.alias("score"),
        (score > threshold).alias("is_abnormal"),
        F.when(score > threshold, top_signal["name"]).alias("main_signal"),
    )


def _stabilized_rate(numerator: str, denominator: str, prior_rate: float) -> Column:
    """Shrink the rate towards ``prior_rate`` and apply the variance-stabilizing arcsine square root transform."""
    rate = (F.col(numerator) + PRIOR_OBSERVATIONS * prior_rate) / (
        F.col(denominator) + PRIOR_OBSERVATIONS
    )
    return F.asin(F.sqrt(F.least(rate, F.lit(1.0))))


def _clipped_z_score(value: Column, median: float, p84: float) -> Column:
    return F.greatest((value - median) / max(p84 - median, MIN_SPREAD), F.lit(0.0))


def _compute_signal_counts(log: DataFrame, tz: str) -> DataFrame:
    """Compute the per-user counts for each signal. Events with a null timestamp only affect the event name counts."""
    hash_inputs = {
        "name": ["event_name"],
        "device": ["platform", "app_info.version"],
        "details": [PARAMS],
    }
    hashes = (F.xxhash64(*columns).alias(name) for name, columns in hash_inputs.items())
    with materialized(
        log.dropna(subset=USER).groupBy(USER, TIME, *hashes).count()
    ) as events:
        name_counts = events.groupBy(USER, "name").agg(
            F.sum("count").alias("log_rows"), F.count("*").alias("events")
        )
        per_user = name_counts.groupBy(USER).agg(
            *(F.sum(name).alias(name) for name in ("log_rows", "events")),
            F.max("events").alias("commonest_name"),
        )
        return materialize(
            per_user.join(
                _compute_gap_stats(events.dropna(subset=TIME), tz), USER, "left"
            ).fillna(0)
        )


def _compute_gap_stats(events: DataFrame, tz: str) -> DataFrame:
    """Compute per-user statistics on the time gaps between distinct events, including zero-length gaps."""
    per_device = events.groupBy(USER, TIME, "device").agg(
        F.count("*").alias("count"), F.min("name").alias("name")
    )
    per_time = per_device.groupBy(USER, TIME).agg(
        (F.sum("count") - 1).alias("ties"),
        (F.sum("count") - F.max("count")).alias("on_other_devices"),
        F.max(F.struct("count", "device"))["device"].alias("device"),
        F.min("name").alias("name"),
    )
    lag_lead = TimeBucketer(events).with_neighbours(
        per_time, [USER], [TIME], [TIME, "device", "name"], before=-1, after=1
    )
    prev_time = F.col(f"before.{TIME}")
    hour = timedelta(hours=1)
    ties = F.col("ties")
    gap = seconds_between(prev_time, TIME)
    next_gap = seconds_between(TIME, f"after.{TIME}")
    # Exclude app timers, such as player progress reports, which repeat one event name. Bots are periodic across names.
    is_timer = F.col("name") == F.col("after.name")
    aggregates = {
        "gaps": F.count(gap) + F.sum(ties),
        "device_switches": F.count_if(F.col("device") != F.col("before.device"))
        + F.sum("on_other_devices"),
        "even_gaps": F.count_if(
            (F.abs(next_gap - gap) <= INTERVAL_TOLERANCE * gap) & ~is_timer
        ),
        "short_gaps": F.count_if(gap < 1)
        + F.sum(F.when(ties + 1 >= BURST_EVENTS, ties).otherwise(0)),
        "active_hours": F.count_if(
            ~time_bucket(TIME, hour).eqNullSafe(time_bucket(prev_time, hour))
        ),
        "hours_of_active_days": 24
        * F.count_if(~local_date(TIME, tz).eqNullSafe(local_date(prev_time, tz))),
    }
    return lag_lead.groupBy(USER).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

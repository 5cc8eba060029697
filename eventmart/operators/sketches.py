"""Approximate aggregations using mergeable, bounded-size sketches. Only sketches are shuffled, never raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SEGMENT, SESSION, TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date, seconds_between
from eventmart.functions.params import PARAMS, param_value_text
from eventmart.operators.activity import ROLLING_WINDOW_DAYS
from eventmart.operators.events import explode_events_with_sessions

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
DELAY_PERCENTILES = (50, 90, 99)


def approx_active_users(events: DataFrame) -> DataFrame:
    """Return each segment's exact event count, approximate users and sessions, and the day's approximate users."""
    segment_sketches = (
        explode_events_with_sessions(events)
        .groupBy(*SEGMENT)
        .agg(
            F.count_if("is_event").alias("events"),
            _distinct_sketch(USER).alias("users"),
            _distinct_sketch(*SESSION).alias("sessions"),
        )
    )
    return segment_sketches.select(
        *SEGMENT,
        "events",
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(Window.partitionBy(DAY))
        ).alias("daily_active_user"),
        F.hll_sketch_estimate("users").alias("daily_active_device"),
        F.hll_sketch_estimate("sessions").alias("sessions"),
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch, ``users``, for each day with at least one user."""
    return (
        events.filter(F.col(USER).isNotNull())
        .groupBy(DAY)
        .agg(_distinct_sketch(USER).alias("users"))
    )


def rolling_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day and cumulative distinct users from daily sketches."""
    date_window = Window.orderBy(F.unix_date(DAY))

    def estimate_users_since(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("users").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        DAY,
        *(
            estimate_users_since(1 - num_days).alias(f"users_{num_days}d")
            for num_days in ROLLING_WINDOW_DAYS
        ),
        estimate_users_since(Window.unboundedPreceding).alias("users_to_date"),
    )


def _distinct_sketch(*columns: str) -> Column:
    """Build a HyperLogLog sketch of distinct ``columns`` tuples, skipping rows where the last column is null."""
    # Hash the values first: the sketch ignores empty strings, but an empty string is a valid user id.
    return F.hll_sketch_agg(
        F.when(F.col(columns[-1]).isNotNull(), F.xxhash64(*columns)), HLL_LG_CONFIG_K
    )


def approx_delay_quantiles(events: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Estimate arrival delay percentiles per received date and platform."""
    fractions = [percent / 100 for percent in DELAY_PERCENTILES]
    quantiles = F.percentile_approx(
        seconds_between(TIME, "received_at"), fractions, QUANTILE_ACCURACY
    )
    return events.groupBy(
        local_date("received_at", tz).alias("received_date"), "platform"
    ).agg(
        F.count("*").alias("events"),
        *(
            quantiles[index].alias(f"p{percent}_seconds")
            for index, percent in enumerate(DELAY_PERCENTILES)
        ),
    )


def approx_frequent_param_values(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every value with at least ``min_share`` of its parameter key's occurrences, and none below half that."""
    params = log.select(F.inline(PARAMS))
    pairs = params.select(
        F.col("key").alias("param_key"), param_value_text(F.col("value")).alias("text")
    ).dropna()

    # A frequent-items sketch tracking n values has a count error below 3/n of the total. That is
    # within the min_share / 4 margin between the threshold and each of the two guaranteed bounds.
    threshold = 0.75 * min_share
    k = int(2 / min_share)
    max_items_tracked = int(15 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("text"), F.lit(k), F.lit(max_items_tracked)
    )
    top_k_by_key = pairs.groupBy("param_key").agg(
        top_k.alias("leaders"), F.count("*").alias("key_total")
    )
    value_counts = top_k_by_key.select(
        "param_key",
        F.inline("leaders").alias("param_value", "occurrences"),
        "key_total",
    )
    return value_counts.filter(F.col("occurrences") >= threshold * F.col("key_total"))

"""Last-touch attribution of purchases to push campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date, add_duration
from eventmart.functions.params import last_int_param, last_string_param
from eventmart.operators.events import distinct_events
from eventmart.operators.timeline import TimeBucketer
from eventmart.sources.scratch import materialize

PURCHASE, TOUCH = "purchase", "push_open"
LOOKBACK_WINDOW = timedelta(hours=168)


def attribute_revenue(
    log: DataFrame, lookback: timedelta = LOOKBACK_WINDOW, tz: str = TIME_ZONE
) -> DataFrame:
    """Aggregate purchases, buyers and revenue per day, platform and ``campaign``, after deduplicating events.

    A purchase is attributed to the last campaign its user opened, on any platform, within ``lookback``. Timestamp
    ties are broken by the smallest campaign value. Unattributed purchases have a null campaign.
    """
    event_name = F.col("event_name")
    price = F.col("price")
    count = F.col("count")
    deduplicated = distinct_events(
        log.filter(event_name.isin(PURCHASE, TOUCH) & F.isnotnull(TIME))
    )
    param_columns = last_int_param("price").alias("price"), last_string_param(
        "campaign"
    ).alias("campaign")
    events = materialize(
        deduplicated.select(event_name, USER, TIME, "platform", *param_columns)
    )

    push_opens = events.filter(event_name == TOUCH).dropna(subset=[USER, "campaign"])
    touches = push_opens.groupBy(USER, TIME).agg(F.min("campaign").alias("campaign"))
    purchases = events.filter(event_name == PURCHASE).select(
        USER, TIME, "platform", "price"
    )
    matched = TimeBucketer(events).count_as_of(
        purchases, touches, [USER], by=[TIME, "platform", "price"]
    )

    campaign = F.when(
        F.col(TIME) <= add_duration(f"latest.{TIME}", lookback),
        F.col("latest.campaign"),
    )
    return matched.groupBy(
        local_date(TIME, tz).alias(DAY), "platform", campaign.alias("campaign")
    ).agg(
        F.sum(count).alias("purchases"),
        F.sum(F.when(price.isNull(), count).otherwise(0)).alias("unpriced_purchases"),
        F.count_distinct(USER).alias("buyers"),
        F.sum(F.zeroifnull(price).cast("decimal(38, 0)") * count).alias("revenue"),
    )

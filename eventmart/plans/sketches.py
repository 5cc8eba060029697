"""Job that stores the daily HyperLogLog sketches used to estimate rolling and all-time distinct users."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventmart.conventions import DAY, TIME_ZONE
from eventmart.operators.events import get_dated_events
from eventmart.operators.sketches import daily_user_sketches
from eventmart.sources.days import DateRange
from eventmart.sources.readers import read_event_log
from eventmart.sources.scratch import materialized
from eventmart.sources.tables import Table


def store_user_sketches(
    spark: SparkSession,
    log: str,
    target: str,
    first: date | None = None,
    last: date | None = None,
    *,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Overwrite the sketches for dates from ``first`` to ``last`` that have users, and return the full table."""
    events = get_dated_events(
        read_event_log(spark, log, DateRange.between(first, last), tz), tz
    )
    with materialized(daily_user_sketches(events)) as sketches:
        table = Table(spark, target, sketches.schema, DAY)
        table.replace_days(sketches)
    return table.read()

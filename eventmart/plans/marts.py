"""Jobs that write the indicator marts. ``log`` and ``catalog`` are table names or Parquet paths."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.conventions import DAY, TIME_ZONE
from eventmart.functions.dates import get_target_date
from eventmart.operators.attribution import attribute_revenue
from eventmart.operators.events import get_dated_events
from eventmart.operators.marts import (
    build_activity_facts,
    compare_marts,
    indicator_mart,
    compute_mart_counts,
    build_segment_mart,
    user_indicator_mart,
)
from eventmart.operators.quality import CatalogRules
from eventmart.sources.days import DateRange
from eventmart.sources.readers import read_event_catalog, read_event_log, read_source
from eventmart.sources.scratch import materialize, materialized
from eventmart.sources.tables import Table


class MartTables:
    """Writes the 15-column ``mart``, the 14-column ``user_mart`` or both, kept in sync by a single log scan."""

    def __init__(
        self,
        spark: SparkSession,
        mart: str | None = None,
        user_mart: str | None = None,
        tz: str = TIME_ZONE,
        now: datetime | None = None,
    ):
        mart_specs = (
            (mart, schemas.INDICATOR_MART, indicator_mart),
            (user_mart, schemas.USER_INDICATOR_MART, user_indicator_mart),
        )
        self._layouts = {
            Table(spark, name, schema, DAY): build_mart
            for name, schema, build_mart in mart_specs
            if name
        }
        if not self._layouts:
            raise ValueError("Name the mart, the user mart or both.")
        self.tables = list(self._layouts)
        self._tz, self._now = tz, now

    def replace(self, events: DataFrame, catalog: str, days: DateRange | None) -> None:
        """Overwrite the date partitions present in ``events``, and clear those in ``days`` that have no events."""
        rules = CatalogRules(read_event_catalog(events.sparkSession, catalog))
        with materialized(compute_mart_counts(events, rules)) as counts:
            for table, build_mart in self._layouts.items():
                table.replace_days(build_mart(counts, self._tz, self._now), days)

    def rebuild(self, log: str, catalog: str, days: DateRange) -> None:
        self.replace(
            _read_dated_events(self.tables[0].spark, log, days, self._tz), catalog, days
        )

    def read(self, days: DateRange | None = None) -> DataFrame:
        """Read the first configured mart table."""
        return self.tables[0].read(days)


def run_indicator_mart(
    spark: SparkSession,
    run_date: date | str,
    log: str,
    catalog: str,
    mart: str,
    *,
    tz: str = TIME_ZONE,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite the 15-column mart's partition for ``run_date``, and return the stored partition."""
    days = DateRange.one(get_target_date(run_date))
    marts = MartTables(spark, mart, tz=tz, now=now)
    marts.rebuild(log, catalog, days)
    return marts.read(days)


def run_user_indicator_mart(
    spark: SparkSession,
    run_date: date | str,
    log: str,
    catalog: str,
    mart: str,
    *,
    tz: str = TIME_ZONE,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite the 14-column mart's partition for the day before ``run_date``, and return the stored partition."""
    days = DateRange.one(get_target_date(run_date, lag_days=1))
    marts = MartTables(spark, user_mart=mart, tz=tz, now=now)
    marts.rebuild(log, catalog, days)
    return marts.read(days)


def backfill_indicator_mart(
    spark: SparkSession,
    log: str,
    catalog: str,
    mart: str | None = None,
    first: date | None = None,
    last: date | None = None,
    *,
    user_mart: str | None = None,
    received_before: datetime | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Backfill one or both marts from ``first`` to ``last`` in a single pass, and return the first mart.

    Partitions without events are cleared only if both bounds are given, because a mart's history may exceed
    the log's retention period. ``received_before`` limits the input to events received before that time.
    """
    days = DateRange.between(first, last)
    marts = MartTables(spark, mart, user_mart, tz)
    events = _read_dated_events(spark, log, days, tz)
    if received_before is not None:
        events = events.filter(F.col("received_at") < received_before)
    marts.replace(events, catalog, days if first and last else None)
    return marts.read()


def refresh_late_days(
    spark: SparkSession,
    log: str,
    catalog: str,
    mart: str | None,
    received_since: datetime,
    *,
    user_mart: str | None = None,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Rebuild mart partitions with events received at or after ``received_since``, and return the first mart."""
    marts = MartTables(spark, mart, user_mart, tz)
    late_events = _read_dated_events(spark, log, None, tz).filter(
        F.col("received_at") >= received_since
    )
    marts.rebuild(log, catalog, DateRange.found_in(late_events))
    return marts.read()


def audit_indicator_mart(
    spark: SparkSession,
    log: str,
    catalog: str,
    mart: str,
    first: date | None = None,
    last: date | None = None,
    *,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Reconcile either indicator mart, per date, against a recomputation from the current log and catalog."""
    days = DateRange.between(first, last)
    counts = compute_mart_counts(
        _read_dated_events(spark, log, days, tz),
        CatalogRules(read_event_catalog(spark, catalog)),
    )
    build_mart = (
        indicator_mart
        if "year" in read_source(spark, mart).columns
        else user_indicator_mart
    )
    expected = build_mart(materialize(counts), tz)
    return compare_marts(
        read_source(spark, mart, expected.schema).filter(days.include()), expected
    )


def run_segment_mart(
    spark: SparkSession,
    log: str,
    catalog: str,
    mart: str,
    first: date | None = None,
    last: date | None = None,
    *,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Overwrite the partitions from ``first`` to ``last`` in the one-row-per-segment mart, and return the mart."""
    days = DateRange.between(first, last)
    table = Table(spark, mart, schemas.SEGMENT_MART, DAY)
    # Week-to-date sessions need events starting from the Sunday on or before the first date.
    week_start = first and first - timedelta(days=first.isoweekday() % 7)
    events = _read_dated_events(spark, log, DateRange.between(week_start, last), tz)
    with materialized(
        build_activity_facts(events, CatalogRules(read_event_catalog(spark, catalog)))
    ) as facts:
        with materialized(build_segment_mart(facts).filter(days.include())) as mart_df:
            table.replace_days(mart_df, days if first and last else None)
    return table.read()


def run_revenue_mart(
    spark: SparkSession, log: str, mart: str, *, tz: str = TIME_ZONE
) -> DataFrame:
    """Overwrite the mart of purchases and revenue per day, platform and push campaign, and return it."""
    return Table.holding(
        attribute_revenue(read_event_log(spark, log), tz=tz), mart, DAY
    ).read()


def _read_dated_events(
    spark: SparkSession, log: str, days: DateRange | None, tz: str
) -> DataFrame:
    return get_dated_events(read_event_log(spark, log, days, tz), tz)

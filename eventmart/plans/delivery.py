"""End-to-end ingestion of one batch of collector lines into the event log and both marts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.conventions import DAY, TIME_ZONE
from eventmart.operators.lines import parse_lines
from eventmart.operators.marts import compare_marts
from eventmart.plans.ingest import LineIngestor
from eventmart.plans.marts import MartTables
from eventmart.sources.days import DateRange
from eventmart.sources.scratch import materialized
from eventmart.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeliveryOutcome:
    """The dates that were rebuilt, and the ISO dates on which the two marts differ afterwards."""

    refreshed: DateRange
    disagreeing: list[str]


def deliver_lines(
    lines: DataFrame,
    log: str,
    quarantine: str,
    catalog: str,
    mart: str,
    user_mart: str,
    *,
    tz: str = TIME_ZONE,
) -> DeliveryOutcome:
    """Append new events from ``lines`` to the log, and rebuild the affected date partitions in both marts.

    Affected dates are recorded in the ``<log>_stale_days`` table before the append and cleared once both marts
    are rebuilt, so a rerun rebuilds them even if the events are already stored. Any dates on which the marts
    still differ are logged.
    """
    spark = lines.sparkSession
    ingestor = LineIngestor(spark, log, quarantine, tz)
    marts = MartTables(spark, mart, user_mart, tz)
    stale_dates_table = Table(
        spark, f"{log}_stale_days", schemas.build_struct(event_date=schemas.DATE)
    )
    with materialized(parse_lines(lines)) as parsed:
        ingestor.add(
            parsed,
            announce=lambda events: stale_dates_table.append_rows(
                events.select(DAY).distinct()
            ),
        )

    stale_dates = DateRange.found_in(stale_dates_table.read())
    if stale_dates.only:
        marts.rebuild(log, catalog, stale_dates)
        stale_dates_table.overwrite(stale_dates_table.read().limit(0))

    comparison = compare_marts(
        *(table.read().drop("year", "month") for table in marts.tables)
    )
    mismatches = (
        comparison.filter(F.col("status") != "current")
        .orderBy(DAY)
        .select(F.col(DAY).cast("string"))
    )
    mismatched_dates = [day for (day,) in mismatches.collect()]
    if mismatched_dates:
        logger.warning(
            "%s and %s disagree on %s.", mart, user_mart, ", ".join(mismatched_dates)
        )
    return DeliveryOutcome(stale_dates, mismatched_dates)

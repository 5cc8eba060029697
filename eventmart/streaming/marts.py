"""Streaming updates to the 15-column indicator mart."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart import schemas
from eventmart.conventions import DAY, SEGMENT, TIME_ZONE
from eventmart.operators.events import get_dated_events
from eventmart.operators.marts import (
    build_activity_facts,
    count_members,
    indicator_mart,
    build_mart_members,
)
from eventmart.operators.quality import CatalogRules
from eventmart.sources.tables import Table
from eventmart.streaming.members import DistinctCounts
from eventmart.streaming.runner import pin_catalog_snapshot, start_foreach_batch


def stream_indicator_mart(
    log: DataFrame,
    catalog: DataFrame,
    mart: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    tz: str = TIME_ZONE,
) -> StreamingQuery:
    """Overwrite the date partitions of ``mart`` affected by each micro-batch of the ``log`` stream.

    The mart always matches a backfill of the rows seen so far, validated against the initial ``catalog`` snapshot.
    Its running counts are stored in the date-partitioned tables ``<mart>_counts`` and ``<mart>_counts_members``.
    """
    rules = CatalogRules(pin_catalog_snapshot(catalog, checkpoint))

    def build_members(batch_df: DataFrame) -> DataFrame:
        return build_mart_members(
            build_activity_facts(get_dated_events(batch_df, tz), rules)
        )

    table = Table(log.sparkSession, mart, schemas.INDICATOR_MART, DAY)
    keys = (*SEGMENT, "is_day")
    counts = DistinctCounts(
        f"{mart}_counts",
        build_members(log),
        count_members,
        keys,
        "segment",
        ["pairs", "wrong_pairs"],
    )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        changed_dates = counts.add(batch_df, batch_id)
        table.replace_days(indicator_mart(counts.table.read(changed_dates), tz))

    return start_foreach_batch(
        log, build_members, write_batch, checkpoint, interval, upserted=counts.table
    )

"""Skew-resistant window operations that never sort a key's full history in a single task.

A plain window sends all rows of a key to one task, and a shared user id can account for a third of the log.
These operations split each key's rows into short time buckets that are processed independently. Only a fixed
number of rows per bucket is then combined per key, so that step is bounded by the time range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import TIME
from eventmart.functions.dates import MICROSECOND, micros_between, time_bucket

SLOT = timedelta(minutes=5)

# Traffic bursts, mass duplicates or clocks reset to the same time can put much of the log in one bucket.
# The top FULLEST_SLOTS buckets are subdivided if they exceed both CROWDED_ROWS and twice the smallest of them.
FULLEST_SLOTS = 200
CROWDED_ROWS = 20_000
FINE_SLOT = timedelta(milliseconds=100)


class TimeBucketer:
    """Time bucketing adapted to the skew in ``events``. It affects load balancing only, never results.

    Rows passed to its methods must have a non-null ``event_timestamp``.
    """

    def __init__(self, events: DataFrame):
        top_buckets = (
            events.groupBy(time_bucket(TIME, SLOT))
            .count()
            .orderBy(F.desc("count"))
            .take(FULLEST_SLOTS)
        )
        baseline_count = (
            top_buckets[-1]["count"] if len(top_buckets) == FULLEST_SLOTS else 0
        )
        self._crowded = [
            bucket
            for bucket, count in top_buckets
            if count > max(CROWDED_ROWS, 2 * baseline_count)
        ]

    def slot(self, timestamp_col: str = TIME) -> Column:
        """Return the bucket id for ``timestamp_col``. Ids are non-decreasing over time."""
        bucket = time_bucket(timestamp_col, SLOT)
        if not self._crowded:
            return bucket
        return F.when(
            bucket.isin(self._crowded), time_bucket(timestamp_col, FINE_SLOT)
        ).otherwise(bucket * (SLOT // FINE_SLOT))

    def with_neighbours(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        value_cols: Sequence[str],
        **offsets: int,
    ) -> DataFrame:
        """Add a lead or lag struct of ``value_cols`` for each column name and row offset in ``offsets``.

        Negative offsets lag, and out-of-range offsets give null. ``order_cols`` must start with the timestamp.
        Rows are deduplicated on ``keys`` and ``order_cols``, keeping the greatest by the remaining columns.
        """
        sort_key = F.struct(*order_cols)
        value = F.struct(*value_cols)
        tiebreak_cols = [
            name for name in rows.columns if name not in (*keys, *order_cols)
        ]
        bucket_window = Window.partitionBy(*keys, "_slot").orderBy(
            *order_cols, *tiebreak_cols
        )
        is_tied = F.lead(sort_key).over(bucket_window).eqNullSafe(sort_key)
        deduplicated = (
            self._slotted(rows)
            .withColumn("_is_tied", is_tied)
            .filter(~F.col("_is_tied"))
        )

        max_offset = max(abs(offset) for offset in offsets.values())
        is_inner = F.lag(F.lit(True), max_offset).over(bucket_window) & F.lead(
            F.lit(True), max_offset
        ).over(bucket_window)
        bucket_neighbours = deduplicated.select(
            *rows.columns,
            F.when(is_inner, F.col("_slot")).alias("_inner_slot"),
            *(
                F.lead(value, offset).over(bucket_window).alias(name)
                for name, offset in offsets.items()
            ),
        )
        # A key's boundary rows share the null _inner_slot partition, which resolves neighbours across buckets.
        boundary_window = Window.partitionBy(*keys, "_inner_slot").orderBy(*order_cols)
        return bucket_neighbours.select(
            *rows.columns,
            *(
                F.coalesce(name, F.lead(value, offset).over(boundary_window)).alias(
                    name
                )
                for name, offset in offsets.items()
            ),
        )

    def count_as_of(
        self,
        probes: DataFrame,
        changes: DataFrame,
        keys: Sequence[str],
        by: Sequence[str],
    ) -> DataFrame:
        """As-of join each probe row to its key's latest change at or before it, however old, and count the probes.

        Returns ``keys``, the probe columns in ``by``, ``count`` and ``latest``. ``latest`` is null or a struct
        of the change's timestamp and other columns; the greatest struct breaks ties. Counts are per
        bucket, so a group can appear more than once unless ``by`` includes the timestamp.
        """
        bucket_keys = [*keys, "_slot"]
        latest = F.struct(
            TIME, *(name for name in changes.columns if name not in (*keys, TIME))
        ).alias("latest")
        bucketed_changes = self._slotted(changes).select(*bucket_keys, TIME, latest)
        bucket_window = Window.partitionBy(*bucket_keys).orderBy(
            TIME, F.asc_nulls_last("latest")
        )
        running_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
        bucket_matches = (
            self._slotted(probes)
            .unionByName(bucketed_changes, allowMissingColumns=True)
            .select(
                *bucket_keys,
                *by,
                "count",
                F.last("latest", ignorenulls=True).over(running_window).alias("latest"),
                F.lead(F.lit(False), 1, True).over(bucket_window).alias("_closes_slot"),
            )
            .filter(F.col("count").isNotNull() | F.col("_closes_slot"))
            .groupBy(*bucket_keys, *by, "latest")
            .agg(
                F.sum("count").alias("count"),
                F.bool_or("_closes_slot").alias("_closes_slot"),
            )
        )
        # Only each bucket's last row enters the per-key partition, to look up the state at the start of the bucket.
        boundary_window = Window.partitionBy(
            *keys, F.when(~F.col("_closes_slot"), F.col("_slot"))
        ).orderBy("_slot")
        prior_state = F.last("latest", ignorenulls=True).over(
            boundary_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        as_of_state = F.coalesce(
            "latest",
            F.first("_opening", ignorenulls=True).over(
                Window.partitionBy(*bucket_keys)
            ),
        )
        matched = bucket_matches.withColumn("_opening", prior_state).select(
            *keys, *by, "count", as_of_state.alias("latest")
        )
        return matched.filter(F.col("count").isNotNull())

    def _slotted(self, rows: DataFrame) -> DataFrame:
        """Add the bucket id and a ``count`` column.

        Duplicates land in the same bucket at any granularity, so they are pre-aggregated before the shuffle
        if any bucket is skewed. Without skew there cannot be many duplicates, so that extra shuffle is skipped.
        """
        counted = (
            rows.groupBy(*rows.columns).count()
            if self._crowded
            else rows.withColumn("count", F.lit(1))
        )
        return counted.withColumn("_slot", self.slot())


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_col: str, block: Column, amount: str
) -> DataFrame:
    """Add each key's cumulative sum (``running_total``) and overall sum (``grand_total``) of ``amount``.

    ``block`` splits the rows into a bounded number of blocks and must be non-decreasing in ``order_col``.
    The per-key window processes only one subtotal per block. Keys must not be null.
    """
    rows = rows.withColumn("_block", block)
    subtotals = rows.groupBy(*keys, "_block").agg(F.sum(amount).alias("_subtotal"))
    running_window = Window.partitionBy(*keys).orderBy("_block")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *keys,
        "_block",
        (F.sum("_subtotal").over(running_window) - F.col("_subtotal")).alias("_offset"),
        F.sum("_subtotal").over(total_window).alias("grand_total"),
    )
    block_running_total = F.sum(amount).over(
        Window.partitionBy(*keys, "_block").orderBy(order_col)
    )
    joined = rows.join(offsets, [*keys, "_block"])
    return joined.withColumn(
        "running_total", F.col("_offset") + block_running_total
    ).drop("_block", "_offset")


def assign_span_groups(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``run``, a 1-based group id per key for spans at most ``gap`` apart (gaps and islands).

    Spans go from ``started_at`` to ``ended_at`` and may overlap. They must be pre-aggregated so that each
    key has only a few per ``gap`` interval.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = micros_between(max_previous_end, "started_at") <= gap // MICROSECOND
    flagged = spans.withColumn("_opens", F.when(is_within_gap, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("_opens").over(key_window)).drop("_opens")

"""Control output partition and file layout while avoiding shuffles and sorts.

A nested log row takes several times its on-disk size in a shuffle, and even more in a sort.
"""

from collections.abc import Collection, Mapping
from contextlib import AbstractContextManager
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.session import default_settings
from eventmart.sources.days import DateRange

# Up to this on-disk size, shuffling a date partition is cheaper than scanning it separately.
SMALL_DAY_BYTES = 512 << 10

_UNSORTED_WRITES = {
    # A task that writes to more partitions than this falls back to sorting its remaining rows.
    "spark.sql.maxConcurrentOutputFileWriters": "200",
    # Spark would otherwise run a union of single-partition DataFrames as one task.
    "spark.sql.unionOutputPartitioning": "false",
}


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let each task keep one file open per output partition instead of sorting by partition."""
    return default_settings(spark, _UNSORTED_WRITES)


def gather_days(
    stored: DataFrame, day_column: str, sizes: Mapping[int | None, int], part_bytes: int
) -> DataFrame:
    """Select days from date-partitioned ``stored``, each in at most ``ceil(size / part_bytes)`` Spark partitions.

    ``sizes`` maps each requested epoch day to its on-disk size in bytes and must not be empty. Large date partitions
    are scanned separately and coalesced without a shuffle. Write the result under :func:`unsorted_writes`.
    """
    small_day_sizes = {
        day: size
        for day, size in sizes.items()
        if size <= min(SMALL_DAY_BYTES, part_bytes)
    }
    dfs = [
        stored.filter(_partition_filter(day_column, [day])).coalesce(
            ceil(size / part_bytes)
        )
        for day, size in sizes.items()
        if day not in small_day_sizes
    ]
    if small_day_sizes:
        parallelism = stored.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(len(small_day_sizes), parallelism),
            ceil(sum(small_day_sizes.values()) / SMALL_DAY_BYTES),
        )
        dfs.append(
            stored.filter(_partition_filter(day_column, small_day_sizes)).repartition(
                num_tasks, day_column
            )
        )
    return reduce(DataFrame.union, dfs)


def _partition_filter(day_column: str, days: Collection[int | None]) -> Column:
    epoch_days = frozenset(days) - {None}
    condition = DateRange(
        min(epoch_days, default=None), max(epoch_days, default=None), epoch_days
    ).include(day_column)
    return condition | F.isnull(day_column) if None in days else condition

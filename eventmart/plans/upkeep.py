"""Table maintenance jobs: full overwrites, small-file compaction and user erasure."""

from datetime import datetime
from functools import partial
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME_ZONE, USER
from eventmart.operators.joins import join_salted, bloom_semi_join
from eventmart.plans.ingest import with_partition_date
from eventmart.sources.days import DateRange
from eventmart.sources.files import StoragePath
from eventmart.sources.layout import gather_days
from eventmart.sources.readers import read_source
from eventmart.sources.scratch import materialize, materialized
from eventmart.sources.tables import Table, TableMismatchError

TARGET_FILE_BYTES = 128 << 20

# Each large partition adds a scan to the query plan, so a long history is compacted in batches.
DAYS_PER_WRITE = 200


def replace_table(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    by_day: bool = False,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Overwrite ``target`` with the current data and schema of ``source``, and return it.

    Set ``by_day`` to partition a log by event date. A failed run leaves the previous data and schema intact.
    """
    source_df = read_source(spark, source)
    if by_day:
        return Table.holding(
            with_partition_date(source_df, tz), target, DAY, redefine=True, as_read=True
        ).read()
    return Table.holding(source_df, target, redefine=True).read()


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with more files than their size requires, and return file counts per partition.

    Rows are unchanged, and other partitions are not rewritten. A rerun completes an interrupted run.
    """
    target_table = _open_partitioned_table(spark, table)
    day = F.col(target_table.day_column)
    before = materialize(
        _partition_file_stats(target_table).withColumn(
            "allowance", F.ceil(F.col("bytes") / target_bytes)
        )
    )
    fragmented = before.filter(F.col("files") > F.col("allowance"))
    # Safe to collect: there is at most one row per date.
    partition_sizes = fragmented.select(F.unix_date("day"), "bytes").collect()
    for start in range(0, len(partition_sizes), DAYS_PER_WRITE):
        batch_sizes = dict(partition_sizes[start : start + DAYS_PER_WRITE])
        repartition = partial(
            gather_days,
            day_column=target_table.day_column,
            sizes=batch_sizes,
            part_bytes=target_bytes,
        )
        target_table.rewrite_days(target_table.read(), repartition)
    after = _partition_file_stats(target_table).select(
        F.col("day").alias(target_table.day_column), F.col("files").alias("files_after")
    )
    counts = before.join(after, day.eqNullSafe(F.col("day")))
    return counts.select(
        day,
        F.col("files").alias("files_before"),
        F.col("bytes").alias("bytes_before"),
        "files_after",
    )


def erase_inactive_users(
    spark: SparkSession, cutoff: datetime, log_table: str, logins_table: str
) -> DataFrame:
    """Delete users inactive since ``cutoff`` from both tables, and return deletion counts per date partition.

    Activity is a received event or a login. Partitions without inactive users are not rewritten.
    Deleting a user never makes another user inactive, so a rerun completes an interrupted run.
    """
    tables = {
        "received_at": _open_partitioned_table(spark, log_table),
        "logged_in_at": _open_partitioned_table(spark, logins_table),
    }
    activity = DataFrame.union(
        *(
            table.read().select(USER, F.col(time_col).alias("at"))
            for time_col, table in tables.items()
        )
    )
    last_activity = (
        activity.dropna(subset=USER).groupBy(USER).agg(F.max("at").alias("at"))
    )
    with materialized(
        last_activity.filter(F.col("at") < cutoff).select(USER)
    ) as inactive:
        return DataFrame.union(
            *(
                _delete_user_rows(table, inactive, time_col)
                for time_col, table in tables.items()
            )
        )


def _delete_user_rows(table: Table, users: DataFrame, salt_col: str) -> DataFrame:
    day = F.col(table.day_column)
    user_row_counts = (
        bloom_semi_join(table.read(), users, [USER])
        .groupBy(day.alias("day"), USER)
        .count()
        .join(users, USER)
    )
    delete_counts = user_row_counts.groupBy("day").agg(
        F.sum("count").alias("rows_erased"), F.count("*").alias("users_erased")
    )
    delete_counts = materialize(delete_counts)
    if not delete_counts.isEmpty():
        affected = table.read().filter(_partition_filter(day, delete_counts))
        row_counts = affected.groupBy(day.alias("day")).count()
        dates_to_drop = (
            delete_counts.select("day", "rows_erased")
            .intersect(row_counts)
            .select(F.col("day").cast("string"))
            .collect()
        )
        table.rewrite_days(join_salted(affected, users, [USER], [salt_col], "anti"))
        for (partition_date,) in dates_to_drop:
            table.delete_day(partition_date)
    return delete_counts.select(F.lit(table.name).alias("table"), "*")


def _open_partitioned_table(spark: SparkSession, name: str) -> Table:
    table = Table.existing(spark, name)
    if table.day_column is None:
        raise TableMismatchError(f"{name} is not stored by day.")
    table.recover_days()
    return table


def _partition_file_stats(table: Table) -> DataFrame:
    """Return the count and total bytes of non-empty files per partition from directory listings. No rows are read."""
    root = StoragePath(table.spark, table.location)
    stats = []
    for folder in root.data_entries():
        if (day := folder.partition("=")[2]) and (
            sizes := _non_empty_file_sizes(root / folder)
        ):
            stats.append({"day": day, "files": len(sizes), "bytes": sum(sizes)})
    arrow_table = pa.Table.from_pylist(
        stats, pa.schema({"day": pa.string(), "files": pa.int64(), "bytes": pa.int64()})
    )
    return table.spark.createDataFrame(arrow_table).withColumn(
        "day", F.col("day").try_cast("date")
    )


def _non_empty_file_sizes(folder: StoragePath) -> list[int]:
    """Return the sizes of files with rows. Empty files are smallest, so footer reads stop at the first with rows."""
    # Skip zero-byte files and incomplete uploads, as Spark's readers do.
    sizes = {
        name: size
        for name, size in folder.file_sizes().items()
        if size and not name.endswith("._COPYING_")
    }
    non_empty_files = dropwhile(
        lambda name: not folder.row_count(name), sorted(sizes, key=sizes.get)
    )
    return [sizes[name] for name in non_empty_files]


def _partition_filter(day: Column, partitions: DataFrame) -> Column:
    """Build a partition-pruning predicate for the dates in ``partitions``, which may include null."""
    date_filter = DateRange.found_in(partitions, "day").include(day)
    return (
        date_filter
        if partitions.filter(F.isnull("day")).isEmpty()
        else date_filter | day.isNull()
    )

"""Jobs that publish cleaned, reshaped or sampled copies of the log. A rerun overwrites their output tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME_ZONE
from eventmart.operators import events
from eventmart.operators.arrivals import MAX_ARRIVAL_DELAY, correct_clock_skew
from eventmart.operators.joins import bloom_anti_join, bloom_semi_join
from eventmart.operators.quality import CatalogRules, wrong_reason
from eventmart.plans.ingest import with_partition_date
from eventmart.schemas import EVENT_DEDUP_KEYS, EVENT_LOG
from eventmart.sources.readers import read_event_catalog, read_event_log
from eventmart.sources.scratch import materialize, materialized
from eventmart.sources.tables import Table


def quarantine_wrong_events(
    spark: SparkSession, log: str, catalog: str, clean: str, quarantine: str
) -> DataFrame:
    """Split the log into valid events and invalid ones with a ``reason``, and return the quarantine table.

    The log is validated once, so the two tables stay consistent even with concurrent appends.
    """
    validated = CatalogRules(read_event_catalog(spark, catalog)).judge(
        read_event_log(spark, log)
    )
    reason = F.when(F.col("is_wrong"), wrong_reason()).alias("reason")
    with materialized(
        validated.select(*EVENT_LOG.names, reason), split_by="reason"
    ) as df:
        Table.holding(df.filter(F.isnull("reason")).drop("reason"), clean)
        return Table.holding(df.filter(F.isnotnull("reason")), quarantine).read()


def dedupe_event_log(spark: SparkSession, log: str, target: str) -> DataFrame:
    """Write the earliest delivery of each event, and return the deduplicated events with a ``deliveries`` count.

    A hash is enough to show that most events are unique. Only candidate duplicates are shuffled and compared in full.
    """
    hashed = materialize(
        read_event_log(spark, log).withColumn("digest", F.xxhash64(*EVENT_DEDUP_KEYS))
    )
    duplicate_hashes = materialize(
        hashed.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    unique = (
        bloom_anti_join(hashed, duplicate_hashes, ["digest"])
        .drop("digest")
        .withColumn("deliveries", F.lit(1).cast("long"))
    )
    deduplicated = unique.unionByName(
        materialize(
            events.distinct_events(
                bloom_semi_join(hashed, duplicate_hashes, ["digest"])
            )
        )
    )
    Table(spark, target, EVENT_LOG).overwrite(deduplicated)
    return deduplicated


def repair_event_log(spark: SparkSession, log: str, target: str) -> DataFrame:
    """Write the log with both id parameters in the positions the marts expect, and return its rows with ``moved``."""
    repaired = materialize(events.repair_param_order(read_event_log(spark, log)))
    Table(spark, target, EVENT_LOG).overwrite(repaired)
    return repaired


def correct_event_clocks(
    spark: SparkSession,
    log: str,
    target: str,
    longest_delay: timedelta = MAX_ARRIVAL_DELAY,
    *,
    tz: str = TIME_ZONE
) -> DataFrame:
    """Correct device clock skew, write the log partitioned by date for the marts to read, and return the table."""
    corrected = correct_clock_skew(read_event_log(spark, log), longest_delay)
    return Table.holding(with_partition_date(corrected, tz), target, DAY).read()


def publish_wide_events(spark: SparkSession, log: str, target: str) -> DataFrame:
    """Write the log as a flat table with the common parameters as typed columns, and return the table."""
    return Table.holding(
        events.build_wide_events(read_event_log(spark, log)), target
    ).read()


def publish_user_sample(
    spark: SparkSession, log: str, target: str, fraction: float = 0.1
) -> DataFrame:
    """Write all events for a deterministically sampled ``fraction`` of users, and return the table."""
    return Table.holding(
        events.sample_users(read_event_log(spark, log), fraction), target
    ).read()

"""Incremental updates to the user profile table, which holds one activity profile per user."""

from pyspark.sql import DataFrame

from eventmart.conventions import TIME_ZONE, USER
from eventmart.functions.dates import local_date, week_start
from eventmart.operators.events import get_dated_events
from eventmart.operators.joins import bloom_semi_join
from eventmart.operators.retention import merge_profiles, build_user_profiles
from eventmart.sources.scratch import Workspace
from eventmart.sources.tables import Table
from eventmart.sources.upserts import build_replacement_changes, upsert_once


def upsert_user_profiles(
    batch: DataFrame, batch_id: str, profiles: str, *, tz: str = TIME_ZONE
) -> DataFrame:
    """Upsert the profiles from a batch of log rows into the ``profiles`` table, and return the table.

    Earlier batches are not reread, and batch order does not matter. The upsert is idempotent per ``batch_id``.
    Profiles are partitioned by ``last_week``, the week of their latest event. Only the old and new
    partitions of the batch's users are rewritten; the others are scanned but not shuffled.
    """

    def with_partition_week(df: DataFrame) -> DataFrame:
        return df.withColumn("last_week", week_start(local_date("last_seen", tz)))

    with Workspace() as workspace:
        incoming = workspace.keep(
            with_partition_week(build_user_profiles(get_dated_events(batch, tz)))
        )

        def build_changes(existing: DataFrame) -> DataFrame:
            matched = workspace.keep(
                bloom_semi_join(existing, incoming, [USER]).join(incoming, USER, "semi")
            )
            return build_replacement_changes(
                matched,
                with_partition_week(merge_profiles(incoming.unionByName(matched))),
            )

        table = Table(batch.sparkSession, profiles, incoming.schema, "last_week")
        upsert_once(table, [USER], batch_id, build_changes)
    return table.read()

"""Exact streaming distinct counts, with a per-batch cost that depends on the affected date partitions.

The distinct *members* (users, sessions) already counted are stored in a date-partitioned table. Each batch
reads only the partitions for its own dates, so arbitrarily late events are handled without streaming state.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import DAY
from eventmart.operators.joins import bloom_semi_join, null_safe_anti_join
from eventmart.sources.days import DateRange
from eventmart.sources.scratch import materialized
from eventmart.sources.tables import Table
from eventmart.sources.upserts import upsert_once


class DistinctCounts:
    """Maintain two date-partitioned tables: ``name``, with running counts per ``keys``, and ``<name>_members``.

    Batches have the schema of ``members_df``. Rows whose ``grouping`` equals ``totals`` hold additive ``measures``;
    every other row is a member and is counted once. ``count_fn`` aggregates both kinds into counts per key.
    """

    def __init__(
        self,
        name: str,
        members_df: DataFrame,
        count_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        totals: str,
        measures: Sequence[str],
    ):
        self.table = Table(
            members_df.sparkSession, name, count_fn(members_df).schema, DAY
        )
        self._members = Table(
            members_df.sparkSession,
            f"{name}_members",
            members_df.drop(*measures).schema,
            DAY,
        )
        self._members.recover_days()
        self._count = count_fn
        self._keys = keys
        self._is_total = F.col("grouping") == totals

    def add(self, batch_df: DataFrame, batch_id: str) -> DateRange:
        """Add a batch to the counts idempotently and return the dates it covers.

        Members are written after the counts, so on replay either the counts are already applied or no new members exist.
        """
        batch_dates = DateRange.found_in(batch_df)
        member_keys = self._members.schema.names
        existing_df = bloom_semi_join(
            self._members.read(batch_dates), batch_df, member_keys
        )
        with materialized(
            null_safe_anti_join(batch_df, existing_df, member_keys)
        ) as new_df:
            upsert_once(
                self.table,
                self._keys,
                batch_id,
                partial(self._raised, self._count(new_df), batch_dates),
            )
            self._members.append_rows(new_df.filter(~self._is_total))
        return batch_dates

    def _raised(
        self, increments_df: DataFrame, date_range: DateRange, existing_df: DataFrame
    ) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in existing_df.columns
            if name not in self._keys
        )
        return (
            existing_df.filter(date_range.include())
            .unionByName(increments_df)
            .groupBy(*self._keys)
            .agg(*sum_exprs)
        )

"""Exactly-once upserts into Parquet tables.

Parquet tables have no transactions, and additive updates are not idempotent. The new data is therefore
staged with a commit marker and copied into the table before the batch is marked as applied.
After an interruption, the next call retries the copy without recomputing the committed data.
"""

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from eventmart.operators.joins import anti_join_batch
from eventmart.schemas import build_struct
from eventmart.sources.days import DateRange
from eventmart.sources.files import StoragePath
from eventmart.sources.tables import Table

IS_DELETED = "is_deleted"

_COMMIT_MARKER_PREFIX = "_complete_"


def upsert_once(
    table: Table,
    keys: Sequence[str],
    batch_id: str,
    build_changes: Callable[[DataFrame], DataFrame],
) -> bool:
    """Upsert a batch of changes unless it was already applied, and return whether it was new.

    ``build_changes`` takes the existing rows and returns change rows, each of which replaces all existing rows
    with the same ``keys``. Rows where ``is_deleted`` is true are deletes. In a partitioned table, only the date
    partitions with changes are rewritten, so a row that changes date must be deleted from its old partition.
    """
    journal = _Journal(table)
    journal.publish()
    encoded_id = _encode_batch_id(batch_id)
    if journal.has_applied(encoded_id):
        return False

    changes_df = build_changes(table.read())
    if IS_DELETED not in changes_df.columns:
        changes_df = changes_df.withColumn(IS_DELETED, F.lit(False))
    journal.stage(encoded_id, changes_df, keys)
    journal.publish()
    return True


def has_applied(table: Table, batch_id: str) -> bool:
    return _Journal(table).has_applied(_encode_batch_id(batch_id))


def last_changed_days(table: Table) -> DateRange:
    """Return the partition dates rewritten by the latest batch."""
    return DateRange.found_in(_Journal(table).read_staged(), table.day_column)


def build_replacement_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build a change set that deletes the rows in ``old_df`` and inserts those in ``new_df``."""
    return old_df.withColumn(IS_DELETED, F.lit(True)).unionByName(
        new_df.withColumn(IS_DELETED, F.lit(False))
    )


def _encode_batch_id(batch_id: str) -> str:
    """URL-encode a batch ID for use in a file name."""
    return quote(batch_id, safe="")


class _Journal:
    """A write-ahead journal next to a table, with the latest staged data and a marker file per applied batch."""

    def __init__(self, table: Table):
        self._table = table
        journal_dir = StoragePath(table.spark, f"{table.location}.journal")
        self._staged = journal_dir / "staged"
        self._applied = journal_dir / "applied"

    def has_applied(self, encoded_id: str) -> bool:
        return self._receipt(encoded_id).exists()

    def stage(
        self, encoded_id: str, changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Stage the changes and the unchanged rows of the affected partitions, then write the commit marker."""
        table = self._table
        changes_df.select(*table.schema.names, IS_DELETED).write.parquet(
            self._staged.uri, mode="overwrite"
        )
        changes_df = self.read_staged()
        existing_df = table.read(
            DateRange.found_in(changes_df, table.day_column)
            if table.day_column
            else None
        )
        unchanged_df = anti_join_batch(existing_df, changes_df, keys).withColumn(
            IS_DELETED, F.lit(False)
        )
        unchanged_df.write.parquet(self._staged.uri, mode="append")
        (self._staged / f"{_COMMIT_MARKER_PREFIX}{encoded_id}").touch()

    def publish(self) -> None:
        """Copy the staged data into the table if it is committed but not yet marked as applied."""
        committed_ids = [
            name.removeprefix(_COMMIT_MARKER_PREFIX)
            for name in self._staged.children()
            if name.startswith(_COMMIT_MARKER_PREFIX)
        ]
        if not committed_ids or self.has_applied(committed_ids[0]):
            return
        table, staged_df = self._table, self.read_staged()
        output_df = staged_df.filter(~F.col(IS_DELETED))
        if table.day_column:
            table.replace_days(
                output_df, DateRange.found_in(staged_df, table.day_column)
            )
        else:
            table.overwrite(output_df)
        self._receipt(committed_ids[0]).touch()

    def read_staged(self) -> DataFrame:
        schema = build_struct(self._table.schema, **{IS_DELETED: BooleanType()})
        return self._table.spark.read.schema(schema).parquet(self._staged.uri)

    def _receipt(self, encoded_id: str) -> StoragePath:
        return self._applied / f"batch_{encoded_id}"

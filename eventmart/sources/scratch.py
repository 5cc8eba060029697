"""Materialize intermediate results so they survive executor loss.

Results are written to new directories under ``spark.checkpoint.dir``, which must be accessible from all nodes.
These directories are deleted when the application that created them exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from eventmart.session import default_settings, is_local_mode, shuffle_partitions
from eventmart.sources.files import TemporaryFolder
from eventmart.sources.layout import unsorted_writes
from eventmart.sources.tables import create_database

# Shuffle files are not needed after materialization, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every machine of the cluster can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty scratch directory under the checkpoint directory."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark))


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in a scratch directory and return its name."""
    name = f"eventmart_{uuid4().hex}"
    create_database(spark, name, create_scratch_folder(spark).uri)
    return name


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back, truncating lineage.

    Set ``bucket_by`` to avoid a shuffle in downstream joins or aggregations on that column.
    """
    return _write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), bucket_by=bucket_by
    )


@contextmanager
def materialized(
    rows: DataFrame, reader: SparkSession | None = None, split_by: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit. Pass ``reader`` to read in another session.

    Set ``split_by`` to partition the output by that column, enabling partition pruning.
    """
    scratch_dir = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, scratch_dir, reader, split_by=split_by)
    finally:
        scratch_dir.discard()


class Workspace:
    """Context manager that tracks a computation's intermediate results and deletes any unreleased ones on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialize ``rows`` as in :func:`materialize` and track the result for cleanup."""
        scratch_dir = create_scratch_folder(rows.sparkSession)
        materialized_df = _write_and_reload(rows, scratch_dir, bucket_by=bucket_by)
        self._folders[materialized_df] = scratch_dir
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` before releasing ``previous_df``, which they may depend on."""
        materialized_df = self.keep(rows)
        self.release(previous_df)
        return materialized_df

    def release(self, *dfs: DataFrame) -> None:
        for df in dfs:
            self._folders.pop(df).discard()


def _write_and_reload(
    rows: DataFrame,
    scratch_dir: TemporaryFolder,
    reader: SparkSession | None = None,
    bucket_by: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    reader = reader or rows.sparkSession
    output_path = f"{scratch_dir.uri}/rows"
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        if bucket_by is None:
            with unsorted_writes(rows.sparkSession) if split_by else nullcontext():
                rows.write.parquet(output_path, partitionBy=split_by)
            return reader.read.schema(rows.schema).parquet(output_path)
        # Bucketing requires a catalog table. The DataFrame's bucket spec and the data files both survive DROP TABLE.
        table = f"eventmart_{uuid4().hex}"
        writer = rows.write.bucketBy(shuffle_partitions(reader), bucket_by)
        writer.saveAsTable(table, "parquet", path=output_path, compression="zstd")
    materialized_df = reader.table(table)
    reader.sql(f"DROP TABLE {table}")
    return materialized_df

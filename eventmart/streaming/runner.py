"""Shared ``foreachBatch`` runner that transforms each micro-batch once and writes the result to tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.session import default_settings, is_local_mode
from eventmart.sources.files import StoragePath
from eventmart.sources.scratch import materialized
from eventmart.sources.tables import Table, TableMismatchError
from eventmart.sources.upserts import has_applied

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def pin_catalog_snapshot(catalog: DataFrame, checkpoint: str) -> DataFrame:
    """Snapshot the catalog at the stream's first start and reuse it, so counts never mix catalog versions."""
    snapshot_path = StoragePath(catalog.sparkSession, checkpoint) / "catalog"
    if not (snapshot_path / "_complete").exists():
        catalog.write.parquet(snapshot_path.uri, mode="overwrite")
        (snapshot_path / "_complete").touch()
    return catalog.sparkSession.read.schema(catalog.schema).parquet(snapshot_path.uri)


def start_foreach_batch(
    stream_df: DataFrame,
    transform_batch: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, str], object],
    checkpoint: str,
    interval: str | None = None,
    upserted: Table | None = None,
) -> StreamingQuery:
    """Run ``transform_batch`` on each micro-batch's new or updated rows and pass the result and ID to ``write_batch``.

    The result is materialized first, so each batch is consumed and its state committed exactly once,
    however many actions ``write_batch`` runs. Those actions use the caller's session, because the
    stream's own session has adaptive query execution disabled.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it stops after processing the
    available data. An interrupted batch is replayed with the same rows and ID. A new ``checkpoint`` would reuse
    batch IDs for different rows, so it is rejected if batches were already applied to the ``upserted`` table.
    """
    spark = stream_df.sparkSession
    if (
        upserted
        and has_applied(upserted, "0")
        and not (StoragePath(spark, checkpoint) / "offsets").exists()
    ):
        raise TableMismatchError(
            f"{upserted.name} was written by a stream whose checkpoint is not in {checkpoint}."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(transform_batch(batch_df), spark) as transformed_df:
            write_batch(transformed_df, str(batch_id))

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Without a watermark, state never expires, so keep it on disk in RocksDB instead of on the heap.
    settings = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return writer.start()

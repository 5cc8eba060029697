"""Jobs that write the event catalog and its snapshot."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart import schemas
from eventmart.operators.catalog import DELETE, get_latest_edits
from eventmart.sources.readers import read_source
from eventmart.sources.tables import Table
from eventmart.sources.upserts import IS_DELETED, upsert_once

SNAPSHOT_ROWS = 1_000


def snapshot_catalog(
    spark: SparkSession, catalog: str, snapshot: str, max_rows: int = SNAPSHOT_ROWS
) -> DataFrame:
    """Overwrite ``snapshot`` with up to ``max_rows`` catalog rows, taken in no particular order, and return it.

    The snapshot uses the catalog's current schema, even if it has changed. A failed run
    leaves the previous snapshot intact.
    """
    return Table.holding(
        read_source(spark, catalog).limit(max_rows), snapshot, redefine=True
    ).read()


def merge_catalog_edits(spark: SparkSession, edits: str, catalog: str) -> DataFrame:
    """Apply each id's latest upsert or delete to the ``catalog`` table, and return it.

    The result depends only on the set of edits, so replaying the full edit history is idempotent.
    """
    table = Table(spark, catalog, schemas.EVENT_CATALOG)
    latest_edits = get_latest_edits(read_source(spark, edits, schemas.CATALOG_EDITS))
    changes = latest_edits.withColumn(IS_DELETED, F.col("edit_kind") == DELETE)
    upsert_once(table, ["event_id"], uuid4().hex, lambda _: changes)
    return table.read()

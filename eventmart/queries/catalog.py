"""Reports on the event catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import params
from eventmart.operators import catalog
from eventmart.plans import catalog as jobs
from eventmart.queries.common import load_log, with_shared_ctes, scratch_table_names
from eventmart.sources.readers import DataFolder
from eventmart.sources.tables import Table


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the snapshot table with up to 1,000 catalog rows, and return it."""
    (snapshot_table,) = scratch_table_names(spark, "event_schema")
    return jobs.snapshot_catalog(
        spark, DataFolder(spark, data_dir).catalog_source, snapshot_table
    )


def merge_catalog_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submitted upserts and deletes to a stored copy of the catalog, and return the result."""
    folder, (table,) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "event_info"
    )
    Table.holding(folder.catalog(), table)
    return jobs.merge_catalog_edits(spark, folder.source("event_info_edits"), table)


MERGE_CATALOG_EDITS_SQL = """
    WITH winners AS (
        FROM event_info_edits WHERE event_id IS NOT NULL AND edit_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY edited_at DESC, edit_id DESC) = 1
    )
    SELECT event_id, event_name, params, category, description FROM winners WHERE edit_kind = 'upsert'
    UNION ALL
    SELECT * FROM event_info ANTI JOIN winners USING (event_id)
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify event types as used, unused or unlisted, and report their expected parameter counts."""
    folder = DataFolder(spark, data_dir)
    return catalog.catalog_coverage(folder.log(), folder.catalog())


CATALOG_COVERAGE_SQL = with_shared_ctes("""
    SELECT event_id,
        CASE WHEN bool_and(is_listed) THEN 'unused' WHEN bool_or(is_listed) THEN 'used' ELSE 'unlisted' END AS status,
        count(*) FILTER (is_listed) AS catalog_rows, min(expected) AS min_expected, max(expected) AS max_expected,
        count(*) FILTER (NOT is_listed) AS events, count(DISTINCT user_pseudo_id) AS users,
        max(event_timestamp) AS last_seen
    FROM (SELECT *, true AS is_listed FROM listed UNION ALL BY NAME SELECT *, false AS is_listed FROM logged)
    WHERE event_id IS NOT NULL GROUP BY 1
""")


def infer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the catalog from the most frequently logged parameter list of each event type."""
    return catalog.infer_catalog(load_log(spark, data_dir))


INFER_CATALOG_SQL = with_shared_ctes("""
    WITH lists AS (
        SELECT event_id, count(*) AS votes,
            array_to_string([p.key FOR p IN event_params IF p.key <> 'ga_session_id'], ',') AS sent
        FROM logged WHERE event_id IS NOT NULL GROUP BY ALL
    ), names AS (
        SELECT event_id, event_name FROM logged WHERE event_name IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, event_name) = 1
    )
    SELECT event_id, event_name, first(sent ORDER BY votes DESC, sent) AS params, sum(votes)::BIGINT AS events,
        max(votes) AS matching_events, max(votes) / sum(votes) AS share, count(*) AS variants
    FROM lists LEFT JOIN names USING (event_id) GROUP BY 1, 2
""")


def catalog_with_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog with the number of events logged for each event id."""
    folder = DataFolder(spark, data_dir)
    usage = (
        folder.log()
        .groupBy(params.first_param_event_id().alias("event_id"))
        .agg(F.count("*").alias("events"))
    )
    return folder.catalog().join(usage, "event_id", "left").fillna(0, ["events"])


CATALOG_WITH_USAGE_SQL = with_shared_ctes("""
    SELECT *, (SELECT count(*) FROM logged l WHERE l.event_id = c.event_id) AS events FROM event_info c
""")


def expected_param_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's expected parameter count and the number of events matching its id and count."""
    folder = DataFolder(spark, data_dir)
    join_keys = ["event_id", "params_count"]
    expected = folder.catalog().select(
        "event_id", params.expected_param_count().alias("params_count"), "params"
    )
    observed = (
        folder.log()
        .select(params.first_param_event_id(), params.params_count())
        .toDF(*join_keys)
    )
    event_counts = observed.groupBy(*join_keys).agg(
        F.count("*").alias("matching_events")
    )
    return expected.join(event_counts, join_keys, "left").fillna(0, ["matching_events"])


EXPECTED_PARAM_COUNT_SQL = with_shared_ctes("""
    SELECT event_id, expected AS params_count, params,
        (SELECT count(*) FROM logged l WHERE l.event_id = c.event_id AND l.params_count = c.expected) AS matching_events
    FROM listed c
""")


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode catalog parameter lists without trimming, and count events matching each event id and exact key."""
    folder = DataFolder(spark, data_dir)
    join_keys = ["event_id", "entry"]
    entries = folder.catalog().select(
        "event_id", F.explode(params.split_list("params")).alias("entry")
    )
    observed = folder.log().select(
        params.first_param_event_id(), F.explode(F.array_distinct(params.param_keys()))
    )
    event_counts = (
        observed.toDF(*join_keys).groupBy(*join_keys).agg(F.count("*").alias("events"))
    )
    return entries.join(event_counts, join_keys, "left").fillna(0, ["events"])


CATALOG_ENTRIES_SQL = with_shared_ctes("""
    WITH sent AS (SELECT event_id, [p.key FOR p IN event_params] AS keys FROM logged)
    SELECT *, (SELECT count(*) FROM sent s WHERE s.event_id = c.event_id AND list_contains(keys, entry)) AS events
    FROM (SELECT event_id, unnest(string_split(params, ',')) AS entry FROM event_info) c
""")

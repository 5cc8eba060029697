"""Reports that ingest the event log into scratch tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME
from eventmart.functions.params import params_count
from eventmart.plans import ingest
from eventmart.queries.common import (
    event_summary_columns,
    with_shared_ctes,
    scratch_table_names,
)
from eventmart.sources.readers import DataFolder
from eventmart.sources.scratch import materialize

# Parse each collector line into an event, which is null if the payload does not match the log schema.
PARSED_LINES = """
    WITH documents AS (
        SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM event_lines
    ), kinds AS (
        SELECT *, json_type(doc, '$.event_params[*]') || json_type(doc, '$.event_params[*].value')
                || [json_type(doc, '$.app_info')] AS object_kinds,
            json_extract(doc, '$.event_params[*].value.int_value') || [doc -> '$.event_timestamp'] AS integers
        FROM documents
    )
    SELECT line_id, CASE
        WHEN TRY_CAST(doc ->> '$.event_timestamp' AS BIGINT) BETWEEN -2208988800000000 AND 253402300799999999
            AND coalesce(json_type(doc, '$.event_params'), 'NULL') IN ('ARRAY', 'NULL')
            AND [kind FOR kind IN object_kinds IF kind NOT IN ('OBJECT', 'NULL')] = []
            AND [
                n FOR n IN integers
                IF json_type(n) <> 'NULL' AND (json_type(n) NOT LIKE '%BIGINT' OR TRY_CAST(n AS BIGINT) IS NULL)
            ] = []
        THEN json_transform(doc, '{
            "event_timestamp": "BIGINT", "event_name": "VARCHAR", "user_pseudo_id": "VARCHAR", "platform": "VARCHAR",
            "app_info": {"version": "VARCHAR"},
            "event_params": [{"key": "VARCHAR", "value": {"string_value": "VARCHAR", "int_value": "BIGINT"}}]
        }')
    END AS event
    FROM kinds
"""

PARSED_EVENT_OUTLINE = """
    make_timestamptz(event.event_timestamp) AS event_timestamp, event.event_name AS event_name,
    event.user_pseudo_id AS user_pseudo_id, event.platform AS platform, event.app_info.version AS version,
    len(event.event_params) AS params_count
"""


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw collector lines into log and quarantine tables, and return each line's load status."""
    tables = scratch_table_names(spark, "loaded_events", "rejected_lines")
    parsed = ingest.load_event_lines(
        spark, DataFolder(spark, data_dir).lines_source, *tables
    )
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    return parsed.select("line_id", status.alias("status"), *event_summary_columns())


LOAD_EVENT_LINES_SQL = f"""
    SELECT line_id, CASE WHEN event IS NULL THEN 'rejected' ELSE 'loaded' END AS status, {PARSED_EVENT_OUTLINE}
    FROM ({PARSED_LINES})
"""


def merge_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collector lines into a stored copy of the log, and count the rows added per day."""
    folder, (log, quarantine) = DataFolder(spark, data_dir), scratch_table_names(
        spark, "user_event_log", "rejected_lines"
    )
    stored_log = ingest.store_log_by_day(spark, folder.log_source, log)
    before = materialize(stored_log.groupBy(DAY).agg(F.count("*").alias("rows_before")))
    ingest.merge_event_lines(folder.lines(), log, quarantine)
    after = spark.table(log).groupBy(DAY).agg(F.count("*").alias("rows_after"))
    counts = (
        after.join(before, after[DAY].eqNullSafe(before[DAY]), "left")
        .drop(before[DAY])
        .fillna(0, ["rows_before"])
    )
    rows_added = F.col("rows_after") - F.col("rows_before")
    return counts.select(
        DAY, "rows_before", rows_added.alias("rows_added"), "rows_after"
    )


MERGE_EVENT_LINES_SQL = f"""
    WITH stored AS (
        SELECT * EXCLUDE (received_at) REPLACE (epoch_us(event_timestamp) AS event_timestamp) FROM user_event_log
    ), added AS (
        SELECT event.* FROM ({PARSED_LINES}) WHERE event IS NOT NULL EXCEPT FROM stored
    )
    SELECT timezone('Asia/Seoul', make_timestamptz(event_timestamp))::DATE AS event_date,
        count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added, count(*) AS rows_after
    FROM (SELECT event_timestamp, false AS is_new FROM stored UNION ALL SELECT event_timestamp, true FROM added)
    GROUP BY 1
"""


def store_log_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log partitioned by local date, and return summary statistics for each partition."""
    (table,) = scratch_table_names(spark, "user_event_log")
    return (
        ingest.store_log_by_day(spark, DataFolder(spark, data_dir).log_source, table)
        .groupBy(DAY)
        .agg(
            F.count("*").alias("row_count"),
            F.sum(F.zeroifnull(params_count())).alias("param_count"),
            F.min(TIME).alias("first_event"),
            F.max(TIME).alias("last_event"),
        )
    )


STORE_LOG_BY_DAY_SQL = with_shared_ctes("""
    SELECT event_date, count(*) AS row_count, coalesce(sum(params_count), 0)::BIGINT AS param_count,
        min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
    FROM logged GROUP BY 1
""")

"""Reports that audit and profile event parameters."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import audits
from eventmart.queries.common import load_log, with_shared_ctes
from eventmart.sources.readers import DataFolder


def id_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare positional and key-based lookups of the event and session ids, per platform and app version."""
    return audits.id_position_audit(load_log(spark, data_dir))


ID_POSITION_AUDIT_SQL = with_shared_ctes("""
    SELECT platform, version, count(*) AS events, count(event_id) AS id_first,
        count(any_id) - count(event_id) AS id_elsewhere, count(*) - count(any_id) AS id_absent,
        count(*) FILTER (at_end = session_id) AS session_agrees,
        count(at_end) FILTER (at_end IS DISTINCT FROM session_id) AS session_false,
        count(session_id) FILTER (at_end IS NULL) AS session_missed,
        count(*) FILTER (coalesce(at_end, session_id) IS NULL) AS session_absent
    FROM (
        SELECT *, event_params[-1].value.int_value AS at_end,
            list_max([p.value.int_value FOR p IN event_params IF p.key = 'event_id']) AS any_id
        FROM logged
    ) GROUP BY 1, 2
""")


def param_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check parameter keys against the catalog, and report missing, unexpected and duplicate keys per event type."""
    folder = DataFolder(spark, data_dir)
    return audits.param_name_audit(folder.log(), folder.catalog())


PARAM_NAME_AUDIT_SQL = with_shared_ctes("""
    WITH lists AS (
        SELECT event_id, string_split(string_agg(params) || ',event_id,ga_session_id', ',') AS entries
        FROM event_info WHERE params IS NOT NULL GROUP BY 1
    ), compared AS (
        SELECT event_id, [trim(entry, ' ') FOR entry IN entries IF trim(entry, ' ') <> ''] AS wanted,
            [p.key FOR p IN event_params IF p.key IS NOT NULL] AS sent
        FROM logged JOIN lists USING (event_id)
    ), problems AS (
        SELECT event_id, 'missing' AS problem, [k FOR k IN wanted IF NOT list_contains(sent, k)] AS keys FROM compared
        UNION ALL
        SELECT event_id, 'unexpected', [k FOR k IN sent IF NOT list_contains(wanted, k)] FROM compared
        UNION ALL
        SELECT event_id, 'repeated', [k FOR k, place IN sent IF list_position(sent, k) < place] FROM compared
    )
    SELECT event_id, param_key, problem, count(*) AS events
    FROM (SELECT *, unnest(list_distinct(keys)) AS param_key FROM problems) GROUP BY ALL
""")


def param_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each event type added or dropped parameter keys, so that the catalog can be updated."""
    return audits.detect_param_drift(load_log(spark, data_dir))


PARAM_DRIFT_SQL = with_shared_ctes("""
    WITH daily AS (
        SELECT event_id, key, timezone('Asia/Seoul', received_at)::DATE AS day, count(*) AS events,
            count(*) FILTER (list_contains([p.key FOR p IN event_params], key)) AS sending
        FROM logged JOIN (SELECT DISTINCT event_id, key FROM flat WHERE key IS NOT NULL) USING (event_id) GROUP BY ALL
    ), days AS (
        SELECT *, sending > events / 2 AS sends,
            row_number() OVER (PARTITION BY event_id, key ORDER BY day)
                - row_number() OVER (PARTITION BY event_id, key, sends ORDER BY day) AS island
        FROM daily WHERE 5 * sending NOT BETWEEN 2 * events + 1 AND 3 * events - 1
    ), stretches AS (
        SELECT *, row_number() OVER (PARTITION BY event_id, key ORDER BY day)
            - row_number() OVER (PARTITION BY event_id, key, sends ORDER BY day) AS island
        FROM (
            SELECT event_id, key, sends, min(day) AS day, sum(events) AS events, sum(sending) AS sending
            FROM days GROUP BY 1, 2, 3, island
        ) WHERE events >= 10
    )
    SELECT event_id, key AS param_key, day AS changed_on, lag(events) OVER history AS events_before,
        events AS events_after, lag(share) OVER history AS share_before, share AS share_after,
        CASE WHEN sends THEN 'added' ELSE 'dropped' END AS change
    FROM (
        SELECT event_id, key, sends, min(day) AS day, sum(events)::BIGINT AS events, sum(sending) / sum(events) AS share
        FROM stretches GROUP BY 1, 2, 3, island
    ) WINDOW history AS (PARTITION BY event_id, key ORDER BY day)
    QUALIFY abs(share - share_before) >= greatest(0.5, 3.5 * sqrt(
        (share * events + share_before * events_before) * ((1 - share) * events + (1 - share_before) * events_before)
            / (events * events_before * (events + events_before))
    ))
""")


def param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile value types, ranges and cardinality per event name and parameter key."""
    return audits.profile_params(load_log(spark, data_dir))


PARAM_PROFILE_SQL = with_shared_ctes("""
    SELECT event_name, key AS param_key, count(*) AS occurrences,
        count(string_value) FILTER (int_value IS NULL) AS string_only,
        count(int_value) FILTER (string_value IS NULL) AS int_only,
        count(int_value) FILTER (string_value IS NOT NULL) AS both_set,
        count(*) - count(value) AS neither_set, count(DISTINCT value) AS distinct_values,
        min(int_value) AS min_int, max(int_value) AS max_int, max(length(string_value)) AS max_length
    FROM flat WHERE p IS NOT NULL GROUP BY 1, 2
""")

"""Reports on event sequences and co-occurrence within sessions."""

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import journeys
from eventmart.queries.common import load_events, with_shared_ctes

_STEPS = with_shared_ctes("""
    SELECT *, lead(event_name) OVER in_order AS second_name, lead(event_name, 2) OVER in_order AS third_name,
        epoch_us(lead(event_timestamp) OVER in_order) - epoch_us(event_timestamp) AS gap
    FROM (SELECT DISTINCT user_pseudo_id, session_id, event_timestamp, event_name FROM in_session)
    WHERE event_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_pseudo_id, session_id ORDER BY event_timestamp, event_name)
""")


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive events within sessions."""
    return journeys.event_transitions(load_events(spark, data_dir))


EVENT_TRANSITIONS_SQL = f"""
    SELECT event_name AS from_event, second_name AS to_event, count(*) AS transitions,
        count(DISTINCT (user_pseudo_id, session_id)) AS sessions,
        count(*) / sum(count(*)) OVER (PARTITION BY event_name) AS probability, avg(gap) / 1e6 AS mean_gap_seconds
    FROM ({_STEPS}) WHERE second_name IS NOT NULL GROUP BY 1, 2
"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common sequences of three consecutive events within sessions."""
    return journeys.top_session_paths(load_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
    SELECT row_number() OVER (ORDER BY sessions DESC, occurrences DESC, event_1, event_2, event_3) AS rank, *
    FROM (
        SELECT event_name AS event_1, second_name AS event_2, third_name AS event_3,
            count(DISTINCT (user_pseudo_id, session_id)) AS sessions, count(*) AS occurrences
        FROM ({_STEPS}) WHERE third_name IS NOT NULL GROUP BY ALL
    ) QUALIFY rank <= 100
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily session funnel: detail view, plan view, checkout and purchase."""
    return journeys.session_funnel(load_events(spark, data_dir))


SESSION_FUNNEL_SQL = with_shared_ctes("""
    WITH histories AS (
        SELECT min(event_date) AS event_date, list({'name': event_name, 'instant': event_timestamp}) AS seen,
            min(event_timestamp) FILTER (event_name = 'detail_view') AS t1
        FROM in_session GROUP BY user_pseudo_id, session_id
    ), planned AS (
        SELECT *, list_min([e.instant FOR e IN seen IF e.name = 'plan_view' AND e.instant > t1]) AS t2 FROM histories
    ), at_checkout AS (
        SELECT *, list_min([e.instant FOR e IN seen IF e.name = 'checkout_start' AND e.instant > t2]) AS t3 FROM planned
    ), bought AS (
        SELECT *, list_min([e.instant FOR e IN seen IF e.name = 'purchase' AND e.instant > t3]) AS t4 FROM at_checkout
    ), daily AS (
        SELECT event_date, [count(*), count(t1), count(t2), count(t3), count(t4)] AS reached FROM bought GROUP BY 1
    )
    SELECT event_date, step, ['detail_view', 'plan_view', 'checkout_start', 'purchase'][step] AS event_name,
        reached[step + 1] AS sessions, reached[step + 1] / nullif(reached[step], 0) AS conversion
    FROM (SELECT *, unnest(range(1, 5)) AS step FROM daily)
""")


def frequent_event_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three events that co-occur in at least 1% of sessions."""
    return journeys.frequent_event_sets(load_events(spark, data_dir))


FREQUENT_EVENT_SETS_SQL = with_shared_ctes("""
    WITH contents AS (
        SELECT DISTINCT dense_rank() OVER (ORDER BY user_pseudo_id, session_id) AS basket, event_name AS name
        FROM in_session
    ), items AS (
        SELECT *, max(basket) OVER () AS baskets, count(*) OVER (PARTITION BY name) AS holders
        FROM contents QUALIFY name IS NOT NULL AND 100 * holders >= baskets
    ), pairs AS (
        SELECT basket, a.baskets, a.name AS event_1, b.name AS event_2, NULL::VARCHAR AS event_3,
            (a.holders / a.baskets) * (b.holders / a.baskets) AS by_chance
        FROM items a JOIN items b USING (basket) WHERE a.name < b.name
    ), triples AS (
        SELECT basket, p.baskets, event_1, event_2, name, by_chance * (holders / p.baskets)
        FROM pairs p JOIN items USING (basket) WHERE event_2 < name
    )
    SELECT event_1, event_2, event_3, count(*) AS sessions, sessions / min(baskets) AS support,
        support / min(by_chance) AS lift
    FROM (FROM pairs UNION ALL FROM triples) GROUP BY 1, 2, 3 HAVING 100 * count(*) >= min(baskets)
""")


def event_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score event types by PageRank centrality in the event transition graph."""
    return journeys.compute_event_pagerank(load_events(spark, data_dir))


def conversion_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a purchase within 20 steps of each event type."""
    return journeys.compute_conversion_probability(load_events(spark, data_dir))

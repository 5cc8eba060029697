"""User journey analysis within logged sessions.

A session's *steps* are its distinct (timestamp, non-null event name) pairs, ordered by timestamp, then name.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, log

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SESSION, TIME, TIME_ZONE
from eventmart.functions.dates import local_date, micros_between
from eventmart.operators.graphs import propagate
from eventmart.operators.joins import bloom_semi_join
from eventmart.operators.sessions import session_events
from eventmart.operators.timeline import TimeBucketer
from eventmart.sources.scratch import materialize

PURCHASE_FUNNEL = ("detail_view", "plan_view", "checkout_start", "purchase")


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the count, session count, probability and mean time gap of each event-to-event transition."""
    transitions = _build_session_steps(events, [TIME, "event_name"], next=1).filter(
        F.col("next").isNotNull()
    )
    group_keys = [
        F.col("event_name").alias("from_event"),
        F.col("next.event_name").alias("to_event"),
    ]
    totals = transitions.groupBy(*group_keys).agg(
        F.count("*").alias("transitions"),
        F.count_distinct(*SESSION).alias("sessions"),
        (F.avg(micros_between(TIME, f"next.{TIME}")) / 1e6).alias("mean_gap_seconds"),
    )
    probability = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_event")
    )
    return totals.select(
        "from_event",
        "to_event",
        "transitions",
        "sessions",
        probability.alias("probability"),
        "mean_gap_seconds",
    )


def top_session_paths(events: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` paths of three consecutive steps, ranked by session count."""
    path_columns = {
        "event_1": "event_name",
        "event_2": "second.event_name",
        "event_3": "third.event_name",
    }
    trigrams = _build_session_steps(events, ["event_name"], second=1, third=2).filter(
        F.col("third").isNotNull()
    )
    paths = trigrams.groupBy(
        *(F.col(source).alias(name) for name, source in path_columns.items())
    ).agg(
        F.count_distinct(*SESSION).alias("sessions"), F.count("*").alias("occurrences")
    )
    sort_keys = [F.desc("sessions"), F.desc("occurrences"), *path_columns]
    rank = F.row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return paths.orderBy(*sort_keys).limit(top_n).select(rank.alias("rank"), "*")


def compute_event_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-14
) -> DataFrame:
    """Compute the weighted PageRank of each event name in the transition graph.

    Teleportation is uniform, including from dangling nodes. The scores are therefore proportional to
    the expected visits of random walks that start at every node and stop at their first teleport.
    """
    transitions = _count_transitions(events)
    outgoing = transitions.filter(F.col("next_name").isNotNull())
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("event_name"))
    edges = outgoing.select("event_name", "next_name", damping * probability).toDF(
        "source", "target", "weight"
    )
    nodes = transitions.select(
        F.col("event_name").alias("node"), F.lit(1.0).alias("amount")
    ).distinct()
    visits = propagate(nodes, edges, ceil(log(tolerance, damping)), tolerance)
    total_visits = visits.agg(F.sum("total")).scalar()
    return visits.select(
        F.col("node").alias("event_name"),
        (F.col("total") / total_visits).alias("score"),
    )


def compute_conversion_probability(
    events: DataFrame, goal: str = "purchase", within_moves: int = 20
) -> DataFrame:
    """Compute each event name's Markov chain probability of reaching ``goal`` in at most ``within_moves`` transitions."""
    transitions = _count_transitions(events)
    visits = transitions.groupBy("event_name").agg(F.sum("count").alias("visits"))

    # Reverse the edges to propagate probability from the goal to its predecessors. The goal is an absorbing state.
    probability = F.col("count") / F.sum("count").over(Window.partitionBy("event_name"))
    edges = transitions.select("next_name", "event_name", probability).toDF(
        "source", "target", "weight"
    )
    edges = edges.filter(F.col("source").isNotNull() & (F.col("target") != goal))
    nodes = visits.select(
        "event_name", (F.col("event_name") == goal).cast("double")
    ).toDF("node", "amount")
    conversion_probs = propagate(nodes, edges, within_moves)
    return visits.join(
        conversion_probs.select("node", F.least("total", F.lit(1.0))).toDF(
            "event_name", "chance"
        ),
        "event_name",
    )


def _build_session_steps(
    events: DataFrame, lead_columns: Sequence[str], **offsets: int
) -> DataFrame:
    """Return each step with the ``lead_columns`` of the steps ``offsets`` positions ahead in its session."""
    named_events = session_events(events).filter(F.col("event_name").isNotNull())
    steps = named_events.select(*SESSION, TIME, "event_name")
    return TimeBucketer(events).with_neighbours(
        steps, SESSION, [TIME, "event_name"], lead_columns, **offsets
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from ``event_name`` to ``next_name``, which is null at the end of a session."""
    steps = _build_session_steps(events, ["event_name"], next=1)
    return materialize(
        steps.groupBy("event_name", F.col("next.event_name").alias("next_name")).count()
    )


def session_funnel(
    events: DataFrame, steps: Sequence[str] = PURCHASE_FUNNEL, tz: str = TIME_ZONE
) -> DataFrame:
    """Count the sessions that reach each of ``steps`` in strict time order, by session start date."""
    depths = _compute_funnel_depths(events, steps)
    daily = depths.groupBy(local_date("started_at", tz).alias(DAY)).agg(
        F.array(
            *(F.count_if(F.col("depth") >= depth) for depth in range(len(steps) + 1))
        ).alias("reached")
    )
    exploded = daily.select(
        "*", F.posexplode(F.lit(list(steps))).alias("done", "event_name")
    )
    previous_count = F.get("reached", "done")
    current_count = F.get("reached", F.col("done") + 1)
    return exploded.select(
        DAY,
        (F.col("done") + 1).cast("long").alias("step"),
        "event_name",
        current_count.alias("sessions"),
        F.try_divide(current_count, previous_count).alias("conversion"),
    )


def _compute_funnel_depths(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute each session's ``started_at`` and ``depth``, the number of funnel steps it completes.

    Each time bucket is aggregated independently into a lookup table from entry depth to exit depth.
    Composing these tables in time order needs only one row per session and bucket.
    """
    is_step = F.col("event_name").isin(*steps)
    step_events = (
        session_events(events)
        .groupBy(
            *SESSION,
            F.when(is_step, F.col("event_name")).alias("name"),
            F.when(is_step, F.col(TIME)).alias("at"),
        )
        .agg(F.min(TIME).alias("started_at"))
        .withColumns(
            {"slot": TimeBucketer(events).slot("at"), "micros": F.unix_micros("at")}
        )
    )
    # Computed last step first: exit_<k> is the depth reachable in the bucket if this event completes step k.
    bucket_window = Window.partitionBy(*SESSION, "slot").orderBy(F.desc("micros"))
    later_events_window = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    next_exit = F.lit(None)
    for step, name in reversed(list(enumerate(steps))):
        step_events = step_events.withColumn(
            f"exit_{step}",
            F.when(F.col("name") == name, F.coalesce(next_exit, F.lit(step + 1))),
        )
        next_exit = F.max(f"exit_{step}").over(later_events_window)
    exit_depths = (
        F.coalesce(F.max(f"exit_{entry_depth}"), F.lit(entry_depth))
        for entry_depth in range(len(steps))
    )
    buckets = step_events.groupBy(*SESSION, "slot").agg(
        F.min("started_at").alias("started_at"),
        F.array(*exit_depths, F.lit(len(steps))).alias("exits"),
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("slot", "exits")))
    depth = F.aggregate(
        sorted_buckets,
        F.lit(0),
        lambda entry_depth, bucket: F.get(bucket["exits"], entry_depth),
    )
    return buckets.groupBy(*SESSION).agg(
        F.min("started_at").alias("started_at"), depth.alias("depth")
    )


def frequent_event_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find the pairs and triples of event names that occur in at least ``min_support`` of all sessions.

    Baskets are prefiltered to globally frequent names and identical baskets are merged, so the cost
    scales with the number of distinct baskets rather than sessions. Itemsets then grow one name at a
    time, and only frequent itemsets are extended (Apriori pruning).
    """
    events_in_sessions = session_events(events)
    total_sessions = events_in_sessions.select(*SESSION).distinct().count()
    min_count = ceil(min_support * total_sessions)
    frequent_names = materialize(
        events.groupBy("event_name").count().filter(F.col("count") >= min_count)
    )
    itemsets = materialize(
        bloom_semi_join(events_in_sessions, frequent_names, ["event_name"])
        .groupBy(*SESSION)
        .agg(F.sort_array(F.collect_set("event_name")).alias("rest"))
        .groupBy("rest")
        .count()
    )

    item_columns = ["event_1", "event_2", "event_3"]
    frequent_itemsets = []
    for size, item_column in enumerate(item_columns, start=1):
        exploded = itemsets.select(
            "*", F.posexplode("rest").alias("position", item_column)
        )
        itemsets = exploded.withColumn(
            "rest", F.slice("rest", F.col("position") + 2, F.array_size("rest"))
        ).drop("position")
        support_counts = itemsets.groupBy(*item_columns[:size]).agg(
            F.sum("count").alias("sessions")
        )
        frequent_itemsets.append(
            materialize(support_counts.filter(F.col("sessions") >= min_count))
        )
        itemsets = itemsets.join(frequent_itemsets[-1], item_columns[:size], "semi")

    singletons, pairs, triples = frequent_itemsets
    support = F.col("sessions") / total_sessions
    result = triples.unionByName(pairs, allowMissingColumns=True).withColumns(
        {"support": support, "lift": support}
    )
    for item_column in item_columns:
        item_support = singletons.select(
            F.col("event_1").alias(item_column), support.alias("alone")
        )
        lift = F.col("lift") / F.coalesce("alone", F.lit(1.0))
        result = (
            result.join(item_support, item_column, "left")
            .withColumn("lift", lift)
            .drop("alone")
        )
    return result.select(*item_columns, "sessions", "support", "lift")

"""Test the iterative graph algorithms against Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from eventmart.operators import graphs, journeys
from tests.builders import event, make_events_df, seoul, session_param


@pytest.fixture(scope="module")
def walks(messy_feeds) -> list[list[str]]:
    """Return each session's event names, ordered by timestamp and then name."""
    steps_by_session = defaultdict(set)
    for row in messy_feeds["user_event_log"]:
        values = [
            p["value"]
            for p in row["event_params"] or []
            if p and p["key"] == "ga_session_id" and p["value"]
        ]
        session_ids = [
            value["int_value"] for value in values if value["int_value"] is not None
        ]
        if session_ids and None not in (
            row["user_pseudo_id"],
            row["event_timestamp"],
            row["event_name"],
        ):
            steps_by_session[row["user_pseudo_id"], session_ids[-1]].add(
                (row["event_timestamp"], row["event_name"])
            )
    return [[name for _, name in sorted(steps)] for steps in steps_by_session.values()]


def reference_page_rank(walks: list[list[str]], damping: float) -> dict[str, float]:
    names = sorted({name for walk in walks for name in walk})
    weights = np.zeros((len(names), len(names)))
    for source, target in (
        transition for walk in walks for transition in pairwise(walk)
    ):
        weights[names.index(source), names.index(target)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(names)
    return dict(
        zip(names, np.linalg.matrix_power(transition_matrix, 512)[0], strict=True)
    )


def reference_conversion_probabilities(
    walks: list[list[str]], max_transitions: int
) -> dict[str, tuple[int, float]]:
    visits = Counter(name for walk in walks for name in walk)
    transition_counts = Counter(
        transition for walk in walks for transition in pairwise(walk)
    )
    probabilities = {name: float(name == "purchase") for name in visits}
    for _ in range(max_transitions):
        next_probabilities = {
            a: sum(
                transition_counts[a, b] / visits[a] * probabilities[b] for b in visits
            )
            for a in visits
        }
        probabilities = {
            name: 1.0 if name == "purchase" else next_probabilities[name]
            for name in visits
        }
    return {
        name: (visits[name], pytest.approx(probabilities[name], abs=1e-12))
        for name in visits
    }


@pytest.mark.parametrize(
    ("lane", "damping"), [(graphs.LINKS_PER_LANE, 0.85), (2, 0.01)]
)
def test_event_pagerank_matches_stationary_distribution(
    spark, messy_feeds, walks, monkeypatch, lane, damping
):
    monkeypatch.setattr(graphs, "LINKS_PER_LANE", lane)
    scores = dict(
        journeys.compute_event_pagerank(
            make_events_df(spark, messy_feeds["user_event_log"]), damping
        ).collect()
    )
    assert scores == pytest.approx(reference_page_rank(walks, damping), abs=1e-12)


@pytest.mark.parametrize(("lane", "moves"), [(graphs.LINKS_PER_LANE, 20), (2, 4)])
def test_conversion_probability_matches_reference_markov_chain(
    spark, messy_feeds, walks, monkeypatch, lane, moves
):
    monkeypatch.setattr(graphs, "LINKS_PER_LANE", lane)
    rows = journeys.compute_conversion_probability(
        make_events_df(spark, messy_feeds["user_event_log"]), within_moves=moves
    ).collect()
    assert {
        name: (visits, probability) for name, visits, probability in rows
    } == reference_conversion_probabilities(walks, moves)


def test_propagate_converges_on_cycle_and_keeps_only_final_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    nodes_df = spark.sql("VALUES ('a', 1D), ('b', 0D) AS t(node, amount)")
    edges_df = spark.sql(
        "VALUES ('a', 'b', 0.5D), ('b', 'a', 0.1D) AS t(source, target, weight)"
    )
    totals = dict(graphs.propagate(nodes_df, edges_df, 100, 1e-12).collect())
    assert totals == pytest.approx({"a": 1 / 0.95, "b": 0.5 / 0.95}, abs=1e-11)
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 1


def test_handles_dangling_nodes_isolated_nodes_and_transition_limit(spark):
    walks = [
        [*(f"step_{i:02}" for i in range(21)), "purchase"],
        ["lone"],
        ["loop", "loop", "dead_end"],
    ]
    log_rows = [
        event(
            seoul(f"2024-01-01 10:{minute:02}"),
            name=name,
            params=[session_param(session_id)],
        )
        for session_id, walk in enumerate(walks)
        for minute, name in enumerate(walk)
    ]
    events_df = make_events_df(spark, log_rows)
    assert dict(journeys.compute_event_pagerank(events_df).collect()) == pytest.approx(
        reference_page_rank(walks, 0.85), abs=1e-12
    )
    probabilities = {
        name: probability
        for name, _, probability in journeys.compute_conversion_probability(
            events_df
        ).collect()
    }
    assert (
        probabilities["step_00"],
        probabilities["step_01"],
        probabilities["purchase"],
        probabilities["lone"],
    ) == (0, 1, 1, 0)


@pytest.mark.parametrize("chunk", [graphs.EDGES_PER_CHUNK, 8])
def test_connected_components_of_path_star_and_random_graphs(
    spark, settings, monkeypatch, chunk
):
    monkeypatch.setattr(graphs, "EDGES_PER_CHUNK", chunk)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng = Random(3)
    nodes = rng.sample(range(-(2**62), 2**62, 2**40), 500)
    path_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    random_nodes = nodes[400:]
    edges = [
        *pairwise(path_nodes),
        *((star_nodes[0], leaf) for leaf in star_nodes),
        *(
            (node, rng.choice(random_nodes[:index]))
            for index, node in enumerate(random_nodes)
            if index
            for _ in range(3)
        ),
    ]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = [
        (node, min(component))
        for component in (path_nodes, star_nodes, random_nodes)
        for node in component
        if node != min(component)
    ]
    assert sorted(actual) == sorted(expected)

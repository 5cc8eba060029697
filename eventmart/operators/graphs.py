"""Iterative graph algorithms. Every pass is checkpointed to shared storage, so losing an executor costs one pass."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.joins import join_salted
from eventmart.sources.scratch import Workspace, materialize

# Steps per query plan between checkpoints. Higher values slow down planning; lower values write more often.
STEPS_PER_PASS = 10

# A node with more outgoing edges than this is split into salt buckets (lanes), with its state replicated to each.
LINKS_PER_LANE = 1_000_000

# Maximum number of edges that a task buffers in memory during local contraction.
EDGES_PER_CHUNK = 2_000_000


def propagate(
    nodes: DataFrame, edges: DataFrame, max_steps: int, tolerance: float = 0.0
) -> DataFrame:
    """Propagate amounts along weighted edges and return the cumulative ``total`` for each ``node``.

    ``nodes`` has a ``node`` and its non-negative initial ``amount``. In each of up to ``max_steps`` steps, every
    edge sends its ``target`` the amount that its ``source`` last received, multiplied by ``weight``.

    Set ``tolerance`` to estimate the limit of a decaying flow. Iteration stops once all amounts decay by a common
    ratio, within that fraction of the total initial amount, and the remainder is added as a geometric series.
    """
    with Workspace() as workspace:
        salted_edges = workspace.keep(_build_salted_edges(nodes, edges))
        node_salts = salted_edges.filter("is_memory").select(
            "node", F.col("target_lane").alias("lane")
        )
        state = workspace.keep(
            nodes.join(node_salts, "node").withColumn("total", F.col("amount"))
        )
        abs_tolerance, tail = (
            tolerance * (_get_node_rows(state).agg(F.sum("amount")).first()[0] or 0.0),
            0.0,
        )
        for completed_steps in range(0, max_steps, STEPS_PER_PASS):
            next_state = state
            for _ in range(min(STEPS_PER_PASS, max_steps - completed_steps)):
                next_state = _propagate_step(next_state, salted_edges)
            state = workspace.replace(state, next_state)
            if (
                tolerance
                and (ratio := _find_common_ratio(_get_node_rows(state), abs_tolerance))
                is not None
            ):
                tail = ratio / (1 - ratio)
                break
        return materialize(
            _get_node_rows(state).select(
                "node", (F.col("total") + tail * F.col("amount")).alias("total")
            )
        )


def _get_node_rows(state: DataFrame) -> DataFrame:
    return state.filter(F.col("lane") == 0)


def _build_salted_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each edge to one salt bucket (``lane``) of its source ``node`` and replicate it per ``target_lane``.

    Each node also gets a self-loop, flagged ``is_memory``, that carries its total so a step reads the state once.
    """
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("weight"),
    )
    all_edges = edges.withColumn("is_memory", F.lit(False)).unionByName(
        self_loops.withColumn("is_memory", F.lit(True))
    )
    salt_counts = all_edges.groupBy("source").agg(
        F.ceil(F.count("*") / LINKS_PER_LANE).alias("lanes")
    )
    salt = F.pmod(F.xxhash64("target"), "lanes").alias("lane")
    salted = join_salted(all_edges, salt_counts, ["source"], ["target"]).select(
        *all_edges.columns, salt
    )
    joined = join_salted(
        salted,
        salt_counts.withColumnRenamed("source", "target"),
        ["target"],
        ["source"],
    )
    target_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    return joined.withColumn("target_lane", target_salts).withColumnRenamed(
        "source", "node"
    )


def _propagate_step(state: DataFrame, salted_edges: DataFrame) -> DataFrame:
    """Run one step with a single shuffle: the aggregated output is already partitioned by the next step's join keys."""
    received = F.sum(F.col("amount") * F.col("weight"))
    previous, total = (
        F.sum(F.when(F.col("is_memory"), F.col(name))) for name in ("amount", "total")
    )
    messages = salted_edges.join(state.hint("shuffle_hash"), ["node", "lane"])
    by_target = messages.groupBy(
        F.col("target").alias("node"), F.col("target_lane").alias("lane")
    )
    return by_target.agg(
        received.alias("amount"),
        previous.alias("previous"),
        (total + received).alias("total"),
    )


def _find_common_ratio(state: DataFrame, abs_tolerance: float) -> float | None:
    """Return the last step's decay ratio if all amounts share it within ``abs_tolerance``, otherwise ``None``."""
    amount, previous = state.agg(F.sum("amount"), F.sum("previous")).first()
    ratio = amount / previous if amount else 0.0
    deviation = (
        state.agg(F.sum(F.abs(F.col("amount") - ratio * F.col("previous")))).first()[0]
        or 0.0
    )
    return ratio if ratio < 1 and deviation <= abs_tolerance else None


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``; those root nodes are omitted.

    ``edges`` has the integer columns ``a`` and ``b``. Alternating large-star and small-star passes
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) shorten paths geometrically
    and never add edges. Between rounds, each task contracts the edges in its own partition.
    """
    with Workspace() as workspace:
        edges = workspace.keep(_canonicalize_edges(edges))
        while not _is_star_forest(
            edges := workspace.replace(edges, _contract_local_components(edges))
        ):
            edges = workspace.replace(edges, _large_star(edges))
            edges = workspace.replace(edges, _small_star(edges))
        return materialize(edges.toDF("node", "component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node ``a`` to its smaller node ``b``, and deduplicate."""
    without_loops = edges.filter(F.col("a") != F.col("b"))
    return without_loops.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = join_salted(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("a", "b"),
        ["b"],
        ["a"],
        "left",
    )
    return joined.select("a", F.coalesce("lowest", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    joined = join_salted(edges, _find_min_neighbours(edges), ["a"], ["b"])
    new_source = F.when(F.col("b") == F.col("lowest"), F.col("a")).otherwise(F.col("b"))
    return joined.select(new_source.alias("a"), F.col("lowest").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.unpivot([], ["a", "b"], "end", "node")
    stats = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == "a").alias("points"), F.count("*").alias("degree")
    )
    return stats.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Contract each chunk of stored edges into stars with the same connectivity. Larger chunks need fewer passes."""
    chunk_size = EDGES_PER_CHUNK

    # These functions are nested so that they are serialized with the task and executors need not import the package.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = np.concatenate([chunk["a"].to_numpy(), chunk["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        left, right = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (is_unmerged := root[left] != root[right]).any():
            left = left[is_unmerged]
            right = right[is_unmerged]
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
        is_leaf = nodes != nodes[root]
        return pa.record_batch({"a": nodes[is_leaf], "b": nodes[root][is_leaf]})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffer:
            yield contract_chunk(pa.Table.from_batches(buffer))

    return edges.coalesce(edges.count() // chunk_size + 1).mapInArrow(
        contract_partition, "a long, b long"
    )

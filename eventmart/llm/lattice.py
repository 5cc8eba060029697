"""Word segmentation with DataFrame operations: build a lattice of substrings and find the best path with Viterbi."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PathCost:
    """A path cost to minimize. ``nothing`` is the initial cost as a SQL expression; ``add`` extends it by an edge."""

    nothing: str
    add: Callable[[Column, Column], Column]


ADDITIVE_COST = PathCost("0D", lambda path_cost, edge: path_cost + edge.cost)


def explode_substrings(words: DataFrame, max_length: int) -> DataFrame:
    """Explode each non-empty ``word`` into substrings of at most ``max_length`` code points.

    Adds the substring as ``piece``, along with its ``start`` and ``end`` offsets.
    """
    start, end = F.col("start"), F.col("end")
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "start",
            F.explode(F.sequence(F.greatest(end - max_length, F.lit(0)), end - 1)),
        )
        .withColumn("piece", F.substr("word", start + 1, end - start))
    )


def find_best_paths(
    edges: DataFrame, cost: PathCost = ADDITIVE_COST, keys: Sequence[str] = ("word",)
) -> DataFrame:
    """Return the ``labels`` on the minimum-cost (Viterbi) path for each word, identified by ``keys``.

    Edges have a ``start``, an ``end``, a ``cost`` and an integer ``label``, and every code point must have its own
    edge. Ties go to the path with the longer last edge. Runtime is superlinear in word length, so the caller
    must limit that length.
    """

    def make_state(total_cost: Column, start: Column, label: Column) -> Column:
        return F.struct(
            total_cost.alias("cost"), start.alias("start"), label.alias("label")
        )

    def forward_step(best: Column, end: Column) -> Column:
        """Append the state for ``end``. ``best[i]`` holds the cost and last edge of the best path to position i."""
        candidates = F.transform(
            F.filter("lattice", lambda edge: edge.end == end),
            lambda edge: make_state(
                cost.add(F.get(best, edge.start).cost, edge), edge.start, edge.label
            ),
        )
        return F.array_append(best, F.array_min(candidates))

    def backtrack(best: Column) -> Column:
        def follow_backpointer(ends: Column, end: Column) -> Column:
            return F.when(
                F.get(best, ends[0]).start == end, F.array_prepend(ends, end)
            ).otherwise(ends)

        ends = F.aggregate(
            F.sequence(length, F.lit(1)), F.array(length), follow_backpointer
        )
        return F.transform(ends, lambda end: F.get(best, end).label)

    length = F.length("word")
    initial_states = F.array(make_state(F.expr(cost.nothing), F.lit(0), F.lit(0)))
    lattices = edges.groupBy(*keys).agg(
        F.collect_list(F.struct("end", "start", "cost", "label")).alias("lattice")
    )
    labels = F.aggregate(
        F.sequence(F.lit(1), length), initial_states, forward_step, backtrack
    )
    return lattices.select(*keys, labels.alias("labels"))

"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the 0-based, half-open range ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by the sorted, disjoint ``spans``. Gaps may be empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(length)),
        span,
    )


def total_span_length(spans: Column, start: str = "start", end: str = "end") -> Column:
    """Return the total length of the disjoint ``spans``."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s[end] - s[start]
    )

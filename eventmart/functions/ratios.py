"""Rounded malformed-log metrics for the marts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrong_log_ratio(malformed: Column, total: Column) -> Column:
    """Return ``malformed / total`` rounded half up to two decimals. Integer arithmetic keeps ties exact."""
    return F.call_function("div", 200 * malformed + total, 2 * total) / 100


def wrong_log_percent(malformed: Column, total: Column) -> Column:
    """Return the rounded ratio times 100, preserving floating-point error (0.29 gives 28.999999999999996)."""
    return wrong_log_ratio(malformed, total) * 100

"""Aggregation over multiple grouping sets in a single pass and shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_by_each(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each named grouping set. ``grouping`` holds the set's name, and columns outside it are null."""
    columns = list(
        dict.fromkeys(column for keys in grouping_sets.values() for column in keys)
    )

    def grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in keys
        )

    name = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id(keys), name)
            for name, keys in grouping_sets.items()
        )
    )
    return df.groupingSets(list(grouping_sets.values()), *columns).agg(
        name.alias("grouping"), *aggregates
    )

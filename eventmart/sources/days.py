"""Date ranges used to select which days to read from the log and overwrite in the marts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME_ZONE
from eventmart.functions.dates import local_date, local_time_to_instant

# Maximum number of time ranges pushed down to a scan. Above this limit, the closest ranges are merged.
MAX_PUSHDOWN_RANGES = 64


def to_epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def _as_date(number: int) -> Column:
    return F.date_from_unix_date(F.lit(number))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last`` (``None`` is unbounded), optionally restricted to ``only``.

    Dates are stored as epoch days because a faulty device clock can produce dates outside Python's supported range.
    """

    first: int | None = None
    last: int | None = None
    only: frozenset[int] | None = None

    @classmethod
    def one(cls, day: date) -> DateRange:
        return cls.between(day, day)

    @classmethod
    def between(cls, first: date | None, last: date | None) -> DateRange:
        return cls(
            *(None if day is None else to_epoch_day(day) for day in (first, last))
        )

    @classmethod
    def found_in(cls, df: DataFrame, day_column: Column | str = DAY) -> DateRange:
        """Collect the distinct non-null dates in ``df``. Their count is bounded by the calendar, not by data volume."""
        date_rows = df.select(F.unix_date(day_column)).dropna().distinct().collect()
        epoch_days = frozenset(row[0] for row in date_rows)
        return cls(
            min(epoch_days, default=None), max(epoch_days, default=None), epoch_days
        )

    def __contains__(self, number: int) -> bool:
        return (
            (self.first is None or number >= self.first)
            and (self.last is None or number <= self.last)
            and (self.only is None or number in self.only)
        )

    def include(self, day_column: Column | str = DAY) -> Column:
        """Build a date predicate that supports partition pruning."""
        day_column = F.col(day_column) if isinstance(day_column, str) else day_column
        condition = day_column.isNotNull()
        if self.first is not None:
            condition &= day_column >= _as_date(self.first)
        if self.last is not None:
            condition &= day_column <= _as_date(self.last)
        if self.only is not None:
            condition &= F.unix_date(day_column).isin(sorted(self.only))
        return condition

    def include_instant(self, timestamp_column: str, tz: str = TIME_ZONE) -> Column:
        """Build a timestamp predicate with constant bounds, so Parquet can skip row groups."""
        condition = F.col(timestamp_column).isNotNull()
        if self.first is not None:
            condition &= F.col(timestamp_column) >= local_time_to_instant(
                _as_date(self.first), tz
            )
        if self.last is not None:
            condition &= F.col(timestamp_column) < local_time_to_instant(
                _as_date(self.last + 1), tz
            )
        if self.only is not None:
            if len(subranges := self._runs()) > 1:
                condition = reduce(
                    or_,
                    (
                        subrange.include_instant(timestamp_column, tz)
                        for subrange in subranges
                    ),
                )
            condition &= self.include(local_date(timestamp_column, tz))
        return condition

    def _runs(self) -> list[DateRange]:
        """Return subranges covering all dates in ``only``, split at the widest gaps."""
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in pairwise(sorted(self.only))
            if next_day > prev_day + 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PUSHDOWN_RANGES - 1]
        )
        bounds = [self.first, *(day for gap in widest_gaps for day in gap), self.last]
        return [
            DateRange(first, last)
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        ]

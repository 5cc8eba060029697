"""Registry for looking up reports by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventmart.queries import (
    activity,
    arrivals,
    audits,
    catalog,
    estimates,
    events,
    fields,
    ingest,
    journeys,
    marts,
    models,
    quality,
    session_counts,
    sessions,
    streams,
    upkeep,
    users,
)

_MODULES = (
    marts,
    activity,
    users,
    session_counts,
    sessions,
    journeys,
    quality,
    audits,
    catalog,
    arrivals,
    ingest,
    upkeep,
    events,
    fields,
    streams,
    estimates,
    models,
)


@dataclass(frozen=True)
class Report:
    """A report function and its equivalent DuckDB query, if the result can be expressed in SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_reports() -> dict[str, Report]:
    """Return a report for every public function in the report modules, keyed by function name."""
    return {
        name: Report(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }

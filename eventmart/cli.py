"""Command-line interface with one subcommand per job. Options are generated from the job function's signature."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from typing import get_args

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.conventions import DAY, TIME_ZONE
from eventmart.plans import (
    catalog,
    curation,
    daily,
    delivery,
    ingest,
    marts,
    profiles,
    sketches,
    upkeep,
)
from eventmart.queries.registry import all_reports
from eventmart.session import build_session
from eventmart.sources.readers import is_path, read_source, read_stream
from eventmart.sources.scratch import materialized
from eventmart.sources.tables import (
    Table,
    TableMismatchError,
    create_database,
    recover_table,
)
from eventmart.streaming.activity import stream_active_users, stream_new_users
from eventmart.streaming.alerts import stream_wrong_log_alerts
from eventmart.streaming.ingest import stream_event_lines
from eventmart.streaming.marts import stream_indicator_mart
from eventmart.streaming.sessions import stream_gap_sessions

# Options that can refer to an input table or path.
_SOURCE_OPTIONS = {
    "log",
    "catalog",
    "lines",
    "edits",
    "batch",
    "mart",
    "logins",
    "source",
}


@dataclass(frozen=True)
class Command:
    """A job and the schemas of its batch (``frames``) and streaming (``streams``) DataFrame parameters.

    ``replaces`` names a parameter that is normally an input but is the target table that this job overwrites.
    """

    job: Callable[..., object]
    frames: Mapping[str, StructType] = field(default_factory=dict)
    streams: Mapping[str, StructType] = field(default_factory=dict)
    replaces: str | None = None

    def run(self, spark: SparkSession, options: Mapping[str, object]) -> object:
        kwargs = {
            name: spark if name == "spark" else options[name]
            for name in inspect.signature(self.job).parameters
        }
        for name in filter(kwargs.get, _SOURCE_OPTIONS - {self.replaces}):
            if not is_path(kwargs[name]):
                recover_table(spark, kwargs[name])
            if name in self.frames:
                kwargs[name] = read_source(spark, kwargs[name], self.frames[name])
            elif name in self.streams:
                kwargs[name] = read_stream(
                    spark, kwargs[name], self.streams[name], options["files_per_batch"]
                )
        return self.job(**kwargs)


def run_report(
    spark: SparkSession, name: str, data_dir: str, table: str | None = None
) -> None:
    """Run a built-in report on a data directory, and show its first rows or write the full result to a table."""
    reports = all_reports()
    if name not in reports:
        raise SystemExit(
            f"There is no report called {name!r}; 'eventmart reports' lists them."
        )
    report_df = reports[name].run(spark, data_dir)
    if table is None:
        report_df.show(truncate=40)
    else:
        Table.holding(report_df, table)


def audit_mart(
    spark: SparkSession,
    log: str,
    catalog: str,
    mart: str,
    first: date | None = None,
    last: date | None = None,
    tz: str = TIME_ZONE,
) -> None:
    """Reconcile either type of indicator mart with the log, list mismatched days, and fail if there are any."""
    audit_df = marts.audit_indicator_mart(spark, log, catalog, mart, first, last, tz=tz)
    with materialized(
        audit_df.filter(audit_df["status"] != "current")
    ) as mismatched_df:
        if count := mismatched_df.count():
            mismatched_df.orderBy(DAY).show(count)
            raise SystemExit(f"{count} days of {mart} differ from the log.")


_LOG = {"log": schemas.EVENT_LOG}
_CATALOG = {"catalog": schemas.EVENT_CATALOG}
_LINES = {"lines": schemas.EVENT_LINES}

COMMANDS = {
    "daily": Command(daily.run_daily),
    "indicator-mart": Command(marts.run_indicator_mart),
    "user-indicator-mart": Command(marts.run_user_indicator_mart),
    "snapshot-catalog": Command(catalog.snapshot_catalog),
    "backfill": Command(marts.backfill_indicator_mart),
    "refresh-late-days": Command(marts.refresh_late_days),
    "audit-mart": Command(audit_mart),
    "segment-mart": Command(marts.run_segment_mart),
    "revenue-mart": Command(marts.run_revenue_mart),
    "deliver-lines": Command(delivery.deliver_lines, frames=_LINES),
    "replace-table": Command(upkeep.replace_table),
    "compact": Command(upkeep.compact_table),
    "erase-inactive-users": Command(upkeep.erase_inactive_users),
    "correct-clocks": Command(curation.correct_event_clocks),
    "store-logins": Command(ingest.store_logins_by_day),
    "store-log": Command(ingest.store_log_by_day),
    "load-lines": Command(ingest.load_event_lines),
    "merge-lines": Command(ingest.merge_event_lines, frames=_LINES),
    "merge-catalog-edits": Command(catalog.merge_catalog_edits, replaces="catalog"),
    "quarantine": Command(curation.quarantine_wrong_events),
    "dedupe": Command(curation.dedupe_event_log),
    "repair": Command(curation.repair_event_log),
    "wide-events": Command(curation.publish_wide_events),
    "sample-users": Command(curation.publish_user_sample),
    "upsert-profiles": Command(
        profiles.upsert_user_profiles, frames={"batch": schemas.EVENT_LOG}
    ),
    "user-sketches": Command(sketches.store_user_sketches),
    "stream-mart": Command(stream_indicator_mart, frames=_CATALOG, streams=_LOG),
    "stream-lines": Command(stream_event_lines, streams=_LINES),
    "stream-active-users": Command(stream_active_users, streams=_LOG),
    "stream-new-users": Command(stream_new_users, streams=_LOG),
    "stream-alerts": Command(stream_wrong_log_alerts, frames=_CATALOG, streams=_LOG),
    "stream-sessions": Command(stream_gap_sessions, streams=_LOG),
    "report": Command(run_report),
}


def instant(text: str) -> datetime:
    """Parse an ISO timestamp. A UTC offset is required because the system time zone is rarely the intended one."""
    value = datetime.fromisoformat(text)
    if value.tzinfo is None:
        raise argparse.ArgumentTypeError(
            "give the offset too, as in 2024-01-16T07:00+09:00"
        )
    return value


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTION_KWARGS_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": instant, "metavar": "ISO_TIME"},
    timedelta: {"type": minutes, "metavar": "MINUTES"},
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventmart", description="Inputs are table names or Parquet paths."
    )
    parser.add_argument(
        "--database",
        help="the database of unqualified table names; created if it is missing",
    )
    parser.add_argument(
        "--location", help="the folder for that database, if it has to be created"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("reports", help="List the ready-made reports.")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        description = re.sub(r", and return [^.]*", "", description)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(command.job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
        if command.streams:
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="default: all files that have arrived",
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_OPTION_KWARGS_BY_TYPE.get(arg_type, {}),
        **kwargs,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.location and not args.database:
        parser.error("--location needs --database")
    if args.command == "reports":
        for name, report in all_reports().items():
            print(f"{name:32}{report.summary}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = build_session()
    if args.database:
        create_database(spark, args.database, args.location)
        spark.catalog.setCurrentDatabase(args.database)
    try:
        result = COMMANDS[args.command].run(spark, vars(args))
    except TableMismatchError as exc:
        raise SystemExit(f"Refused: {exc}") from None
    if isinstance(result, StreamingQuery):
        result.awaitTermination()

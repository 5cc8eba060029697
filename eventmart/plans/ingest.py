"""Jobs that ingest events into log tables from collector lines or from a log not partitioned by date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from eventmart import schemas
from eventmart.conventions import DAY, TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date
from eventmart.operators.events import distinct_events
from eventmart.operators.joins import bloom_semi_join, null_safe_anti_join
from eventmart.operators.lines import get_valid_events, parse_lines, get_rejected_lines
from eventmart.sources.days import DateRange
from eventmart.sources.readers import read_event_log, read_source, timezone_comment
from eventmart.sources.scratch import materialize, materialized
from eventmart.sources.tables import Table


def with_partition_date(log: DataFrame, tz: str = TIME_ZONE) -> DataFrame:
    """Add the partition date, and record the time zone in the timestamp's metadata to enable partition pruning."""
    return log.withMetadata(TIME, {"comment": timezone_comment(tz)}).withColumn(
        DAY, local_date(TIME, tz)
    )


def daily_log_table(spark: SparkSession, name: str, tz: str = TIME_ZONE) -> Table:
    """Return a log table partitioned by local date. Rows without a timestamp go to the null partition."""
    time_field = StructField(
        TIME, schemas.TIMESTAMP, metadata={"comment": timezone_comment(tz)}
    )
    log_schema = StructType(
        [time_field if field.name == TIME else field for field in schemas.EVENT_LOG]
    )
    return Table(
        spark, name, schemas.build_struct(log_schema, event_date=schemas.DATE), DAY
    )


def store_log_by_day(
    spark: SparkSession, log: str, target: str, *, tz: str = TIME_ZONE
) -> DataFrame:
    """Overwrite ``target`` with ``log``, partitioned by date so daily jobs read one partition, and return it."""
    table = daily_log_table(spark, target, tz)
    table.overwrite(with_partition_date(read_event_log(spark, log), tz), as_read=True)
    return table.read()


def store_logins_by_day(
    spark: SparkSession, logins: str, target: str, *, tz: str = TIME_ZONE
) -> DataFrame:
    """Overwrite ``target`` with the login records, partitioned by ``login_date``, and return it."""
    df = read_source(spark, logins, schemas.ACCOUNT_LOGINS).withColumn(
        "login_date", local_date("logged_in_at", tz)
    )
    return Table.holding(df, target, "login_date").read()


def load_event_lines(
    spark: SparkSession, lines: str, loaded: str, quarantine: str
) -> DataFrame:
    """Split collector lines into a table of events and one of rejected lines, overwriting both.

    Returns all lines as parsed by :func:`eventmart.operators.lines.parse_lines`.
    """
    parsed = materialize(parse_lines(read_source(spark, lines, schemas.EVENT_LINES)))
    Table.holding(get_valid_events(parsed), loaded)
    Table.holding(get_rejected_lines(parsed), quarantine)
    return parsed


def merge_event_lines(
    lines: DataFrame, log: str, quarantine: str, *, tz: str = TIME_ZONE
) -> None:
    """Append new events from ``lines`` to a date-partitioned log, and new rejected lines to ``quarantine``."""
    ingestor = LineIngestor(lines.sparkSession, log, quarantine, tz)
    with materialized(parse_lines(lines)) as parsed:
        ingestor.add(parsed)


class LineIngestor:
    """Ingests collector lines into the event log and quarantine tables.

    Deduplication reads only the affected date partitions, and existing data is never rewritten. Only missing
    rows are appended, so ingestion is idempotent, even after an interrupted run.
    """

    def __init__(
        self, spark: SparkSession, log: str, quarantine: str, tz: str = TIME_ZONE
    ):
        self._log = daily_log_table(spark, log, tz)
        quarantine_schema = schemas.build_struct(
            schemas.EVENT_LINES, reason=schemas.STRING, received_date=schemas.DATE
        )
        self._quarantine = Table(spark, quarantine, quarantine_schema, "received_date")
        self._tz = tz
        self._log.recover_days()
        self._quarantine.recover_days()

    def add(
        self, parsed: DataFrame, announce: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Ingest ``parsed``, which is read several times. Call ``announce`` on the new events before appending."""
        new_events = self._new_events(get_valid_events(parsed))
        if announce is None:
            self._log.append_rows(new_events)
        else:
            with materialized(new_events) as events:
                announce(events)
                self._log.append_rows(events)
        self._add_rejects(get_rejected_lines(parsed))

    def _new_events(self, incoming: DataFrame) -> DataFrame:
        day = local_date(TIME, self._tz)
        existing = bloom_semi_join(
            self._log.read(DateRange.found_in(incoming, day)), incoming, [TIME, USER]
        )
        existing_keys = existing.select(*schemas.EVENT_DEDUP_KEYS).distinct()
        return null_safe_anti_join(
            distinct_events(incoming), existing_keys, schemas.EVENT_DEDUP_KEYS
        ).withColumn(DAY, day)

    def _add_rejects(self, rejected: DataFrame) -> None:
        incoming = rejected.withColumn(
            "received_date", local_date("received_at", self._tz)
        )
        existing = self._quarantine.read(DateRange.found_in(incoming, "received_date"))
        self._quarantine.append_rows(
            incoming.join(existing, ["line_id", "received_at"], "anti")
        )

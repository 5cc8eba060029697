"""Validation of raw collector lines against the event log schema."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventmart.conventions import TIME
from eventmart.functions.dates import MICROSECOND
from eventmart.schemas import (
    EVENT_BODY,
    EVENT_LINES,
    EVENT_LOG,
    LONG,
    STRING,
    build_struct,
)

# Event times outside the years 1900 to 9999 are rejected.
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
EARLIEST_MICROS = (datetime(1900, 1, 1, tzinfo=UTC) - _EPOCH) // MICROSECOND
LATEST_MICROS = (datetime.max.replace(tzinfo=UTC) - _EPOCH) // MICROSECOND

_ENVELOPE_SCHEMA = build_struct(
    events=ArrayType(build_struct(EVENT_BODY, event_timestamp=LONG)),
    length=LONG,
    unfit=STRING,
)
_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into event log columns, or set its rejection ``reason``.

    Rejected lines have nulls in the event columns, and only rejected lines keep their ``payload``.
    """
    # Spark's parser stops after the first JSON value. Wrapping the payload in an envelope exposes trailing
    # content: it causes a syntax error, adds a second element or prevents the last field from being read.
    payload_length = F.octet_length("payload")
    envelope_json = F.concat(
        F.lit('{"events":['),
        "payload",
        F.lit('],"length":'),
        payload_length.cast("string"),
        F.lit("}"),
    )
    parsed = lines.withColumn(
        "envelope", F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )

    event = F.get("envelope.events", 0)
    is_single_value = (F.col("envelope.length") == payload_length) & (
        F.array_size("envelope.events") == 1
    )
    reason = (
        F.when(F.col("payload").isNull() | ~F.col("payload").rlike(r"\S"), "empty")
        .when(~F.col("payload").rlike(r"^\s*\{"), "not_an_object")
        .when(
            F.col("envelope.unfit").isNotNull()
            & F.try_parse_json(envelope_json).isNotNull(),
            "wrong_type",
        )
        .when(
            F.col("envelope.unfit").isNotNull() | ~is_single_value.eqNullSafe(True),
            "malformed_json",
        )
        .when(event[TIME].isNull(), "missing_timestamp")
        .when(
            ~event[TIME].between(EARLIEST_MICROS, LATEST_MICROS),
            "timestamp_out_of_range",
        )
    )
    is_valid = F.col("reason").isNull()
    return parsed.withColumn("reason", reason).select(
        "line_id",
        "received_at",
        "reason",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        F.when(is_valid, F.timestamp_micros(event[TIME])).alias(TIME),
        *(F.when(is_valid, event[name]).alias(name) for name in EVENT_BODY.names),
    )


def get_valid_events(parsed: DataFrame) -> DataFrame:
    """Return the valid lines as event log rows."""
    return parsed.filter(F.col("reason").isNull()).select(*EVENT_LOG.names)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their rejection ``reason``."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        *EVENT_LINES.names, "reason"
    )

"""Schemas for the input feeds and indicator marts. All fields are nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``base``, if given, followed by ``fields``."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


EVENT_BODY = build_struct(
    event_name=STRING,
    user_pseudo_id=STRING,
    platform=STRING,
    app_info=build_struct(version=STRING),
    event_params=ArrayType(
        build_struct(
            key=STRING, value=build_struct(string_value=STRING, int_value=LONG)
        )
    ),
)

EVENT_LOG = StructType(
    [
        StructField("event_timestamp", TIMESTAMP),
        *EVENT_BODY,
        StructField("received_at", TIMESTAMP),
    ]
)

# Log rows that match on these columns are duplicate deliveries of the same event.
EVENT_DEDUP_KEYS = ("event_timestamp", *EVENT_BODY.names)

EVENT_CATALOG = build_struct(
    event_id=LONG, event_name=STRING, params=STRING, category=STRING, description=STRING
)

CATALOG_EDITS = StructType(
    [*build_struct(edit_id=LONG, edited_at=TIMESTAMP, edit_kind=STRING), *EVENT_CATALOG]
)

EVENT_LINES = build_struct(line_id=LONG, received_at=TIMESTAMP, payload=STRING)

APP_RELEASES = build_struct(
    release_id=LONG, platform=STRING, version=STRING, released_at=TIMESTAMP
)

ACCOUNT_LOGINS = build_struct(
    login_id=LONG, logged_in_at=TIMESTAMP, user_pseudo_id=STRING, account_id=LONG
)

_INDICATORS = build_struct(
    event_date=DATE,
    platform=STRING,
    version=STRING,
    daily_active_user=LONG,
    daily_active_device=LONG,
    log_count=LONG,
    wrong_log_count=LONG,
    wrong_log_ratio=DOUBLE,
    wrong_log_percent=DOUBLE,
    daily_session_count=LONG,
    weekly_session_count=LONG,
    loaded_at=TIMESTAMP_NTZ,
)

INDICATOR_MART = StructType(
    [*build_struct(year=LONG, week=LONG, month=LONG), *_INDICATORS]
)

USER_INDICATOR_MART = StructType([*build_struct(month=LONG, week=LONG), *_INDICATORS])

SEGMENT_MART = StructType(
    [
        field
        for field in _INDICATORS
        if field.name not in ("wrong_log_percent", "loaded_at")
    ]
)

"""Helpers for building small synthetic test datasets."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.operators.events import get_dated_events

SEOUL = ZoneInfo("Asia/Seoul")
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

FEED_SCHEMAS = {
    "user_event_log": schemas.EVENT_LOG,
    "gateway_event_log": schemas.EVENT_LOG,
    "event_info": schemas.EVENT_CATALOG,
    "event_lines": schemas.EVENT_LINES,
    "event_info_edits": schemas.CATALOG_EDITS,
    "app_releases": schemas.APP_RELEASES,
    "account_logins": schemas.ACCOUNT_LOGINS,
}


def utc(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def seoul(iso_string: str) -> datetime:
    return datetime.fromisoformat(iso_string).replace(tzinfo=SEOUL).astimezone(UTC)


def to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def param(key: str | None, text: str | None = None, number: int | None = None) -> dict:
    return {"key": key, "value": {"string_value": text, "int_value": number}}


def event_id(number: int | None) -> dict:
    return param("event_id", number=number)


def session_param(number: int | None) -> dict:
    return param("ga_session_id", number=number)


PAGE = param("page", "home")


def event(
    timestamp: datetime | None,
    user: str | None = "u1",
    platform: str | None = "Android",
    version: str | None = "1.0",
    params: list | None = None,
    name: str | None = "view",
    received: datetime | None = None,
) -> dict:
    return {
        "event_timestamp": timestamp,
        "event_name": name,
        "user_pseudo_id": user,
        "platform": platform,
        "app_info": {"version": version},
        "event_params": params,
        "received_at": received or timestamp or EPOCH,
    }


def catalog_row(event_id: int | None, params: str | None) -> dict:
    return {"event_id": event_id, "params": params}


def arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_rows(
    path: Path, rows: list[dict], schema: StructType = schemas.EVENT_LOG
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    """Write one Parquet file per feed to ``folder``; omitted feeds are written with no rows."""
    for name, schema in FEED_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", feeds.get(name, []), schema)
    return str(folder)


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.EVENT_LOG
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def make_events_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return get_dated_events(make_df(spark, rows))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def row_multiset(rows: DataFrame | list[dict]) -> Counter:
    """Return the rows as a multiset, including nested values."""
    return Counter(
        map(
            repr,
            map(
                _normalize_timestamps,
                rows if isinstance(rows, list) else collect_dicts(rows),
            ),
        )
    )


def tuple_multiset(df: DataFrame) -> Counter:
    return Counter(tuple(row.values()) for row in collect_dicts(df))


def _normalize_timestamps(row: dict) -> dict:
    return {
        name: to_epoch_micros(value) if getattr(value, "tzinfo", None) else value
        for name, value in row.items()
    }

"""Readers for the input feeds. A *source* is a table name, or a Parquet path if it contains a slash."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart import schemas
from eventmart.conventions import DAY, TIME, TIME_ZONE
from eventmart.sources.days import DateRange
from eventmart.sources.files import StoragePath
from eventmart.sources.tables import infer_file_layout


def timezone_comment(tz: str) -> str:
    """Build the timestamp column comment that records the time zone of a log's date partitions."""
    return f"Filed under its date in {tz}"


def is_path(source: str) -> bool:
    return "/" in source


def read_source(
    spark: SparkSession, source: str, schema: StructType | None = None
) -> DataFrame:
    """Read the columns declared in ``schema``, or all columns as stored if no schema is given."""
    if schema is None:
        return spark.read.parquet(source) if is_path(source) else spark.table(source)
    return _enforce_schema(_read_path_or_table(spark, source, schema), schema)


def read_event_log(
    spark: SparkSession, source: str, days: DateRange | None = None, tz: str = TIME_ZONE
) -> DataFrame:
    """Read the event log, optionally filtered to events that occurred on ``days`` in time zone ``tz``.

    Partition pruning applies to both tables and paths if the log is partitioned by date in the same time zone.
    """
    log = _read_path_or_table(spark, source, schemas.EVENT_LOG)
    if days is not None:
        if DAY in log.columns and _read_timestamp_comment(
            spark, source, log
        ) == timezone_comment(tz):
            log = log.filter(days.include(DAY))
        log = log.filter(days.include_instant(TIME, tz))
    return _enforce_schema(log, schemas.EVENT_LOG)


def read_event_catalog(spark: SparkSession, source: str) -> DataFrame:
    return read_source(spark, source, schemas.EVENT_CATALOG)


def read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the source's existing and newly arriving files as a stream."""
    reader = spark.readStream
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_path(source):
        return _enforce_schema(reader.table(source), schema)
    # File streams require a directory or a glob. Using a glob lets the path refer to a single file too.
    parent, name = source.rstrip("/").rsplit("/", 1)
    reader = reader.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(f"{parent}/{{{name}}}")


def _read_path_or_table(
    spark: SparkSession, source: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(source)
        if is_path(source)
        else spark.table(source)
    )


def _read_timestamp_comment(
    spark: SparkSession, source: str, log: DataFrame
) -> str | None:
    """Read the log's timestamp column comment from the catalog or from a Parquet footer in a date partition."""
    schema = log.schema
    if is_path(source) and any(
        name.startswith(f"{DAY}=") for name in StoragePath(spark, source).children()
    ):
        schema, _ = infer_file_layout(spark, source)
    return schema[TIME].metadata.get("comment")


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Drop undeclared columns and fields, and fail if declared ones are missing or have incompatible types."""
    df = df.select(*schema.names)
    return df if df.schema.simpleString() == schema.simpleString() else df.to(schema)


@dataclass(frozen=True)
class DataFolder:
    """An input directory that stores each feed as ``<feed>.parquet``, either a single file or a directory."""

    spark: SparkSession
    path: str

    def source(self, feed: str) -> str:
        return f"{self.path}/{feed}.parquet"

    @property
    def log_source(self) -> str:
        return self.source("user_event_log")

    @property
    def catalog_source(self) -> str:
        return self.source("event_info")

    @property
    def lines_source(self) -> str:
        return self.source("event_lines")

    def log(self, days: DateRange | None = None) -> DataFrame:
        return read_event_log(self.spark, self.log_source, days)

    def catalog(self) -> DataFrame:
        return read_event_catalog(self.spark, self.catalog_source)

    def lines(self) -> DataFrame:
        return read_source(self.spark, self.lines_source, schemas.EVENT_LINES)

    def edits(self) -> DataFrame:
        return read_source(
            self.spark, self.source("event_info_edits"), schemas.CATALOG_EDITS
        )

    def releases(self) -> DataFrame:
        return read_source(
            self.spark, self.source("app_releases"), schemas.APP_RELEASES
        )

    def logins(self) -> DataFrame:
        return read_source(
            self.spark, self.source("account_logins"), schemas.ACCOUNT_LOGINS
        )

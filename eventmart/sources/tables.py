"""Parquet table management and write operations."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import nullcontext
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.schemas import DATE, build_struct
from eventmart.session import default_settings
from eventmart.sources.days import DateRange
from eventmart.sources.files import StoragePath
from eventmart.sources.layout import unsorted_writes
from eventmart.sources.staging import StagingArea, CommitStep

# A date partition with at most this many rows is written by one task as a single file.
SMALL_DAY_ROWS = 500_000

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or by default in the session's warehouse."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    if location is None:
        spark.sql(statement, {"name": name})
    else:
        spark.sql(statement + " LOCATION {folder}", {"name": name}, folder=location)


def recover_table(spark: SparkSession, name: str) -> None:
    """Re-register a table written by an earlier session that had no persistent metastore.

    Raises ``TableMismatchError`` if an overwrite is in progress or was interrupted, since rows may be missing.
    """
    if (
        StagingArea(
            spark, _table_location(spark, name, _describe_table(spark, name))
        ).step
        is not CommitStep.NOTHING
    ):
        raise TableMismatchError(
            f"{name} is half replaced; let the job that writes it finish, or run that again."
        )
    _register_table_from_files(spark, name)


class TableMismatchError(ValueError):
    """An existing table does not have the schema, layout or write history that a job expects."""


class Table:
    """A named Parquet table, optionally partitioned by ``day_column``.

    Opening a table creates it or validates it against ``schema``, so an incompatible job fails before deleting
    any data. A job that overwrites the whole table can pass ``redefine`` to replace the definition instead, which
    happens only after the new data is written. Opening a table also completes any interrupted overwrite.

    A new table is created in its database's directory and picks up any existing files that are compatible.
    This lets a session without a persistent metastore resume from an earlier one. Concurrent writers are
    not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        day_column: str | None = None,
        *,
        redefine: bool = False,
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.day_column = day_column
        table_info = _describe_table(spark, name)
        self.location = _table_location(spark, name, table_info)
        self._staging = StagingArea(spark, self.location)
        if self._switch_to_staged():
            table_info = _describe_table(spark, name)

        if table_info:
            mismatch = self._mismatch_of_table(table_info)
        else:
            mismatch = (
                layout := infer_file_layout(spark, self.location)
            ) and self._mismatch(*layout)
        if mismatch and not redefine:
            raise TableMismatchError(f"{name} at {self.location} {mismatch}.")
        self._is_outdated = bool(mismatch)
        if not mismatch:
            if not table_info:
                _create_table(spark, name, self.location, schema, day_column)
            self._copy_staged_days(self._spread)

    @classmethod
    def holding(
        cls,
        df: DataFrame,
        name: str,
        day_column: str | None = None,
        *,
        redefine: bool = False,
        as_read: bool = False,
    ) -> Table:
        """Open a table with the schema of ``df`` and overwrite it with ``df``."""
        table = cls(df.sparkSession, name, df.schema, day_column, redefine=redefine)
        table.overwrite(df, as_read=as_read)
        return table

    @classmethod
    def existing(cls, spark: SparkSession, name: str) -> Table:
        """Open an existing table with its current schema and partitioning."""
        _register_table_from_files(spark, name)
        return cls(
            spark,
            name,
            spark.table(name).schema,
            *_describe_table(spark, name).get("partition_columns", [])[:1],
        )

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Refresh and read the table, with columns in their declared order."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name).select(*self.schema.names)
        return (
            df if date_range is None else df.filter(date_range.include(self.day_column))
        )

    def append_rows(self, df: DataFrame) -> None:
        self._insert(self._spread(df))

    def overwrite(self, df: DataFrame, *, as_read: bool = False) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        Data is staged and moved into place once complete, so a failed query leaves the table unchanged.
        ``as_read`` skips the shuffle and sort, so each task writes a file to every date partition it has rows for.
        This suits copying a log, but not data that has been shuffled across many small tasks.
        """
        step = (
            CommitStep.REPLACE_DEFINITION
            if self._is_outdated
            else CommitStep.REPLACE_ROWS
        )
        write_context = unsorted_writes(self.spark) if as_read else nullcontext()
        with write_context, default_settings(self.spark, _PARQUET_TIMESTAMP_SETTINGS):
            self._stage(df if as_read else self._spread(df), step, self.day_column)
        self._switch_to_staged()
        if self._is_outdated:
            _create_table(
                self.spark, self.name, self.location, self.schema, self.day_column
            )
            self._is_outdated = False

    def rewrite_days(
        self,
        df: DataFrame,
        repartition_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Rewrite the date partitions present in ``df`` when this table holds the only copy of the data.

        The data is staged first, so an interrupted partition swap loses nothing. ``repartition_fn`` can filter
        the dates and control which rows are written together. If given, the staged copy is partitioned by date in
        its final file layout, so large partitions do not have to be read and written again.
        """
        if repartition_fn is None:
            self._stage(df, CommitStep.REPLACE_DAYS)
            self._copy_staged_days(self._spread)
            return
        with unsorted_writes(self.spark), default_settings(
            self.spark, _PARQUET_TIMESTAMP_SETTINGS
        ):
            self._stage(repartition_fn(df), CommitStep.REPLACE_DAYS, self.day_column)
            self._copy_staged_days(lambda repartitioned_df: repartitioned_df)

    def refresh_day(self, df: DataFrame, day: date) -> None:
        """Overwrite the partition for ``day`` with ``df``, which may be empty."""
        self.replace_days(df, DateRange.one(day))

    def replace_days(self, df: DataFrame, date_range: DateRange | None = None) -> None:
        """Overwrite only the date partitions present in ``df``.

        If ``date_range`` is given, rows outside it raise ``ValueError``, and partitions within it that have no
        new rows are deleted. Old data is removed only after the new data has been written, so a failed
        query loses nothing, and rerunning after an interruption at any point is idempotent.
        ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        row_counts = dict(df.groupBy(F.unix_date(self.day_column)).count().collect())
        if date_range is not None and not all(
            epoch_day is not None and epoch_day in date_range
            for epoch_day in row_counts
        ):
            raise ValueError(
                f"Rows for {self.name} lie outside the days that they should replace."
            )
        if row_counts:
            self._insert(
                self._spread(df, list(row_counts.values())), overwrite="dynamic"
            )
        if date_range is not None:
            for epoch_day, partition_value in self._stored_days():
                if epoch_day in date_range and epoch_day not in row_counts:
                    self.delete_day(partition_value)

    def delete_day(self, day: date | str | None) -> None:
        """Delete the partition for ``day`` and its data, if it exists."""
        value_sql, sql_kwargs = (
            ("NULL", {}) if day is None else ("{day}", {"day": str(day)})
        )
        partition_spec = f"PARTITION ({self.day_column} = {value_sql})"
        data_schema = StructType(
            [field for field in self.schema if field.name != self.day_column]
        )
        empty_df = _empty_dataframe(self.spark, data_schema)
        # Dropping a partition of an external table keeps its files, so it is emptied first.
        self._run(
            f"INSERT OVERWRITE IDENTIFIER(:table) {partition_spec} TABLE {{rows}}",
            rows=empty_df,
            **sql_kwargs,
        )
        self._run(
            f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {partition_spec}",
            **sql_kwargs,
        )

    def recover_days(self) -> None:
        """Register partition directories missing from the catalog, e.g. after a crash at the end of a write."""
        self.spark.catalog.recoverPartitions(self.name)

    def _stored_days(self) -> list[tuple[int, str]]:
        partition_value = F.substring_index("partition", "=", -1)
        partitions_df = self._run("SHOW PARTITIONS IDENTIFIER(:table)")
        return (
            partitions_df.select(
                F.unix_date(partition_value.try_cast("date")), partition_value
            )
            .dropna()
            .collect()
        )

    def _spread(self, df: DataFrame, row_counts: list[int] | None = None) -> DataFrame:
        """Repartition by date to avoid small files, while splitting large date partitions across tasks."""
        if self.day_column is None:
            return df
        if row_counts and max(row_counts) <= SMALL_DAY_ROWS:
            return df.repartition(
                min(len(row_counts), self.spark.sparkContext.defaultParallelism),
                self.day_column,
            )
        return df.hint("rebalance", self.day_column)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, so written files carry the same types and column comments."""
        return df.to(self.schema.toNullable())

    def _stage(
        self, df: DataFrame, step: CommitStep, day_column: str | None = None
    ) -> None:
        """Write ``df`` to the staging area with the table's columns, types and comments."""
        source_fields = {field.name: field for field in df.schema}
        target_schema = self.schema.toNullable()
        if all(
            field.name in source_fields
            and source_fields[field.name].dataType == field.dataType
            for field in target_schema
        ):
            # The types already match, and DataFrame.to would needlessly rebuild every nested value outside codegen.
            metadata = {
                field.name: source_fields[field.name].metadata | field.metadata
                for field in target_schema
            }
            df = df.select(
                *(
                    _quoted_column(name).alias(name, metadata=metadata[name])
                    for name in target_schema.names
                )
            )
        else:
            df = self._conformed(df)
        self._staging.write(df, step, day_column)

    def _insert(self, df: DataFrame, overwrite: str | None = None) -> None:
        with default_settings(self.spark, _PARQUET_TIMESTAMP_SETTINGS):
            _insert(self.spark, self.name, self._conformed(df), overwrite)

    def _switch_to_staged(self) -> bool:
        """Commit a staged full-table overwrite and return whether one was pending."""
        spark = self.spark
        name = self.name
        staging = self._staging
        if staging.step in (CommitStep.REPLACE_ROWS, CommitStep.REPLACE_DEFINITION):
            _register_table_from_files(spark, name)
            if StoragePath(spark, self.location).data_entries():
                if not spark.catalog.tableExists(name):
                    _create_table(
                        spark, name, self.location, self.schema, self.day_column
                    )
                _insert(
                    spark,
                    name,
                    _empty_dataframe(spark, spark.table(name).schema),
                    overwrite="static",
                )
            if staging.step is CommitStep.REPLACE_DEFINITION:
                self._run("DROP TABLE IF EXISTS IDENTIFIER(:table)")
            staging.advance(CommitStep.MOVE_IN)
        if staging.step is not CommitStep.MOVE_IN:
            return False
        staging.move_in()
        if table_info := _describe_table(spark, name):
            if table_info.get("partition_columns"):
                self.recover_days()
            spark.catalog.refreshTable(name)
        staging.advance(CommitStep.NOTHING)
        return True

    def _copy_staged_days(
        self, repartition_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        if self._staging.step is CommitStep.REPLACE_DAYS:
            self._move_large_days()
            self._insert(
                repartition_fn(self._staging.read(self.schema)), overwrite="dynamic"
            )
            self._staging.advance(CommitStep.NOTHING)
            self._staging.write(
                _empty_dataframe(self.spark, self.schema), CommitStep.NOTHING
            )

    def _move_large_days(self) -> None:
        """Move large staged partitions into the table. Each move runs its own SQL, so small ones share one insert."""
        # Only an INSERT applies the table's bucketing and storage options.
        if _describe_table(self.spark, self.name).keys() & {
            "bucket_columns",
            "storage_properties",
        }:
            return
        for partition_dir in self._staging.days_to_move():
            day = partition_dir.partition("=")[2]
            self._staging.move_day_in(
                partition_dir,
                partial(self.delete_day, None if day == _NULL_PARTITION else day),
            )
            partition_spec = f"PARTITION ({self.day_column} = {{day}})"
            self._run(
                f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS {partition_spec}",
                day=day,
            )

    def _mismatch_of_table(self, table_info: dict) -> str | None:
        if table_info.get("provider", "").lower() != "parquet":
            return "is not a Parquet data source table"
        return self._mismatch(
            self.spark.table(self.name).schema, table_info.get("partition_columns", [])
        )

    def _mismatch(
        self, stored_schema: StructType, partition_columns: list[str]
    ) -> str | None:
        actual, expected = (
            {field.simpleString() for field in schema}
            for schema in (stored_schema, self.schema)
        )
        if actual != expected:
            return f"lacks the columns {sorted(expected - actual)} and has the extra ones {sorted(actual - expected)}"
        if partition_columns != ([self.day_column] if self.day_column else []):
            return f"is partitioned by {partition_columns}, but the job partitions by {self.day_column or 'nothing'}"
        for field in self.schema:
            comments = [
                column.metadata.get("comment")
                for column in (stored_schema[field.name], field)
            ]
            if all(comments) and comments[0] != comments[1]:
                return f"describes {field.name} as {comments[0]!r}, but the job as {comments[1]!r}"
        return None

    def _run(self, statement: str, **sql_kwargs: str | DataFrame | None) -> DataFrame:
        return self.spark.sql(statement, {"table": self.name}, **sql_kwargs)


def _quoted_column(name: str) -> Column:
    """Return a top-level column reference, quoted so its name can contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def _insert(
    spark: SparkSession, name: str, df: DataFrame, overwrite: str | None
) -> None:
    # Set the overwrite mode per statement, since a session setting would affect concurrent jobs.
    target = "INTO IDENTIFIER(:table)"
    if overwrite:
        target = f"OVERWRITE IDENTIFIER(:table) WITH ('partitionOverwriteMode' = '{overwrite}')"
    spark.sql(f"INSERT {target} BY NAME TABLE {{rows}}", {"table": name}, rows=df)


def _create_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    day_column: str | None = None,
) -> None:
    table_dir = StoragePath(spark, location)
    table_dir.make_folder()
    columns_ddl = schema.toNullable().toDDL().replace("{", "{{").replace("}", "}}")
    storage_clause = (
        f"USING parquet PARTITIONED BY ({day_column})"
        if day_column
        else "USING parquet"
    )
    statement = f"CREATE TABLE IDENTIFIER(:table) ({columns_ddl}) {storage_clause} LOCATION {{folder}}"
    spark.sql(statement, {"table": name}, folder=location)
    if day_column and table_dir.data_entries():
        spark.catalog.recoverPartitions(name)


def _register_table_from_files(spark: SparkSession, name: str) -> None:
    """Register a table missing from the catalog by inferring its definition from its data files, if any."""
    if not spark.catalog.tableExists(name):
        location = _table_location(spark, name, None)
        if layout := infer_file_layout(spark, location):
            schema, partition_columns = layout
            _create_table(spark, name, location, schema, *partition_columns[:1])


def _describe_table(spark: SparkSession, name: str) -> dict | None:
    if not spark.catalog.tableExists(name):
        return None
    return json.loads(
        spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": name}
        ).first()[0]
    )


def _table_location(spark: SparkSession, name: str, table_info: dict | None) -> str:
    """Return the table's location, or its default location if it does not exist yet."""
    if table_info and "location" in table_info:
        return table_info["location"]
    database, _, table = name.lower().rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(database_uri)}/{table}"


def infer_file_layout(
    spark: SparkSession, location: str
) -> tuple[StructType, list[str]] | None:
    """Infer the schema and partition columns of the files at ``location``, or return None if there are none."""
    sample_file = StoragePath(spark, location).first_data_file()
    if sample_file is None:
        return None
    if not sample_file.endswith(".parquet"):
        raise TableMismatchError(
            f"{location} holds {sample_file}, which is not a Parquet file."
        )
    partition_columns = [
        partition_dir.partition("=")[0] for partition_dir in sample_file.split("/")[:-1]
    ]
    data_schema = spark.read.parquet(f"{location}/{sample_file}").schema
    return (
        build_struct(data_schema, **dict.fromkeys(partition_columns, DATE)),
        partition_columns,
    )

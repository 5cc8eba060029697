"""Stage a table's new data in a sibling directory before committing it."""

from collections.abc import Callable
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart.sources.files import StoragePath
from eventmart.sources.layout import SMALL_DAY_BYTES


class CommitStep(Enum):
    """The pending commit step for staged data, recorded by a single empty marker file named after the value."""

    REPLACE_ROWS = "_replace_rows"
    REPLACE_DEFINITION = "_replace_definition"
    MOVE_IN = "_move_in"
    REPLACE_DAYS = "_replace_days"
    NOTHING = "_done"


class StagingArea:
    """Staging for resumable commits: the marker is written only after all data, and every step is idempotent."""

    def __init__(self, spark: SparkSession, table_location: str):
        self._spark = spark
        self._table = StoragePath(spark, table_location)
        self._folder = StoragePath(spark, f"{table_location}.staged")
        entries = self._folder.children()
        self.step = next(
            (step for step in CommitStep if step.value in entries), CommitStep.NOTHING
        )

    def write(
        self, df: DataFrame, step: CommitStep, day_column: str | None = None
    ) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self._folder.uri, partitionBy=day_column)
        (self._folder / step.value).touch()
        self.step = step

    def read(self, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(self._folder.uri)

    def advance(self, step: CommitStep) -> None:
        self._folder.move(self.step.value, self._folder, step.value)
        self.step = step

    def move_in(self) -> None:
        """Move the staged files or date partitions into the table directory."""
        self._table.make_folder()
        for name in self._folder.data_entries():
            self._folder.move(name, self._table, name)

    def days_to_move(self) -> list[str]:
        """List staged date partitions that have multiple files, exceed ``SMALL_DAY_BYTES`` or have started moving."""

        def should_move(partition: StoragePath) -> bool:
            sizes = partition.file_sizes().values()
            return (
                len(sizes) > 1
                or sum(sizes) > SMALL_DAY_BYTES
                or CommitStep.MOVE_IN.value in partition.children()
            )

        return [
            name
            for name in self._folder.data_entries()
            if "=" in name and should_move(self._folder / name)
        ]

    def move_day_in(
        self, partition_name: str, remove_old_rows: Callable[[], None]
    ) -> None:
        """Overwrite a date partition by moving its staged files into the table."""
        staged_dir = self._folder / partition_name
        target_dir = self._table / partition_name
        # The marker prevents a restart from deleting already moved files as old data.
        if CommitStep.MOVE_IN.value not in staged_dir.children():
            remove_old_rows()
            (staged_dir / CommitStep.MOVE_IN.value).touch()
        target_dir.make_folder()
        for name in staged_dir.data_entries():
            staged_dir.move(name, target_dir, name)

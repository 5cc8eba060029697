"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._file_system.makeQualified(path)
        self.uri = self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._file_system.create(self._path).close()

    def children(self) -> list[str]:
        """List the entry names in this directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def data_entries(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden."""
        return [name for name in self.children() if not name.startswith(("_", "."))]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each data file in this directory, keyed by file name."""
        entries = (
            (entry.getPath().getName(), entry)
            for entry in self._file_system.listStatus(self._path)
        )
        return {
            name: entry.getLen()
            for name, entry in entries
            if not name.startswith(("_", ".")) and entry.isFile()
        }

    def row_count(self, name: str) -> int:
        """Read the row count from the footer of a Parquet file in this directory."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path.suffix(f"/{name}"), self._file_system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def first_data_file(self) -> str | None:
        """Search recursively and return the relative path of the first data file found, if any."""
        for name in self.data_entries():
            child = self / name
            if self._file_system.getFileStatus(child._path).isFile():
                return name
            if nested_path := child.first_data_file():
                return f"{name}/{nested_path}"
        return None

    def move(self, name: str, target_dir: StoragePath, new_name: str) -> None:
        """Move an entry from this directory to ``target_dir``, which must be on the same file system."""
        if not self._file_system.rename(
            self._path.suffix(f"/{name}"), target_dir._path.suffix(f"/{new_name}")
        ):
            raise OSError(
                f"Could not move {self.uri}/{name} to {target_dir.uri}/{new_name}."
            )


class TemporaryFolder(StoragePath):
    """A temporary directory created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/eventmart-{uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

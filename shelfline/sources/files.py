"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(uri).getFileSystem(self._settings)
        self.uri = self._system.makeQualified(self._path(uri)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def is_file(self) -> bool:
        return self._system.isFile(self._path(self.uri))

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(self / name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        statuses = self._system.globStatus(self._path(self / "[^._]*")) or []
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching the glob pattern, if any."""
        matches = self._system.globStatus(self._path(self / pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._system.getContentSummary(self._path(self.uri)).getLength()

    def parquet_columns(self) -> list[str] | None:
        """Read column names from the first Parquet file's footer, if any, without a Spark job."""
        status = self._system.getFileStatus(self._path(self.uri))
        while status is not None and status.isDirectory():
            status = self._first_visible(status.getPath())
        if status is None:
            return None
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        schema = reader.readFooter(self._settings, status).getFileMetaData().getSchema()
        return [schema.getFieldName(index) for index in range(schema.getFieldCount())]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        new_path = self._path(self / new_name)
        self._system.mkdirs(new_path.getParent())
        if self.has(new_name) or not self._system.rename(
            self._path(self / name), new_path
        ):
            raise FileExistsError(self / new_name)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing to a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def until_exit(self, prefix: str) -> str:
        """Create a subfolder that is deleted when the application exits."""
        path = self._new_subfolder(prefix)
        self._system.deleteOnExit(path)
        return path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder that is deleted when the context exits."""
        path = self._new_subfolder(prefix)
        try:
            yield path.toString()
        finally:
            self._system.delete(path, True)

    def _first_visible(self, folder: JavaObject) -> JavaObject | None:
        statuses = self._system.listStatus(folder)
        return next(
            (
                status
                for status in statuses
                if status.getPath().getName()[0] not in "._"
            ),
            None,
        )

    def _new_subfolder(self, prefix: str) -> JavaObject:
        path = self._path(self / f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(path)
        return path

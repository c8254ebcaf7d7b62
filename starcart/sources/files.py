"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Writer options for outputs that do not need a _SUCCESS marker to signal completion.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Location:
    """A file or folder path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path or "/")
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        )

    def new_work_folder(self, prefix: str) -> Location:
        """Create a uniquely named temporary subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._fs.mkdirs(folder._hadoop_path)
        folder._fs.deleteOnExit(folder._hadoop_path)
        return folder

    @contextmanager
    def work_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary folder from `new_work_folder` and delete it when the block exits."""
        folder = self.new_work_folder(prefix)
        try:
            yield folder
        finally:
            folder._fs.delete(folder._hadoop_path, True)
            folder._fs.cancelDeleteOnExit(folder._hadoop_path)

    def rename_to(self, target: Location) -> None:
        """Rename this file or folder, failing if `target` exists. The check-then-rename is not atomic."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create the file atomically, so readers never see a partial write. Fails if it already exists."""
        folder = posixpath.dirname(self.path)
        temp_file = Location(
            self.spark, posixpath.join(folder, f".draft-{uuid.uuid4().hex}")
        )
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename_to(self)


def count_input_files(df: DataFrame) -> int:
    """Count the DataFrame's input files. Unlike `inputFiles`, this does not fetch every path from the JVM."""
    return len(df._jdf.inputFiles())

"""Small-file operations on any file system that Spark supports: HDFS, object stores or local disks."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)


class Folder:
    """A folder on a Hadoop-compatible file system, with files accessed by relative path."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path_class(self.location).getFileSystem(self._hadoop)

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._path_class(self / name)

    def address(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path_class(self.location)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._path(name))

    def is_folder(self, name: str) -> bool:
        """Return whether a subfolder with this name exists."""
        return self._system.isDirectory(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def changed_at(self, name: str) -> int:
        """Return the modification time of a file or subfolder, in epoch milliseconds."""
        return self._system.getFileStatus(self._path(name)).getModificationTime()

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted basenames of all paths that match a glob pattern."""
        return sorted(
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        )

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing and renaming a temporary file. The target must not exist."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subfolder to its final name. The target must not exist."""
        if self.exists(name) or not self._system.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(self / name)


class ScratchFolder(Folder):
    """A context manager that creates a uniquely named temporary subfolder and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.name = f"scratch-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self._own_path = self._path_class(self.location)

    def __enter__(self) -> ScratchFolder:
        self._system.mkdirs(self._own_path)
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._own_path, True)

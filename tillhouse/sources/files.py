"""File system operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_PATH_SENTINEL = "/../"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.system = self.path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self.system.exists(self.path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self.system.makeQualified(self.path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        statuses = self.system.globStatus(self.path(pattern))
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Fetching one string from the JVM is much faster than fetching thousands of objects.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_SENTINEL
        )
        return joined_paths.split(_PATH_SENTINEL)

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self.system.open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Fails if the path already exists."""
        temp_path = self.path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self.system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self.system.rename(temp_path, self.path(path)):
            raise FileExistsError(f"Another writer has published {path}")

"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> bool:
        """Move a file or folder. Return False if ``target`` already exists."""
        self._system.mkdirs(self._path(target).getParent())
        return not self.exists(target) and self._system.rename(
            *map(self._path, (source, target))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> bool:
        """Create a text file atomically. Return False if ``path`` already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        return self.move(temp_path, path)

    def temporary_folder(self, parent: str) -> "TemporaryFolder":
        """Create a uniquely named temporary folder under ``parent``."""
        return TemporaryFolder(
            self._system, self._path(f"{parent}/starloom-{uuid4().hex}")
        )


class TemporaryFolder:
    """A temporary folder created by this run. The library never deletes any other folders.

    It is deleted on ``close``, or otherwise when the Spark application exits.
    """

    def __init__(self, fs, path):
        self._system, self._path = fs, path
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        self.path: str = path.toString()

    def close(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

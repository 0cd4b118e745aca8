"""Directory operations on any file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for one directory, covering operations that Spark's readers and writers lack.

    ``folder / name`` returns the full path of an entry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths that match a glob pattern, in ascending order."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names``, or None, without transferring the other matches from the JVM."""
        matches = self._files.globStatus(self._hadoop_path(self / pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        matches = self._files.globStatus(self._hadoop_path(self.path)) or []
        return sum(
            self._files.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small text file, failing if it already exists."""
        staging_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(staging_name, text.encode())
        self.publish(staging_name, name)
        self._made.add(name)

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or directory to its final name, failing if the target already exists."""
        if self.has(name) or not self._files.rename(
            self._hadoop_path(self / staging_name), self._hadoop_path(self / name)
        ):
            raise FileExistsError(self / name)

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        if not self.has(name):
            self._files.mkdirs(self._hadoop_path(self / name))
            self._made.add(name)
        return self / name

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its path."""
        path = self.make(f"{prefix}-{uuid.uuid4().hex}")
        self._files.deleteOnExit(self._hadoop_path(path))
        return path

    def discard_if_own(self, name: str) -> None:
        """Delete a file or subdirectory only if this instance created it."""
        if name in self._made:
            self._made.remove(name)
            self._files.delete(self._hadoop_path(self / name), True)

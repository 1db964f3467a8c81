"""File system operations that DataFrame readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Return a Hadoop glob pattern that matches `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._path(path)).toString().rstrip("/")

    def absolute(self, path: str) -> str:
        """Return the absolute `path`, without scheme or host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and folders that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name, in sort order, that matches a glob pattern, or None if there is no match."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        folder, _, _ = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was created by another writer.")

    def _matches(self, pattern: str):
        matches = self._fs.globStatus(self._path(pattern))
        return [] if matches is None else matches

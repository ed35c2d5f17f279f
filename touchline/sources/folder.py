"""Read and write small control files on any file system Spark is configured for."""

import errno
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Error codes returned by mounted file systems that do not support hard links.
_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOSYS, errno.EOPNOTSUPP)


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self.has("")

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(""))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._child("")).getLength()
            if self.exists()
            else 0
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._give_name(temp_path, name)
        finally:
            self._files.delete(temp_path, False)

    def _give_name(self, temp_path, name: str) -> None:
        """Commit a temporary file as ``name`` without overwriting an existing file.

        An HDFS rename fails if the target exists. A rename on a mounted file system overwrites it, so
        prefer a hard link there, which does fail.
        """
        if self.path.startswith("file:"):
            try:
                os.link(
                    temp_path.toUri().getPath(), self._child(name).toUri().getPath()
                )
                return
            except OSError as error:
                if error.errno not in _LINK_UNSUPPORTED_ERRNOS:
                    raise
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a randomly named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._child(f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileStore:
    """File operations under a root path. Published files are never deleted or overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._locate("").getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name`` for Spark readers and writers."""
        return f"{self.root}/{name}" if name else self.root

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._locate(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the root path."""
        return self._system.getContentSummary(self._locate("")).getLength()

    def children(self, name: str = "") -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._locate(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str = "") -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a staging path in a new hidden directory. Unpublished files are deleted on exit."""
        temp_dir = f"_pending-{uuid.uuid4().hex}"
        try:
            yield f"{temp_dir}/staged"
        finally:
            self._system.delete(self._locate(temp_dir), True)

    def publish(self, staging_path: str, name: str) -> None:
        """Rename a staged file or directory to its final name, failing if that already exists."""
        target = self._locate(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(staging_path), target
        ):
            raise FileExistsError(
                f"Could not publish {self.path(name)}; is another job writing?"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))

"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield (relative path, mtime in epoch ms, size) for all files, including empty and hidden ones."""
        stack = [("", self._path)] if self.exists() else []
        while stack:
            prefix, directory = stack.pop()
            for status in self._system.listStatus(directory):
                path = status.getPath()
                if status.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), status.getModificationTime(), status.getLen()

    def read(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TemporaryFolder(StoragePath):
    """A uniquely named directory, created on construction and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/terraloom-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

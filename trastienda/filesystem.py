"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists in this directory."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return full paths under this directory matching a glob pattern (supports * and {a,b})."""
        matches = self._fs.globStatus(self._child(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._fs.delete(self._hadoop_path(self.path), True)

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising FileExistsError if it already exists."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

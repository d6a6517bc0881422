"""Read and write small metadata files on any Hadoop file system (local, HDFS or object store)."""

import uuid

from pyspark.sql import SparkSession

# Write options that skip the _SUCCESS marker, for output that is only read after the write returns.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Folder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a directory."""
        return self._fs.isFile(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._path(name))

    def names(self, subdir: str) -> list[str]:
        """List the entry names directly under a subdirectory, or return [] if it does not exist."""
        if not self.has(subdir):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subdir))
        ]

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self._path(name)} was written by another run")

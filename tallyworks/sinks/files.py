"""File operations used by the sinks, for any file system that Spark can write to."""

import os
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist, but its parent must."""
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def write_text(self, path: str, text: str = "") -> None:
        """Write a small text file, such as a marker."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(bytearray(text.encode()))

    def publish_text(self, path: str, text: str = "") -> None:
        """Atomically write a small text file to a path that does not exist yet."""
        self.write_text(f"{path}.draft", text)
        self.move(f"{path}.draft", path)

    def size_of(self, directory: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def canonical(self, path: str) -> str:
        """Return the canonical, fully qualified path with a trailing slash."""
        qualified = self._system.makeQualified(self._path(path)).toString()
        if qualified.startswith("file:"):
            qualified = "file:" + os.path.realpath(qualified.removeprefix("file:"))
        return qualified.rstrip("/") + "/"


class ManagedDirectory(HadoopFileSystem):
    """A directory created and owned by this instance. The library removes no other directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self.path = path

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path(self.path), True)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_uri, second_uri = (
        HadoopFileSystem(spark, path).canonical(path) for path in (first, second)
    )
    return first_uri.startswith(second_uri) or second_uri.startswith(first_uri)

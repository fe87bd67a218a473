"""Directory listings and small text file I/O on any storage accessible to the cluster."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or directory. `uri_name` is its URI-encoded name, matching Spark's `_metadata.file_name`."""

    name: str
    uri_name: str
    size: int
    is_file: bool


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A local, HDFS or object store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.location}/{name}")

    def exists(self, name: str = "") -> bool:
        filesystem, path = self._resolve(name)
        return filesystem.exists(path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        filesystem, path = self._resolve("")
        filesystem.mkdirs(path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory. The destination must not already exist."""
        filesystem, path = self._resolve(name)
        if self.exists(new_name) or not filesystem.rename(
            path, self._resolve(new_name)[1]
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.location}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, which resolves the same way on every node."""
        filesystem, path = self._resolve("")
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        return sorted(status.getPath().getName() for status in self._statuses())

    def entries(self) -> list[FileEntry]:
        """List the directory's entries with their sizes, sorted by name."""
        entries = []
        for status in self._statuses():
            path = status.getPath()
            uri_name = path.toUri().getRawPath().rpartition("/")[2]
            entries.append(
                FileEntry(path.getName(), uri_name, status.getLen(), status.isFile())
            )
        return sorted(entries, key=lambda entry: entry.name)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write `content` to a new file, failing if the file already exists."""
        filesystem, path = self._resolve(name)
        stream = filesystem.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        filesystem, path = self._resolve(name)
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _statuses(self):
        filesystem, path = self._resolve("")
        return filesystem.listStatus(path) if filesystem.exists(path) else []

    def _resolve(self, name: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.location}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

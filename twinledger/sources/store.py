"""Versioned storage for named tables and documents under one output folder."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinledger.functions.sql import quote
from twinledger.session import run_concurrently
from twinledger.sources.filesystem import Folder, escape_glob

_COMPLETE, _WITHDRAWN = "_COMPLETE", "_WITHDRAWN"
_FOLDER_LOCK = threading.Lock()
_VERSION_PATTERN = re.compile(r"v\d{6}")

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": False},
}
# An empty CSV field is null and "" is an empty string. Spark only distinguishes them if nullValue is neither.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "\ufffe"},
    "json": {},
}


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Store:
    """A versioned output folder in which each write supersedes the previous version of that name.

    Each write goes to a new folder (`<name>/v000001`, `<name>/v000002`, ...) and is committed with a
    completion marker. Readers see the latest committed version, so a failed write leaves the previous
    version current. The library never deletes anything under a user-supplied path.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Without a location, the store is a fresh folder under the session's `spark.checkpoint.dir`."""
        self.spark = spark
        self.root = Folder(spark, location or make_temp_path(spark))

    def has(self, name: str) -> bool:
        """Return whether a committed version exists and has not since been withdrawn."""
        return self._current(name) is not None

    def folder(self, name: str) -> Folder:
        """Return the folder of the current version."""
        current = self._current(name)
        if current is None:
            raise MissingTableError(
                f"'{name}' is not stored under {self.root.location}"
            )
        return current

    def write(
        self, name: str, table: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a new version of the table and return a DataFrame backed by the written files."""
        with self._next_version(name) as version:
            table.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).save(
                version.location
            )
        return self._load(version, file_format, table.schema)

    def withdraw(self, name: str) -> None:
        """Soft-delete a table by writing a tombstone, so that stale results are not read as current."""
        if self.has(name):
            self.write_texts(name, {_WITHDRAWN: ""})

    def publish(self, name: str, database: str) -> None:
        """Expose a Parquet table's current version under a stable name, the catalog view `<database>.<name>`."""
        path = quote(escape_glob(unquote(self.folder(name).uri())))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote(database)}.{quote(name)} AS SELECT * FROM parquet.{path}"
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several independent tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, lambda name: self.write(name, tables[name]), tables
                ),
            )
        )

    def read(
        self, name: str, file_format: str = "parquet", schema: StructType | None = None
    ) -> DataFrame:
        """Read the current version of a table."""
        return self._load(self.folder(name), file_format, schema)

    def write_texts(self, name: str, files: Mapping[str, str]) -> str:
        """Write small text files as a single new version and return its path."""
        with self._next_version(name) as version:
            for file_name, text in files.items():
                version.write_text(file_name, text)
        return version.location

    def _load(
        self, version: Folder, file_format: str, schema: StructType | None
    ) -> DataFrame:
        return self.spark.read.load(
            escape_glob(version.location),
            file_format,
            schema,
            **_READ_OPTIONS[file_format],
        )

    def _versions(self, name: str) -> list[str]:
        return [
            entry
            for entry in (self.root / name).names()
            if _VERSION_PATTERN.fullmatch(entry)
        ]

    def _current(self, name: str) -> Folder | None:
        versions_desc = (
            self.root / name / version for version in reversed(self._versions(name))
        )
        latest = next(
            (version for version in versions_desc if version.exists(_COMPLETE)), None
        )
        return None if latest is None or latest.exists(_WITHDRAWN) else latest

    @contextmanager
    def _next_version(self, name: str) -> Iterator[Folder]:
        version_number = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        version = self.root / name / f"v{version_number:06d}"
        yield version
        version.write_text(_COMPLETE, "")


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage that survives executor loss, truncating its lineage.

    With `spark.cleaner.referenceTracking.cleanCheckpoints`, Spark deletes the files once it is unreferenced.
    """
    sc = table.sparkSession.sparkContext
    with _FOLDER_LOCK:
        checkpoint_dir = _get_checkpoint_dir(table.sparkSession)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return table.checkpoint()


def make_temp_path(spark: SparkSession) -> str:
    """A path that nothing uses yet, under the session's `spark.checkpoint.dir`."""
    with _FOLDER_LOCK:
        return f"{_get_checkpoint_dir(spark)}/twinledger-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="twinledger-"))
    return sc.getCheckpointDir()

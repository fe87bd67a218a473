"""Direct file I/O from tasks, on storage accessible to both Spark and PyArrow."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from twinledger.sources.filesystem import Folder


def create_empty_folder(spark: SparkSession, location: str) -> str:
    """Create the folder and return its URI. Raise FileExistsError if it is not empty, to avoid overwriting data."""
    folder = Folder(spark, location)
    if folder.names():
        raise FileExistsError(f"the output folder is not empty: {location}")
    folder.create()
    return folder.uri()


@contextmanager
def published_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `name` on success.

    Duplicate task attempts commit to the same file names, so no records are duplicated. If an executor fails,
    its attempt leaves at most a hidden temporary file, which readers ignore.
    """
    filesystem, folder = _resolve(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads of its raw bytes."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop uses the s3a scheme for S3 and does not percent-encode non-ASCII characters.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="%/:@"))

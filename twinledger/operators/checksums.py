"""Compute file checksums, either directly from storage or from an ingested header and lines.

Task functions are closures, which Spark serializes by value, so executors do not need this package installed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from twinledger.functions.sql import named_columns
from twinledger.operators.frames import union_all
from twinledger.operators.skew import broadcast_or_salted_join, get_shuffle_parallelism

# Line IDs are unique within a file, so a block of consecutive IDs holds at most 2^10 lines.
_BLOCK_BITS = 10
_CHECKSUM_SCHEMA = "file_id bigint, size_bytes bigint, sha256 string, row_count bigint"


def can_stream(uri: str) -> bool:
    """Return whether tasks can open this URI with PyArrow; some filesystems are only supported by Spark's readers."""
    try:
        fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def compute_checksums_from_storage(files_df: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each `file_id` by streaming its `uri`, without shuffling file contents."""

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_row in (row for batch in batches for row in batch.to_pylist()):
            filesystem, path = fs.FileSystem.from_uri(file_row["uri"])
            with filesystem.open_input_file(path) as file:
                metadata = {
                    "size_bytes": file.size(),
                    "sha256": hashlib.file_digest(file, "sha256").hexdigest(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"file_id": file_row["file_id"], **metadata}]
            )

    repartitioned_df = files_df.select("file_id", "uri").repartition(
        get_shuffle_parallelism(files_df)
    )
    return repartitioned_df.mapInArrow(
        hash_files, "file_id bigint, size_bytes bigint, sha256 string"
    )


def compute_checksums_from_lines(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Compute each file's size, SHA-256 and row count from its header and lines in ID order, each newline-terminated.

    SHA-256 cannot be parallelized, so a single hasher must consume each file's bytes in order.
    Everything else is distributed: lines are sorted and concatenated into blocks across the cluster,
    and the hashing task only streams the resulting blocks.
    """
    blocks_df = (
        broadcast_or_salted_join(
            lines_df, files_df.select("file_id"), ["file_id"], "left_semi"
        )
        .groupBy("file_id", *named_columns(block=f"shiftright(line_id, {_BLOCK_BITS})"))
        .agg(
            *named_columns(
                lines="sort_array(collect_list(struct(line_id, string(raw_line) AS text)))"
            )
        )
        .selectExpr(
            "file_id",
            "1 AS part",
            "block",
            r"binary(array_join(lines.text, '\n')) AS bytes",
            "size(lines) AS lines",
        )
    )
    headers_df = files_df.where("header_line IS NOT NULL").selectExpr(
        "file_id", "0 AS part", "header_line AS bytes"
    )
    # Parts are joined with newlines, so an empty final part adds the trailing newline.
    terminated_df = (
        files_df.where("NOT lacks_final_line_feed")
        if "lacks_final_line_feed" in files_df.columns
        else files_df
    )
    terminators_df = terminated_df.selectExpr("file_id", "2 AS part", "X'' AS bytes")
    return _hash_in_order(union_all([blocks_df, headers_df, terminators_df]))


def _hash_in_order(parts_df: DataFrame) -> DataFrame:
    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in batches
            for part in zip(
                batch["file_id"].to_pylist(), batch["bytes"], batch["lines"].to_pylist()
            )
        )
        for file_id, file_parts in groupby(parts, itemgetter(0)):
            hasher = hashlib.sha256()
            size_bytes = 0
            row_count = 0
            separator = b""
            for _, content, line_count in file_parts:
                for chunk in (separator, content.as_buffer()):
                    hasher.update(chunk)
                    size_bytes += len(chunk)
                row_count += line_count or 0
                separator = b"\n"
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "file_id": file_id,
                        "size_bytes": size_bytes,
                        "sha256": hasher.hexdigest(),
                        "row_count": row_count,
                    }
                ]
            )

    sorted_df = parts_df.repartition("file_id").sortWithinPartitions(
        "file_id", "part", "block"
    )
    return sorted_df.select("file_id", "bytes", "lines").mapInArrow(
        hash_files, _CHECKSUM_SCHEMA
    )

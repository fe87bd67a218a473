"""Write web pages to WARC archives with payload deduplication, and read archives back."""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.sql import named_columns
from twinledger.llm import warc_format
from twinledger.llm.files import create_empty_folder, open_file, published_file
from twinledger.llm.tasks import (
    MAX_BATCH_TEXT_BYTES,
    Columns,
    map_partitions,
    split_ranges_by_size,
)
from twinledger.llm.warc_format import CorruptRecordError, WarcRecord, parse_int64
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.sources.filesystem import escape_glob
from twinledger.sources.store import materialize

_PLACEHOLDER_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, url string, page_id bigint, "
    "refers_to bigint, payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`; return each `file` with `n_records` and `n_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes a
    response record and the rest become revisit records that reference it. Rows tied for that id are all responses,
    and null ids sort last. Null html becomes an empty payload, a null url becomes about:blank, and spaces and
    control characters in a url are percent-encoded. Other columns are ignored. The folder must be new or empty.
    Empty input writes no files.

    Digests are pre-aggregated before the shuffle, and pages are shuffled only if there are too many duplicate
    digests to broadcast. Each partition becomes one archive, so a retried task writes the same records to the same file.
    """
    folder_uri = create_empty_folder(pages.sparkSession, path)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        members = (
            _member(page, warc_date, folder_uri, f"{partition_id}/{index}")
            for index, page in enumerate(_rows(batches))
        )
        if first_member := next(members, None):
            file_name = f"part-{partition_id:07d}.warc.gz"
            n_records = 0
            n_bytes = 0
            with published_file(folder_uri, file_name) as file:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + file.write(member)
            yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}

    schema_ddl = "file string, n_records bigint, n_bytes bigint"
    return materialize(
        map_partitions(
            _mark_duplicate_payloads(pages, min_revisit_bytes),
            write_partition,
            schema_ddl,
        )
    )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the `.warc.gz` files in a folder as one row per record, verifying block and payload digests.

    Columns: `archive`, `offset`, `record_type`, `record_id`, `url`, `payload`, `payload_bytes` and
    `payload_digest` (without the algorithm prefix). A revisit has a null `payload` but reports the original's size
    and digest. `page_id` and `refers_to` are null for archives written by other tools. A corrupt record fails the
    job if `strict`; otherwise it is returned as a row with the error in `problem`, and reading continues.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive_uri in (
            uri for batch in batches for uri in batch["path"].to_pylist()
        ):
            with io.BufferedReader(open_file(archive_uri), 1 << 20) as file:
                yield from _batch_by_size(
                    _describe(archive_uri, record, strict)
                    for record in warc_format.read_records(file)
                )

    # Selecting only the path makes Spark list the files and assign them to tasks without reading their contents.
    files_df = spark.read.load(
        escape_glob(path),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return map_partitions(
        files_df.selectExpr("_metadata.file_path AS path"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's `digest` and, for duplicates, `original_id` and `is_tied` (whether several rows share that id)."""
    payloads_df = pages.select(
        *named_columns(
            page_id="bigint(page_id)",
            url="make_valid_utf8(string(url))",
            payload="coalesce(binary(html), X'')",
        )
    )
    hashed_df = payloads_df.select("*", *named_columns(digest="unhex(sha1(payload))"))
    counts_df = (
        hashed_df.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("digest", "page_id")
        .count()
    )
    first_page_expr = "min(struct(page_id IS NULL, page_id, count))"
    duplicates_df = (
        counts_df.groupBy("digest")
        .agg(*named_columns(first=first_page_expr, rows="sum(count)"))
        .where("rows > 1")
    )
    originals_df = duplicates_df.select(
        "digest", *named_columns(original_id="first.page_id", is_tied="first.count > 1")
    )
    return broadcast_or_salted_join(
        hashed_df, materialize(originals_df), ["digest"], "left"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start, stop in split_ranges_by_size(
            pc.binary_length(batch["payload"]).to_numpy(), MAX_BATCH_TEXT_BYTES
        ):
            yield from batch.slice(start, stop - start).to_pylist()


def _member(page: dict, warc_date: str, folder_uri: str, row_position: str) -> bytes:
    """Serialize a page as a gzip member containing a response or revisit record.

    Record ids derive from `row_position`, except that an untied original uses its payload digest so that
    revisits can reference it.
    """
    has_duplicates = page["is_tied"] is not None
    is_revisit = has_duplicates and page["page_id"] != page["original_id"]
    original_record_id = (
        _make_record_id(folder_uri, page["digest"].hex())
        if has_duplicates and not page["is_tied"]
        else None
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            original_record_id
            if original_record_id and not is_revisit
            else _make_record_id(folder_uri, row_position)
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or _PLACEHOLDER_URL,
        ),
        "WARC-Payload-Digest": warc_format.format_sha1_digest(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header_bytes = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode()
    if not is_revisit:
        return warc_format.compress_record(headers, http_header_bytes + page["payload"])
    revisit_headers = {
        "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_record_id,
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": page["original_id"],
    }
    return warc_format.compress_record(headers | revisit_headers, http_header_bytes)


def _make_record_id(folder_uri: str, record_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder_uri}#{record_key}').urn}>"


def _describe(archive_uri: str, record: WarcRecord, strict: bool) -> dict:
    if record.problem and strict:
        raise CorruptRecordError(
            f"{archive_uri} at byte {record.offset}: {record.problem}"
        )
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    return {
        "archive": archive_uri,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_int64(get_header("page-id")),
        "refers_to": parse_int64(get_header("refers-to-page-id")),
        "payload_bytes": (
            parse_int64(record.http_headers.get("content-length"))
            if payload is None
            else len(payload)
        ),
        "payload_digest": get_header("warc-payload-digest", "").partition(":")[2]
        or None,
        "payload": payload,
        "problem": record.problem,
    }


def _batch_by_size(rows: Iterator[dict]) -> Iterator[Columns]:
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            # Allow about 1 KB per row for the non-payload fields.
            batch_bytes += len(row["payload"] or b"") + 1024
            if batch_bytes >= MAX_BATCH_TEXT_BYTES:
                break
        yield {column: [row[column] for row in batch] for column in first_row}

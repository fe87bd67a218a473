"""Test lossless WARC round trips and corruption detection. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.llm.corpora import load_sample_rows, sort_rows, with_clashing_columns
from twinledger.llm.queries import warc_round_trip
from twinledger.llm.queries_sql import WARC_ROUND_TRIP
from twinledger.llm.warc import read_archives, write_archives
from twinledger.llm.warc_format import compress_record, read_records

PAGES = [
    (5, "http://a.example/", "<p>é</p>"),
    (3, "http://b.example/two words\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://c.example/", "<p>é</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://d.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"),
    (10, "http://e.example/", "twice"),
    (10, "http://e.example/", "twice"),
    (11, "http://f.example/", "twice"),
    (None, None, "without an id"),
    (12, "http://g.example/", random.Random(0).randbytes(2_000_000).hex()),
]
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"sound")
UNCOMPRESSED_RECORD = gzip.decompress(
    compress_record({"WARC-Type": "resource"}, b"some content")
)


def create_pages_table(rows: list[tuple]) -> pa.Table:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@pytest.mark.parametrize("kind", ["realistic", "odd", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, kind):
    rows = {
        "realistic": load_sample_rows("pages", "page_id", "url", "html"),
        "odd": PAGES,
        "empty": [],
    }[kind]
    pq.write_table(create_pages_table(rows), tmp_path / "pages.parquet")
    assert_matches_sql(
        warc_round_trip(spark, str(tmp_path)), connect(str(tmp_path)), WARC_ROUND_TRIP
    )


def test_payloads_round_trip_and_revisits_reference_original_response(spark, tmp_path):
    output_dir = tmp_path / "crawl [é 100%]"
    pages_df = with_clashing_columns(
        spark.createDataFrame(create_pages_table(PAGES))
    ).selectExpr("*", "1 AS digest")
    manifest_df = write_archives(
        pages_df.repartition(3), str(output_dir), min_revisit_bytes=6
    )
    assert collect_sorted_rows(manifest_df, "file", "n_bytes") == sorted(
        (file.name, file.stat().st_size) for file in output_dir.iterdir()
    )
    records = read_archives(spark, str(output_dir)).collect()
    assert len({record.record_id for record in records}) == len(PAGES)
    responses = [
        (r.page_id, bytes(r.payload).decode())
        for r in records
        if r.record_type == "response"
    ]
    assert sort_rows(responses) == sort_rows(
        (page_id, html or "") for page_id, _, html in [PAGES[1], *PAGES[3:]]
    )

    original, revisit = (
        next(record for record in records if record.page_id == page_id)
        for page_id in (3, 5)
    )
    assert original.url == "http://b.example/two%20words%0D%0AWARC-Type:%20forged"
    archive_tail = gzip.decompress(
        (output_dir / revisit.archive.rpartition("/")[2]).read_bytes()[revisit.offset :]
    )
    assert (
        f"WARC-Refers-To: {original.record_id}".encode()
        in archive_tail.partition(b"\r\n\r\n")[0]
    )


@pytest.mark.parametrize(
    ("member", "problem"),
    [
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"some", b"same")),
            "warc-block-digest does not match",
        ),
        (
            compress_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"x"),
            "warc-payload-digest does not match",
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 12", b"Length: 11")),
            "Content-Length says",
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 12", b"Length: 99")),
            "Content-Length says",
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD.replace(b"Length: 12", b"Length: x")),
            "no Content-Length",
        ),
        (
            gzip.compress(UNCOMPRESSED_RECORD + UNCOMPRESSED_RECORD),
            "Content-Length says",
        ),
        (gzip.compress(b"not a record"), "no WARC header"),
        (VALID_RECORD[:-5] + b"\xff" + VALID_RECORD[-4:], "incorrect data check"),
        (b"junk \x1f\x8b\x08 more junk" * 3000, "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(member, problem):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + member + VALID_RECORD)
    )
    assert (first.payload, last.payload, last.offset) == (
        b"sound",
        b"sound",
        len(VALID_RECORD + member),
    )
    assert problem in corrupt.problem and corrupt.offset == len(VALID_RECORD)


def test_reads_third_party_record_with_folded_headers_and_hex_digest():
    header = f"WARC/1.0\r\nwarc-type:\r\n metadata\r\nWARC-Block-Digest: sha256:{hashlib.sha256(b'ab').hexdigest()}"
    (record,) = read_records(
        io.BytesIO(
            gzip.compress(f"{header}\r\ncontent-length: 2\r\n\r\nab\r\n\r\n".encode())
        )
    )
    assert (record.headers["warc-type"], record.payload, record.problem) == (
        "metadata",
        b"ab",
        None,
    )


def test_truncated_archive_fails_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-20])
    (tmp_path / ".left-by-a-lost-executor.draft").write_bytes(VALID_RECORD)
    permissive_df = read_archives(spark, str(tmp_path), strict=False)
    assert collect_sorted_rows(permissive_df, "offset", "problem") == [
        (0, None),
        (len(VALID_RECORD), "the file ends inside a gzip member"),
    ]
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        read_archives(spark, str(tmp_path)).collect()

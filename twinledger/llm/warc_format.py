"""Read and write WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
COMPRESSION_LEVEL = 4
MAX_HEADER_BYTES = 1 << 24

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digest is invalid."""


@dataclass(frozen=True)
class WarcRecord:
    """A record at byte `offset` in a file, with lowercase header names. A corrupt record sets only `offset` and `problem`."""

    offset: int
    headers: Mapping[str, str] = field(default_factory=dict)
    http_headers: Mapping[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    problem: str | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value (`sha1:<base32>`)."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def compress_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, adding the block digest and length and omitting headers set to None."""
    block_digest = format_sha1_digest(hashlib.sha1(block).digest())
    all_headers = {
        **headers,
        "WARC-Block-Digest": block_digest,
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        _HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""]),
        COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Stream and verify the records in a file, keeping one in memory at a time.

    Each corrupt region yields one record with `problem` set, and reading resumes at the next valid gzip member.
    """
    reader = _GzipMemberReader(file)
    in_corrupt_region = False
    while (offset := reader.begin()) is not None:
        try:
            record = _read_record(reader, offset)
        except (CorruptRecordError, zlib.error) as error:
            if not in_corrupt_region:
                yield WarcRecord(offset, problem=str(error))
            in_corrupt_region = not reader.skip_rest()
            if in_corrupt_region:
                reader.search_from(offset + 1)
        else:
            in_corrupt_region = False
            yield record


class _GzipMemberReader:
    """Decompresses a file's gzip members sequentially, in chunks of bounded size."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._compressed = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def begin(self) -> int | None:
        """Start reading the next member and return its offset, or None at EOF."""
        self._compressed = self._compressed or self._file.read(_CHUNK_BYTES)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return self._file.tell() - len(self._compressed) if self._compressed else None

    def inflate(self) -> bytes:
        """Return the next decompressed chunk, or empty bytes once the member has ended and its checksum is verified."""
        while not self._inflater.eof:
            compressed = self._compressed or self._file.read(_CHUNK_BYTES)
            chunk = self._inflater.decompress(compressed, 4 * _CHUNK_BYTES)
            self._compressed = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            if chunk:
                return chunk
            if not compressed:
                raise CorruptRecordError("the file ends inside a gzip member")
        return b""

    def skip_rest(self) -> bool:
        """Skip to the end of the current member; return False if it is corrupt or truncated."""
        try:
            while self.inflate():
                pass
        except (CorruptRecordError, zlib.error):
            return False
        return True

    def search_from(self, offset: int) -> None:
        """Advance to the next gzip magic number at or after `offset`, which may be the start of a member."""
        self._file.seek(offset)
        window = self._compressed = b""
        while chunk := self._file.read(_CHUNK_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if _GZIP_MAGIC in window:
                self._compressed = window[window.index(_GZIP_MAGIC) :]
                return


def _read_record(reader: _GzipMemberReader, offset: int) -> WarcRecord:
    headers, block = _read_headers_and_block(reader)
    _verify_digest(headers, "warc-block-digest", block)
    http_header_bytes, payload = b"", block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_bytes, _, payload = block.partition(_HEADER_TERMINATOR)
    # Revisit, truncated and segmented records lack the full payload, so their payload digest cannot be verified.
    if headers.get("warc-type") != "revisit" and not {
        "warc-truncated",
        "warc-segment-number",
    } & set(headers):
        _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(offset, headers, _parse_headers(http_header_bytes), payload)


def _read_headers_and_block(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """The headers and the block. Only Content-Length says where a block ends, so it may hold any bytes."""
    buffer = bytearray()
    while (
        _HEADER_TERMINATOR not in buffer
        and len(buffer) < MAX_HEADER_BYTES
        and (chunk := reader.inflate())
    ):
        buffer += chunk
    header_bytes, terminator, block = buffer.partition(_HEADER_TERMINATOR)
    if not terminator or not header_bytes.startswith(b"WARC/"):
        raise CorruptRecordError("the gzip member has no WARC header")
    headers = _parse_headers(header_bytes)
    length = parse_int64(headers.get("content-length"))
    if length is None or length < 0:
        raise CorruptRecordError("the record has no Content-Length")
    while len(block) <= length + len(_HEADER_TERMINATOR) and (
        chunk := reader.inflate()
    ):
        block += chunk
    if block[length:] != _HEADER_TERMINATOR:
        raise CorruptRecordError(
            "the record does not end where its Content-Length says"
        )
    return headers, bytes(block[:length])


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer; return None if it is missing, invalid or out of range."""
    try:
        number = int(value)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the `name: value` lines after the start line, unfolding continuation lines that begin with a space or tab."""
    lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _verify_digest(
    headers: Mapping[str, str], header_name: str, content: bytes
) -> None:
    if header_name not in headers:
        return
    algorithm, _, expected = headers[header_name].lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise CorruptRecordError(
            f"{header_name} uses the unknown algorithm {algorithm!r}"
        )
    digest = hashlib.new(algorithm, content).digest()
    if expected.rstrip("=") not in (
        base64.b32encode(digest).decode().rstrip("=").lower(),
        digest.hex(),
    ):
        raise CorruptRecordError(f"{header_name} does not match")

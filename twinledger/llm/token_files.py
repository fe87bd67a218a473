"""Read and write a tokenized corpus as binary files with random access to any token.

A corpus folder contains `.dac` files, whose names sort in corpus order, and a Parquet `manifest` table with
each file's starting token offset. The manifest is written last, so a folder without one is incomplete.

File layout (little-endian): the 8-byte `MAGIC`; a uint64 document count; one `DOCUMENT_DTYPE` entry per
document; and the token ids of all documents, encoded with `addressable_codes`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from twinledger.llm import addressable_codes
from twinledger.llm.corpus import select_keyed_texts, with_partition_offsets
from twinledger.llm.files import create_empty_folder, open_file, published_file
from twinledger.llm.tasks import (
    Columns,
    sizes_to_offsets,
    map_partitions,
    split_ranges_by_size,
    split_text_batches,
)
from twinledger.llm.tokenizing import ID_TYPE, Encoder, broadcast_encoder
from twinledger.llm.words import slice_bytes
from twinledger.operators.skew import get_shuffle_parallelism
from twinledger.sources.filesystem import Folder, escape_glob
from twinledger.sources.store import materialize

MAGIC = b"TOKDAC01"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
EOS_TOKEN_ID = 1
TOKENS_PER_FILE = 1 << 22

_TOKENS_PER_READ = 1 << 19
_MANIFEST_SCHEMA = "file string, first_token bigint, n_tokens bigint, n_documents bigint, n_bytes bigint"


def write_token_files(
    documents: DataFrame,
    path: str,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, write the token ids in `doc_id` order, and return the manifest.

    The folder must be new or empty. Files roll over after reaching `tokens_per_file`, which bounds task memory,
    and documents never span files. A null or blank text produces only the EOS token. Null ids sort last, and
    duplicate rows are preserved. Other columns are ignored. Empty input writes only a manifest.
    """
    spark = documents.sparkSession
    folder_uri = create_empty_folder(spark, path)
    encoder = broadcast_encoder(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        first_token = 0
        encoded_batches = (
            _encode_documents(batch, encoder.value, eos_token_id)
            for batch in split_text_batches(batches)
        )
        for file_index, (entries, ids) in enumerate(
            _batch_by_token_count(encoded_batches, tokens_per_file)
        ):
            file_name = f"part-{partition_id:07d}-{file_index:06d}.dac"
            sections = [
                MAGIC,
                len(entries).to_bytes(8, "little"),
                entries.tobytes(),
                addressable_codes.encode(ids),
            ]
            with published_file(folder_uri, file_name) as file:
                n_bytes = sum(map(file.write, sections))
            stats = {
                "first_token": first_token,
                "n_tokens": len(ids),
                "n_documents": len(entries),
                "n_bytes": n_bytes,
            }
            yield {
                column: [value]
                for column, value in {
                    "part": partition_id,
                    "file": file_name,
                    **stats,
                }.items()
            }
            first_token += len(ids)

    # Salt with the source partition id to spread out heavily duplicated rows; their relative order does not matter.
    keyed_df = select_keyed_texts(documents).selectExpr(
        "*", "spark_partition_id() AS origin"
    )
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_parallelism(keyed_df), "key", "origin"
    ).sortWithinPartitions("key")
    files_df = with_partition_offsets(
        materialize(
            map_partitions(sorted_df, write_partition, f"part int, {_MANIFEST_SCHEMA}")
        ),
        "n_tokens",
    )
    manifest_df = files_df.withColumn(
        "first_token", files_df.part_start + files_df.first_token
    ).drop("part", "part_start")
    manifest_df.hint("rebalance").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per `file` with `first_token` (its corpus offset), `n_tokens`, `n_documents` and `n_bytes`."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(escape_glob(f"{path}/manifest"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its corpus token offset), `n_tokens` and binary `ids`."""
    folder_uri = Folder(spark, path).uri()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(f"{folder_uri}/{manifest_row['file']}") as file:
                yield from _iter_document_batches(
                    TokenFile(file), manifest_row["first_token"]
                )

    manifest_df = read_manifest(spark, path).select("file", "first_token")
    repartitioned_df = manifest_df.repartitionByRange(
        get_shuffle_parallelism(manifest_df), "file"
    )
    return map_partitions(
        repartitioned_df,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class TokenFile:
    """Random-access `.dac` reader for data loaders: `file[i]` returns one token and `file.read(i, j)` a range."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("this is not a token file")
        self._file = file
        self._entry_bytes = DOCUMENT_DTYPE.itemsize * int.from_bytes(
            file.read_at(8, len(MAGIC)), "little"
        )
        self._codes = addressable_codes.CodeReader(
            file.read_at, len(MAGIC) + 8 + self._entry_bytes
        )
        if self._codes.end != file.size():
            raise ValueError(
                f"the token file has {file.size()} bytes instead of {self._codes.end}"
            )

    def __len__(self) -> int:
        return len(self._codes)

    def __getitem__(self, place: int) -> int:
        return int(self.read(place, place + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        return self._codes.read(start, stop)

    @cached_property
    def documents(self) -> np.ndarray:
        """The `DOCUMENT_DTYPE` entries, in the same order as the token data."""
        return np.frombuffer(
            self._file.read_at(self._entry_bytes, len(MAGIC) + 8), DOCUMENT_DTYPE
        )


def _encode_documents(
    batch: pa.RecordBatch, encoder: Encoder, eos_token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = encoder.encode_ended(batch["text"], eos_token_id)
    entries = np.empty(len(batch), DOCUMENT_DTYPE)
    entries["doc_id"] = batch["doc_id"].fill_null(0)
    entries["id_is_null"] = batch["doc_id"].is_null()
    entries["n_tokens"] = np.diff(offsets)
    return entries, ids


def _batch_by_token_count(
    encoded_batches: Iterable[tuple[np.ndarray, ...]], tokens_per_file: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate consecutive (entries, ids) batches, flushing on reaching `tokens_per_file` and at end of input."""
    buffer = []
    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(ids) for _, ids in buffer) >= tokens_per_file:
            merged_batch, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield merged_batch
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _iter_document_batches(file: TokenFile, first_token: int) -> Iterator[Columns]:
    all_offsets = sizes_to_offsets(file.documents["n_tokens"])
    for start, stop in split_ranges_by_size(
        file.documents["n_tokens"], _TOKENS_PER_READ
    ):
        entries = file.documents[start:stop]
        offsets = all_offsets[start : stop + 1]
        yield {
            "doc_id": pa.array(
                entries["doc_id"].copy(), mask=entries["id_is_null"].copy()
            ),
            "start": first_token + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": slice_bytes(
                file.read(offsets[0], offsets[-1]),
                (offsets - offsets[0]) * ID_TYPE.itemsize,
            ),
        }

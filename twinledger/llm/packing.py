"""Sequence packing for tokenized training documents, splitting only those that exceed the sequence length."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, crc32

from twinledger.functions.sql import named_columns
from twinledger.llm.corpus import select_texts, with_partition_offsets
from twinledger.llm.packing_plan import plan_bins
from twinledger.llm.tasks import Columns, sizes_to_offsets, map_texts
from twinledger.llm.tokenizing import ID_TYPE, broadcast_encoder
from twinledger.llm.words import slice_bytes
from twinledger.operators.frames import create_literal_df
from twinledger.operators.skew import get_hashable_columns
from twinledger.sources.store import materialize

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, per_sequence int, first_sequence bigint, at bigint"


def tokenize_and_chunk(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each row, append the EOS token `end_id`, and split the result into chunks of at most `capacity` tokens.

    Returns one row per chunk: `doc_id`, `piece` (0-based chunk index), `start` (token offset in the document),
    `length`, and `ids` as little-endian unsigned 32-bit integers. A null or blank text produces one chunk
    containing only the EOS token. Rows with null or duplicate ids are chunked like any other.
    Other columns are ignored, and empty input returns no rows.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = encoder.value.encode_ended(batch["text"], end_id)
        n_chunks = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = (
            np.arange(len(row_indices)) - sizes_to_offsets(n_chunks)[row_indices]
        )
        chunk_offsets = np.append(
            doc_offsets[row_indices] + chunk_indices * capacity, len(token_ids)
        )
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_offsets),
            "ids": slice_bytes(token_ids, chunk_offsets * ID_TYPE.itemsize),
        }

    return map_texts(
        select_texts(documents),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and an `offset` with no gaps between chunks.

    Packing is global. The plan is computed from a length histogram of at most `capacity` entries and maps
    each length's rank ranges to slots. A three-column sort key per chunk is then ranked using range
    partitioning, which spreads frequent lengths and duplicate rows over as many tasks as needed.
    The chunks themselves are materialized once and shuffled once, to join with their placements.

    All columns are passed through, except existing `sequence_id` or `offset` columns, which are replaced.
    Raises ValueError if any length is null or outside 1 to `capacity`.
    """
    input_chunks = chunks.drop(*_PLACEMENT_COLUMNS)
    sort_exprs = {
        "length": f"if(length BETWEEN 1 AND {capacity}, bigint(length), NULL)",
        "content": f"xxhash64({', '.join(get_hashable_columns(input_chunks))})",
        "stored_at": "monotonically_increasing_id()",
    }
    keyed_chunks = materialize(
        input_chunks.select(*named_columns(row="struct(*)", **sort_exprs))
    )
    sort_keys = materialize(keyed_chunks.select(*sort_exprs))
    histogram = dict(sort_keys.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length within 1 to {capacity}"
        )

    slots = broadcast(
        create_literal_df(
            chunks.sparkSession, _SLOT_SCHEMA, _plan_slots(histogram, capacity)
        )
    )
    slot_assignments = (
        _with_global_rank(sort_keys)
        .join(slots, "length")
        .where("rank >= first_rank AND rank < end_rank")
    )
    placements = slot_assignments.select(
        "stored_at",
        *named_columns(
            sequence_id="first_sequence + (rank - first_rank) div per_sequence",
            offset="at + (rank - first_rank) % per_sequence * length",
        ),
    )
    return (
        keyed_chunks.select("row", "stored_at")
        .join(placements.hint("merge"), "stored_at")
        .select("row.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its chunks' concatenated `ids` and their `doc_ids` and `offsets`."""
    sorted_chunks_expr = "array_sort(collect_list(struct(offset, doc_id, ids)))"
    sequences = packed_chunks.groupBy("sequence_id").agg(
        *named_columns(pieces=sorted_chunks_expr)
    )
    concat_ids_expr = (
        "aggregate(pieces.ids, X'', (sequence, piece) -> concat(sequence, piece))"
    )
    return sequences.select(
        "sequence_id",
        *named_columns(
            ids=concat_ids_expr, doc_ids="pieces.doc_id", offsets="pieces.offset"
        ),
    )


def pack_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the chunks from `tokenize_and_chunk` with their sequence placement, `ids` and `ids_crc32` checksum."""
    packed_chunks = pack_chunks(
        tokenize_and_chunk(documents, capacity, end_id, tokenizer_path), capacity
    )
    return packed_chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        *named_columns(ids_crc32="crc32(ids)"),
        *_PLACEMENT_COLUMNS,
        "ids",
    )


def packing_layout(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Like `pack_documents` but without `ids`, for sizing a training run. No tokens are materialized or shuffled."""
    chunks = tokenize_and_chunk(documents, capacity, end_id, tokenizer_path)
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def _with_global_rank(sort_keys: DataFrame) -> DataFrame:
    """Add a 0-based global `rank`, ordering rows by all columns."""
    sorted_df = sort_keys.repartitionByRange(*sort_keys.columns).sortWithinPartitions(
        *sort_keys.columns
    )
    # The low 33 bits of monotonically_increasing_id() are the row number within the partition.
    position_columns = named_columns(
        part="spark_partition_id()",
        place=f"monotonically_increasing_id() & {2**33 - 1}",
    )
    with_offsets = with_partition_offsets(
        materialize(sorted_df.select("*", *position_columns)), "1"
    )
    return with_offsets.select(
        *sort_keys.columns, *named_columns(rank="part_start + place")
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and placement for each length in each packing pattern; only a few rows per length."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    first_sequence = 0
    for contents, n_sequences in plan_bins(histogram, capacity):
        offset = 0
        for length, per_sequence in contents:
            first_rank = next_rank[length]
            next_rank[length] += n_sequences * per_sequence
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += length * per_sequence
        first_sequence += n_sequences

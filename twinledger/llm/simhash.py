"""Near-duplicate document detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set
from xxhash import xxh64_intdigest

from twinledger.functions.sql import array_of, named_columns
from twinledger.llm.bit_planes import FINGERPRINT_BITS, cluster_by_hamming_distance
from twinledger.llm.corpus import DOC_KEY_TYPE, select_keyed_rows, select_keyed_texts
from twinledger.llm.tasks import Columns, sizes_to_offsets, map_partitions, map_texts
from twinledger.llm.words import WordBatch
from twinledger.operators.components import connected_components
from twinledger.operators.frames import union_all
from twinledger.operators.skew import broadcast_or_salted_join, salted_join
from twinledger.sources.store import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Buckets with more fingerprints than this are split further, never dropped.
MAX_BUCKET_SIZE = 4096

_BUCKET_KEYS = ["mask", "bucket"]
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)
_SHINGLES_PER_CALL = 1 << 16


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the minimum id in its connected component.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text with fewer than `shingle_words` words forms one shingle. Null and blank texts
    have fingerprint 0 and are matched like any other text. Fingerprints are connected if their Hamming distance
    is at most `max_distance`, with no false negatives. Sharing an id does not connect two rows, and
    `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(documents, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        *named_columns(component_id="min(doc_id)")
    )
    return salted_join(members, component_ids, ["component"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the earliest row of each of the `near_duplicate_groups`, unchanged and only once, even if duplicated."""
    earliest_keys = (
        _assign_components(documents, shingle_words, max_distance)
        .groupBy("component")
        .agg(*named_columns(key="min(key)"))
    )
    # Spark also applies the row_number limit before the shuffle, so heavily duplicated rows do not cause skew.
    ranked = select_keyed_rows(documents).select(
        "*", *named_columns(copy="row_number() OVER (PARTITION BY key ORDER BY key)")
    )
    return (
        ranked.where("copy = 1")
        .join(earliest_keys.hint("merge"), "key", "left_semi")
        .select("row.*")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between `fingerprint` values that form the same components as all near-duplicate pairs.

    Fingerprints are deduplicated first, and each bucket emits fewer edges than it has members.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_bucket_size must be at least 2 ** max_distance"
        )

    def find_bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for values, bucket_ends in _iter_complete_buckets(batches):
            representatives = values[
                cluster_by_hamming_distance(
                    values.view(np.uint64), bucket_ends, max_distance
                )
            ]
            yield {
                "a": values[representatives != values],
                "b": representatives[representatives != values],
            }

    members = _assign_buckets(
        materialize(fingerprints.select("fingerprint").distinct()),
        max_distance,
        max_bucket_size,
    )
    sorted_members = members.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return map_partitions(
        sorted_members.select(*_BUCKET_KEYS, "fingerprint"),
        find_bucket_edges,
        "a bigint, b bigint",
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return {
            "key": batch["key"],
            "doc_id": batch["doc_id"],
            "fingerprint": _compute_simhash(batch["text"], shingle_words),
        }

    schema = f"key {DOC_KEY_TYPE}, doc_id bigint, fingerprint bigint"
    fingerprints = materialize(
        map_texts(select_keyed_texts(documents), compute_fingerprints, schema)
    )
    labels = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    labelled = broadcast_or_salted_join(fingerprints, labels, ["fingerprint"], "left")
    return labelled.withColumn("component", coalesce("component", "fingerprint"))


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, text_indices = _hash_shingles(
        WordBatch(pc.ascii_lower(texts)), shingle_words
    )
    # Building a histogram per hash byte takes 8 passes, whereas counting each bit would take 64.
    bin_offsets = text_indices.astype(np.int64) * 256
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    histograms = (
        np.bincount(bin_offsets + values, minlength=256 * len(texts))
        for values in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
    majority_bits = (
        2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()


def _hash_shingles(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of the text it belongs to."""
    # Normalize to one space after each word, so every shingle is a slice of the same buffer.
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    normalized_bytes = np.where(words.in_word, words.data, ord(" "))[
        keep_mask
    ].tobytes()
    word_offsets = sizes_to_offsets(words.ends - words.starts + 1)

    start_indices = np.arange(len(words.starts))
    text_start = words.bounds[words.text_of]
    text_end = words.bounds[words.text_of + 1]
    start_indices = start_indices[
        (start_indices + shingle_words <= text_end) | (start_indices == text_start)
    ]
    byte_starts = word_offsets[start_indices]
    byte_ends = (
        word_offsets[np.minimum(start_indices + shingle_words, text_end[start_indices])]
        - 1
    )
    hashes = np.empty(len(start_indices), "<u8")
    for chunk_start in range(0, len(start_indices), _SHINGLES_PER_CALL):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_CALL)
        shingles = [
            normalized_bytes[start:end]
            for start, end in zip(
                byte_starts[chunk].tolist(), byte_ends[chunk].tolist()
            )
        ]
        hashes[chunk] = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)
        )
    return hashes, words.text_of[start_indices]


def _assign_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of bounded size so that every near-duplicate pair shares a bucket.

    A bucket's members match on the bits in its `mask`. If the remaining bits are split into `max_distance` + 1
    blocks, two near duplicates match on at least one whole block, so using one refined mask per block misses
    no pairs. Oversized buckets are split this way until none remain, whether they are caused by corpus size
    or by a large cluster of near duplicates.
    """
    finalized_members, masks, n_blocks = [], [0], max_distance + 1
    members_to_split = distinct_fingerprints.selectExpr("0L AS mask", "fingerprint")
    while True:
        map_entries = (
            f"{mask}L, {array_of(f'{refined_mask}L' for refined_mask in _refine_mask(mask, n_blocks))}"
            for mask in masks
        )
        members = members_to_split.selectExpr(
            "fingerprint", f"explode(map({', '.join(map_entries)})[mask]) AS mask"
        )
        members = members.selectExpr(
            "mask", "fingerprint & mask AS bucket", "fingerprint"
        )
        if finalized_members:
            # Deduplicate, since different sequences of splits can produce the same mask.
            members = members.distinct()
        oversized_buckets = materialize(
            members.groupBy(*_BUCKET_KEYS).count().where(f"count > {max_bucket_size}")
        )
        # The number of masks collected depends on the split depth, not on the data size.
        masks = oversized_buckets.agg(collect_set("mask")).first()[0]
        if not masks:
            return union_all([*finalized_members, members])
        members_with_counts = materialize(
            broadcast_or_salted_join(members, oversized_buckets, _BUCKET_KEYS, "left")
        )
        finalized_members.append(
            members_with_counts.where("count IS NULL").drop("count")
        )
        members_to_split = members_with_counts.where("count IS NOT NULL").select(
            "mask", "fingerprint"
        )


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits into blocks and return the mask extended by each block, as signed 64-bit integers."""
    bit_values = [
        *(1 << bit for bit in range(FINGERPRINT_BITS - 1)),
        -(1 << FINGERPRINT_BITS - 1),
    ]
    unset_bits = [value for bit, value in enumerate(bit_values) if not mask >> bit & 1]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (fingerprints, each one's bucket end offset) from sorted rows, buffering each bucket until complete."""
    buffered_rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                buffered_rows,
                np.column_stack([column.to_numpy() for column in batch.columns]),
            ]
        )
        bucket_ends = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1
        last_bucket_start = bucket_ends[-1] if len(bucket_ends) else 0
        buffered_rows = rows[last_bucket_start:]
        if last_bucket_start:
            yield rows[:last_bucket_start, 2].copy(), np.repeat(
                bucket_ends, np.diff(bucket_ends, prepend=0)
            )
    if len(buffered_rows):
        yield buffered_rows[:, 2].copy(), np.full(
            len(buffered_rows), len(buffered_rows)
        )

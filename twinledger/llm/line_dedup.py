"""Line-level deduplication: align document pairs and remove blocks that appear in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from twinledger.functions.sql import named_columns
from twinledger.llm.corpus import (
    DOC_KEY_TYPE,
    TEXT_EXPR,
    select_keyed_rows,
    select_keyed_texts,
)
from twinledger.llm.patience import IndexedSequence
from twinledger.llm.tasks import Columns, sizes_to_offsets, map_partitions
from twinledger.operators.skew import broadcast_or_salted_join, salted_join
from twinledger.sources.store import materialize

# To limit skew, a document's candidates are split into buckets (`room`) of roughly this many documents or lines.
GUESTS_PER_ROOM = 32
LINES_PER_ROOM = 2_000

_BLOCK_TYPES = {
    "key": DOC_KEY_TYPE,
    "doc_id": "bigint",
    "earlier_id": "bigint",
    "first_line": "int",
    "last_line": "int",
}
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OverlapRules:
    """Settings that control which documents are aligned and which blocks are removed.

    Shared blocks shorter than `min_block_chars` are treated as coincidental and kept. All others are removed,
    regardless of how many documents contain them. Alignment preserves line order, so shared blocks outside the
    alignment are treated as moved and are also removed.
    """

    min_block_chars: int = 50


class _LineIndex(NamedTuple):
    key: dict
    doc_id: int | None
    numbers: list[int]
    sizes: list[int]
    lines: IndexedSequence


def deduplicate_lines(
    documents: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Remove the `shared_blocks` from `text`, preserving all rows and columns.

    Texts with nothing to remove, including nulls, are unchanged. An exact duplicate of an earlier text becomes empty.
    Rows with a null id are ordered last. Extra columns may have any names, and the input may be empty.
    """
    return (
        _remove_shared_blocks(documents, rules)
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def line_dedup_report(
    documents: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return `doc_id`, the `text` after `deduplicate_lines`, `n_removed_lines` and `n_removed_chars` for each row."""
    return _remove_shared_blocks(documents, rules).select(
        *named_columns(
            doc_id="bigint(row.doc_id)",
            text="text",
            n_removed_lines="bigint(coalesce(array_size(removed), 0))",
            n_removed_chars="bigint(coalesce(length(row.text) - length(text), 0))",
        )
    )


def shared_blocks(
    documents: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Return the 0-based line ranges (`first_line` to `last_line`) of `doc_id` that align with lines of `earlier_id`.

    Lines are trimmed and compared by 64-bit hash; blank lines are skipped.
    Blocks may overlap, and together cover every run of lines of at least `min_block_chars` found in an earlier document.
    Each minimal such window pairs a document with the earliest document containing it. This gives at most two pairs
    per line regardless of duplicate cluster size, and at least one copy of every line is kept. Repeats within a
    document, or in other rows with the same id and text, do not trigger removal. Alignment cost scales with the
    shorter document's lines and their occurrences in the longer one, so a long document can be in many pairs.
    """
    return _find_aligned_blocks(documents, rules).drop("key")


def _remove_shared_blocks(documents: DataFrame, rules: OverlapRules) -> DataFrame:
    removed_lines_expr = (
        "array_distinct(flatten(collect_list(sequence(first_line, last_line))))"
    )
    removals = (
        _find_aligned_blocks(documents, rules)
        .groupBy("key")
        .agg(*named_columns(removed=removed_lines_expr))
    )
    # This is the only shuffle of the document text.
    joined = salted_join(
        select_keyed_rows(documents), removals, ["key"], "left"
    ).select("row", "row.text", "removed")
    with_lines = joined.select(
        "*",
        *named_columns(lines=f"if(removed IS NULL, NULL, split({TEXT_EXPR}, '\\n'))"),
    )
    remaining_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return with_lines.select(
        "row",
        "removed",
        *named_columns(
            text=f"if(removed IS NULL, text, array_join({remaining_lines_expr}, '\\n'))"
        ),
    )


def _find_aligned_blocks(documents: DataFrame, rules: OverlapRules) -> DataFrame:
    line_indexes = materialize(_build_line_indexes(documents))
    bucket_assignments = _assign_alignment_buckets(
        materialize(_find_candidate_pairs(line_indexes, rules))
    )
    bucketed = salted_join(bucket_assignments, line_indexes, ["key"]).select(
        "*", *named_columns(is_guest="key <> host", is_later="key > host")
    )
    sorted_buckets = bucketed.repartition("host", "room").sortWithinPartitions(
        "host", "room", "is_guest"
    )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        host_index = None
        for batch in batches:
            blocks = []
            pair_metadata = zip(
                *(
                    batch[name].to_pylist()
                    for name in ("is_guest", "is_later", "windows")
                )
            )
            for line_index, (is_guest, is_later, windows) in zip(
                _read_line_indexes(batch), pair_metadata
            ):
                if not is_guest:
                    host_index = line_index
                    continue
                later, earlier = (
                    (line_index, host_index) if is_later else (host_index, line_index)
                )
                blocks += [
                    (
                        later.key,
                        later.doc_id,
                        earlier.doc_id,
                        later.numbers[block[0]],
                        later.numbers[block[-1]],
                    )
                    for block in _find_blocks_to_delete(later, earlier, windows, rules)
                ]
            if blocks:
                yield dict(zip(_BLOCK_TYPES, zip(*blocks)))

    alignment_input = sorted_buckets.drop("host", "room").withColumn(
        "key", col("key").dropFields("n_lines")
    )
    return map_partitions(
        alignment_input, align_partition, ", ".join(map(" ".join, _BLOCK_TYPES.items()))
    )


def _build_line_indexes(documents: DataFrame) -> DataFrame:
    """Return one row per distinct document with the `numbers`, `sizes` and `hashes` of its non-blank lines.

    `n_lines` is appended to `key`, which preserves key order and identifies a pair's longer document without a join.
    """
    trimmed_expr = "transform(split(text, '\\n'), line -> btrim(line, ' \\t\\r'))"
    line_structs_expr = f"transform({trimmed_expr}, (line, number) -> struct(number, length(line) AS size, xxhash64(line) AS hash))"
    lines = select_keyed_texts(documents).select(
        "key",
        "doc_id",
        *named_columns(lines=f"filter({line_structs_expr}, line -> line.size > 0)"),
    )
    deduplicated = lines.dropDuplicates(["key"]).withColumn(
        "key", col("key").withField("n_lines", size("lines"))
    )
    return deduplicated.select(
        "key",
        "doc_id",
        *named_columns(numbers="lines.number", sizes="lines.size", hashes="lines.hash"),
    )


def _build_line_windows(line_indexes: pa.RecordBatch, min_chars: int) -> Columns:
    """Build the shortest windows of at least `min_chars` that extend forward and backward from each line.

    Any block of at least that size is the union of its windows; its last lines may be covered only by a backward one.
    """
    sizes, hashes = (
        line_indexes[name].flatten().to_numpy() for name in ("sizes", "hashes")
    )
    char_offsets = sizes_to_offsets(sizes)
    positions = np.arange(len(sizes))
    forward_stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    )
    only_backward = (backward_starts >= 0) & (
        forward_stops[backward_starts] <= positions
    )
    starts = np.append(positions, backward_starts[only_backward])
    stops = np.append(forward_stops, positions[only_backward] + 1)

    # The batch's documents are concatenated, so drop windows that cross a document boundary.
    doc_offsets = sizes_to_offsets(line_indexes["sizes"].value_lengths().to_numpy())
    row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    in_bounds = stops <= doc_offsets[row_indices + 1]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    stops = stops[in_bounds]

    digests = np.zeros(len(row_indices), np.uint64)
    lengths = stops - starts
    for offset in range(lengths.max(initial=0)):
        active_windows = np.flatnonzero(lengths > offset)
        digests[active_windows] = digests[active_windows] * _HASH_BASE + hashes[
            starts[active_windows] + offset
        ].view(np.uint64)
    keys = line_indexes["key"].take(row_indices)
    doc_starts = doc_offsets[row_indices]
    return {
        "key": keys,
        "hash": digests.view(np.int64),
        "start": starts - doc_starts,
        "stop": stops - doc_starts,
    }


def _find_candidate_pairs(line_indexes: DataFrame, rules: OverlapRules) -> DataFrame:
    """Return the keys of candidate pairs to align, where `host` has at least as many lines as `guest`.

    `windows` holds the start and stop, in the later document, of each multi-line window that produced the pair.
    """
    windows = map_partitions(
        line_indexes.select("key", "sizes", "hashes"),
        lambda batches: (
            _build_line_windows(batch, max(rules.min_block_chars, 1))
            for batch in batches
        ),
        f"key {dict(line_indexes.dtypes)['key']}, hash bigint, start int, stop int",
    )
    duplicate_hashes = (
        windows.groupBy("hash")
        .agg(*named_columns(earlier="min(key)", occurrences="count(*)"))
        .where("occurrences > 1")
    )
    duplicate_windows = salted_join(windows, duplicate_hashes, ["hash"]).where(
        "earlier < key"
    )
    multiline_windows_expr = (
        "collect_list(if(stop - start > 1, array(start, stop), NULL))"
    )
    pairs = duplicate_windows.groupBy("key", "earlier").agg(
        *named_columns(windows=multiline_windows_expr)
    )
    is_longer = "key.n_lines > earlier.n_lines"
    pair_columns = named_columns(
        host=f"if({is_longer}, key, earlier)", guest=f"if({is_longer}, earlier, key)"
    )
    return pairs.select(*pair_columns, "windows")


def _assign_alignment_buckets(pairs: DataFrame) -> DataFrame:
    """Assign line indexes (`key`) to (`host`, `room`) buckets, hashing each `guest` to one and replicating `host` to all.

    A `host` gets an extra bucket only when its paired documents contribute at least as many lines as it has,
    so its extra replicas never exceed their combined size.
    """
    target_buckets_expr = (
        f"greatest(count(*) / {GUESTS_PER_ROOM}, sum(guest.n_lines) / {LINES_PER_ROOM})"
    )
    n_buckets_expr = (
        f"ceil(least({target_buckets_expr}, sum(guest.n_lines) / max(host.n_lines)))"
    )
    bucket_counts = materialize(
        pairs.groupBy("host").agg(*named_columns(rooms=n_buckets_expr))
    )
    pairs_with_counts = broadcast_or_salted_join(
        pairs, bucket_counts.where("rooms > 1"), ["host"], "left"
    )
    return bucket_counts.selectExpr(
        "host",
        "explode(sequence(0, rooms - 1)) AS room",
        "host AS key",
        "NULL AS windows",
    ).union(
        pairs_with_counts.selectExpr(
            "host", "pmod(xxhash64(guest), coalesce(rooms, 1))", "guest", "windows"
        )
    )


def _read_line_indexes(batch: pa.RecordBatch) -> Iterator[_LineIndex]:
    arrays_by_row = zip(*batch.select(["numbers", "sizes", "hashes"]).columns)
    for key, doc_id, line_arrays in zip(
        batch["key"].to_pylist(), batch["doc_id"].to_pylist(), arrays_by_row
    ):
        line_numbers, sizes, hashes = (
            array.values.to_numpy().tolist() for array in line_arrays
        )
        yield _LineIndex(key, doc_id, line_numbers, sizes, IndexedSequence(hashes))


def _find_blocks_to_delete(
    later: _LineIndex,
    earlier: _LineIndex,
    windows: list[list[int]],
    rules: OverlapRules,
) -> list[range]:
    def drop_short_blocks(blocks: list[range]) -> list[range]:
        return [
            block
            for block in blocks
            if sum(later.sizes[block.start : block.stop]) >= rules.min_block_chars
        ]

    aligned = drop_short_blocks(later.lines.aligned_blocks(earlier.lines))
    unaligned_positions = later.lines.shared_places(earlier.lines).difference(*aligned)
    blocks = aligned + drop_short_blocks(
        later.lines.moved_blocks(earlier.lines, unaligned_positions)
    )
    # With repeated lines, alignment can split a shared window into fragments that are all below the minimum size.
    covered = set().union(*blocks)
    return blocks + [
        range(*window) for window in windows if not covered.issuperset(range(*window))
    ]

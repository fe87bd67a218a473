"""Benchmark decontamination of training documents using spaced seeds (Ma, Tromp and Li, 2002).

A document overlaps a benchmark item if an ungapped alignment matches at least `MIN_EQUAL_WORDS` of `WINDOW`
consecutive words. Items with fewer than `MIN_EQUAL_WORDS` words must match in full. Items with fewer than 7
words are too short to indicate contamination and never match. Words are alphanumeric runs; case and
punctuation are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import chain, combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64
from xxhash import xxh32_intdigest

from twinledger.functions.sql import array_of, bit_mask, named_columns
from twinledger.llm.corpus import (
    DOC_KEY_EXPR,
    DOC_KEY_TYPE,
    TEXT_EXPR,
    select_keyed_rows,
    select_keyed_texts,
)
from twinledger.llm.tasks import Columns, map_partitions, split_text_batches
from twinledger.llm.words import WordCache, WordBatch, splitmix64
from twinledger.operators.frames import create_literal_df
from twinledger.operators.skew import broadcast_or_salted_join
from twinledger.sources.store import materialize

WINDOW = 13
MIN_EQUAL_WORDS = 11
# A seed hashes the words at a mask's 1 positions. For any two mismatches in a window, at least one of these
# masks fits in the window with both mismatches at 0 positions or outside the mask, so no overlap is missed.
MASKS = ("1111111", "1110010111", "10101110011")
# Seeds shared by more items than this (e.g. from a question template) are extended, with no loss of recall.
MAX_ITEMS_PER_SEED = 32

_STEPS = [[offset for offset, bit in enumerate(mask) if bit == "1"] for mask in MASKS]
# A seed's context spans every window that can contain the seed.
_WORDS_BEFORE = WINDOW - min(map(len, MASKS))
_CONTEXT = _WORDS_BEFORE + WINDOW
_NO_WORD = 0
_WORD = re.compile(r"[^\W_]+")
_SEED_COLUMNS = (
    "seed bigint, mask int, n_words bigint, context_start bigint, context array<int>"
)
_ITEM_SEED = ("seed", "mask", "context", "needed")
_SEEDS_PER_BATCH = 1 << 16
_FILTER_BITS_PER_SEED = 1024
_MAX_FILTER_ADDRESS_BITS = 28


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated` and `first_item_id` (the smallest overlapping item id) for each row.

    Null and blank texts on either side never match, and an empty benchmark marks every row as clean.
    Rows with null or duplicate ids are each checked on their own text. Items with a null id still count as matches.
    Other columns are ignored, and empty input returns no rows.
    The cost per document does not grow with the number of items that share a passage or a template.
    """
    matches = _find_verified_matches(documents, benchmark, _deduplicate_item_seeds)
    match_stats = materialize(
        matches.groupBy("key").agg(
            *named_columns(hits="count(*)", first_item_id="min(item_id)")
        )
    )
    joined = broadcast_or_salted_join(
        documents.select(*named_columns(key=DOC_KEY_EXPR, doc_id="bigint(doc_id)")),
        match_stats,
        ["key"],
        "left",
    )
    return joined.select(
        "doc_id", *named_columns(contaminated="hits IS NOT NULL"), "first_item_id"
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the rows that `contamination_report` marks as clean, unchanged."""
    contaminated_keys = materialize(
        _find_verified_matches(documents, benchmark, _deduplicate_item_seeds)
        .select("key")
        .distinct()
    )
    return broadcast_or_salted_join(
        select_keyed_rows(documents), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each overlapping (`doc_id`, `item_id`) pair with its 0-based `first_word` and `last_word` in the document.

    The benchmark has an integer `item_id` and a `text`; rows with equal or null ids count as one item.
    Intended for audits: unlike the report, it scales with the product of documents and items that share a passage.
    """
    lowest_bit = "bit_count((agreeing & -agreeing) - 1)"
    highest_bit = "length(bin(agreeing)) - 1"
    overlap_bounds = named_columns(
        first_word=f"min(context_start + {lowest_bit})",
        last_word=f"max(context_start + {highest_bit})",
    )
    matches = _find_verified_matches(
        documents, benchmark, lambda item_seeds: item_seeds.distinct()
    )
    return matches.groupBy("key", "doc_id", "item_id").agg(*overlap_bounds).drop("key")


def _find_verified_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join document and benchmark seeds, then verify each hit against its context. No text is shuffled.

    `deduplicate` merges equivalent benchmark seeds. `agreeing` is a bitmask of the overlapping context words.
    """
    item_seeds = _generate_seeds(
        benchmark.select(*named_columns(item_id="bigint(item_id)", text=TEXT_EXPR)),
        "item_id bigint",
        _SeedGenerator(),
    )
    item_seeds = item_seeds.select(
        "*", *named_columns(needed=f"least(n_words, {MIN_EQUAL_WORDS})")
    )
    item_seeds = materialize(deduplicate(item_seeds.select(*_ITEM_SEED, "item_id")))
    seed_generator = _SeedGenerator(_build_seed_filter(item_seeds))
    candidates = materialize(
        _generate_seeds(
            select_keyed_texts(documents),
            f"key {DOC_KEY_TYPE}, doc_id bigint",
            seed_generator,
        )
    )

    skewed_seeds = materialize(
        item_seeds.groupBy("seed")
        .count()
        .where(f"count > {MAX_ITEMS_PER_SEED}")
        .select("seed")
    )
    if not skewed_seeds.isEmpty():
        item_seeds = materialize(
            deduplicate(
                _extend_skewed_seeds(
                    item_seeds, skewed_seeds, "bit_count(shape) = needed"
                )
            )
        )
        candidates = _extend_skewed_seeds(candidates, skewed_seeds)

    hits = broadcast_or_salted_join(
        candidates,
        item_seeds.withColumnRenamed("context", "item_context").drop("mask"),
        ["seed"],
    )
    match_mask = bit_mask(
        f"context[{i}] = item_context[{i}] AND context[{i}] <> {_NO_WORD}"
        for i in range(_CONTEXT)
    )
    windows = (
        f"equal & {(2**WINDOW - 1) << start}" for start in range(_WORDS_BEFORE + 1)
    )
    overlap_mask = " | ".join(
        f"if(bit_count({window}) >= needed, {window}, 0)" for window in windows
    )
    # explode() prevents Spark from inlining the comparison into every window expression.
    compared = hits.select("*", *named_columns(equal=f"explode(array({match_mask}))"))
    return compared.select("*", *named_columns(agreeing=overlap_mask)).where(
        "agreeing <> 0"
    )


def _deduplicate_item_seeds(item_seeds: DataFrame) -> DataFrame:
    """Deduplicate benchmark seeds that would match identically, keeping the smallest item id."""
    return item_seeds.groupBy(*_ITEM_SEED).agg(*named_columns(item_id="min(item_id)"))


def _extend_skewed_seeds(
    seeds: DataFrame, skewed_seeds: DataFrame, shape_filter: str = "true"
) -> DataFrame:
    """Replace each skewed seed with one extended seed per shape of its mask that fits the text and passes `shape_filter`.

    An extended seed hashes all the words required for an overlap, and the rest of its context is zeroed. Every
    hit on it is therefore an overlap, and the items that share it can be deduplicated.
    """
    shapes = broadcast(
        create_literal_df(
            seeds.sparkSession, "mask int, shape int", _enumerate_overlap_shapes()
        )
    )
    padding_mask = bit_mask(f"context[{i}] = {_NO_WORD}" for i in range(_CONTEXT))
    masked_context = array_of(
        f"context[{i}] * getbit(shape, {i})" for i in range(_CONTEXT)
    )
    seeds_to_extend = broadcast_or_salted_join(
        seeds, skewed_seeds, ["seed"], "left_semi"
    ).select("*", *named_columns(beyond_text=padding_mask))
    with_shapes = seeds_to_extend.join(shapes, "mask").where(
        f"(shape & beyond_text) = 0 AND {shape_filter}"
    )
    extended_seeds = with_shapes.withColumn("context", expr(masked_context)).withColumn(
        "seed", xxhash64("seed", "context")
    )
    return broadcast_or_salted_join(
        seeds, skewed_seeds, ["seed"], "left_anti"
    ).unionByName(extended_seeds.select(seeds.columns))


def _enumerate_overlap_shapes() -> Iterator[tuple[int, int]]:
    """Yield each minimal overlap as the index of the first mask that fits it and its bitmask in that seed's context."""
    short_items = (
        range(length) for length in range(MASKS[0].count("1"), MIN_EQUAL_WORDS)
    )
    windows = (
        (0, *rest) for rest in combinations(range(1, WINDOW), MIN_EQUAL_WORDS - 1)
    )
    for positions in chain(short_items, windows):
        placements = product(range(len(MASKS)), positions)
        mask_idx, start = next(
            (mask_idx, pos)
            for mask_idx, pos in placements
            if all(pos + offset in positions for offset in _STEPS[mask_idx])
        )
        yield mask_idx, sum(1 << _WORDS_BEFORE + pos - start for pos in positions)


def _build_seed_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a bitmap filter of at most 32 MB, indexed by a seed's high bits, that accepts every benchmark seed.

    It prunes nearly all other seeds before the join. A very large benchmark saturates it, which hurts
    performance but not correctness.
    """
    target_address_bits = (
        max(item_seeds.count(), 1) * _FILTER_BITS_PER_SEED
    ).bit_length()
    address_bits = min(target_address_bits, _MAX_FILTER_ADDRESS_BITS)
    addresses = item_seeds.select(
        *named_columns(address=f"shiftrightunsigned(seed, {64 - address_bits})")
    )
    grouped = addresses.groupBy(*named_columns(place="address div 64"))
    bitmap_words = grouped.agg(
        *named_columns(bits="bit_or(shiftleft(1L, int(address % 64)))")
    ).toArrow()
    bitmap = np.zeros(2**address_bits // 64, "<i8")
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _generate_seeds(
    texts: DataFrame, passthrough_schema: str, seed_generator: _SeedGenerator
) -> DataFrame:
    broadcast_generator = texts.sparkSession.sparkContext.broadcast(seed_generator)

    def generate_partition_seeds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            passthrough = batch.drop_columns(["text"])
            for row_indices, seeds in broadcast_generator.value.seeds(batch["text"]):
                yield dict(
                    zip(passthrough.column_names, passthrough.take(row_indices).columns)
                ) | seeds

    return map_partitions(
        texts, generate_partition_seeds, f"{passthrough_schema}, {_SEED_COLUMNS}"
    )


class _SeedGenerator:
    """Generates a seed for every mask at every word position, optionally filtered by a bitmap."""

    def __init__(self, bitmap: np.ndarray | None = None):
        self._bitmap = bitmap
        self._memo = WordCache(pa.list_(pa.uint32()))

    def seeds(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, Columns]]:
        """Yield batches of (source text indices, seed columns) for each mask."""
        words = WordBatch(texts)
        hashes, bounds = words.spell_out(
            self._memo.look_up(
                words.distinct,
                lambda uncached: list(map(_hash_alphanumeric_runs, uncached)),
            )
        )
        mixed_hashes = splitmix64(hashes)
        multipliers = (
            splitmix64(np.arange(len(MASKS) * WINDOW)).reshape(len(MASKS), WINDOW) | 1
        )
        for mask_idx, mask in enumerate(MASKS):
            seeds = np.zeros(max(len(mixed_hashes) - len(mask) + 1, 0), np.uint64)
            for offset in _STEPS[mask_idx]:
                seeds += (
                    mixed_hashes[offset : offset + len(seeds)]
                    * multipliers[mask_idx, offset]
                )
            starts = self._passing(seeds)
            text_indices = np.searchsorted(bounds, starts, "right") - 1
            in_bounds = starts + len(mask) <= bounds[text_indices + 1]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            for i in range(0, len(starts), _SEEDS_PER_BATCH):
                batch_starts = starts[i : i + _SEEDS_PER_BATCH]
                batch_text_indices = text_indices[i : i + _SEEDS_PER_BATCH]
                text_starts = bounds[batch_text_indices]
                text_ends = bounds[batch_text_indices + 1]
                columns = {
                    "seed": seeds[batch_starts].view(np.int64),
                    "mask": np.full(len(batch_starts), mask_idx, np.int32),
                    "n_words": text_ends - text_starts,
                    "context_start": batch_starts - text_starts - _WORDS_BEFORE,
                    "context": _extract_context_windows(
                        hashes, batch_starts, text_starts, text_ends
                    ),
                }
                yield batch_text_indices, columns

    def _passing(self, seeds: np.ndarray) -> np.ndarray:
        if self._bitmap is None:
            return np.arange(len(seeds))
        address_bits = (8 * len(self._bitmap)).bit_length() - 1
        addresses = (seeds >> 64 - address_bits).view(np.int64)
        return np.flatnonzero(
            self._bitmap[addresses >> 3] >> (addresses.astype(np.uint8) & 7) & 1
        )


def _hash_alphanumeric_runs(word: str) -> list[int]:
    """Hash each alphanumeric run in a whitespace-delimited word. No hash equals `_NO_WORD`."""
    parts = _WORD.findall(unicodedata.normalize("NFKC", word).casefold())
    return [xxh32_intdigest(part.encode()) or 1 for part in parts]


def _extract_context_windows(
    hashes: np.ndarray,
    starts: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
) -> pa.Array:
    positions = starts[:, None] + np.arange(-_WORDS_BEFORE, WINDOW)
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    contexts = np.where(in_bounds, hashes.take(positions, mode="clip"), _NO_WORD).view(
        np.int32
    )
    return pa.ListArray.from_arrays(
        np.arange(len(starts) + 1, dtype=np.int32) * _CONTEXT, contexts.ravel()
    )

"""Test dominance reduction against exact optima, bulk against per-item best fit, and packed ids against source text."""

import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    reference_token_ids,
    generate_text,
)
from twinledger.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    packing_layout,
)
from twinledger.llm.packing_plan import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)


def min_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def solve(remaining: tuple[int, ...]) -> tuple[int, int]:
        """Return the minimum bin count for the items and, for that count, the minimum load of the last bin."""
        if not remaining:
            return 0, capacity
        options = (
            (*solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        )
        return min(
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in options
        )

    return solve(tuple(sorted(sizes)))[0]


def expand_bin_patterns(patterns) -> list[list[int]]:
    return [
        list(Counter(dict(contents)).elements())
        for contents, bins in patterns
        for _ in range(bins)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, set_sizes = random.Random(0), Counter()
    for _ in range(600):
        sizes = [
            rng.randint(rng.choice([1, 8, 11]), rng.choice([22, 40]))
            for _ in range(rng.randint(1, 9))
        ]
        fixed_patterns, remainder = reduce_by_dominance(Counter(sizes), 40)
        remaining_sizes = list(Counter(remainder).elements())
        assert sorted(
            sum(expand_bin_patterns(fixed_patterns), remaining_sizes)
        ) == sorted(sizes)
        assert all(sum(items) <= 40 for items in expand_bin_patterns(fixed_patterns))
        assert len(expand_bin_patterns(fixed_patterns)) + min_bin_count(
            remaining_sizes, 40
        ) == min_bin_count(sizes, 40)
        set_sizes.update(map(len, expand_bin_patterns(fixed_patterns)))
    assert set(set_sizes) == {1, 2, 3}


def test_dominance_reduction_can_use_fewer_bins_than_best_fit():
    histogram = Counter([10, 8, 8, 6, 4, 4])
    assert [
        len(expand_bin_patterns(planner(histogram, 20)))
        for planner in (plan_bins, best_fit_decreasing)
    ] == [2, 3]


def test_bulk_best_fit_matches_per_item_best_fit():
    rng = random.Random(0)
    for _ in range(200):
        sizes, loads = (
            sorted(
                rng.choices(rng.sample(range(1, 31), 6), k=rng.randrange(80)),
                reverse=True,
            ),
            [],
        )
        for size in sizes:
            best_load = max((load for load in loads if load + size <= 30), default=0)
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + size)
        assert sorted(
            map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 30)))
        ) == sorted(loads)


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = {size: 10**12 // (size + 300) for size in range(1, 2049)}
    patterns = plan_bins(histogram, 2048)
    assert sum(len(pattern.contents) for pattern in patterns) < 20_000
    assert (
        sum(pattern.bins for pattern in patterns)
        < 1.001 * sum(size * n for size, n in histogram.items()) / 2048
    )


def test_chunks_match_reference_token_ids_and_are_packed_contiguously(spark):
    rows = [*EDGE_CASE_ROWS, (20, "a " * 2047), (21, "a " * 2048), *load_sample_rows()]
    expected = []
    for (doc_id, _), ids in zip(rows, reference_token_ids([text for _, text in rows])):
        ids_with_eos = np.array([*ids, 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids_with_eos), 2048)):
            chunk = ids_with_eos[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    layout_df = packing_layout(create_documents_df(spark, rows))
    assert collect_sorted_rows(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)

    placements = collect_sorted_rows(layout_df, "sequence_id", "offset", "length")
    sequences = [
        list(chunks)
        for _, chunks in groupby(placements, lambda placement: placement[0])
    ]
    for chunks in sequences:
        *starts, end = accumulate((length for *_, length in chunks), initial=0)
        assert [offset for _, offset, _ in chunks] == starts and end <= 2048
    assert len(sequences) <= 1.005 * sum(row[3] for row in expected) / 2048 + 1


def test_sequences_concatenate_document_token_ids(spark):
    rows = [(i, generate_text(i, i % 9)) for i in range(40)]
    ids = [
        [*token_ids, 0] for token_ids in reference_token_ids([text for _, text in rows])
    ]
    sequences = assemble_sequences(
        pack_chunks(tokenize_and_chunk(create_documents_df(spark, rows), 64), 64)
    ).collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(40))
    for sequence in sequences:
        assert np.frombuffer(sequence.ids, "<u4").tolist() == [
            n for doc_id in sequence.doc_ids for n in ids[doc_id]
        ]


def test_identical_rows_get_distinct_placements_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    chunks_df = spark.range(3000).selectExpr(
        "3 AS length", "'mine' AS rank", "'old' AS offset", "map(1, 2) AS part"
    )
    placements = collect_sorted_rows(
        pack_chunks(chunks_df, 10), "sequence_id", "offset", "rank"
    )
    assert placements == [
        (sequence_id, offset, "mine")
        for sequence_id in range(1000)
        for offset in (0, 3, 6)
    ]


@pytest.mark.parametrize("length", ["0", "11", "int(NULL)"])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="within 1 to 10"):
        pack_chunks(spark.range(1).selectExpr(f"{length} AS length"), 10)

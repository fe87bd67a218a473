"""Bin packing on a histogram of sizes: dominance reduction, then best-fit decreasing for the remaining items.

Items of the same size are interchangeable, so the cost depends on the capacity, not on the number of items.
The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A count of `bins` with identical `contents`, given as (size, item count) pairs in descending size order."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover each item in the {size: count} histogram exactly once."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Fix bins of up to three items that belong to some optimal packing; return them and the remaining histogram.

    Set A dominates set B if B can be partitioned into groups that are each no larger than a distinct item
    of A. If a set dominates every feasible set containing a given item, it is an optimal bin for that item.
    Removing items only eliminates alternatives, so the set is reused until its items run out. Passes repeat
    until the reduced instance yields no new patterns.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_patterns, prev_pattern_count = [], None
    while len(fixed_patterns) != prev_pattern_count:
        prev_pattern_count = len(fixed_patterns)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size]:
                other_counts = counts.copy()
                other_counts[size] -= 1
                completion = _find_dominant_completion(other_counts, capacity - size)
                if completion is None:
                    break
                contents = Counter([size, *completion])
                n_bins = min(
                    int(counts[item_size]) // per_bin
                    for item_size, per_bin in contents.items()
                )
                counts[list(contents)] -= n_bins * np.array(list(contents.values()))
                fixed_patterns.append(
                    PackingPattern(
                        tuple(sorted(contents.items(), reverse=True)), n_bins
                    )
                )
    return fixed_patterns, {
        size: int(counts[size]) for size in np.flatnonzero(counts).tolist()
    }


def _find_dominant_completion(counts: np.ndarray, free_space: int) -> list[int] | None:
    """Return the sizes of at most two items that dominate every other way to fill `free_space`, or None if not found."""
    # The checks below need at most three items of each size.
    items = np.repeat(
        np.arange(free_space + 1), np.minimum(counts[: free_space + 1], 3)
    )
    if not len(items):
        return []
    largest = int(items[-1])
    if largest == free_space or len(items) == 1 or items[:2].sum() > free_space:
        return [largest]
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the largest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    if (larger + smaller).max() <= largest:
        return [largest]
    if (
        larger[-1] == largest
        and smaller[-1] == smaller[larger + smaller > largest].max()
    ):
        return [largest, int(smaller[-1])]
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Place each item, largest first, in the fullest bin that can hold it. Identical bins are filled in bulk."""
    patterns_by_free_space: list[list[PackingPattern]] = [
        [] for _ in range(capacity + 1)
    ]
    patterns_by_free_space[capacity].append(PackingPattern((), sum(histogram.values())))
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            free_space = next(
                free_space
                for free_space in range(size, capacity + 1)
                if patterns_by_free_space[free_space]
            )
            contents, n_bins = patterns_by_free_space[free_space].pop()
            # Once selected, a bin remains the best fit until it cannot hold another item of this size.
            per_bin = min(free_space // size, n_remaining)
            n_filled = min(n_bins, n_remaining // per_bin)
            patterns_by_free_space[free_space - per_bin * size].append(
                PackingPattern((*contents, (size, per_bin)), n_filled)
            )
            if n_filled < n_bins:
                patterns_by_free_space[free_space].append(
                    PackingPattern(contents, n_bins - n_filled)
                )
            n_remaining -= n_filled * per_bin
    return [
        pattern
        for patterns in patterns_by_free_space[:capacity]
        for pattern in patterns
    ]

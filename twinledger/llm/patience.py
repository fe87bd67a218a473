"""Patience diff of two sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


class IndexedSequence:
    """A sequence with an inverted index of item positions, so comparison cost depends only on the shared items."""

    def __init__(self, items: Sequence[Hashable]):
        self._items = items
        self._places: dict[Hashable, list[int]] = {}
        for pos, item in enumerate(items):
            self._places.setdefault(item, []).append(pos)

    def shared_places(self, other: IndexedSequence) -> set[int]:
        """Return the positions in this sequence whose items also occur in `other`."""
        return {
            pos
            for item in self._places.keys() & other._places.keys()
            for pos in self._places[item]
        }

    def aligned_blocks(self, other: IndexedSequence) -> list[range]:
        """Return the blocks of this sequence that `find_common_blocks` aligns with `other`."""
        (positions, items), (_, other_items) = self._excerpt(other), other._excerpt(
            self
        )
        return [
            range(positions[block[0]], positions[block[-1]] + 1)
            for block in find_common_blocks(items, other_items)
        ]

    def moved_blocks(
        self, other: IndexedSequence, positions: Iterable[int]
    ) -> list[range]:
        """Group a subset of `shared_places` into contiguous blocks that also occur in `other`.

        Each block is matched starting from the first occurrence of its first item in `other`.
        """
        blocks, offset = [], 0
        for pos in sorted(positions):
            item, other_pos = self._items[pos], pos + offset
            if (
                blocks
                and blocks[-1].stop == pos
                and other_pos < len(other._items)
                and other._items[other_pos] == item
            ):
                blocks[-1] = range(blocks[-1].start, pos + 1)
            else:
                blocks.append(range(pos, pos + 1))
                offset = other._places[item][0] - pos
        return blocks

    def _excerpt(self, other: IndexedSequence) -> tuple[list[int], list[Hashable]]:
        """Return the positions and items needed for alignment: shared items, plus their neighbours to mark gaps."""
        neighbourhood = {
            pos + offset for pos in self.shared_places(other) for offset in (-1, 0, 1)
        }
        positions = sorted(neighbourhood - {-1, len(self._items)})
        return positions, [self._items[pos] for pos in positions]


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the index ranges of `left` that align, item by item, with a contiguous range of `right`."""
    matches = enumerate(align(left, right))
    for _, block in groupby(
        matches,
        key=lambda indexed_match: tuple(
            pos - indexed_match[0] for pos in indexed_match[1]
        ),
    ):
        positions = [i for _, (i, _) in block]
        yield range(positions[0], positions[-1] + 1)


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, in increasing order on both sides.

    Items that occur once on each side are anchors. The longest subsequence of anchors in the same order on both
    sides is matched. Each gap between them is aligned the same way, after matching its common prefix and suffix.
    """
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and left[i_end - 1] == right[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matches.append((i_end, j_end))
        anchors = [
            (i + a, j + b)
            for a, b in _find_longest_increasing_subsequence(
                _find_anchors(left[i:i_end], right[j:j_end])
            )
        ]
        if anchors:
            matches += anchors
            boundaries = [(i - 1, j - 1), *anchors, (i_end, j_end)]
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in pairwise(boundaries)
                if c > a + 1 and d > b + 1
            ]
    return sorted(matches)


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Match items that are unique on both sides, falling back to pairing each item's n-th occurrences."""
    left_positions = _index_occurrences(left)
    right_positions = _index_occurrences(right)
    matches = [
        (i, right_positions[key])
        for key, i in left_positions.items()
        if key in right_positions
    ]
    unique_matches = [
        (i, j)
        for i, j in matches
        if (left[i], 2) not in left_positions and (left[i], 2) not in right_positions
    ]
    return unique_matches or matches


def _index_occurrences(items: Sequence[Hashable]) -> dict[tuple[Hashable, int], int]:
    counts, positions = Counter(), {}
    for pos, item in enumerate(items):
        counts[item] += 1
        positions[item, counts[item]] = pos
    return positions


def _find_longest_increasing_subsequence(candidates: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting with backpointers."""
    pile_tops, top_nodes = [], []
    for match in candidates:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        top_nodes[pile : pile + 1] = [(match, top_nodes[pile - 1] if pile else None)]
    subsequence = []
    node = top_nodes[-1] if top_nodes else None
    while node:
        match, node = node
        subsequence.append(match)
    return subsequence[::-1]

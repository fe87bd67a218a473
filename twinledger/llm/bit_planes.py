"""Bit-sliced Hamming distances between 64-bit fingerprints, with 64 comparisons per machine word."""

from __future__ import annotations

import numpy as np

FINGERPRINT_BITS = 64
_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_PLANES_PER_PRUNING_STEP = 8


def cluster_by_hamming_distance(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within its bucket.

    Buckets are contiguous, and `bucket_ends` holds the exclusive end index of each fingerprint's bucket.
    Edges join fingerprints within Hamming distance `radius`. They are merged as found, so memory stays linear.
    """
    planes = _transpose_to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    queries = np.flatnonzero(roots + 1 < bucket_ends)
    # Each query scans the later fingerprints in its bucket, one block per iteration.
    scan_starts = queries + 1
    while len(queries):
        blocks = scan_starts // _LANES
        block_ends = (blocks + 1) * _LANES
        excess_lanes = np.maximum(block_ends - bucket_ends[queries], 0)
        lane_masks = _ALL_LANES_MASK << (scan_starts % _LANES).astype(
            np.uint64
        ) & _ALL_LANES_MASK >> excess_lanes.astype(np.uint64)
        matched, match_masks = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(match_masks))
        _union_components(
            roots, queries[matched[rows]], blocks[matched[rows]] * _LANES + lanes
        )
        has_more_blocks = block_ends < bucket_ends[queries]
        queries = queries[has_more_blocks]
        scan_starts = block_ends[has_more_blocks]
    return roots


def _transpose_to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that bit i of `planes[p, b]` is bit p of the i-th fingerprint in block b."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block; return matching query indices and their lane masks.

    `counter[k]` holds bit k of all 64 distances. Counters are initialised so that a lane overflows
    as soon as its distance exceeds the radius. A block is pruned once all its lanes have overflowed.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter = [
        np.full(
            len(queries), _ALL_LANES_MASK if initial_count >> k & 1 else 0, np.uint64
        )
        for k in range(width)
    ]
    active = np.arange(len(queries))
    for plane in range(0, FINGERPRINT_BITS, 2):
        x, y = (
            planes[p][blocks] ^ (queries >> p & 1) * _ALL_LANES_MASK
            for p in (plane, plane + 1)
        )
        # A carry-save adder accumulates two planes of differences at once.
        partial_sum = x ^ y
        carry = x & y | partial_sum & counter[0]
        counter[0] ^= partial_sum
        for k in range(1, width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_PER_PRUNING_STEP == 0:
            remaining = np.flatnonzero(lane_masks)
            active, queries, blocks, lane_masks = (
                active[remaining],
                queries[remaining],
                blocks[remaining],
                lane_masks[remaining],
            )
            counter = [bits[remaining] for bits in counter]
            if not len(remaining):
                break
    return active, lane_masks


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each (a, b) pair in place. On entry and exit, `roots` maps each node to its component's smallest index."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

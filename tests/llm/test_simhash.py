"""Test SimHash fingerprints, bit-sliced Hamming distances and clustering against brute-force references."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    load_sample_rows,
    sort_rows,
    with_clashing_columns,
)
from twinledger import Tables
from twinledger.llm.bit_planes import cluster_by_hamming_distance
from twinledger.llm.queries import simhash_components
from twinledger.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from twinledger.operators.frames import create_literal_df


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_component_roots(adjacency: np.ndarray) -> list[int]:
    """Return the lowest node index in each node's connected component, given an adjacency matrix."""
    roots = np.arange(len(adjacency))
    while (
        (min_neighbor_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1))
        < roots
    ).any():
        roots = np.minimum(roots, min_neighbor_roots)
    return roots.tolist()


def build_adjacency_matrix(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius


def generate_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Generate distinct fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(set(fingerprints)) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 4, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_clustering_matches_brute_force(radius):
    fingerprints = np.append(
        generate_clustered_fingerprints(radius, 499), np.uint64(0)
    )[::-1].copy()
    bucket_sizes = [1, 63, 1, 64, 130, 241]
    bucket_ids = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)
    expected = find_component_roots(
        build_adjacency_matrix(fingerprints, radius)
        & (bucket_ids[:, None] == bucket_ids)
    )
    assert (
        cluster_by_hamming_distance(
            fingerprints, np.cumsum(bucket_sizes)[bucket_ids], radius
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("max_bucket_size", [40, 4096])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_bucket_size
):
    fingerprints = generate_clustered_fingerprints(seed=1, count=500)
    signed_values = fingerprints.view(np.int64).tolist()
    fingerprints_df = create_literal_df(
        spark,
        "fingerprint bigint",
        [[value] for value in signed_values + 300 * signed_values[:1]],
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for src, dst in (
        find_near_duplicate_edges(fingerprints_df, 3, max_bucket_size)
        .distinct()
        .collect()
    ):
        adjacency[signed_values.index(src), signed_values.index(dst)] = True
    assert find_component_roots(adjacency | adjacency.T) == find_component_roots(
        build_adjacency_matrix(fingerprints, 3)
    )


def test_fingerprints_and_components_match_brute_force(spark):
    rows = sort_rows(
        [
            *EDGE_CASE_ROWS,
            (10, "ONE"),
            (11, "école"),
            (12, "École"),
            *load_sample_rows(),
        ]
    )
    fingerprints = np.array([fingerprint(text) for _, text in rows], np.uint64)
    roots = find_component_roots(build_adjacency_matrix(fingerprints, 3))
    expected = [
        (doc_id, f"{value:016x}", rows[root][0])
        for (doc_id, _), value, root in zip(rows, fingerprints, roots)
    ]
    tables = Tables(spark, frames={"documents": create_documents_df(spark, rows)})
    assert collect_sorted_rows(simhash_components(spark, tables)) == sort_rows(expected)


def test_drop_near_duplicates_keeps_only_first_row_per_cluster(spark):
    near_duplicate = (20, EDGE_CASE_ROWS[-1][1] + " postscript")
    documents_df = with_clashing_columns(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, near_duplicate, *[(30, "one")] * 50]
        )
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected_ids = (-(2**63), 1, 4, 5, 6, 7, 7, 8, 9, 2**63 - 1, None)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "copy") == [
        (doc_id, "mine") for doc_id in expected_ids
    ]

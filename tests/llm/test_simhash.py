"""Tests for SimHash clustering, the trie join and connected components against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feirascope.llm import jobs
from feirascope.llm.components import connected_components, find_local_roots
from feirascope.llm.hamming_trie import find_hamming_pairs, build_hamming_edges
from feirascope.llm.simhash import drop_near_duplicates, cluster_near_duplicates
from tests.compare import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_prose,
    reference_components,
    read_stored_rows,
    split_words,
)


def to_signed_int64(key):
    return key - (key >> 63 << 64)


def reference_fingerprint(text, shingle_size=3):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_pairs(keys, max_distance):
    return [
        (low, high)
        for low, high in combinations(sorted(keys), 2)
        if (low ^ high).bit_count() <= max_distance
    ]


def reference_clusters(rows, shingle_size=3, max_distance=2):
    fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    keys = {key for _, key in fingerprints}
    roots = reference_components(keys, reference_pairs(keys, max_distance))
    rows_with_id = sorted(
        (row for row in fingerprints if row[0] is not None), reverse=True
    )
    min_id_by_root = {roots[key]: doc_id for doc_id, key in rows_with_id}
    return [
        (doc_id, key, min_id_by_root.get(roots[key])) for doc_id, key in fingerprints
    ]


def make_clustered_keys(seed):
    """Generate keys from random walks of 1-4 bit flips per step, one dense cluster, and boundary values."""
    rng = random.Random(seed)
    keys = {0, 1, 1 << 63, (1 << 64) - 1, (1 << 64) - 2}
    for _ in range(60):
        key = rng.getrandbits(64)
        for _ in range(8):
            key ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            keys.add(key)
    return keys | {
        key ^ sum(1 << bit for bit in rng.sample(range(44, 64), 4)) for _ in range(150)
    }


@pytest.mark.parametrize("budget", [0, 1, 2, 3, 6])
def test_trie_search_finds_each_pair_within_distance_once(budget):
    keys = np.array(list(make_clustered_keys(budget)), np.uint64)

    left, right = find_hamming_pairs(keys, keys, budget)

    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == reference_pairs(
        keys.tolist(), budget
    )


@pytest.mark.parametrize("head_budget", [0, 1, 2])
def test_trie_search_respects_distance_limit_on_high_32_bits(head_budget):
    keys = np.array(list(make_clustered_keys(head_budget)), np.uint64)

    left, right = find_hamming_pairs(keys, keys, 4, head_budget)

    expected = [
        (a, b)
        for a, b in reference_pairs(keys.tolist(), 4)
        if ((a ^ b) >> 32).bit_count() <= head_budget
    ]
    assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == expected


@pytest.mark.parametrize("budget", [0, 1, 2, 3])
def test_edges_match_reference_for_bit_flips_across_key_halves(spark, budget):
    rng, keys = random.Random(budget), set()
    for n_flips in range(1, 5):
        for bits in combinations([0, 1, 30, 31, 32, 33, 62, 63], n_flips):
            key = rng.getrandbits(64)
            keys |= {key, key ^ sum(1 << bit for bit in bits)}
    keys_df = spark.createDataFrame(
        [(to_signed_int64(key),) for key in keys], "key long"
    )

    edges = build_hamming_edges(keys_df, budget).filter("node != other").collect()

    assert {tuple(sorted(key % 2**64 for key in edge)) for edge in edges} == set(
        reference_pairs(keys, budget)
    )


def test_splitting_oversized_subtries_preserves_components(spark):
    keys = make_clustered_keys(7)
    keys_df = spark.createDataFrame(
        [(to_signed_int64(key),) for key in keys], "key long"
    )

    edges = [
        (row.node % 2**64, row.other % 2**64)
        for row in build_hamming_edges(keys_df, 2, subtrie_size=20).collect()
    ]

    assert reference_components(keys, edges) == reference_components(
        keys, reference_pairs(keys, 2)
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *pairwise(range(100, 130)),
        *((300, n) for n in range(200, 260)),
    ]
    edges += [
        (400, 400),
        (401, 402),
        (402, 401),
        *(tuple(rng.sample(range(500, 600), 2)) for _ in range(70)),
    ]
    expected = reference_components(range(600), edges)

    result_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )

    assert_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )
    assert dict(enumerate(find_local_roots(600, *np.array(edges).T))) == expected


@pytest.mark.parametrize(
    ("rows", "size", "budget"),
    [([], 3, 2), (EDGE_CASE_ROWS, 3, 2), (EDGE_CASE_ROWS, 1, 12)],
)
def test_edge_case_clusters_match_reference(spark, rows, size, budget):
    expected = [
        (doc_id, to_signed_int64(key), cluster_id)
        for doc_id, key, cluster_id in reference_clusters(rows, size, budget)
    ]

    assert_rows(cluster_near_duplicates(documents(spark, rows), size, budget), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = make_prose(0, 4000)
    unique_rows = [
        (1, long_text + " more"),
        (4, make_prose(4)),
        (4, make_prose(5)),
        (None, make_prose(6)),
        (7, None),
        (9, make_prose(9)),
    ]
    duplicates = [
        (2, long_text),
        (3, long_text.upper()),
        (None, long_text),
        (4, make_prose(4)),
        (None, make_prose(6)),
        (8, " "),
    ]
    hot_key_rows = [(doc_id, make_prose(9)) for doc_id in range(10, 600)]

    assert_rows(
        drop_near_duplicates(documents(spark, duplicates + hot_key_rows + unique_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in unique_rows],
    )


def test_job_matches_brute_force(spark, typical_dir):
    expected = [
        (doc_id, f"{key:016x}", cluster_id)
        for doc_id, key, cluster_id in reference_clusters(read_stored_rows(typical_dir))
    ]

    assert_rows(jobs.simhash_classes(spark, typical_dir), expected)

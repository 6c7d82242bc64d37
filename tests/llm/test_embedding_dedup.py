"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feirascope.llm import embedding_dedup, jobs
from feirascope.llm.collisions import LshSearchConfig, l2_normalize
from feirascope.llm.embedding_dedup import find_near_duplicate_vectors
from tests.compare import assert_rows
from tests.llm.corpora import reference_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def rotate_to_cosine(unit_vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(rows, threshold):
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = l2_normalize(vectors.astype(np.float32))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_components(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (i, degree, roots[i], roots[i] == i)
        for i, degree in zip(ids.tolist(), adjacency.sum(axis=1), strict=True)
    ]


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_lsh_meets_target_recall_at_threshold(recall):
    rng = np.random.default_rng(0)
    true_positives = []
    false_positives = []
    for seed in range(20):
        config = LshSearchConfig(0.93, recall, seed=seed)
        unit_vectors = l2_normalize(rng.standard_normal((300, 64)))
        near_duplicates = rotate_to_cosine(unit_vectors, 0.93, rng)
        candidates = (
            config.collisions(unit_vectors, near_duplicates) >= config.min_collisions
        )
        true_positives.append(
            candidates.diagonal()
            & (config.cells(unit_vectors, 6) == config.cells(near_duplicates, 6)).any(
                axis=1
            )
        )
        false_positives.append(candidates[~np.eye(300, dtype=bool)])

    assert np.mean(true_positives) >= recall
    assert np.mean(false_positives) < 0.001


def test_dense_clusters_chains_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((300, 32)))
    chain = [base_vectors[:1]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    clusters = np.vstack(
        [
            rotate_to_cosine(base_vectors[[centre] * 300], cosine, rng)
            for centre, cosine in ((1, 0.99), (3, 0.995))
        ]
    )
    duplicates = base_vectors[[2] * 150]
    vectors = np.vstack(
        [
            base_vectors,
            *chain,
            clusters,
            duplicates,
            5 * rotate_to_cosine(base_vectors, 0.96, rng),
            rotate_to_cosine(base_vectors[9:], 0.92, rng),
        ]
    )
    rows = [
        (int(i), vectors[n].tolist(), int(n % 7 == 0))
        for n, i in enumerate(rng.permutation(len(vectors)))
    ]

    actual = find_near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), LshSearchConfig(0.93, cell_size=64)
    )

    assert_rows(actual, brute_force_dedup(rows, 0.93))


def test_dense_cluster_is_fully_connected_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((500, 32)))
    vectors = np.vstack(
        [base_vectors[1:], rotate_to_cosine(base_vectors[[0] * 5000], 0.995, rng)]
    )
    rows_searched = spark.sparkContext.accumulator(0)
    original_search_tile = embedding_dedup._search_tile
    monkeypatch.setattr(
        embedding_dedup,
        "_search_tile",
        lambda rows, cfg: rows_searched.add(len(rows))
        or original_search_tile(rows, cfg),
    )
    config = LshSearchConfig(0.93, recall=0.9, cell_size=64)

    df = spark.createDataFrame(
        [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], SCHEMA
    )
    actual = (
        find_near_duplicate_vectors(df, config)
        .filter("n_links > 0")
        .groupBy("n_links", "component_id")
        .count()
    )

    assert_rows(actual, [(4999, 499, 5000)])
    assert (
        0
        < rows_searched.value
        < 1.5 * len(vectors) * config.rounds(config.cuts(len(vectors)))
    )


def test_invalid_or_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [
        (100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    matched_rows = [
        (3, [1.0, 0.0], 1),
        (4, [3e38, -0.0], 1),
        (4, [3e38, -0.0], 1),
        (None, [1e-44, 0.0], 1),
    ]
    conflicting_columns = {
        name: lit(name)
        for name in ("node", "copies", "root", "cell", "kept", "n_links")
    }

    vectors = spark.createDataFrame(unmatched_rows + matched_rows, SCHEMA).withColumns(
        conflicting_columns
    )

    expected = [(i, 0, i, True) for i, _, _ in unmatched_rows] + [
        (i, 3, 3, i == 3) for i, _, _ in matched_rows
    ]
    assert_rows(find_near_duplicate_vectors(vectors, LshSearchConfig(0.93)), expected)


def test_similarity_threshold_is_inclusive():
    unit_vectors = l2_normalize(np.array([[1.0, 0, 0, 0], [1, 1, 1, 1]]))

    assert (
        LshSearchConfig(0.5)
        .links(unit_vectors, unit_vectors, np.ones((2, 2), bool))
        .all()
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], SCHEMA), LshSearchConfig(0.93)
        ).collect()
        == []
    )


def test_job_matches_brute_force(spark, large_dir):
    rows = jobs.read_table(spark, large_dir, "embeddings").collect()

    assert_rows(jobs.embedding_classes(spark, large_dir), brute_force_dedup(rows, 0.93))

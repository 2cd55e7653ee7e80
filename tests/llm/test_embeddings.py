"""Tests for embedding groups against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from heatfeat.llm import queries
from heatfeat.llm.embeddings import embedding_groups, similar_pairs
from heatfeat.operators.frames import create_local_df
from tests.llm.corpus import (
    sample_folder,
    read_sample_rows,
    reference_connected_components,
    with_colliding_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_groups(rows):
    unit_vectors = {
        vec_id: (label, np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None and vector and None not in vector
        if any(vector) and all(map(math.isfinite, vector))
    }
    edges = [
        (id_a, id_b)
        for (id_a, (label_a, a)), (id_b, (label_b, b)) in combinations(
            unit_vectors.items(), 2
        )
        if label_a == label_b and len(a) == len(b) and a @ b >= 0.93
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    roots = reference_connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root, root == vec_id)
        for vec_id, root in roots.items()
    )


def make_clustered_vectors(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, dim))
    return centroids[rng.integers(0, 6, count)] + 0.3 * rng.normal(size=(count, dim))


@pytest.mark.parametrize("count, width", [(700, 64), (300, 3), (5, 200), (40, 1)])
@pytest.mark.parametrize("threshold", [0.93, 0.2])
def test_early_termination_finds_all_pairs(count, width, threshold):
    vectors = make_clustered_vectors(count, width)
    indices = np.arange(count)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pair_batches = similar_pairs(vectors, indices, indices, threshold)
    actual = sorted(pair for left, right in pair_batches for pair in zip(left, right))
    assert actual == list(
        zip(*np.nonzero(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)))
    )


def test_similarity_threshold_is_inclusive():
    vectors = np.array([[5.0, 0, 0], [3, 4, 0]])
    indices = np.arange(2)
    for threshold, num_pairs in ((0.6, 1), (np.nextafter(0.6, 1), 0)):
        assert (
            sum(
                len(left)
                for left, _ in similar_pairs(vectors, indices, indices, threshold)
            )
            == num_pairs
        )


@pytest.mark.parametrize("width", [3, 64, 1024])
def test_threshold_comparison_is_accurate_beyond_single_precision(width):
    rng, count = np.random.default_rng(1), 600
    basis_x, basis_y = np.linalg.qr(rng.normal(size=(width, 2))).Q.T
    cosines = 0.93 + rng.choice([-1e-10, 1e-10], count)
    rotated = np.outer(cosines, basis_x) + np.outer(np.sqrt(1 - cosines**2), basis_y)
    vectors = np.vstack([np.outer(rng.uniform(1, 9, count), basis_x), rotated])
    indices = range(count)
    pair_batches = similar_pairs(
        vectors, np.array(indices), np.array(indices) + count, 0.93
    )
    match_counts = Counter(
        index - count for _, right in pair_batches for index in right.tolist()
    )
    assert match_counts == {index: count for index in indices if cosines[index] > 0.93}


def test_clusters_duplicates_and_edge_cases_match_brute_force(spark, strained):
    vectors = [
        (vector.tolist(), i % 2)
        for i, vector in enumerate(make_clustered_vectors(240, 16))
    ]
    ones = [1.0] * 15
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [*ones, None],
        [*ones, math.nan],
        [*ones, -math.inf],
        [1.0, 2.0],
    ]
    edge_cases += [[1e200] * 16, [1e-200] * 16, [*ones, 0.0], [*ones, -0.0]]
    vectors += (
        [vectors[0]] * 120
        + [(vector, 1) for vector in edge_cases * 2]
        + [([1.0] * 16, None)] * 2
    )
    rows = [(i * 37 % 1009, *vector) for i, vector in enumerate(vectors)]
    df = with_colliding_columns(create_local_df(spark, rows, SCHEMA))
    assert sorted(embedding_groups(df, block_rows=30).collect()) == reference_groups(
        rows
    )


def test_sample_vectors_match_brute_force(spark):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows("embeddings")
    ]
    actual = queries.embedding_duplicates(spark, sample_folder()).collect()
    assert sorted(actual) == reference_groups(rows)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        (
            [(4, [1.0], 0)] * 2 + [(None, [2.0], 0)],
            [(4, 2, 4, True)] * 2 + [(None, 2, 4, False)],
        ),
    ],
)
def test_handles_empty_input_duplicate_rows_and_null_ids(spark, rows, expected):
    actual = embedding_groups(create_local_df(spark, rows, SCHEMA)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)

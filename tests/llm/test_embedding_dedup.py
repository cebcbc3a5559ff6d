"""Tests for lattice hashing and embedding deduplication against brute-force search."""

import math
from collections import Counter

import numpy as np
import pytest

from comptoir.llm.embedding_dedup import find_near_duplicate_vectors
from comptoir.llm.lattice import NEIGHBOUR_OFFSETS, LatticeHash, nearest_point
from tests.llm.corpora import (
    collect_row_counts,
    compute_component_labels,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def units(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_with_similarity(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = units(noise - (noise * vectors).sum(1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_point(points)
    assert len(NEIGHBOUR_OFFSETS) == 241 and (nearest.sum(1) % 2 == 0).all()
    assert ((nearest - nearest[:, :1]) % 1 == 0).all() and (2 * nearest % 1 == 0).all()
    distances = np.linalg.norm(
        points[:, None] - nearest[:, None] - NEIGHBOUR_OFFSETS, axis=2
    )
    assert (distances.argmin(1) == 0).all()


@pytest.mark.parametrize("dimension", [16, 64, 768])
def test_high_recall_at_similarity_threshold_requires_multiprobe(dimension):
    rng = np.random.default_rng(1)
    vectors = units(rng.normal(size=(1000, dimension)))
    a, b = (
        LatticeHash().cells(v, 0.98)
        for v in (vectors, make_vectors_with_similarity(rng, vectors, 0.98))
    )
    assert ((a[..., :1] == b) | (b[..., :1] == a)).any((1, 2)).mean() > 0.99
    assert (a[..., 0] == b[..., 0]).any(1).mean() < 0.9
    assert not (a[1:, :, :1] == b[:-1]).any()


@pytest.mark.parametrize("tile_size", [512, 25])
def test_counts_each_similar_candidate_pair_once_with_high_recall(spark, tile_size):
    rng = np.random.default_rng(2)
    base_vectors = units(rng.normal(size=(150, 32)))
    dense_cluster = make_vectors_with_similarity(rng, base_vectors[[0] * 200], 0.99)
    above_threshold, below_threshold = (
        make_vectors_with_similarity(rng, base_vectors[:60], cosine)
        for cosine in (0.981, 0.979)
    )
    matrix = np.vstack(
        [
            base_vectors,
            dense_cluster,
            above_threshold,
            below_threshold,
            above_threshold[:20],
            3 * above_threshold[:20],
        ]
    )
    labels = np.where(rng.random(len(matrix)) < 0.1, 2, 1)
    ids = rng.permutation(len(matrix)).tolist()

    is_similar = (units(matrix) @ units(matrix).T >= 0.98) & (labels == labels[:, None])
    np.fill_diagonal(is_similar, False)
    cells = LatticeHash().cells(units(matrix), 0.98)
    probe_hits = (cells[:, None, :, :1] == cells).any((2, 3))
    adjacency = is_similar & (probe_hits | probe_hits.T)
    assert adjacency.sum() >= 0.99 * is_similar.sum() > 5000

    vectors_df = spark.createDataFrame(
        list(zip(ids, matrix.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    component_ids = compute_component_labels(ids, np.argwhere(adjacency).tolist())
    expected = zip(
        ids,
        adjacency.sum(1).tolist(),
        component_ids,
        map(int.__eq__, ids, component_ids),
    )
    assert collect_row_counts(
        find_near_duplicate_vectors(vectors_df, tile_size=tile_size)
    ) == Counter(expected)


def test_handles_edge_case_vectors(without_broadcast):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singletons = [(vector, 1) for vector in 2 * invalid_vectors] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1)]
    rows = [(100 + i, *row) for i, row in enumerate(singletons)]
    rows += [(7, [1.0, 0.0], 1), (7, [1.0, -0.0], 1)]
    rows += [(8, [1e300, 1.0], 1), (None, [1e-300, 0.0], 1)]
    vectors_df = with_conflicting_columns(
        without_broadcast.createDataFrame(rows, VECTORS_SCHEMA)
    )
    assert collect_row_counts(find_near_duplicate_vectors(vectors_df)) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in range(100, 100 + len(singletons))]
        + [(7, 3, 7, True), (7, 3, 7, True), (8, 3, 7, False), (None, 3, 7, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTORS_SCHEMA)
    ).isEmpty()

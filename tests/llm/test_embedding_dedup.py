"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from quotelens.llm import queries
from quotelens.llm.embedding_dedup import CosineSettings, duplicate_vectors
from quotelens.llm.lattice import NEIGHBOUR_STEPS, LatticeHash, nearest_lattice_points
from tests.llm.brute_force import smallest_reachable
from tests.llm.corpora import (
    collect_by_id,
    read_column_by_key,
    vectors,
    with_conflicting_columns,
)


def brute_force_dedup(
    ids: list[int], embeddings: list, labels: list[int]
) -> dict[int, tuple]:
    matrix = np.array(embeddings, np.float32).astype(float)
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.98) & np.equal.outer(labels, labels)
    roots = smallest_reachable(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    degrees = zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    return {
        vec_id: (vec_id, n, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in degrees
    }


def test_embedding_duplicates_match_brute_force(session, medium_data):
    embeddings = read_column_by_key(medium_data, "embeddings", "vec_id", "embedding")
    labels = read_column_by_key(medium_data, "embeddings", "vec_id", "label")
    expected = brute_force_dedup(
        list(embeddings), list(embeddings.values()), list(labels.values())
    )
    assert (
        collect_by_id(queries.embedding_duplicates(session, medium_data), "vec_id")
        == expected
    )


def test_counts_each_edge_once_in_tiled_clusters_chains_and_exact_duplicates(session):
    rng = np.random.default_rng(2)
    centre, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    cluster = centre + rng.normal(0, 0.03, (90, 16))
    chain = [
        -centre * math.cos(0.15 * i) + orthogonal * math.sin(0.15 * i) for i in range(8)
    ]
    unrelated = rng.normal(size=(60, 16))
    matrix = np.vstack([cluster, 3 * cluster[:5], [cluster[0]] * 40, chain, unrelated])
    labels = [int(i % 9 == 0 and i < 130) for i in range(len(matrix))]
    ids = rng.permutation(len(matrix)).tolist()
    df = vectors(session, zip(ids, matrix.tolist(), labels, strict=True))
    result_df = duplicate_vectors(df, CosineSettings(tile_rows=16))
    assert collect_by_id(result_df, "vec_id") == brute_force_dedup(
        ids, matrix.tolist(), labels
    )


def test_invalid_rows_are_never_marked_as_duplicates(session):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 0)]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [2.0, 4.1], 0),
        (None, [1.0, 2.0], 0),
    ]
    singletons = {
        vec_id: (vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]
    }
    actual = collect_by_id(
        duplicate_vectors(with_conflicting_columns(vectors(session, rows))), "vec_id"
    )
    assert actual == singletons | {30: (30, 1, 30, True), 31: (31, 1, 30, False)}


def test_empty_input_returns_no_components(session):
    assert duplicate_vectors(vectors(session, []), within=None).collect() == []


def test_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_lattice_points(points)
    assert NEIGHBOUR_STEPS.shape == (240, 8) and np.all(
        (NEIGHBOUR_STEPS**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        np.ptp(nearest % 1, axis=1) == 0
    )
    assert np.all((points - nearest) @ NEIGHBOUR_STEPS.T <= 1)


def test_hashes_collide_at_similarity_threshold_but_rarely_for_unrelated_vectors():
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(2000, 64, 2)))[0]
    first = bases[:, :, 0]
    second = bases @ [0.98, math.sqrt(1 - 0.98**2)]
    cells_a, cells_b = (
        LatticeHash().cells(x, np.zeros(2000, int), 0.2) for x in (first, second)
    )
    assert ((cells_a[:, :, :1] == cells_b) | (cells_b[:, :, :1] == cells_a)).any(
        axis=(1, 2)
    ).mean() >= 0.998
    assert len(np.unique(cells_a)) >= 0.995 * cells_a.size

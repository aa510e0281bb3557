"""Tests for approximate nearest neighbour search against brute force."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from quotelens.llm import queries
from quotelens.llm.kd_tree import KdTree
from quotelens.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.llm.corpora import read_column_by_key, vectors, with_conflicting_columns

SMALL_TASK_SETTINGS = SearchSettings(shard_rows=300, max_cells=4, leaf_size=16)


def recall(result_df, embeddings: dict[int, list[float]], k: int) -> float:
    """Return mean recall@k, also asserting that ranks and scores are correct."""
    ids = np.array(list(embeddings))
    matrix = np.array(list(embeddings.values()), np.float32).astype(float)
    hits, rows = [], sorted(result_df.collect())
    for query_id in ids[ids % 20 == 0]:
        scores = dict(zip(ids, matrix @ matrix[ids == query_id][0], strict=True))
        del scores[query_id]
        top_k = [row for row in rows if row.query_id == query_id]
        assert [row.rank for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12) for row in top_k
        )
        hits.append(
            len(
                {row.vec_id for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
            )
        )
    return np.mean(hits) / k


def test_embedding_neighbours_schema_and_recall(session, medium_data):
    result_df = queries.embedding_neighbours(session, medium_data)
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        recall(
            result_df,
            read_column_by_key(medium_data, "embeddings", "vec_id", "embedding"),
            20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_across_cells_and_shards(session):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(2000, 24)) * rng.lognormal(0, 1, (2000, 1))
    embeddings = dict(enumerate(matrix.tolist()))
    df = vectors(
        session, [(vec_id, vector, 0) for vec_id, vector in embeddings.items()]
    )
    result_df = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 10, SMALL_TASK_SETTINGS
    )
    assert recall(result_df, embeddings, 10) >= 0.9


def test_search_on_clustered_vectors_computes_few_inner_products(session, plans):
    rng = np.random.default_rng(6)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=6000)]
    matrix += 0.1 * rng.normal(size=matrix.shape)
    embeddings = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    df = vectors(
        session, [(vec_id, vector, 0) for vec_id, vector in embeddings.items()]
    )
    sixteen_cell_config = SearchSettings(shard_rows=400, leaf_size=32)
    n_verified = session.sparkContext.accumulator(0)
    result_df = nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, 20, sixteen_cell_config, n_verified
    )
    assert recall(result_df, embeddings, 20) >= 0.9
    assert n_verified.value < 0.1 * 300 * 6000
    assert re.findall(r"Arguments: explode\((\w+)", "".join(plans)) == ["shards"]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(session):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (4, [2.0, -1.0]),
        (4, [2.0, -1.0]),
        (7, [-3.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (9, [3.0, 0.0]),
        (8, [1.0, 1.0, 1.0]),
        *enumerate(invalid, 20),
    ]
    df = with_conflicting_columns(vectors(session, [(*row, None) for row in rows]))
    result_df = nearest_neighbours(
        df.filter("vec_id IN (0, 8) OR vec_id >= 20"), df, 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 4, 2.0),
        (0, 2, 9, 2.0),
        (0, 3, 7, -3.0),
    ]
    assert nearest_neighbours(df.limit(0), df.limit(0), 20).collect() == []


def test_many_identical_vectors_return_smallest_ids_excluding_query(session):
    df = vectors(session, [(vec_id, [0.1, 0.7, 0.3], 0) for vec_id in range(1500)])
    result_df = nearest_neighbours(df.filter("vec_id = 2"), df, 4, SMALL_TASK_SETTINGS)
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4]


def test_kd_tree_finds_all_points_within_radius_and_prunes_most_others():
    points = np.random.default_rng(0).uniform(size=(4000, 3))
    centres, radii = points[:5], np.full(5, 0.01)
    actual, n_visited = set(), 0
    for query_ids, rows, distances in KdTree(points, 8).leaves_within(
        centres, radii, np.arange(5)
    ):
        actual |= {(query_ids[a], rows[b]) for a, b in np.argwhere(distances <= 0.01)}
        n_visited += distances.size
    expected = np.argwhere(((centres[:, None] - points) ** 2).sum(axis=2) <= 0.01)
    assert actual == set(map(tuple, expected))
    assert n_visited < 0.05 * 5 * len(points)


@pytest.mark.parametrize("case", [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.99, 8, 20.090)])
def test_chi_square_quantiles_match_reference_values(case):
    assert chi_square_quantile(*case[:2]) == pytest.approx(case[2], abs=1e-3)

"""Tests for whitening against NumPy's eigendecomposition. All vectors are synthetic."""

from __future__ import annotations

import math
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from quotelens.functions.frames import create_literal_table
from quotelens.llm.spectral import eigen_decomposition, polar_factor
from quotelens.llm.whitening import (
    MAX_DIMENSIONS,
    fit_whitening,
    load_moments,
    measure,
    save_moments,
    whiten,
    fit_whitening_from_moments,
)
from tests.llm.corpora import collect_by_id, vectors, with_conflicting_columns

SPECTRA = {
    "even": np.linspace(-3, 5, 64),
    "graded": np.logspace(0, -14, 40),
    "clustered": np.repeat([2.0, 2 + 1e-13, 1.0, 0.0], 6),
    "level": np.full(5, 1e200),
    "single": np.array([7.0]),
}


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).normal(size=(30, 30)) * np.logspace(0, -6, 30)
    u, _, vt = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), u @ vt, atol=1e-8)


@pytest.mark.parametrize("is_diagonal", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigen_decomposition_is_accurate_to_double_precision(name, is_diagonal):
    spectrum, size = SPECTRA[name], len(SPECTRA[name])
    orthogonal = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size))).Q
    matrix = np.diag(spectrum) if is_diagonal else orthogonal * spectrum @ orthogonal.T
    eigenvalues, eigenvectors = eigen_decomposition(matrix)
    tolerance = 1e-13 * np.abs(spectrum).max()
    np.testing.assert_allclose(
        eigenvalues, np.sort(spectrum)[::-1], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(size), atol=1e-13)


def test_eigen_decomposition_handles_shifts_equal_to_eigenvalues():
    for int_matrix in np.random.default_rng(1).integers(-1, 2, (200, 4, 4)):
        matrix = (int_matrix + int_matrix.T).astype(float)
        eigenvalues, eigenvectors = eigen_decomposition(matrix)
        np.testing.assert_allclose(
            eigenvectors * eigenvalues @ eigenvectors.T, matrix, atol=1e-12
        )


def test_whitening_with_large_offset_matches_numpy(session):
    rng = np.random.default_rng(2)
    samples = np.rint(rng.normal(size=(1500, 12)) @ rng.normal(size=(12, 12)) * 8)
    rows = enumerate((samples + 1e13).tolist())
    df = create_literal_table(
        session, rows, "vec_id long, embedding array<double>"
    ).repartition(4)
    model = fit_whitening(df, n_components=5)
    whitened_df = whiten(df, model)

    variances, axes = (
        array[..., :-6:-1] for array in np.linalg.eigh(np.cov(samples.T, bias=True))
    )
    signs = np.sign((axes * model.components).sum(axis=0))
    expected = (samples - samples.mean(axis=0)) @ (axes * signs) / np.sqrt(variances)
    whitened = [row.whitened for row in sorted(whitened_df.collect())]
    np.testing.assert_allclose(whitened, expected, atol=1e-10)
    np.testing.assert_allclose(model.explained, variances / samples.var(axis=0).sum())
    assert measure(whitened_df, "whitened").identity_error() < 1e-12


def test_incremental_fit_from_saved_moments_matches_full_fit(session, tmp_path):
    rng = np.random.default_rng(3)
    samples = np.rint(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 8)
    samples[300:] += 20
    rows = enumerate((samples + 1e13).tolist())
    df = create_literal_table(session, rows, "vec_id long, embedding array<double>")
    save_moments(measure(df.filter("vec_id < 300")), session, str(tmp_path))
    merged = load_moments(session, str(tmp_path)).merge(
        measure(df.filter("vec_id >= 300"))
    )

    assert merged.n == len(samples)
    np.testing.assert_allclose(
        merged.covariance, np.cov(samples.T, bias=True), atol=1e-10
    )
    actual, expected = (
        [row.whitened for row in sorted(whiten(df, model).collect())]
        for model in (fit_whitening_from_moments(merged, 4), fit_whitening(df, 4))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_moments_merge_and_persistence_edge_cases(session, tmp_path):
    empty_moments, moments_1d, moments_2d = (
        measure(vectors(session, [(0, vector, None) for vector in embeddings]))
        for embeddings in ([], [[0.1], [0.7]], [[1.0, 2.0]])
    )
    assert (
        empty_moments.merge(moments_1d) is moments_1d.merge(empty_moments) is moments_1d
    )
    with pytest.raises(ValueError, match="lengths differ"):
        moments_1d.merge(moments_2d)

    for name, moments in {"nothing": empty_moments, "short": moments_1d}.items():
        path = f"{tmp_path}/{name}"
        with pytest.raises(FileNotFoundError):
            load_moments(session, path)
        save_moments(moments, session, path)
        with pytest.raises(AnalysisException, match="already exists"):
            save_moments(moments_2d, session, path)
        np.testing.assert_equal(astuple(load_moments(session, path)), astuple(moments))


def test_invalid_vectors_yield_null_and_zero_variance_components_are_dropped(session):
    valid = [[1.0, 5.0], [1.0, 5.0], [4.0, 5.0]]
    invalid = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 100_000,
    ]
    df = with_conflicting_columns(
        vectors(session, [(*row, None) for row in enumerate(valid + invalid)])
    )
    df = df.withColumnsRenamed({"word": "vector", "ids": "whitened"})
    model = fit_whitening(df)
    whitened_df = whiten(df, model)
    assert whitened_df.columns == df.columns
    assert (model.moments.n, model.explained.tolist()) == (3, [pytest.approx(1)])
    whitened = [
        row.whitened for _, row in sorted(collect_by_id(whitened_df, "vec_id").items())
    ]
    assert whitened == [pytest.approx([x / math.sqrt(2)]) for x in (-1, -1, 2)] + [
        None
    ] * len(invalid)


@pytest.mark.parametrize("n_copies", [0, 1, 7])
def test_fewer_than_two_distinct_vectors_yield_no_components(session, n_copies):
    df = vectors(session, [(None, [0.1, 0.7], None)] * n_copies)
    whitened_df = whiten(df, fit_whitening(df))
    assert [row.whitened for row in whitened_df.collect()] == [[]] * n_copies


def test_rejects_vectors_exceeding_broadcast_dimension_limit(session):
    with pytest.raises(ValueError, match=str(MAX_DIMENSIONS)):
        fit_whitening(vectors(session, [(0, [1.0] * (MAX_DIMENSIONS + 1), 0)]))

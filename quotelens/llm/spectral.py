"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``A - shift`` shares A's eigenvectors, with eigenvalue 1 above the
shift and -1 below it. This yields a projector onto an invariant subspace, which splits the problem
into two smaller ones. Only QR decompositions and matrix products are needed.
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = np.finfo(float).eps
_SHIFT_TRIALS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. ``sigma_min`` is a lower bound
    on the singular values and converges from machine epsilon to 1 in six iterations.
    """
    size = len(matrix)
    iterate = matrix / np.linalg.norm(matrix)
    sigma_min = _EPSILON
    while sigma_min < 1 - 4 * _EPSILON:
        a, b, c = _halley_weights(sigma_min)
        q = np.linalg.qr(np.vstack([math.sqrt(c) * iterate, np.eye(size)])).Q
        iterate = b / c * iterate + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        sigma_min *= (a + b * sigma_min**2) / (1 + c * sigma_min**2)
    return iterate


def eigen_decomposition(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and unit eigenvectors as columns.

    Signs are normalised so that each eigenvector's largest-magnitude entry is positive.
    """
    if not np.isfinite(matrix).all():
        raise ValueError("The matrix has entries that are not finite")
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    vectors = _invariant_basis(matrix / np.abs(matrix).max(), np.random.default_rng(0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _halley_weights(sigma_min: float) -> tuple[float, float, float]:
    sigma_sq = sigma_min**2
    gamma = math.cbrt(4 * (1 - sigma_sq) / sigma_sq**2)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(8 - 4 * gamma + 8 * (2 - sigma_sq) / (sigma_sq * root)) / 2
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _invariant_basis(block: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Compute a scaled matrix block's eigenvectors. Any basis is valid for equal eigenvalues."""
    identity = np.eye(len(block))
    centred = (block + block.T) / 2 - block.diagonal().mean() * identity
    centred -= centred.diagonal().mean() * identity
    if np.linalg.norm(centred) <= _EPSILON:
        return identity
    bases = _split(centred, rng)
    return np.hstack(
        [basis @ _invariant_basis(basis.T @ centred @ basis, rng) for basis in bases]
    )


def _split(
    centred: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return bases for a zero-trace block's invariant subspaces above and below a shift.

    The median of the diagonal usually bisects the spectrum. If it equals an eigenvalue or lies
    outside the spectrum, retry with random shifts from an interval guaranteed to lie within it.
    """
    size, norm = len(centred), np.linalg.norm(centred)
    identity = np.eye(size)
    fallback_shifts = rng.uniform(-norm / size, norm / size, _SHIFT_TRIALS)
    for shift in (np.median(centred.diagonal()), *fallback_shifts):
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        range_basis = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
        above, below = np.hsplit(
            np.linalg.qr(projector @ range_basis, mode="complete").Q, [rank]
        )
        if np.linalg.norm(below.T @ centred @ above) <= 16 * size * _EPSILON * norm:
            return above, below
    raise np.linalg.LinAlgError("No shift separates the spectrum")

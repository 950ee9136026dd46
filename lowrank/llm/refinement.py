"""Symmetric eigendecomposition, computed in single precision and refined to double (Ogita and Aishima, 2018, 2019).

For approximate eigenvectors X of A, let R = I - X^T X and S = X^T A X. To first order, the exact
eigenvectors are X(I + E), where E[i, j] = (S[i, j] + w[j] R[i, j]) / (w[j] - w[i]) for eigenvalues w.
Each iteration takes four matrix products and doubles the number of correct digits. The quotient is
unreliable when the gap between eigenvalues is comparable to the current error. Such a cluster is only
orthogonalized, then resolved by solving a small eigenproblem in its subspace, shifted so that the
relative gaps are large.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lowrank.errors import ConvergenceError

# Adjacent eigenvalues share a cluster unless their relative gap exceeds both CLUSTER_MARGIN times the
# error and MIN_GAP, which is large enough that (rounding error / gap)^2 is negligible.
CLUSTER_MARGIN = 20
MIN_GAP = 1e-7

# Approximate upper bound on the rounding error per column, relative to the largest eigenvalue.
ROUNDING_TOLERANCE = 4 * np.finfo(np.float64).eps

MAX_STEPS = 30


class Eigensystem(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and the relative error before each iteration."""

    values: np.ndarray
    vectors: np.ndarray
    errors: tuple[float, ...]


def refined_eigensystem(matrix: np.ndarray) -> Eigensystem:
    """Decompose a symmetric matrix. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace."""
    # Scaling by a power of two is exact, and brings any matrix within the range of single precision.
    exponent = np.frexp(np.abs(matrix).max())[1]
    scaled = np.ldexp(matrix, -exponent)
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    errors = []
    for _ in range(MAX_STEPS):
        vectors, error = refine(scaled, vectors)
        errors.append(error)
        if error <= ROUNDING_TOLERANCE * len(scaled):
            values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
            order = np.argsort(-values, kind="stable")
            return Eigensystem(
                np.ldexp(values[order], exponent), vectors[:, order], tuple(errors)
            )
    raise ConvergenceError(
        f"the eigenvectors still have an error of {errors[-1]:.1e} after {MAX_STEPS} steps"
    )


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Run one iteration and return the refined vectors and the input's deviation from orthonormal eigenvectors."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(residual))
    scale = np.abs(values).max() or 1.0
    error = float(
        np.linalg.norm(projected - np.diag(values)) / scale + np.linalg.norm(residual)
    )

    cluster_ids = _cluster_eigenvalues(
        values, max(CLUSTER_MARGIN * error, MIN_GAP) * scale
    )
    is_cross_cluster = cluster_ids != cluster_ids[:, None]
    correction = np.divide(
        projected + values * residual,
        values - values[:, None],
        out=residual / 2,
        where=is_cross_cluster,
    )
    refined = vectors + vectors @ correction
    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        in_cluster = cluster_ids == cluster_id
        refined[:, in_cluster] = _separated(
            matrix, refined[:, in_cluster], values[in_cluster].mean()
        )
    return refined, error


def _cluster_eigenvalues(values: np.ndarray, gap_threshold: float) -> np.ndarray:
    """Assign a cluster id to each eigenvalue, splitting the sorted values at gaps above ``gap_threshold``."""
    sorted_values = np.sort(values)
    return np.searchsorted(
        sorted_values[1:][np.diff(sorted_values) > gap_threshold], values, side="right"
    )


def _separated(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Return the eigenvectors within the span of a cluster's ``basis``, using a shifted Rayleigh-Ritz step."""
    return (
        basis @ np.linalg.eigh(basis.T @ (matrix @ basis - shift * basis)).eigenvectors
    )

"""Principal axes: the fitted subspace in an orthonormal, ordered and sign-normalised basis."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

import numpy as np

from lowrank.errors import ConvergenceError, DimensionError, RankError
from lowrank.linalg.moments import Moments, Sweepable

log = logging.getLogger(__name__)

# A direction counts towards the rank only if its variance exceeds this threshold.
VARIANCE_FLOOR = 1e-9

# `leading_axes` truncates its Krylov basis once it reaches this many blocks.
MAX_KRYLOV_BLOCKS = 8


@dataclass(frozen=True)
class Axes:
    """Unit eigenvectors of the covariance, one per column of ``vectors``, sorted by descending variance."""

    n_rows: int
    mean: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def rank(self) -> int:
        """The number of axes with variance above ``VARIANCE_FLOOR``."""
        return int((self.variances > VARIANCE_FLOOR).sum())

    def first(self, count: int) -> Axes:
        return replace(
            self, vectors=self.vectors[:, :count], variances=self.variances[:count]
        )

    def heaviest_features(self, count: int) -> np.ndarray:
        """Return the top ``count`` feature indices by absolute loading, one row per axis, lower index first on ties."""
        return np.argsort(-_rounded_magnitudes(self.vectors.T), axis=1, kind="stable")[
            :, :count
        ]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.vectors

    def residuals(self, rows: np.ndarray) -> np.ndarray:
        """Return each centred row minus its orthogonal projection onto the axes."""
        deviations = rows - self.mean
        deviations -= deviations @ self.vectors @ self.vectors.T
        return deviations

    def sq_residuals(self, rows: np.ndarray) -> np.ndarray:
        return squared_norms(self.residuals(rows))

    def mean_sq_residual(self, moments: Moments) -> float:
        """Return the mean of ``sq_residuals`` over the rows that ``moments`` summarises."""
        covariance = moments.covariance
        residual_variance = np.trace(covariance) - np.sum(
            self.vectors * (covariance @ self.vectors)
        )
        return float(
            max(residual_variance, 0.0) + self.sq_residuals(moments.mean[None])[0]
        )

    def agreement(self, other: Axes) -> float:
        """Return the mean squared cosine between two subspaces: 1 if equal, 0 if orthogonal."""
        return float(
            np.sum((self.vectors.T @ other.vectors) ** 2) / self.vectors.shape[1]
        )


def squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip signs so that each column's largest-magnitude entry (the first on ties) is positive."""
    pivots = vectors[
        _rounded_magnitudes(vectors).argmax(axis=0), np.arange(vectors.shape[1])
    ]
    return vectors * np.where(pivots < 0, -1.0, 1.0) + 0.0


def all_axes(moments: Moments) -> Axes:
    """Return all eigenvectors of the covariance, including those with zero variance."""
    covariance = moments.covariance
    variances, vectors = _eigh_descending(covariance)
    return Axes(
        moments.n_rows,
        moments.mean,
        fix_signs(vectors),
        variances,
        float(np.trace(covariance)),
    )


def principal_axes(moments: Moments, count: int) -> Axes:
    """Return the ``count`` leading axes, raising ``RankError`` if they leave no residual variance."""
    axes = all_axes(moments)
    if axes.rank <= count:
        raise RankError(
            f"{count} axes and a residual need {count + 1} varying directions, found {axes.rank}"
        )
    return axes.first(count)


def kept_share(matrix: Sweepable, directions: np.ndarray) -> float:
    """Return the explained variance ratio of the subspace spanned by the columns of ``directions``."""
    basis = np.linalg.qr(directions).Q
    sweep = matrix.sweep(basis)
    return float(np.sum(basis * sweep.product) / sweep.sum_sq) if sweep.sum_sq else 1.0


def leading_axes(
    matrix: Sweepable,
    count: int,
    tol: float = 1e-10,
    oversample: int = 16,
    max_passes: int = 200,
    seed: int = 42,
) -> Axes:
    """Compute the leading axes by block Krylov iteration, for a matrix too wide to form its covariance.

    Each pass multiplies the scatter matrix by ``count + oversample`` new directions, and the best
    axes in the accumulated subspace are extracted from those products alone. This takes far fewer
    passes than power iteration (Musco and Musco, 2015). Iteration stops when the eigenvector residual
    norm of every axis is at most ``tol`` times its variance. Regardless of ``tol``, the axes are
    orthonormal and each variance is the exact variance of the rows along its axis.
    """
    if not 1 <= count <= matrix.width:
        raise DimensionError(f"cannot take {count} axes from {matrix.width} columns")
    block_size = min(count + oversample, matrix.width)
    basis = products = np.empty((matrix.width, 0))
    probe = _orthonormalize_against(
        np.random.default_rng(seed).standard_normal((matrix.width, block_size)), basis
    )
    for n_passes in range(1, max_passes + 1):
        sweep = matrix.sweep(probe)
        basis = np.hstack([basis, probe])
        products = np.hstack([products, sweep.product])
        eigenvalues, rotation = _eigh_descending(basis.T @ products)
        vectors = basis @ rotation[:, :block_size]
        residuals = (
            products @ rotation[:, :block_size] - vectors * eigenvalues[:block_size]
        )
        thresholds = tol * eigenvalues[:count] + 1e-13 * eigenvalues[0]
        if basis.shape[1] == matrix.width or np.all(
            np.linalg.norm(residuals[:, :count], axis=0) <= thresholds
        ):
            log.info("%d axes found in %d passes", count, n_passes)
            divisor = max(sweep.n_rows, 1)
            vectors = fix_signs(vectors[:, :count])
            return Axes(
                sweep.n_rows,
                sweep.mean,
                vectors,
                eigenvalues[:count] / divisor,
                sweep.sum_sq / divisor,
            )
        if basis.shape[1] >= MAX_KRYLOV_BLOCKS * block_size:
            top_eigenvectors = rotation[:, : 3 * block_size]
            basis = basis @ top_eigenvectors
            products = products @ top_eigenvectors
        probe = _orthonormalize_against(residuals, basis)
    raise ConvergenceError(
        f"{count} axes did not reach a tolerance of {tol} in {max_passes} passes"
    )


def _rounded_magnitudes(vectors: np.ndarray) -> np.ndarray:
    """Return the absolute entries of unit vectors, rounded so that floating-point error does not break ties."""
    return np.abs(vectors).round(9)


def _eigh_descending(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh((symmetric + symmetric.T) / 2)
    return np.maximum(eigenvalues[::-1], 0.0), eigenvectors[:, ::-1]


def _orthonormalize_against(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``candidates`` against ``basis``, dropping linearly dependent directions.

    Runs twice for numerical stability.
    """
    norms = np.linalg.norm(candidates, axis=0)
    directions = candidates[:, norms > 0] / norms[norms > 0]
    for _ in range(2):
        directions = directions - basis @ (basis.T @ directions)
        eigenvalues, rotation = _eigh_descending(directions.T @ directions)
        is_independent = eigenvalues > 1e-12
        directions = directions @ (
            rotation[:, is_independent] / np.sqrt(eigenvalues[is_independent])
        )
    return directions

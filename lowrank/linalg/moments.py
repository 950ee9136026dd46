"""Mergeable summary statistics of a centred matrix Z.

Each batch is centred on its own mean, and batches are merged with the pairwise update of Chan,
Golub and LeVeque (1983). This needs only one pass and avoids precision loss from large column offsets.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

# Assumed relative rounding error of a long, externally computed sum of products.
SUM_ROUNDING_TOLERANCE = 1e-12

# Minimum probe residual outside the cached span that triggers a new pass, and the size limit of the cached basis.
NEW_DIRECTION_TOLERANCE = 1e-13
MAX_CACHED_CELLS = 1 << 23


def centre_rows(
    rows: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column means and the centred rows.

    Shifting by the first row ensures that a constant column centres to exactly zero.
    """
    deviations = np.subtract(rows, rows[0], dtype=np.float64)
    shift = (
        deviations.mean(axis=0)
        if weights is None
        else weights @ deviations / weights.sum()
    )
    deviations -= shift
    return rows[0] + shift, deviations


@dataclass(frozen=True)
class Sweep:
    """Result of one pass: the diagonal of Z^T Z and its product with a probe matrix, without forming Z^T Z."""

    n_rows: int
    mean: np.ndarray
    squares: np.ndarray
    product: np.ndarray

    @property
    def sum_sq(self) -> float:
        """The squared Frobenius norm of Z."""
        return float(self.squares.sum())

    def merge(self, other: Sweep, probe: np.ndarray) -> Sweep:
        return self.merge_by(other, (other.mean - self.mean) @ probe)

    def merge_by(self, other: Sweep, projected_delta: np.ndarray) -> Sweep:
        """Merge two sweeps using a precomputed ``(other.mean - self.mean) @ probe``."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        weighted_delta = delta * (self.n_rows * other.n_rows / n_rows)
        return Sweep(
            n_rows,
            self.mean + delta * (other.n_rows / n_rows),
            self.squares + other.squares + weighted_delta * delta,
            self.product + other.product + np.outer(weighted_delta, projected_delta),
        )


class Sweepable(Protocol):
    """Solver interface to a dense, sparse or already summarised matrix."""

    width: int

    def sweep(self, probe: np.ndarray) -> Sweep:
        """Multiply the scatter matrix Z^T Z by ``probe``, which has one row per feature."""


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a fit: total weight, column means and scatter matrix Z^T Z."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, weights: np.ndarray | None = None) -> Moments:
        mean, deviations = centre_rows(rows, weights)
        if weights is None:
            return cls(len(rows), mean, deviations.T @ deviations)
        deviations *= np.sqrt(weights)[:, None]
        return cls(float(weights.sum()), mean, deviations.T @ deviations)

    @classmethod
    def from_sums(
        cls, n_rows: int, totals: np.ndarray, products: np.ndarray
    ) -> Moments:
        """Compute moments from pre-aggregated column sums and sums of products.

        Rounding error in the sums remains after centring. Columns and directions whose variance is
        within that error are set to exactly zero, so that they do not count towards the rank.
        """
        scatter = (products + products.T) / 2 - np.outer(totals, totals) / n_rows
        magnitudes = np.abs(np.diag(products))
        is_varying = np.abs(np.diag(scatter)) > SUM_ROUNDING_TOLERANCE * magnitudes
        scatter *= np.outer(is_varying, is_varying)
        scales = _column_scales(magnitudes, 1)[:, None]
        eigenvalues, directions = np.linalg.eigh(scatter / scales / scales.T)
        is_significant = np.abs(eigenvalues) > SUM_ROUNDING_TOLERANCE
        if is_significant.sum() < is_varying.sum():
            directions = directions[:, is_significant] * scales * is_varying[:, None]
            scatter = directions * eigenvalues[is_significant] @ directions.T
        return cls(n_rows, totals / n_rows, scatter)

    @property
    def width(self) -> int:
        return len(self.mean)

    @property
    def n_rows(self) -> int:
        return round(self.weight)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance (no Bessel correction)."""
        return self.scatter / self.weight

    @property
    def scale(self) -> np.ndarray:
        """The standard deviation of each column, or 1 for constant columns."""
        return _column_scales(np.diag(self.scatter), self.weight)

    def merge(self, other: Moments) -> Moments:
        weight = self.weight + other.weight
        delta = other.mean - self.mean
        other_fraction = other.weight / weight
        between_scatter = np.outer(delta, delta) * (self.weight * other_fraction)
        return Moments(
            weight,
            self.mean + delta * other_fraction,
            self.scatter + other.scatter + between_scatter,
        )

    def divided_by(self, scale: np.ndarray) -> Moments:
        """Return the moments after dividing each column by its entry in ``scale``."""
        return Moments(
            self.weight, self.mean / scale, self.scatter / np.outer(scale, scale)
        )

    def mapped(self, matrix: np.ndarray, origin: np.ndarray) -> Moments:
        """Return the moments of ``(row - origin) @ matrix``."""
        return Moments(
            self.weight, (self.mean - origin) @ matrix, matrix.T @ self.scatter @ matrix
        )

    def sweep(self, probe: np.ndarray) -> Sweep:
        return Sweep(
            self.n_rows, self.mean, np.diag(self.scatter), self.scatter @ probe
        )


class StandardizedMatrix:
    """Matrix wrapper that divides each column by its ``scale``: its standard deviation, or 1 if constant.

    Scaling is applied to the probe and the aggregates, which avoids rescaling the rows.
    """

    def __init__(self, matrix: Sweepable):
        stats = matrix.sweep(np.empty((matrix.width, 0)))
        self._matrix, self.width = matrix, matrix.width
        self.original_mean = stats.mean
        self.scale = _column_scales(stats.squares, max(stats.n_rows, 1))

    def sweep(self, probe: np.ndarray) -> Sweep:
        scale = self.scale
        raw = self._matrix.sweep(probe / scale[:, None])
        return Sweep(
            raw.n_rows,
            raw.mean / scale,
            raw.squares / scale**2,
            raw.product / scale[:, None],
        )


class CachedSweepMatrix:
    """Matrix wrapper that caches sweeps and computes only the directions outside the cached span.

    In a long fit, new probes soon lie within the span of earlier ones, up to rounding error.
    Later iterations then need no pass over the data.
    """

    def __init__(self, matrix: Sweepable):
        self._matrix, self.width = matrix, matrix.width
        self._basis = self._image = np.empty((matrix.width, 0))
        self._last: Sweep | None = None

    def sweep(self, probe: np.ndarray) -> Sweep:
        if self._basis.size > MAX_CACHED_CELLS:
            self._basis = self._image = np.empty((self.width, 0))
        directions, singular_values, _ = np.linalg.svd(
            self._outside(np.linalg.qr(probe).Q), full_matrices=False
        )
        new_basis = np.linalg.qr(
            self._outside(directions[:, singular_values > NEW_DIRECTION_TOLERANCE])
        ).Q
        if new_basis.size or self._last is None:
            self._last = self._matrix.sweep(new_basis)
            self._basis, self._image = np.hstack([self._basis, new_basis]), np.hstack(
                [self._image, self._last.product]
            )
        return replace(self._last, product=self._image @ (self._basis.T @ probe))

    def _outside(self, directions: np.ndarray) -> np.ndarray:
        return directions - self._basis @ (self._basis.T @ directions)


def _column_scales(squares: np.ndarray, weight: float) -> np.ndarray:
    return np.where(squares > 0, np.sqrt(squares / weight), 1.0)


def merge_optional(left, right):
    """Merge two summaries, either of which may be ``None`` for empty input."""
    return left.merge(right) if left and right else left or right

"""A mergeable sketch of a wide centred matrix: Frequent Directions (Ghashami et al., 2016)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from lowrank.linalg.axes import Axes, fix_signs
from lowrank.linalg.moments import centre_rows


def sketch_size(n_components: int, epsilon: float) -> int:
    """Return the sketch size that bounds the rank-``n_components`` residual by ``1 + epsilon`` times the optimum."""
    return n_components + math.ceil(n_components / epsilon)


@dataclass(frozen=True)
class Sketch:
    """Exact count, mean and sum of squares, plus a small matrix whose scatter approximates Z^T Z.

    The error bound holds for any partitioning of the rows and any merge order.
    """

    size: int
    n_rows: int
    mean: np.ndarray
    sum_sq: float
    directions: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, size: int) -> Sketch:
        mean, deviations = centre_rows(rows)
        return cls(
            size,
            len(rows),
            mean,
            float(np.vdot(deviations, deviations)),
            _shrink(deviations, size),
        )

    def merge(self, other: Sketch) -> Sketch:
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        mean_correction = delta * math.sqrt(self.n_rows * other.n_rows / n_rows)
        return Sketch(
            self.size,
            n_rows,
            self.mean + delta * (other.n_rows / n_rows),
            self.sum_sq + other.sum_sq + float(mean_correction @ mean_correction),
            _shrink(
                np.vstack([self.directions, other.directions, mean_correction]),
                self.size,
            ),
        )

    def axes(self, count: int) -> Axes:
        """Return approximate principal axes. Their variances are lower bounds on the true variances."""
        padded = np.vstack([self.directions, np.zeros((count, len(self.mean)))])
        vectors, singular_values, _ = np.linalg.svd(padded.T, full_matrices=False)
        variances = singular_values[:count] ** 2 / self.n_rows
        return Axes(
            self.n_rows,
            self.mean,
            fix_signs(vectors[:, :count]),
            variances,
            self.sum_sq / self.n_rows,
        )


def _shrink(rows: np.ndarray, size: int) -> np.ndarray:
    """Reduce to at most ``size`` rows by soft-thresholding the squared singular values."""
    if len(rows) <= size:
        return rows
    if len(rows) > rows.shape[1]:
        return _shrink(np.linalg.qr(rows, mode="r"), size)
    eigvals, eigvecs = np.linalg.eigh(rows @ rows.T)
    threshold = max(eigvals[-size - 1], 0.0)
    mask = eigvals > threshold
    return (
        (eigvecs[:, mask] * np.sqrt(1 - threshold / eigvals[mask])).T @ rows
        if mask.any()
        else 0 * rows[:1]
    )

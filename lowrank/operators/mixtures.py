"""Mixtures of probabilistic PCA models (Tipping and Bishop, 1999), for data near several subspaces.

Each EM pass weights the rows by their responsibilities, then refits each component in closed form.
EM is sensitive to initialisation, so several runs share the first passes and only the best continues.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lowrank.errors import DimensionError
from lowrank.functions.kernels import apply_batched
from lowrank.linalg.axes import VARIANCE_FLOOR, Axes, all_axes
from lowrank.linalg.gaussian import Mixture, closest_model
from lowrank.linalg.moments import Moments, merge_optional
from lowrank.operators.clustering import RowTransform, nearest, build_micro_clusters
from lowrank.operators.matrix import RowMatrix, dense_matrix, moments_of
from lowrank.operators.rows import expand_struct
from lowrank.session import cached

log = logging.getLogger(__name__)

# Minimum component noise variance, as a fraction of the mean column variance. Without this floor,
# a component could collapse onto duplicate rows and make the likelihood infinite.
MIN_NOISE_RATIO = 1e-4

# Number of passes before pruning to the best run, and window size for the convergence check.
TRIAL_PASSES = 12
PROGRESS_PASSES = 5

# Maps a batch of rows to their responsibilities and log densities.
ResponsibilityFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class MixtureFit(NamedTuple):
    mixture: Mixture
    log_likelihood: float
    passes: int
    converged: bool


@dataclass(frozen=True)
class _ComponentStats:
    """Responsibility-weighted moments for each component, and the rows' total log density."""

    components: tuple[Moments | None, ...]
    log_density: float

    @classmethod
    def of(
        cls, rows: np.ndarray, responsibilities: np.ndarray, log_density: np.ndarray
    ) -> _ComponentStats:
        moments = (
            Moments.of(rows, weights) if weights.sum() > 1e-12 else None
            for weights in responsibilities.T
        )
        return cls(tuple(moments), float(np.sum(log_density)))

    def merge(self, other: _ComponentStats) -> _ComponentStats:
        components = tuple(map(merge_optional, self.components, other.components))
        return _ComponentStats(components, self.log_density + other.log_density)


class _EMRun:
    """Expectation-maximisation with momentum, from a single initialisation.

    Standard EM can take hundreds of passes when components overlap. To speed it up, each update is
    extrapolated along the last step, and the extrapolation is reverted if the likelihood decreases.
    """

    def __init__(self, responsibility_fn: ResponsibilityFn, dim: int, min_noise: float):
        self.claim = responsibility_fn
        self._dim = dim
        self._min_noise = min_noise
        self.best: Mixture | None = None
        self.scores = [-np.inf]
        self._trying: Mixture | None = None
        self._moments: list[Moments] = []
        self._streak = 0

    def take(self, stats: _ComponentStats) -> None:
        active_moments = [moments for moments in stats.components if moments]
        log_likelihood = stats.log_density / sum(
            moments.weight for moments in active_moments
        )
        if log_likelihood < self.scores[-1] and self._streak:
            next_moments, self._streak = self._moments, 0
        else:
            self._streak = (
                self._streak + 1 if len(active_moments) == len(self._moments) else 0
            )
            extrapolate = partial(_apply_momentum, self._streak / (self._streak + 3))
            next_moments = (
                list(map(extrapolate, self._moments, active_moments))
                if self._streak
                else active_moments
            )
            self._moments, self.best = active_moments, self._trying
            self.scores.append(log_likelihood)
        weights = np.array([moments.weight for moments in next_moments])
        models = tuple(
            closest_model(moments, self._dim, self._min_noise)
            for moments in next_moments
        )
        self._trying = Mixture(weights / weights.sum(), models)
        self.claim = self._trying.memberships

    def has_settled(self, tol: float) -> bool:
        recent_scores = self.scores[-PROGRESS_PASSES - 1 :]
        return recent_scores[-1] < recent_scores[0] + PROGRESS_PASSES * tol


def _apply_momentum(push: float, old: Moments, new: Moments) -> Moments:
    weight = new.weight * (new.weight / old.weight) ** push
    covariance = new.covariance + push * (new.covariance - old.covariance)
    return Moments(weight, new.mean + push * (new.mean - old.mean), weight * covariance)


def fit_mixture(
    df: DataFrame,
    id_column: str,
    width: int,
    k: int,
    dim: int = 3,
    column: str = "features",
    restarts: int = 2,
    tol: float = 1e-6,
    max_passes: int = 300,
    seed: int = 42,
) -> MixtureFit:
    """Fit up to ``k`` mixture components, until the mean log-likelihood improves by less than ``tol`` per pass.

    If ``max_passes`` is reached first, logs a warning and returns a fit with ``converged=False``.
    """
    if not 1 <= dim < width:
        raise DimensionError(f"dim must lie between 1 and {width - 1}, not {dim}")
    with cached(df.select(id_column, column)) as rows:
        moments = moments_of(rows, column, width)
        matrix = dense_matrix(rows, column, width)
        min_noise = max(
            MIN_NOISE_RATIO * float(np.trace(moments.covariance)) / width,
            VARIANCE_FLOOR,
        )
        runs = []
        for view in _init_transforms(all_axes(moments).first(dim)):
            inits = build_micro_clusters(
                rows, id_column, column, width, k, seed, view
            ).best_centres(k, restarts, seed)
            runs += [
                _EMRun(partial(_assign_to_nearest, view, centres), dim, min_noise)
                for centres in inits
            ]
        _step_em_runs(matrix, runs, k)
        for n_passes in range(1, max_passes + 1):
            _step_em_runs(matrix, runs, k)
            best_run = max(runs, key=lambda run: run.scores[-1])
            log.info("pass %d: average log density %r", n_passes, best_run.scores[-1])
            runs = [best_run] if n_passes >= TRIAL_PASSES else runs
            if all(run.has_settled(tol) for run in runs):
                return MixtureFit(best_run.best, best_run.scores[-1], n_passes, True)
    log.warning("the mixture has not settled after %d passes", max_passes)
    return MixtureFit(best_run.best, best_run.scores[-1], max_passes, False)


def _init_transforms(axes: Axes) -> tuple[RowTransform, RowTransform]:
    """Return transforms for initial clustering by position and by distance from the global PCA subspace.

    The second separates subspaces that intersect or differ only in their noise variance.
    """
    return (
        lambda rows: rows - axes.mean,
        lambda rows: np.log(axes.sq_residuals(rows) + VARIANCE_FLOOR)[:, None],
    )


def _assign_to_nearest(
    view: RowTransform, centres: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.eye(len(centres))[nearest(view(rows), centres)], np.full(
        len(rows), -np.inf
    )


def _step_em_runs(matrix: RowMatrix, runs: Sequence[_EMRun], k: int) -> None:
    """Advance every EM run by one iteration in a single pass over the data."""
    responsibility_fns = [run.claim for run in runs]
    stats_per_run = matrix.fold(
        lambda block: [
            _ComponentStats.of(block.rows, *fn(block.rows)) for fn in responsibility_fns
        ],
        lambda left, right: list(map(_ComponentStats.merge, left, right)),
        state_bytes=8 * len(responsibility_fns) * k * matrix.width**2,
    )
    for run, stats in zip(runs, stats_per_run):
        run.take(stats)


def with_memberships(
    df: DataFrame, mixture: Mixture, column: str = "features"
) -> DataFrame:
    """Add the most probable ``component``, all ``memberships`` and the row's ``log_likelihood``."""

    def score_batch(rows: np.ndarray) -> dict[str, np.ndarray]:
        probs, log_density = mixture.memberships(rows)
        return {
            "component": np.int32(probs.argmax(axis=1)),
            "memberships": probs,
            "log_likelihood": log_density,
        }

    return_schema = "component int, memberships array<double>, log_likelihood double"
    return expand_struct(df, apply_batched(score_batch, return_schema, column))

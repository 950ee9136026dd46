"""The probabilistic PCA model, its initialisation and the fit settings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np

from lowrank.errors import DimensionError


@dataclass(frozen=True)
class FitSettings:
    """Settings for expectation-maximisation.

    A fit stops once the components (in Frobenius norm) and the noise variance both change by less
    than ``tol``, or after ``max_iter`` steps. ``posterior`` controls how often the covariance of the
    latent scores is added to their second moment: ``"once"`` per step, or ``"per_row"`` for the
    maximum-likelihood model of Tipping and Bishop (1999). Both find the same subspace; they differ
    in the scale of the components and in the noise variance.
    """

    dim: int = 3
    max_iter: int = 100
    tol: float = 1e-4
    seed: int = 42
    posterior: Literal["once", "per_row"] = "once"

    def __post_init__(self) -> None:
        if self.dim < 1:
            raise DimensionError(f"dim must be at least 1, not {self.dim}")
        if self.posterior not in ("once", "per_row"):
            raise ValueError(
                f"posterior must be 'once' or 'per_row', not {self.posterior!r}"
            )


class Step(NamedTuple):
    """Convergence metrics for one EM step."""

    iteration: int
    noise_variance: float
    delta_c: float
    delta_noise: float
    converged: bool


@dataclass(frozen=True)
class Model:
    """A probabilistic PCA model of rows as ``mean + x @ components.T`` plus isotropic noise.

    ``components`` has one row per feature and is stored as fitted, without rescaling, sorting or
    sign normalisation. A newly initialised model has no mean and no history.
    """

    components: np.ndarray
    noise_variance: float
    mean: np.ndarray | None = None
    n_rows: int = 0
    history: tuple[Step, ...] = ()

    @classmethod
    def seeded(cls, width: int, dim: int, seed: int) -> Model:
        """Initialise from standard normal draws: the components in row-major order, then the noise variance.

        The noise variance may be negative. It is kept as drawn, so that a seed identifies one fit.
        """
        draws = np.random.RandomState(seed).standard_normal(width * dim + 1)
        return cls(draws[:-1].reshape(width, dim), float(draws[-1]))

    @classmethod
    def patterned(cls, width: int, dim: int = 2) -> Model:
        """Initialise from a fixed formula whose values are exact in binary and easy to reproduce in other tools."""
        pattern = 7 * np.outer(np.arange(width) + 1, np.arange(dim) + 2) % 11
        return cls((pattern - 5) / 4 + np.eye(width, dim), 1.0)

    @classmethod
    def from_record(cls, record: dict) -> Model:
        history = tuple(Step(**step) for step in record["history"])
        return cls(
            record["components"],
            record["noise_variance"],
            record["means"],
            record["n_rows"],
            history,
        )

    def to_record(self) -> dict:
        """Return the model as a dict keyed by the column names of a model table."""
        return {
            "means": self.mean,
            "components": self.components,
            "noise_variance": self.noise_variance,
            "n_rows": self.n_rows,
            "history": [step._asdict() for step in self.history],
        }

    @property
    def width(self) -> int:
        return self.components.shape[0]

    @property
    def dim(self) -> int:
        return self.components.shape[1]

    @property
    def iterations(self) -> int:
        return len(self.history)

    @property
    def converged(self) -> bool:
        return bool(self.history) and self.history[-1].converged

    @property
    def last_step(self) -> Step:
        return (
            self.history[-1]
            if self.history
            else Step(0, self.noise_variance, np.inf, np.inf, False)
        )

    @property
    def is_finite(self) -> bool:
        return bool(
            np.isfinite(self.components).all() and np.isfinite(self.noise_variance)
        )

    @property
    def latent_map(self) -> np.ndarray:
        """P = C(CᵀC + sI)⁻¹, which maps a centred row to the posterior mean of its scores."""
        return self.components @ regularized_inverse(
            self.components, self.noise_variance
        )


def regularized_inverse(
    components: np.ndarray, noise: float | np.ndarray
) -> np.ndarray:
    """Compute (CᵀC + sI)⁻¹ for one model, or for a batch of models with one noise variance each."""
    ridge = np.multiply.outer(noise, np.eye(components.shape[-1]))
    return np.linalg.inv(components.mT @ components + ridge)

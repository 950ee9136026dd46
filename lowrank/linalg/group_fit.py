"""Per-group fitting: failure reasons and a fit state that advances one sweep at a time."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from lowrank.errors import RankError
from lowrank.linalg.axes import VARIANCE_FLOOR
from lowrank.linalg.em import m_step
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Sweep

# Reasons a group cannot be fitted: its squared values overflow, its rank is too low, or an EM step fails numerically.
OVERFLOW = "overflow"
TOO_LITTLE_VARIATION = "too_little_variation"
SINGULAR = "singular"

# Number of extra random directions used to estimate the rank of a wide group.
OVERSAMPLE = 8


def covariance_error_reason(covariance: np.ndarray, dim: int) -> str | None:
    """Return the reason that rows with this covariance cannot be fitted, or ``None`` if they can.

    The covariance may be the full matrix or its projection onto the leading directions.
    """
    if not np.isfinite(covariance).all():
        return OVERFLOW
    return (
        TOO_LITTLE_VARIATION
        if (np.linalg.eigvalsh(covariance) > VARIANCE_FLOOR).sum() <= dim
        else None
    )


@dataclass(frozen=True)
class PendingFit:
    """The state of a fit that advances one sweep at a time, so that many fits can share one table scan.

    ``probe`` is the input to the next sweep, or ``None`` once the fit has finished. The first two sweeps
    estimate the leading directions and the covariance along them; each later sweep is one EM step.
    """

    model: Model
    probe: np.ndarray | None
    sweeps: int = 0
    fault: str | None = None

    @classmethod
    def starting_at(cls, initial: Model) -> PendingFit:
        shape = initial.width, min(initial.dim + 1 + OVERSAMPLE, initial.width)
        return cls(initial, np.random.default_rng(0).standard_normal(shape))

    def after(self, sweep: Sweep, settings: FitSettings) -> PendingFit:
        model = replace(self.model, mean=sweep.mean, n_rows=sweep.n_rows)
        if not np.isfinite(sweep.product).all() or not np.isfinite(sweep.sum_sq):
            return PendingFit(model, None, fault=OVERFLOW)
        if self.sweeps == 0:
            return PendingFit(model, np.linalg.qr(sweep.product).Q, 1)
        if self.sweeps == 1 and (
            reason := covariance_error_reason(
                self.probe.T @ sweep.product / sweep.n_rows, model.dim
            )
        ):
            return PendingFit(model, None, fault=reason)
        try:
            model = m_step(model, sweep, settings) if self.sweeps > 1 else model
            probe = (
                None
                if model.converged or model.iterations >= settings.max_iter
                else model.latent_map
            )
        except (RankError, np.linalg.LinAlgError):
            return PendingFit(model, None, fault=SINGULAR)
        return (
            PendingFit(model, probe, self.sweeps + 1)
            if model.is_finite
            else PendingFit(model, None, fault=SINGULAR)
        )

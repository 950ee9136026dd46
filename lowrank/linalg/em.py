"""Expectation-maximisation for probabilistic PCA.

With P the latent map, a step needs only A = ZᵀZ·P from the data: the Gram matrix of the scores is
PᵀA, and the variation explained by the new components C′ is tr(C′ᵀA). Each step therefore takes one
sweep (a pass over the data), and once the scatter matrix is known the fit needs no further passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np

from lowrank.errors import DimensionError, RankError, TooFewRowsError
from lowrank.linalg.model import FitSettings, Model, Step, regularized_inverse
from lowrank.linalg.moments import Moments, Sweep, Sweepable

log = logging.getLogger(__name__)

# Singular values below this fraction of the largest are treated as rounding error.
RANK_TOLERANCE = 1e-12


def fit_matrix(
    matrix: Sweepable, settings: FitSettings, initial: Model | None = None
) -> Model:
    """Fit a new model, starting from the components and noise variance of ``initial`` or from seeded random values."""
    initial = initial or Model.seeded(matrix.width, settings.dim, settings.seed)
    model = Model(initial.components, initial.noise_variance)
    for updated_model in iterate(matrix, settings, model):
        model = updated_model
    if model.mean is None:
        sweep = matrix.sweep(model.components)
        model = replace(model, mean=sweep.mean, n_rows=sweep.n_rows)
    return model


def iterate(matrix: Sweepable, settings: FitSettings, model: Model) -> Iterator[Model]:
    """Yield the model after each EM step. Steps already in its history count towards ``max_iter``."""
    if settings.dim > matrix.width:
        raise DimensionError(
            f"dim {settings.dim} exceeds the {matrix.width} columns of the matrix"
        )
    if model.components.shape != (matrix.width, settings.dim):
        raise DimensionError(
            f"the start is {model.width}×{model.dim}, not {matrix.width}×{settings.dim}"
        )
    while not model.converged and model.iterations < settings.max_iter:
        sweep = _e_step(matrix, model)
        if not model.history:
            _require_rank(matrix, sweep, model.dim)
        model = m_step(model, sweep, settings)
        log.info("step %d: noise variance %r", model.iterations, model.noise_variance)
        yield model


def step(
    matrix: Sweepable, model: Model, settings: FitSettings = FitSettings()
) -> Model:
    """Run exactly one EM step, regardless of the model's history."""
    return m_step(model, _e_step(matrix, model), settings)


def fit_many(
    groups: Sequence[Moments], initial: Sequence[Model], settings: FitSettings
) -> list[tuple[Model, Step] | None]:
    """Fit a batch of groups with the same shape, and return each group's model and last step.

    Each step is vectorised into a few NumPy calls, regardless of the number of groups. A group is no
    longer updated once it converges, so its result is the same as if it were fitted alone. The result
    is ``None`` if a step is singular or overflows. NumPy does not report which matrix in a batch was
    singular, so the batch is bisected until the failing group is isolated.
    """
    try:
        with np.errstate(all="ignore"):
            return [
                (model, last) if model.is_finite else None
                for model, last in _fit_stack(groups, initial, settings)
            ]
    except np.linalg.LinAlgError:
        if len(groups) == 1:
            return [None]
        mid = len(groups) // 2
        return fit_many(groups[:mid], initial[:mid], settings) + fit_many(
            groups[mid:], initial[mid:], settings
        )


def _fit_stack(
    groups: Sequence[Moments], initial: Sequence[Model], settings: FitSettings
) -> list[tuple[Model, Step]]:
    components = np.stack([model.components for model in initial])
    noise = np.array([model.noise_variance for model in initial])
    scatter = np.stack([group.scatter for group in groups])
    n_rows = np.array([group.weight for group in groups], dtype=float)
    sum_sq = np.trace(scatter, axis1=1, axis2=2)
    iterations = np.zeros(len(groups), dtype=int)
    delta_c, delta_noise = np.full((2, len(groups)), np.inf)
    active = np.arange(len(groups))
    for _ in range(settings.max_iter):
        old_c = components[active]
        old_noise = noise[active]
        product = scatter[active] @ (old_c @ regularized_inverse(old_c, old_noise))
        new_c, new_noise = _update_parameters(
            old_c, old_noise, product, n_rows[active], sum_sq[active], settings
        )
        components[active], noise[active] = new_c, new_noise
        delta_c[active] = np.linalg.norm(new_c - old_c, axis=(1, 2))
        delta_noise[active] = np.abs(new_noise - old_noise)
        iterations[active] += 1
        active = active[~_has_converged(delta_c[active], delta_noise[active], settings)]
        if not len(active):
            break
    columns = (
        iterations,
        noise,
        delta_c,
        delta_noise,
        _has_converged(delta_c, delta_noise, settings),
    )
    steps = map(Step, *(column.tolist() for column in columns))
    return [
        (Model(fitted_components, last.noise_variance, group.mean, group.n_rows), last)
        for group, fitted_components, last in zip(groups, components, steps)
    ]


def _e_step(matrix: Sweepable, model: Model) -> Sweep:
    sweep = matrix.sweep(model.latent_map)
    if sweep.n_rows < 2:
        raise TooFewRowsError(f"a fit needs at least 2 rows, found {sweep.n_rows}")
    return sweep


def m_step(model: Model, sweep: Sweep, settings: FitSettings) -> Model:
    """Return the model after one M-step, given the sweep computed with its latent map."""
    try:
        components, noise = _update_parameters(
            model.components,
            model.noise_variance,
            sweep.product,
            sweep.n_rows,
            sweep.sum_sq,
            settings,
        )
    except np.linalg.LinAlgError as error:
        raise RankError(f"step {model.iterations + 1} met a singular system") from error
    delta_c = float(np.linalg.norm(components - model.components))
    delta_noise = float(abs(noise - model.noise_variance))
    last = Step(
        model.iterations + 1,
        float(noise),
        delta_c,
        delta_noise,
        _has_converged(delta_c, delta_noise, settings),
    )
    return Model(
        components,
        last.noise_variance,
        sweep.mean,
        sweep.n_rows,
        (*model.history, last),
    )


def _update_parameters(
    components, noise, product, n_rows, sum_sq, settings: FitSettings
):
    """Compute the updated components and noise variance from A = ``product``, for one model or a batch."""
    inverse = regularized_inverse(components, noise)
    cov_weight = n_rows if settings.posterior == "per_row" else 1
    second_moment = (components @ inverse).mT @ product + np.asarray(
        cov_weight * noise
    )[..., None, None] * inverse
    updated = np.linalg.solve(second_moment.mT, product.mT).mT
    explained = (updated * product).sum(axis=(-2, -1))
    return updated, (sum_sq - explained) / (n_rows * components.shape[-2])


def _has_converged(delta_c, delta_noise, settings: FitSettings):
    return (delta_c < settings.tol) & (delta_noise < settings.tol)


def _require_rank(matrix: Sweepable, sweep: Sweep, dim: int) -> None:
    """Raise ``RankError`` if the centred matrix Z has rank below ``dim``.

    For a generic P, ZᵀZ·P has full column rank if and only if Z has rank ``dim`` or more.
    The check must be scale-invariant. A feature with a very large scale can dominate the given sweep,
    so before raising, the check is retried with a sweep in which all features are scaled equally.
    """
    weights = np.divide(
        1, np.sqrt(sweep.squares), out=np.zeros(matrix.width), where=sweep.squares > 0
    )[:, None]

    def estimate_rank(product: np.ndarray) -> int:
        return np.linalg.matrix_rank(weights * product, rtol=RANK_TOLERANCE)

    if estimate_rank(sweep.product) < dim:
        rank = estimate_rank(
            matrix.sweep(
                weights
                * np.random.default_rng(0).standard_normal((matrix.width, dim + 2))
            ).product
        )
        if rank < dim:
            raise RankError(
                f"the centred rows have rank {rank}, below the {dim} dimensions asked for"
            )

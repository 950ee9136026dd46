"""Fit a single model to a DataFrame and compute the sufficient statistics for an EM step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lowrank.linalg import em
from lowrank.linalg.model import FitSettings, Model, Step
from lowrank.linalg.moments import StandardizedMatrix, Sweepable
from lowrank.operators.frames import arrays_to_df, index_range
from lowrank.operators.matrix import (
    MAX_SCATTER_WIDTH,
    dense_matrix,
    moments_of,
    vector_width,
)

Strategy = Literal["auto", "scatter", "iterative"]

# Computing the scatter matrix costs roughly width / COLUMNS_PER_PASS passes over the data.
COLUMNS_PER_PASS = 100


def should_use_scatter(width: int, sweeps: int) -> bool:
    """Return whether the scatter matrix fits in task memory and is cheaper than ``sweeps`` passes."""
    return width <= min(MAX_SCATTER_WIDTH, COLUMNS_PER_PASS * sweeps)


@contextmanager
def prepared(
    df: DataFrame,
    sweeps: int,
    column: str = "features",
    width: int | None = None,
    strategy: Strategy = "auto",
) -> Iterator[Sweepable]:
    """Yield the cheapest matrix representation for running up to ``sweeps`` sweeps.

    ``"scatter"`` computes the scatter matrix in one pass, so sweeps trigger no further Spark jobs.
    ``"iterative"`` caches the rows and runs one pass per sweep, with state no wider than the probe matrix.
    ``"auto"`` chooses based on the width and number of sweeps. Results are the same up to rounding.
    """
    if strategy not in ("auto", "scatter", "iterative"):
        raise ValueError(f"unknown strategy {strategy!r}")
    width = vector_width(df, column) if width is None else width
    if strategy == "scatter" or (
        strategy == "auto" and should_use_scatter(width, sweeps)
    ):
        yield moments_of(df, column, width)
    elif df.is_cached:
        yield dense_matrix(df, column, width)
    else:
        with dense_matrix(df, column, width).cached() as matrix:
            yield matrix


def fit(
    df: DataFrame,
    settings: FitSettings = FitSettings(),
    column: str = "features",
    width: int | None = None,
    start: Model | None = None,
    strategy: Strategy = "auto",
) -> Model:
    """Fit probabilistic PCA to a vector column with no missing values. Reaching ``max_iter`` does not raise."""
    with prepared(df, settings.max_iter, column, width, strategy) as matrix:
        return em.fit_matrix(matrix, settings, start)


class StandardizedFit(NamedTuple):
    """A ``model`` fitted to rows divided by ``scale``, with the ``mean`` of the unscaled rows."""

    model: Model
    mean: np.ndarray
    scale: np.ndarray

    @property
    def projection(self) -> np.ndarray:
        """The matrix that scales and projects an unscaled row in a single multiplication."""
        return self.model.components / self.scale[:, None]


def fit_standardized(
    df: DataFrame,
    settings: FitSettings = FitSettings(),
    column: str = "features",
    width: int | None = None,
    strategy: Strategy = "auto",
) -> StandardizedFit:
    """Fit with every feature scaled to unit variance, so that large-scale features do not dominate."""
    with prepared(df, settings.max_iter, column, width, strategy) as matrix:
        scaled = StandardizedMatrix(matrix)
        return StandardizedFit(
            em.fit_matrix(scaled, settings), scaled.original_mean, scaled.scale
        )


def em_step(
    df: DataFrame,
    model: Model,
    column: str = "features",
    settings: FitSettings = FitSettings(),
) -> Model:
    """Run one EM step in a single pass and return a model with updated components and noise variance."""
    return em.step(dense_matrix(df, column, model.width), model, settings)


def model_to_df(spark: SparkSession, model: Model) -> DataFrame:
    """Return one row per ``feature`` with its ``mean``, components, and the model's row count and noise variance."""
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        mean=model.mean,
        c=model.components,
        n_rows=model.n_rows,
        noise_variance=model.noise_variance,
    )


def history_to_df(spark: SparkSession, model: Model) -> DataFrame:
    """Return the training history of ``model``, with one row per iteration."""
    dtypes = (np.int32, np.float64, np.float64, np.float64, np.bool_)
    steps = np.array(list(model.history), dtype=list(zip(Step._fields, dtypes)))
    return arrays_to_df(spark, **{name: steps[name].copy() for name in Step._fields})


def cross_product(matrix: Sweepable, model: Model) -> np.ndarray | None:
    """Return ``Z.T @ X`` for centred rows Z and latent scores X, or ``None`` if the matrix is empty."""
    sweep = matrix.sweep(model.latent_map)
    return sweep.product if sweep.n_rows else None


def latent_gram(matrix: Sweepable, model: Model) -> np.ndarray | None:
    """Return the Gram matrix ``X.T @ X`` of the latent scores X, or ``None`` if the matrix is empty."""
    product = cross_product(matrix, model)
    if product is None:
        return None
    gram = model.latent_map.T @ product
    return (gram + gram.T) / 2


def reconstruction_term(
    matrix: Sweepable, model: Model, new_components: np.ndarray
) -> float:
    """Sum ``dot(x, y @ new_components)`` over all rows y, where x is the row's latent scores under ``model``.

    The scores sum to zero, so this is the trace of ``new_components.T`` times the cross product.
    """
    return float(np.sum(new_components * matrix.sweep(model.latent_map).product))

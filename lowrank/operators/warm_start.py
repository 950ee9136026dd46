"""Warm-start a fit from a model trained on a sample, to reduce passes over the full dataset."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from lowrank.errors import RankError, TooFewRowsError
from lowrank.linalg.em import iterate
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import CachedSweepMatrix, Sweepable
from lowrank.operators.matrix import dense_matrix
from lowrank.operators.sampling import bounded_sample


def fit_until_noise_converges(
    matrix: Sweepable, settings: FitSettings, initial_model: Model | None = None
) -> Model:
    """Run EM until the noise variance changes by less than ``settings.tol``, well before the components converge."""
    initial_model = initial_model or Model.seeded(
        matrix.width, settings.dim, settings.seed
    )
    model = Model(initial_model.components, initial_model.noise_variance)
    for model in iterate(matrix, replace(settings, tol=0), model):
        if model.last_step.delta_noise < settings.tol:
            break
    return model


def warm_start_from_sample(
    df: DataFrame,
    id_column: str,
    width: int,
    sample_size: int,
    settings: FitSettings,
    column: str = "features",
) -> Model:
    """Fit an initial model on a deterministic sample of at most ``sample_size`` rows.

    Fall back to seeded initialization if the sample has too few rows or insufficient rank.
    """
    with dense_matrix(
        bounded_sample(df, id_column, sample_size, settings.seed), column, width
    ).cached() as sample:
        try:
            return fit_until_noise_converges(CachedSweepMatrix(sample), settings)
        except (RankError, TooFewRowsError):
            return Model.seeded(width, settings.dim, settings.seed)

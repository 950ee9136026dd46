"""Latent dimension selection. The data is scanned once, regardless of the number of candidates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame

from lowrank.linalg.axes import all_axes, kept_share
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.gaussian import closest_model, has_density, total_log_density
from lowrank.linalg.model import FitSettings
from lowrank.linalg.moments import Moments
from lowrank.operators.frames import arrays_to_df
from lowrank.operators.grouped import collect_moments
from lowrank.operators.matrix import moments_or_none


def dimension_sweep(
    df: DataFrame,
    width: int,
    dims: Iterable[int],
    settings: FitSettings = FitSettings(),
    column: str = "features",
) -> DataFrame:
    """Fit an independent model for each candidate dimension and report its explained variance ratio.

    Dimensions that would leave no residual variance for the noise term are skipped.
    """
    moments = moments_or_none(df, column, width)
    rank = all_axes(moments).rank if moments else 0
    models = [
        fit_matrix(moments, replace(settings, dim=dim)) for dim in dims if dim < rank
    ]
    return arrays_to_df(
        df.sparkSession,
        dim=np.int32([model.dim for model in models]),
        noise_variance=[model.noise_variance for model in models],
        iterations=np.int32([model.iterations for model in models]),
        converged=np.bool_([model.converged for model in models]),
        kept_share=[kept_share(moments, model.components) for model in models],
    )


def cross_validate_dimension(
    df: DataFrame,
    width: int,
    fold: Column,
    dims: Iterable[int],
    column: str = "features",
) -> DataFrame:
    """Cross-validate each candidate dimension and report its mean held-out ``log_likelihood`` per row.

    Training and scoring need only the per-fold moments. Dimensions with no noise variance in any
    training split are skipped. ``is_best`` marks the highest score, breaking ties by lowest dimension.
    """
    folds = list(
        collect_moments(
            df.select(fold.alias("fold"), column), "fold", width, column
        ).values()
    )
    scores = {}
    if len(folds) > 1:
        train_moments = [
            reduce(Moments.merge, (other for other in folds if other is not test))
            for test in folds
        ]
        for dim in sorted(dims):
            models = [closest_model(moments, dim) for moments in train_moments]
            if all(map(has_density, models)):
                scores[dim] = sum(map(total_log_density, models, folds)) / sum(
                    test.weight for test in folds
                )
    valid_dims = np.int32(list(scores))
    best = max(scores, key=scores.get, default=0)
    return arrays_to_df(
        df.sparkSession,
        dim=valid_dims,
        log_likelihood=list(scores.values()),
        is_best=valid_dims == best,
    )

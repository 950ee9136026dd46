"""Principal axes of the observations and of the wide profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lowrank.linalg.axes import Axes, all_axes, kept_share, leading_axes
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings
from lowrank.linalg.moments import CachedSweepMatrix
from lowrank.operators import diagnostics
from lowrank.operators.frames import loadings_to_df, arrays_to_df, index_range
from lowrank.operators.matrix import dense_matrix, moments_of
from lowrank.operators.sampling import uniform_sample
from lowrank.plans.inputs import (
    OBSERVATION_AXES,
    OBSERVATION_WIDTH,
    PROFILE_WIDTH,
    observation_axes,
    observation_rows,
    profile_rows,
)


def principal_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations' principal axes, a tool-independent basis for the subspace that a fit converges to."""
    return loadings_to_df(spark, observation_axes(observation_rows(spark, data_dir)))


def approx_axes_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate principal axes from a deterministic sample of 2,000 observations.

    ``kept_share`` is their explained variance ratio on the full dataset.
    """
    observations_df = observation_rows(spark, data_dir)
    population = moments_of(observations_df, width=OBSERVATION_WIDTH)
    sample = moments_of(
        uniform_sample(observations_df, "obs_id", 2000, population.n_rows),
        width=OBSERVATION_WIDTH,
    )
    vectors = all_axes(sample).first(OBSERVATION_AXES).vectors
    return arrays_to_df(
        spark,
        feature=index_range(OBSERVATION_WIDTH),
        a=vectors,
        n_rows=population.n_rows,
        n_sampled=sample.n_rows,
        kept_share=kept_share(population, vectors),
    )


def _profile_axes(
    spark: SparkSession, data_dir: str, n_axes: int, **solver_options
) -> Axes:
    with dense_matrix(
        profile_rows(spark, data_dir), "levels", PROFILE_WIDTH
    ).cached() as matrix:
        return leading_axes(matrix, n_axes, **solver_options)


def wide_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by absolute loading for each of the three leading axes of the wide profiles."""
    axes = _profile_axes(spark, data_dir, 3)
    top_features = axes.first(axes.rank).heaviest_features(20).astype(np.int32)
    component, rank_index = np.indices(top_features.shape, dtype=np.int32)
    return arrays_to_df(
        spark,
        component=component.ravel(),
        feature=top_features.ravel(),
        rank=rank_index.ravel() + 1,
        loading=axes.vectors[top_features, component].ravel(),
    )


def approx_wide_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the wide profiles' ten largest component variances to within 2%, for a scree plot before a full fit."""
    axes = _profile_axes(spark, data_dir, 10, tol=0.02, oversample=22)
    variances = axes.variances if axes.n_rows else np.empty(0)
    return arrays_to_df(
        spark,
        component=index_range(len(variances)),
        variance=variances,
        total_variance=axes.total_variance,
        share=variances / (axes.total_variance or np.nan),
    )


def axis_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap standard errors of the observations' leading axes, to identify significant loadings."""
    observations_df = observation_rows(spark, data_dir)
    return diagnostics.axis_standard_errors(
        observations_df, "obs_id", OBSERVATION_WIDTH, OBSERVATION_AXES
    )


def feature_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each wide profile feature's variance left unexplained by a three-dimensional fit."""
    with dense_matrix(
        profile_rows(spark, data_dir), "levels", PROFILE_WIDTH
    ).cached() as row_matrix:
        matrix = CachedSweepMatrix(row_matrix)
        return diagnostics.lost_variance(
            spark, matrix, fit_matrix(matrix, FitSettings()).components
        )

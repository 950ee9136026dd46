"""Query plans for model fitting and latent dimension selection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.vectors import spread
from lowrank.jobs.learning import fit_without_outliers
from lowrank.jobs.resumable import fit_resumably
from lowrank.jobs.tables import CurrentModelTable, fit_groups
from lowrank.jobs.withdrawals import fit_revocable, withdraw
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import CachedSweepMatrix
from lowrank.ml import ProbabilisticPCA
from lowrank.operators import fitting, missing, selection
from lowrank.operators.frames import cells, arrays_to_df, index_range
from lowrank.operators.labels import encode_labels
from lowrank.operators.matrix import dense_matrix
from lowrank.operators.statistics import moments_from_sums
from lowrank.operators.warm_start import (
    fit_until_noise_converges,
    warm_start_from_sample,
)
from lowrank.plans.fit_sql import FITS_SQL
from lowrank.plans.inputs import (
    BATCH_WIDTH,
    OBSERVATION_AXES,
    OBSERVATION_WIDTH,
    OBSERVATIONS_SQL,
    PROFILE_WIDTH,
    embedding_rows,
    observation_rows,
    profile_rows,
    text_rows,
)
from lowrank.session import cached, make_unique_path
from lowrank.sources.matrix_files import write_components
from lowrank.sources.tables import read_table


def _outcome(spark: SparkSession, model: Model) -> DataFrame:
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        c=model.components,
        noise_variance=model.noise_variance,
        iterations=np.int32(model.iterations),
        converged=model.converged,
    )


def fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the embeddings using the ``pyspark.ml`` estimator with default settings."""
    return _outcome(
        spark,
        ProbabilisticPCA(inputCol="embedding")
        .fit(embedding_rows(spark, data_dir))
        .model,
    )


def fit_maximum_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the observations with standard EM, which gives the components and noise their maximum-likelihood scale."""
    settings = FitSettings(posterior="per_row")
    return _outcome(
        spark,
        fitting.fit(
            observation_rows(spark, data_dir), settings, width=OBSERVATION_WIDTH
        ),
    )


def fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten EM iterations on the text matrix. Noise deltas within rounding error are reported as 0."""
    df, width = text_rows(spark, data_dir)
    model = fitting.fit(df, FitSettings(dim=2, max_iter=10), width=width)
    delta = F.col("delta_noise")
    return fitting.history_to_df(spark, model).withColumn(
        "delta_noise", F.when(delta < 1e-8, 0.0).otherwise(delta)
    )


def fit_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the text matrix with its columns scaled to unit variance."""
    df, width = text_rows(spark, data_dir)
    model, mean, scale = fitting.fit_standardized(df, width=width)
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        mean=mean,
        scale=scale,
        c=model.components,
        noise_variance=model.noise_variance,
    )


def fit_from_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model from the sufficient statistics reported by each site, without access to the raw rows."""
    moments = moments_from_sums(read_table(spark, data_dir, "batch_sums"), BATCH_WIDTH)
    return fitting.model_to_df(spark, fit_matrix(moments, FitSettings(dim=2)))


def fit_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the wide profiles for ten iterations, stopping after the fourth and resuming from its checkpoint."""
    args = (
        profile_rows(spark, data_dir),
        make_unique_path(spark, "profiles"),
        PROFILE_WIDTH,
        FitSettings(dim=2, max_iter=10),
    )
    fit_resumably(*args, column="levels", stop_after=4)
    model, resumed_after, _ = fit_resumably(*args, column="levels")
    return (
        _outcome(spark, model)
        .drop("converged")
        .withColumn("resumed_after", F.lit(resumed_after))
    )


def fit_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an independent model for each site and return one row per site and feature."""
    observations = observation_rows(spark, data_dir).dropna(subset="site_id")
    models = fit_groups(
        observations,
        make_unique_path(spark, "sites"),
        ["site_id"],
        max_width=OBSERVATION_WIDTH,
    )
    loadings = models.select("*", F.posexplode("components").alias("feature", "c"))
    return loadings.select(
        "site_id",
        "feature",
        *spread("c", "c", FitSettings.dim),
        "n_rows",
        "noise_variance",
        "iterations",
        "converged",
    )


FIT_BY_GROUP_SQL = f"""
WITH RECURSIVE {OBSERVATIONS_SQL}, samples AS (
    SELECT site_id AS key, id, vector FROM matrix WHERE site_id IS NOT NULL
), {FITS_SQL}
SELECT key AS site_id, feature, c0, c1, c2, n_rows, s AS noise_variance, iterations, converged FROM fitted_features"""


def fit_wide_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model within-class variation of the wide profiles with a ten-iteration, two-component fit per known class."""
    profiles = encode_labels(
        profile_rows(spark, data_dir), read_table(spark, data_dir, "class_codes")
    )
    output = make_unique_path(spark, "classes")
    settings = FitSettings(dim=2, max_iter=10)
    models = fit_groups(
        profiles.dropna(subset="code"),
        output,
        ["code"],
        settings,
        "levels",
        PROFILE_WIDTH,
    )
    loadings = cells(models, "components", "code", "n_rows", "noise_variance")
    return loadings.select(
        "code",
        "feature",
        *spread("value", "c", settings.dim),
        "n_rows",
        "noise_variance",
    )


def refit_site_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each site's latest stored model on its observations for ten iterations and return one row per loading."""
    table = CurrentModelTable(spark, make_unique_path(spark, "current_models"))
    table.adopt(read_table(spark, data_dir, "site_models"), OBSERVATION_WIDTH)
    models = table.refit(observation_rows(spark, data_dir), FitSettings(max_iter=10))
    metadata_columns = ("noise_variance", "iterations", "start_model_id")
    loadings = cells(models, "components", "site_id", *metadata_columns)
    entries = cells(
        loadings, "value", "site_id", "feature", *metadata_columns, index="component"
    )
    return entries.select("site_id", "feature", "component", "value", *metadata_columns)


def fit_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a maximum-likelihood model to the observations, including those with missing values."""
    fitted = missing.fit_with_missing(
        read_table(spark, data_dir, "observations"), OBSERVATION_WIDTH, OBSERVATION_AXES
    )
    return arrays_to_df(
        spark,
        feature=index_range(OBSERVATION_WIDTH),
        mean=fitted.model.mean,
        c=fitted.model.components,
        noise_variance=fitted.model.noise_variance,
        log_likelihood=fitted.log_likelihood,
        n_rows=fitted.model.n_rows,
        n_missing=fitted.n_missing,
    )


def fit_robust(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the principal axes of the observations, excluding outliers. Writes ``<output>_left_out``."""
    observations = observation_rows(spark, data_dir)
    output = output or make_unique_path(spark, "observations")
    fitted = fit_without_outliers(
        observations, output, OBSERVATION_WIDTH, OBSERVATION_AXES, "obs_id"
    )
    return arrays_to_df(
        spark,
        feature=index_range(OBSERVATION_WIDTH),
        mean=fitted.axes.mean,
        a=fitted.axes.vectors,
        n_kept=fitted.axes.n_rows,
        rounds=np.int32(fitted.fits),
    )


def dimension_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of the observations explained by models with one to eight components."""
    return selection.dimension_sweep(
        observation_rows(spark, data_dir), OBSERVATION_WIDTH, range(1, 9)
    )


def cross_validate_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-fold held-out likelihood per dimension. Folds are grouped by specimen so duplicates cannot leak."""
    fold = F.pmod(F.coalesce("specimen_id", "obs_id"), F.lit(5))
    dims = range(1, OBSERVATION_WIDTH)
    return selection.cross_validate_dimension(
        observation_rows(spark, data_dir), OBSERVATION_WIDTH, fold, dims
    )


def fit_from_sample_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare a warm start from a 10% sample with a cold start on the wide profiles. Writes ``<output>_C``."""
    settings = FitSettings()
    with cached(profile_rows(spark, data_dir).select("profile_id", "levels")) as df:
        matrix = CachedSweepMatrix(dense_matrix(df, "levels", PROFILE_WIDTH))
        cold_model = fit_until_noise_converges(matrix, settings)
        init_model = warm_start_from_sample(
            df,
            "profile_id",
            PROFILE_WIDTH,
            max(50, cold_model.n_rows // 10),
            settings,
            "levels",
        )
        warm_model = fit_until_noise_converges(matrix, settings, init_model)
    write_components(
        spark,
        warm_model.components,
        f"{output or make_unique_path(spark, 'profiles')}_C",
        as_folder=True,
    )
    return arrays_to_df(
        spark,
        feature=index_range(PROFILE_WIDTH),
        mean=warm_model.mean,
        start=init_model.components,
        c=warm_model.components,
        start_noise=init_model.noise_variance,
        noise_variance=warm_model.noise_variance,
        n_rows=warm_model.n_rows,
        n_sampled=init_model.n_rows,
        cold_steps=np.int32(cold_model.iterations),
        warm_steps=np.int32(warm_model.iterations),
        passes_saved=np.int32(cold_model.iterations - warm_model.iterations),
    )


def downdate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model of all observations, then downdate it using only the moments of the withdrawn specimens."""
    observations = observation_rows(spark, data_dir)
    model_path = make_unique_path(spark, "all")
    fit_revocable(observations, model_path, OBSERVATION_WIDTH, "specimen_id")
    withdrawals = read_table(spark, data_dir, "withdrawals")
    model, n_removed = withdraw(
        observations, withdrawals, model_path, make_unique_path(spark, "remaining")
    )
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        mean=model.mean,
        c=model.components,
        noise_variance=model.noise_variance,
        n_rows=model.n_rows,
        n_removed=n_removed,
    )


DOWNDATE_MODEL_SQL = f"""
WITH RECURSIVE {OBSERVATIONS_SQL}, samples AS (
    SELECT 0 AS key, id, vector FROM matrix ANTI JOIN withdrawals USING (specimen_id)
), {FITS_SQL}
SELECT feature, mean[i] AS mean, c0, c1, c2, s AS noise_variance, n_rows,
       (SELECT count(*) FROM matrix) - n_rows AS n_removed
FROM fitted_features"""

"""Dimensionality reduction diagnostics: per-feature residual variance and stability of the principal axes."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.errors import TooFewRowsError
from lowrank.linalg.axes import Axes, principal_axes
from lowrank.linalg.moments import Moments, Sweepable
from lowrank.operators.frames import matrix_entries_to_df, arrays_to_df, index_range
from lowrank.operators.grouped import collect_moments
from lowrank.operators.sampling import uniform_draw

RESAMPLES_PER_BATCH = 250


def lost_variance(
    spark: SparkSession, matrix: Sweepable, components: np.ndarray
) -> DataFrame:
    """Return, per ``feature``, its ``variance``, the ``lost_variance`` outside the span of ``components``, and their ratio.

    A constant column has zero ``lost_variance`` and an undefined ``lost_share``. Requires a single sweep of the matrix.
    """
    basis = np.linalg.qr(components).Q
    sweep = matrix.sweep(basis)
    explained_ss = np.sum(
        (2 * sweep.product - basis @ (basis.T @ sweep.product)) * basis, axis=1
    )
    residual_ss = np.where(
        sweep.squares > 0, np.maximum(sweep.squares - explained_ss, 0), 0
    )
    return arrays_to_df(
        spark,
        feature=index_range(matrix.width),
        variance=sweep.squares / sweep.n_rows,
        lost_variance=residual_ss / sweep.n_rows,
        lost_share=residual_ss / np.where(sweep.squares > 0, sweep.squares, np.nan),
    )


def axis_standard_errors(
    df: DataFrame,
    id_column: str,
    width: int,
    n_components: int,
    column: str = "features",
    n_buckets: int = 2048,
    n_resamples: int = 5000,
    seed: int = 42,
) -> DataFrame:
    """Return the ``loading``, ``variance`` and their bootstrap standard errors per ``component`` and ``feature``.

    Rows are randomly assigned to ``n_buckets`` buckets, and the per-bucket moments are resampled. Each row's
    count in a resample is still Poisson-distributed, so the errors match a row-level bootstrap while
    requiring only one pass, regardless of ``n_resamples``.
    """
    bucketed_df = df.select(
        F.floor(uniform_draw(id_column, seed) * n_buckets).alias("bundle"), column
    )
    bucket_moments = [
        moments
        for _, moments in sorted(
            collect_moments(bucketed_df, "bundle", width, column).items()
        )
    ]
    if not bucket_moments:
        raise TooFewRowsError("the matrix has no rows")
    axes = principal_axes(reduce(Moments.merge, bucket_moments), n_components)
    variances, vectors = _bootstrap_axes(
        bucket_moments, axes, n_resamples, np.random.default_rng(seed)
    )
    return matrix_entries_to_df(
        df.sparkSession,
        ("component", "feature"),
        loading=axes.vectors.T,
        variance=axes.variances[:, None],
        loading_se=vectors.std(axis=0).T,
        variance_se=variances.std(axis=0)[:, None],
    )


def _bootstrap_axes(
    bucket_moments: list[Moments],
    axes: Axes,
    n_resamples: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances and axes of each resample, with each axis sign-aligned to the original."""
    sizes = np.array([bucket.weight for bucket in bucket_moments])
    shifts = np.array([bucket.mean - axes.mean for bucket in bucket_moments])
    totals = sizes[:, None] * shifts
    products = (
        np.array([bucket.scatter for bucket in bucket_moments])
        + totals[:, :, None] * shifts[:, None, :]
    )
    leading = slice(-1, -1 - len(axes.variances), -1)
    variances = []
    vectors = []
    for _ in range(0, n_resamples, RESAMPLES_PER_BATCH):
        sampled_idx = rng.integers(
            len(bucket_moments), size=(RESAMPLES_PER_BATCH, len(bucket_moments))
        )
        counts = np.array(
            [
                np.bincount(indices, minlength=len(bucket_moments))
                for indices in sampled_idx
            ]
        )
        weights = counts / (counts @ sizes)[:, None]
        means = weights @ totals
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.tensordot(weights, products, 1) - means[:, :, None] * means[:, None, :]
        )
        cosines = np.sum(
            eigenvectors[:, :, leading] * axes.vectors, axis=1, keepdims=True
        )
        variances.append(eigenvalues[:, leading])
        vectors.append(eigenvectors[:, :, leading] * np.where(cosines < 0, -1, 1))
    return np.concatenate(variances), np.concatenate(vectors)

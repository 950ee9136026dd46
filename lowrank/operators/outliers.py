"""Outlier detection and robust fitting based on distance from the fitted subspace."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lowrank.errors import TooFewRowsError
from lowrank.functions.kernels import apply_batched
from lowrank.linalg.axes import Axes, principal_axes
from lowrank.linalg.moments import Moments, merge_optional
from lowrank.operators.matrix import DenseBlock, RowMatrix, dense_matrix, require_finite
from lowrank.operators.rows import residuals

log = logging.getLogger(__name__)


def top_outliers(
    df: DataFrame, axes: Axes, key: str, id_column: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` rows with the largest residuals per non-null key, with a 1-based ``rank``.

    Squared residuals are rounded to six decimals so that ties resolve to the lowest ID on any
    machine. Spark applies the limit within each partition before the shuffle.
    """
    window = Window.partitionBy(key).orderBy(
        F.round("sq_residual", 6).desc(), id_column
    )
    ranked_df = residuals(df.dropna(subset=key), axes).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("rank") <= count)


def residual_quantiles(
    df: DataFrame,
    axes: Axes,
    key: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute ``n_rows`` and the named quantiles of the squared residual per non-null key.

    Quantiles are approximated with mergeable sketches, with a relative rank error of at most ``rank_error``.
    """
    sketch = F.percentile_approx(
        "sq_residual", list(quantiles.values()), round(1 / rank_error)
    )
    agg_df = (
        residuals(df.dropna(subset=key), axes)
        .groupBy(key)
        .agg(F.count("*").alias("n_rows"), sketch.alias("_at"))
    )
    return agg_df.select(
        key,
        "n_rows",
        *(F.col("_at")[index].alias(name) for index, name in enumerate(quantiles)),
    )


@dataclass(frozen=True)
class InlierRule:
    """Predicate matching rows with a squared residual of at most ``limit``, or all rows if ``plane`` is None."""

    plane: Axes | None = None
    limit: float = np.inf

    def keeps(self, rows: np.ndarray) -> np.ndarray:
        return (
            self.plane.sq_residuals(rows) <= self.limit
            if self.plane
            else np.ones(len(rows), dtype=bool)
        )


@dataclass(frozen=True)
class RobustFit:
    """The final axes, the inlier rule used to fit them, and the number of fits performed."""

    axes: Axes
    trim: InlierRule
    fits: int

    def left_out(self, df: DataFrame, column: str = "features") -> DataFrame:
        """Return the outliers excluded from the final fit."""
        return df.filter(~apply_batched(self.trim.keeps, "boolean", column))


def fit_robust(
    df: DataFrame,
    width: int,
    count: int = 3,
    column: str = "features",
    cutoff: float = 4.0,
    max_fits: int = 10,
) -> RobustFit:
    """Fit principal axes iteratively, excluding the outliers of the previous fit each time.

    A row is an inlier if its squared residual is at most ``cutoff`` times the mean over the previous
    fit's inliers; excluded rows can become inliers again. Inliers are defined by a predicate rather
    than a table of IDs, so each refit is one pass over the cached rows, with no join.
    """
    with dense_matrix(df, column, width).cached() as matrix:
        rule = InlierRule()
        _, inlier_moments = _apply_inlier_rule(matrix, rule, rule)
        if inlier_moments is None:
            raise TooFewRowsError("the matrix has no rows")
        require_finite(inlier_moments.scatter)
        result = RobustFit(principal_axes(inlier_moments, count), rule, 1)
        while result.fits < max_fits:
            rule = InlierRule(
                result.axes, cutoff * result.axes.mean_sq_residual(inlier_moments)
            )
            n_changed, inlier_moments = _apply_inlier_rule(matrix, result.trim, rule)
            log.info(
                "fit %d used %d rows, and %d would change sides",
                result.fits,
                result.axes.n_rows,
                n_changed,
            )
            if not n_changed:
                break
            result = RobustFit(
                principal_axes(inlier_moments, count), rule, result.fits + 1
            )
        return result


def _apply_inlier_rule(
    matrix: RowMatrix, old_rule: InlierRule, new_rule: InlierRule
) -> tuple[int, Moments | None]:
    """Return the number of rows whose inlier status changed, and the moments of the new inliers."""

    def compute_block_stats(block: DenseBlock) -> tuple[int, Moments | None]:
        mask = new_rule.keeps(block.rows)
        return int((mask != old_rule.keeps(block.rows)).sum()), (
            Moments.of(block.rows[mask]) if mask.any() else None
        )

    def merge(left: tuple, right: tuple) -> tuple[int, Moments | None]:
        return left[0] + right[0], merge_optional(left[1], right[1])

    return matrix.fold(compute_block_stats, merge, 8 * matrix.width**2) or (0, None)

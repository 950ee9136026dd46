"""Model fitting and imputation for rows with missing values.

Null and non-finite values are treated as missing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.errors import ConvergenceError, DimensionError, TooFewRowsError
from lowrank.functions.kernels import apply_batched
from lowrank.functions.vectors import all_finite, is_finite
from lowrank.linalg.axes import VARIANCE_FLOOR
from lowrank.linalg.gaussian import (
    Completion,
    closest_model,
    has_density,
    total_log_density,
)
from lowrank.linalg.model import Model
from lowrank.linalg.moments import Moments
from lowrank.operators.matrix import (
    DenseBlock,
    RowMatrix,
    dense_matrix,
    moments_or_none,
)
from lowrank.operators.rows import complete_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MissingDataFit:
    """A fitted model, its mean observed-data log-likelihood per row, and the missing value count."""

    model: Model
    log_likelihood: float
    n_missing: int


@dataclass(frozen=True)
class _EStepResult:
    """Expected moments, total log density and missing value count for a set of rows."""

    moments: Moments
    log_density: float
    n_missing: int

    def merge(self, other: _EStepResult) -> _EStepResult:
        return _EStepResult(
            self.moments.merge(other.moments),
            self.log_density + other.log_density,
            self.n_missing + other.n_missing,
        )


def has_missing_values(column: str) -> Column:
    return ~F.coalesce(all_finite(column), F.lit(False))


def fit_with_missing(
    df: DataFrame,
    width: int,
    dim: int = 3,
    column: str = "features",
    tol: float = 1e-9,
    max_iter: int = 1000,
) -> MissingDataFit:
    """Fit a maximum-likelihood model to all vectors of length ``width`` with at least one observed value.

    Uses expectation-maximisation (EM) with only the missing values as latent variables, so each step
    has a closed form and convergence is fast when few values are missing. Complete rows are aggregated
    into moments once; only incomplete rows are cached and scanned on each iteration. Stops when the
    mean log-likelihood is estimated to be within ``tol`` of its limit.
    """
    if not 1 <= dim < width:
        raise DimensionError(f"dim must lie between 1 and {width - 1}, not {dim}")
    complete_moments = moments_or_none(complete_rows(df, width, column), column, width)
    incomplete_df = df.filter(
        (F.size(column) == width)
        & has_missing_values(column)
        & F.exists(column, is_finite)
    )
    masked_df = incomplete_df.select(
        F.transform(column, lambda x: F.when(is_finite(x), x)).alias(column)
    )
    with dense_matrix(masked_df, column, width).cached() as incomplete_matrix:
        model = _initial_model(complete_moments, incomplete_matrix, dim)
        log_likelihoods = []
        for iteration in range(1, max_iter + 1):
            stats = _e_step(model, complete_moments, incomplete_matrix)
            log_likelihoods.append(stats.log_density / stats.moments.weight)
            log.info("step %d: average log density %r", iteration, log_likelihoods[-1])
            if _estimate_remaining_gain(log_likelihoods) < tol:
                return MissingDataFit(model, log_likelihoods[-1], stats.n_missing)
            model = closest_model(stats.moments, dim, VARIANCE_FLOOR)
    raise ConvergenceError(f"the likelihood was still rising after {max_iter} steps")


def _initial_model(complete: Moments | None, incomplete: RowMatrix, dim: int) -> Model:
    """Initialise from the complete rows if they suffice, otherwise from column means and zero components."""
    if (
        complete
        and complete.n_rows > incomplete.width
        and has_density(model := closest_model(complete, dim))
    ):
        return model
    complete_sums = np.zeros((2, incomplete.width))
    if complete:
        complete_sums += complete.weight * np.stack(
            [complete.mean, np.ones(incomplete.width)]
        )
    incomplete_sums = incomplete.fold(
        lambda block: np.stack(
            [
                np.nansum(block.rows, axis=0, dtype=float),
                np.isfinite(block.rows).sum(axis=0),
            ]
        ),
        np.add,
        complete_sums.nbytes,
    )
    totals, counts = (
        complete_sums if incomplete_sums is None else complete_sums + incomplete_sums
    )
    if not counts.any():
        raise TooFewRowsError("no row has a cell to fit")
    return Model(
        np.zeros((incomplete.width, dim)),
        VARIANCE_FLOOR,
        totals / np.maximum(counts, 1),
    )


def _e_step(
    model: Model, complete: Moments | None, incomplete: RowMatrix
) -> _EStepResult:
    def compute_block_stats(block: DenseBlock) -> _EStepResult:
        completion = Completion(model, block.rows)
        return _EStepResult(
            completion.moments(),
            float(completion.log_density.sum()),
            int(np.isnan(block.rows).sum()),
        )

    incomplete_stats = incomplete.fold(
        compute_block_stats, _EStepResult.merge, 8 * incomplete.width**2
    )
    if complete is None:
        return incomplete_stats
    complete_stats = _EStepResult(complete, total_log_density(model, complete), 0)
    return (
        complete_stats.merge(incomplete_stats) if incomplete_stats else complete_stats
    )


def _estimate_remaining_gain(log_likelihoods: list[float]) -> float:
    """Estimate the sum of the latest and all future gains, extrapolating geometrically from the last two."""
    if len(log_likelihoods) < 3:
        return np.inf
    prev_gain, last_gain = np.diff(log_likelihoods[-3:])
    if last_gain <= 0:
        return 0.0
    return last_gain / (1 - last_gain / prev_gain) if last_gain < prev_gain else np.inf


def impute_missing(df: DataFrame, model: Model, column: str = "features") -> DataFrame:
    """Impute missing values, preserving observed ones and dropping rows that do not match the model's width.

    Adds ``imputed``, which lists each imputed ``feature`` index with its conditional mean (``value``)
    and ``stddev`` given the row's observed values. Only incomplete vectors are sent to Python.
    """

    def impute_batch(rows: np.ndarray) -> dict[str, np.ndarray]:
        completion = Completion(model, rows)
        feature_indices = np.broadcast_to(
            np.arange(model.width, dtype=np.int32), rows.shape
        )
        return {
            "feature": feature_indices,
            "value": completion.rows,
            "stddev": completion.deviations(),
        }

    return_schema = "feature array<int>, value array<double>, stddev array<double>"
    imputed_df = df.filter(F.size(column) == model.width).withColumn(
        "_filled",
        apply_batched(
            impute_batch,
            return_schema,
            F.when(has_missing_values(column), F.col(column)),
        ),
    )
    entries = F.arrays_zip("_filled.feature", "_filled.value", "_filled.stddev")
    columns = {
        column: F.coalesce("_filled.value", column),
        "imputed": F.coalesce(
            F.filter(entries, lambda entry: entry.stddev > 0), F.array()
        ),
    }
    return imputed_df.withColumns(columns).drop("_filled")

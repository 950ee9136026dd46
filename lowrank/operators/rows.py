"""Row-wise operators. Each adds columns, keeps the others and shuffles nothing."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add, mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import apply_batched
from lowrank.functions.vectors import (
    is_complete,
    spread,
    squared_norm,
    subtract,
    vector_error_reason,
    vector_literal,
)
from lowrank.linalg.axes import Axes, squared_norms
from lowrank.linalg.gaussian import log_density
from lowrank.linalg.model import Model
from lowrank.operators.matrix import dense_matrix

# A product of up to this many terms is written out as an expression and stays in generated code.
MAX_INLINE_TERMS = 12


def assemble(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Gather numeric columns into one vector."""
    return df.withColumn(
        output, F.array(*(F.col(column).cast("double") for column in columns))
    )


def complete_rows(df: DataFrame, width: int, column: str = "features") -> DataFrame:
    """The rows whose vector is exactly ``width`` finite numbers."""
    return df.filter(is_complete(column, width))


def invalid_rows(df: DataFrame, width: int, column: str = "features") -> DataFrame:
    """All other rows, each with its ``reason``."""
    return df.withColumn("reason", vector_error_reason(column, width)).filter(
        F.col("reason").isNotNull()
    )


def center(
    df: DataFrame,
    mean: np.ndarray | None = None,
    column: str = "features",
    output: str = "centered",
) -> DataFrame:
    """Add each row minus ``mean``. Without one, a first pass finds the rows' own."""
    return df.withColumn(output, _deviation(df, mean, column))


def row_sq_deviation(
    df: DataFrame, mean: np.ndarray | None = None, column: str = "features"
) -> DataFrame:
    """Add ``sq_deviation``, the squared length of what ``center`` gives."""
    return df.withColumn("sq_deviation", squared_norm(_deviation(df, mean, column)))


def _deviation(df: DataFrame, mean: np.ndarray | None, column: str) -> Column:
    return subtract(
        column,
        vector_literal(
            dense_matrix(df, column).column_summary().mean if mean is None else mean
        ),
    )


def times(
    column: Column | str, matrix: np.ndarray, origin: np.ndarray | None = None
) -> Column:
    """``(vector - origin) @ matrix``, in double precision. A vector of another width fails the job."""
    if not 0 < matrix.size <= MAX_INLINE_TERMS:
        return apply_batched(
            lambda rows: (rows if origin is None else rows - origin) @ matrix,
            "array<double>",
            column,
        )
    shifts = np.zeros(len(matrix)) if origin is None else origin
    cells = [
        F.coalesce(F.get(column, index), F.lit(math.nan)) - shift
        for index, shift in enumerate(shifts.tolist())
    ]
    product = F.array(
        *(reduce(add, map(mul, cells, weights)) for weights in matrix.T.tolist())
    )
    wrong_width = F.raise_error(f"expected vectors of width {len(matrix)}")
    return F.when(F.size(column) == len(matrix), product).when(
        F.size(column) > 0, wrong_width
    )


def project(
    df: DataFrame,
    components: np.ndarray,
    column: str = "features",
    output: str = "reduced",
) -> DataFrame:
    """Reduce each row y to y·C. The row is not centred, and C is used as it is."""
    return df.withColumn(output, times(column, components))


def with_coordinates(
    df: DataFrame, components: np.ndarray, column: str = "features"
) -> DataFrame:
    """Replace a vector column by its reduced coordinates ``c0, c1, ...``."""
    reduced = project(df, components, column, "_reduced")
    return reduced.select("*", *spread("_reduced", "c", components.shape[1])).drop(
        column, "_reduced"
    )


def latent_scores(
    df: DataFrame, model: Model, column: str = "features", output: str = "latent"
) -> DataFrame:
    """Add the posterior mean of each row in the model's latent space."""
    return df.withColumn(output, times(column, model.latent_map, model.mean))


def axis_scores(
    df: DataFrame, axes: Axes, column: str = "features", output: str = "scores"
) -> DataFrame:
    """Add the coordinates of each centred row on the axes."""
    return df.withColumn(output, times(column, axes.vectors, axes.mean))


def whitened_scores(
    df: DataFrame, axes: Axes, column: str = "features", output: str = "whitened"
) -> DataFrame:
    """Add unit-variance coordinates on the axes, and Hotelling's ``t_squared``, their squared length."""
    whitened = times(column, axes.vectors / np.sqrt(axes.variances), axes.mean)
    return df.withColumn(output, whitened).withColumn("t_squared", squared_norm(output))


def reconstruct(
    df: DataFrame, axes: Axes, column: str = "features", output: str = "reconstructed"
) -> DataFrame:
    """Add the nearest point of the plane of the axes: the row without its noise, in its own units."""
    return df.withColumn(
        output,
        apply_batched(
            lambda rows: axes.mean + axes.scores(rows) @ axes.vectors.T,
            "array<double>",
            column,
        ),
    )


def residuals(df: DataFrame, axes: Axes, column: str = "features") -> DataFrame:
    """Add ``sq_residual``, the squared distance from the plane, and the ``worst_feature`` in it."""

    def measure(rows: np.ndarray) -> dict[str, np.ndarray]:
        misses = axes.residuals(rows)
        return {
            "sq_residual": squared_norms(misses),
            "worst_feature": np.abs(misses).argmax(axis=1).astype(np.int32),
        }

    return expand_struct(
        df, apply_batched(measure, "sq_residual double, worst_feature int", column)
    )


def log_likelihood(df: DataFrame, model: Model, column: str = "features") -> DataFrame:
    """Add ``log_likelihood``, the natural logarithm of the model's density at the row."""
    return df.withColumn(
        "log_likelihood",
        apply_batched(lambda rows: log_density(model, rows), "double", column),
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add every field of a struct as a column."""
    return df.withColumn("_fields", struct).select("*", "_fields.*").drop("_fields")

"""Compute the covariance matrix of a vector column and its eigenvalues, in bounded memory at any width."""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.errors import DimensionError
from lowrank.functions.kernels import Batches, map_batches, to_numpy
from lowrank.functions.vectors import vector_literal
from lowrank.linalg.axes import VARIANCE_FLOOR
from lowrank.linalg.moments import centre_rows
from lowrank.operators.frames import (
    cells,
    matrix_entries_to_df,
    arrays_to_df,
    index_range,
)
from lowrank.operators.matrix import (
    MAX_SCATTER_WIDTH,
    DenseBlock,
    dense_matrix,
    moments_or_none,
    require_finite,
)
from lowrank.session import materialize

# Up to this width, pairs are read directly from the scatter matrix, which takes a single pass.
MAX_LISTED_WIDTH = 256

# Number of covariance matrix entries that a task accumulates at a time.
BAND_CELLS = MAX_SCATTER_WIDTH**2

# Size of the largest symmetric matrix (128 MiB) for which all eigenvalues are computed.
MAX_GRAM_SIZE = 4096


def covariance_pairs(df: DataFrame, width: int, column: str = "features") -> DataFrame:
    """Return the ``covariance`` and ``correlation`` of every pair ``i, j``. Correlation is null for a constant column.

    A wide matrix is processed in row bands of its upper triangle, and its pairs stay on the executors.
    """
    if width <= MAX_LISTED_WIDTH:
        moments = moments_or_none(df, column, width)
        covariance = moments.covariance if moments else np.empty((0, 0))
        return _with_correlation(
            matrix_entries_to_df(df.sparkSession, ("i", "j"), covariance=covariance),
            np.diag(covariance),
        )
    vectors_df = materialize(df.select(column))
    summary = dense_matrix(vectors_df, column, width).column_summary()
    height = max(BAND_CELLS // width, 1)
    band_kernels = (
        partial(_partial_band_scatter, summary.mean, first, height)
        for first in range(0, width, height)
    )
    partials = reduce(
        DataFrame.union,
        (
            map_batches(vectors_df, kernel, "i int, sums array<double>")
            for kernel in band_kernels
        ),
    )
    covariance = (F.sum("value") / summary.n_rows).alias("covariance")
    upper_triangle_df = (
        cells(partials, "sums", "i", index="gap").groupBy("i", "gap").agg(covariance)
    )
    symmetric_pairs = F.array_distinct(
        F.expr("array(struct(i, i + gap AS j), struct(i + gap AS i, i AS j))")
    )
    variances = summary.squares / max(summary.n_rows, 1)
    return _with_correlation(
        upper_triangle_df.select(F.inline(symmetric_pairs), "covariance"), variances
    )


def _partial_band_scatter(
    mean: np.ndarray, first: int, height: int, batches: Batches
) -> Batches:
    """Compute one partition's partial sums for a row band of the scatter matrix's upper triangle."""
    sums = None
    for batch in filter(len, batches):
        deviations = to_numpy(batch.column(0))[:, first:] - mean[first:]
        products = deviations[:, :height].T @ deviations
        sums = products if sums is None else np.add(sums, products, out=sums)
    if sums is not None:
        yield pa.record_batch(
            {
                "i": index_range(len(sums), first),
                "sums": [row[i:] for i, row in enumerate(sums)],
            }
        )


def _with_correlation(pairs_df: DataFrame, variances: np.ndarray) -> DataFrame:
    stddevs = vector_literal(np.sqrt(variances) if len(variances) else [0.0])
    correlation = F.try_divide("covariance", F.get(stddevs, "i") * F.get(stddevs, "j"))
    return pairs_df.withColumn(
        "correlation", correlation / F.greatest(F.abs(correlation), F.lit(1.0))
    )


def covariance_eigenvalues(
    df: DataFrame, width: int, column: str = "features"
) -> np.ndarray:
    """Return all ``width`` covariance eigenvalues in descending order, or an empty array for an empty table.

    They are computed from ZᵀZ or ZZᵀ, whichever is smaller. Raises ``DimensionError`` if both are
    too large to hold in memory; ``leading_axes`` can still compute the largest eigenvalues in that case.
    """
    if width > MAX_LISTED_WIDTH and (n_rows := df.count()) <= min(width, MAX_GRAM_SIZE):
        gram = _row_gram(df, column, n_rows) / n_rows if n_rows else None
    elif width <= MAX_GRAM_SIZE:
        moments = moments_or_none(df, column, width)
        gram = moments and moments.covariance
    else:
        raise DimensionError(
            f"all variances need at most {MAX_GRAM_SIZE} rows or columns, not {n_rows}×{width}"
        )
    if gram is None:
        return np.empty(0)
    return np.pad(np.maximum(np.linalg.eigvalsh(gram)[::-1], 0), (0, width - len(gram)))


def _row_gram(df: DataFrame, column: str, n_rows: int) -> np.ndarray:
    """Compute the Gram matrix ZZᵀ as a sum over columns, using one shuffle to transpose the data."""

    def compute_partial_gram(block: DenseBlock) -> np.ndarray:
        _, deviations = centre_rows(block.rows.T)
        return deviations @ deviations.T

    indexed_df = materialize(
        df.select(column, F.monotonically_increasing_id().alias("row"))
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("row", "value")))[
        "value"
    ].alias("features")
    transposed_df = (
        cells(indexed_df, column, "row").groupBy("feature").agg(ordered_values)
    )
    gram = dense_matrix(transposed_df, width=n_rows, min_rows=n_rows // 4).fold(
        compute_partial_gram, np.add, 8 * n_rows**2
    )
    require_finite(gram)
    return gram


def explained_variance(
    df: DataFrame, width: int, column: str = "features"
) -> DataFrame:
    """Return each component's variance and explained variance ratio, and the noise variance of a model truncated there."""
    variances = covariance_eigenvalues(df, width, column)
    variances[variances < VARIANCE_FLOOR] = 0
    variance_ratios = variances / (variances.sum() or np.nan)
    tail_means = (np.cumsum(variances[::-1]) / index_range(len(variances), 1))[::-1]
    return arrays_to_df(
        df.sparkSession,
        component=index_range(len(variances)),
        variance=variances,
        share=variance_ratios,
        cumulative_share=variance_ratios.cumsum(),
        noise_variance=np.append(tail_means, np.nan)[1:],
    )

"""A distributed matrix backed by a DataFrame of vectors and processed in row blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.errors import BadInputError, TooFewRowsError
from lowrank.functions.kernels import (
    Batches,
    coalesce_batches,
    map_batches,
    to_arrow,
    to_numpy,
)
from lowrank.linalg.moments import Moments, Sweep, centre_rows
from lowrank.operators.aggregate import State, tree_aggregate
from lowrank.session import cached, tuned

# Blocks and Arrow batches of a few megabytes fit in the CPU cache, and let the JVM fill
# the next batch while Python processes the current one.
BLOCK_CELLS = 1 << 19
MIN_BLOCK_ROWS = 32
BATCH_BYTES = 2 << 20

# Maximum width for which a task should hold the scatter matrix (32 MiB) in memory.
MAX_SCATTER_WIDTH = 2048

# Up to this width, one built-in aggregate per column pair is faster than sending the rows to Python.
MAX_AGGREGATED_WIDTH = 5


class DenseBlock:
    """A block of consecutive rows stored in their input precision. Computations use double precision."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows

    def sweep(self, probe: np.ndarray) -> Sweep:
        mean, deviations = centre_rows(self.rows)
        sum_squares = np.einsum("ij,ij->j", deviations, deviations)
        return Sweep(
            len(self.rows), mean, sum_squares, ((deviations @ probe).T @ deviations).T
        )

    def product_term(self, probe: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Return this block's contribution to ``Z.T @ Z @ probe``, where Z is centred on the global ``mean``."""
        deviations = self.rows - mean
        return ((deviations @ probe).T @ deviations).T


class RowMatrix:
    """A matrix whose rows are distributed across the partitions of a DataFrame.

    A pass does not shuffle rows. It sends a probe matrix to the executors and returns one aggregate
    to the driver. The size of both depends on the width, not the row count.
    """

    def __init__(
        self, df: DataFrame, width: int, to_blocks: Callable[[Batches], Iterable]
    ):
        self._frame, self._to_blocks = df, to_blocks
        self._first_sweep: Sweep | None = None
        self.width = width

    def fold(
        self,
        summarise: Callable[..., State],
        merge: Callable[[State, State], State],
        state_bytes: int,
    ):
        """Aggregate each block and merge the results. Return ``None`` if the matrix is empty."""
        to_blocks = self._to_blocks
        with limit_batch_size(self._frame.sparkSession, self.width):
            return tree_aggregate(
                self._frame,
                lambda batches: map(summarise, to_blocks(batches)),
                merge,
                state_bytes,
            )

    def sweep(self, probe: np.ndarray) -> Sweep:
        """Compute ``Z.T @ Z @ probe`` in one pass. The first pass also computes row count, means and sums of squares."""
        if self._first_sweep is not None:
            mean = self._first_sweep.mean
            product = self.fold(
                lambda block: block.product_term(probe, mean), np.add, probe.nbytes
            )
            return replace(self._first_sweep, product=product)
        sweep = self.fold(
            lambda block: block.sweep(probe),
            lambda left, right: left.merge(right, probe),
            state_bytes=probe.nbytes + 16 * self.width,
        )
        if sweep is None:
            return Sweep(
                0, np.zeros(self.width), np.zeros(self.width), np.zeros_like(probe)
            )
        require_finite(sweep.squares)
        self._first_sweep = sweep
        return sweep

    def column_summary(self) -> Sweep:
        """Return the row count, means and sums of squares, running a pass only if no sweep has computed them yet."""
        return self._first_sweep or self.sweep(np.empty((self.width, 0)))

    def transform(
        self, function: Callable[..., dict[str, np.ndarray]], schema: str
    ) -> DataFrame:
        """Apply ``function`` to each block and return the resulting columns as a DataFrame."""
        to_blocks = self._to_blocks

        def transform_batches(batches: Batches) -> Batches:
            return (
                pa.RecordBatch.from_struct_array(to_arrow(function(block)))
                for block in to_blocks(batches)
            )

        return map_batches(self._frame, transform_batches, schema)

    @contextmanager
    def cached(self, source: DataFrame | None = None) -> Iterator[RowMatrix]:
        """Cache the rows for a multi-pass algorithm. The first pass populates the cache.

        If given, the parent DataFrame ``source`` is cached instead, so that other steps can share the cache.
        """
        with cached(self._frame if source is None else source):
            yield self


def limit_batch_size(spark: SparkSession, width: int) -> AbstractContextManager:
    """Limit Spark's batches by byte size. With the default row counts, wide batches take hundreds of megabytes."""
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
        "spark.sql.parquet.columnarReaderBatchSize": min(_rows_per_block(width), 4096),
    }
    return tuned(spark, settings)


def _rows_per_block(width: int) -> int:
    return max(MIN_BLOCK_ROWS, BLOCK_CELLS // width)


def dense_matrix(
    df: DataFrame, column: str = "features", width: int | None = None, min_rows: int = 0
) -> RowMatrix:
    """Wrap a vector column as a ``RowMatrix``. If ``width`` is omitted, one row is read to infer it.

    Set ``min_rows`` to request larger blocks, which helps when merging partial aggregates is expensive.
    """
    width = vector_width(df, column) if width is None else width
    block_rows = max(_rows_per_block(width), min_rows)

    def to_blocks(batches: Batches) -> Iterator[DenseBlock]:
        for batch in coalesce_batches(batches, 8 * width * min_rows):
            rows = to_numpy(batch.column(0))
            if rows.shape[1] != width:
                raise BadInputError(
                    f"found vectors of width {rows.shape[1]} in a matrix of width {width}"
                )
            yield from map(
                DenseBlock, np.array_split(rows, max(1, round(len(rows) / block_rows)))
            )

    return RowMatrix(df.select(column), width, to_blocks)


def vector_width(df: DataFrame, column: str = "features") -> int:
    """Infer the vector width from an arbitrary row. Later passes validate the other rows against it."""
    row = df.select(F.size(column)).first()
    if row is None:
        raise TooFewRowsError("the matrix has no rows")
    if (row[0] or 0) < 1:
        raise BadInputError("a vector is null or empty")
    return row[0]


def moments_or_none(
    df: DataFrame, column: str = "features", width: int | None = None
) -> Moments | None:
    """Compute the row count, means and scatter matrix in one pass, or return ``None`` if there are no rows."""
    width = vector_width(df, column) if width is None else width
    if width <= MAX_AGGREGATED_WIDTH:
        moments = _aggregated_moments(df, column, width)
    else:
        matrix = dense_matrix(df, column, width, min_rows=width)
        moments = matrix.fold(
            lambda block: Moments.of(block.rows), Moments.merge, 8 * width**2
        )
    if moments is not None:
        require_finite(moments.scatter)
    return moments


def _aggregated_moments(df: DataFrame, column: str, width: int) -> Moments | None:
    names = [f"x{index}" for index in range(width)]
    value_exprs = (
        f"coalesce(double(get(`{column}`, {index})), double('NaN')) AS x{index}"
        for index in range(width)
    )
    agg_exprs = (
        [f"avg({name})" for name in names],
        [f"max({name}) - min({name})" for name in names],
        [
            f"covar_pop({left}, {right})"
            for left, right in combinations_with_replacement(names, 2)
        ],
    )
    flat_df = df.selectExpr(f"size(`{column}`) <=> {width} AS fits", *value_exprs)
    stats_df = flat_df.selectExpr(
        "count(*)",
        "bool_and(fits)",
        *(f"array({', '.join(exprs)})" for exprs in agg_exprs),
    )
    n_rows, widths_match, mean, ranges, upper_covariance = stats_df.collect()[0]
    if not n_rows:
        return None
    if not widths_match:
        raise BadInputError(f"a vector is null or not of width {width}")
    scatter = np.zeros((width, width))
    scatter[np.triu_indices(width)] = np.multiply(upper_covariance, n_rows)
    non_constant = np.not_equal(ranges, 0)
    return Moments(
        n_rows,
        np.array(mean),
        (scatter + np.triu(scatter, 1).T) * np.outer(non_constant, non_constant),
    )


def moments_of(
    df: DataFrame, column: str = "features", width: int | None = None
) -> Moments:
    """Compute the row count, means and scatter matrix in one pass. Raise if there are no rows."""
    moments = moments_or_none(df, column, width)
    if moments is None:
        raise TooFewRowsError("the matrix has no rows")
    return moments


def require_finite(sums: np.ndarray) -> None:
    """Raise if any sum is non-finite. Invalid values propagate to the sums, so no per-row check is needed."""
    if not np.isfinite(sums).all():
        raise BadInputError(
            "the matrix holds null or non-finite cells, or cells too large to square"
        )

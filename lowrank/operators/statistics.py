"""Aggregations over DataFrames of vectors or matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.errors import BadInputError, TooFewRowsError
from lowrank.functions.vectors import is_complete, is_complete_matrix
from lowrank.linalg.moments import Moments
from lowrank.operators.frames import cells, arrays_to_df
from lowrank.operators.matrix import dense_matrix, require_finite


def matrix_shape(df: DataFrame, column: str = "features") -> tuple[int, int]:
    """Return the row and column counts. Raise ``BadInputError`` if any vectors are null or differ in width."""
    width = F.coalesce(F.size(column), F.lit(-1))
    n_rows, min_width, max_width = df.agg(
        F.count("*"), F.min(width), F.max(width)
    ).collect()[0]
    if min_width != max_width or min_width == -1:
        raise BadInputError("some vectors are null or differ in width")
    return n_rows, max_width or 0


def column_means(df: DataFrame, column: str = "features") -> DataFrame:
    """Return ``n_rows``, ``total`` and ``mean`` for each ``feature``."""
    sums_df = (
        cells(df, column)
        .groupBy("feature")
        .agg(F.count("*").alias("n_rows"), F.sum("value").alias("total"))
    )
    return sums_df.withColumn("mean", F.col("total") / F.col("n_rows"))


def centered_frobenius(
    df: DataFrame, column: str = "features", width: int | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``sum_sq`` and the Frobenius ``norm`` of the centred matrix in a single pass."""
    summary = dense_matrix(df, column, width).column_summary()
    return arrays_to_df(
        df.sparkSession,
        n_rows=summary.n_rows,
        sum_sq=summary.sum_sq,
        norm=np.sqrt(summary.sum_sq),
    )


def matrix_sum(df: DataFrame, column: str, shape: tuple[int, int]) -> DataFrame:
    """Sum the complete matrices in ``column`` element-wise, returning ``i, j, value, n_matrices``."""
    height, width = shape
    entries_df = cells(
        df.filter(is_complete_matrix(column, height, width)),
        F.flatten(column),
        index="cell",
    )
    return _sum_on_grid(entries_df, shape).withColumnRenamed("n_terms", "n_matrices")


def matrix_sum_by_row(
    df: DataFrame, index: str, column: str, shape: tuple[int, int]
) -> DataFrame:
    """Sum the complete vectors by row ``index`` into a zero-initialized matrix, returning ``i, j, value``."""
    height, width = shape
    valid_df = df.filter(
        F.col(index).between(0, height - 1) & is_complete(column, width)
    )
    cell_id = F.col(index).cast("bigint") * width + F.col("feature")
    return _sum_on_grid(
        cells(valid_df, column, index).select(cell_id.alias("cell"), "value"), shape
    ).drop("n_terms")


def _sum_on_grid(df: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Sum ``value`` by ``cell``. A union with one null placeholder per cell includes empty cells without a join."""
    height, width = shape
    grid_df = df.sparkSession.range(height * width).selectExpr(
        "id AS cell", "double(NULL) AS value"
    )
    sums_df = (
        df.unionByName(grid_df)
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"), F.count("value").alias("n_terms"))
    )
    return sums_df.selectExpr(
        f"int(cell div {width}) AS i",
        f"int(cell % {width}) AS j",
        "coalesce(sum, 0D) AS value",
        "n_terms",
    )


def filter_valid_batches(batch_sums: DataFrame, width: int) -> DataFrame:
    """Filter a static or streaming DataFrame of sums to rows with a positive count and complete totals and products."""
    has_complete_sums = is_complete("totals", width) & is_complete_matrix(
        "products", width, width
    )
    return batch_sums.filter((F.col("n_rows") > 0) & has_complete_sums)


def moments_from_sums(batch_sums: DataFrame, width: int) -> Moments:
    """Compute moments from the pre-aggregated ``n_rows``, ``totals`` and ``products`` of each batch.

    Batches are deduplicated on ``batch_id``, so a redelivered batch counts only once.
    """
    deduplicated_df = filter_valid_batches(batch_sums, width).dropDuplicates(
        ["batch_id"]
    )
    entries_df = cells(
        deduplicated_df, F.concat("totals", F.flatten("products")), "n_rows"
    )
    sums_df = entries_df.groupBy("feature").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("value").alias("value")
    )
    table = sums_df.toArrow().sort_by("feature")
    if not len(table):
        raise TooFewRowsError("no batch of sums is usable")
    require_finite(table["value"].to_numpy())
    totals, products = np.split(table["value"].to_numpy(), [width])
    return Moments.from_sums(
        table["n_rows"][0].as_py(), totals, products.reshape(width, width)
    )

"""Query plans for the sparse count matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lowrank.jobs.sparse import fit_sparse, reduce_sparse
from lowrank.linalg.axes import leading_axes
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.fitting import cross_product, model_to_df
from lowrank.operators.frames import matrix_entries_to_df, loadings_to_df
from lowrank.plans.inputs import SPARSE_WIDTH, patterned_map_sql, sparse_matrix
from lowrank.session import make_unique_path

SPARSE_SQL = f"""
cells AS (
    SELECT row_id, feature, sum(value) AS value FROM sparse_entries
    WHERE isfinite(value) AND feature BETWEEN 0 AND {SPARSE_WIDTH - 1} AND row_id IN (SELECT row_id FROM sparse_rows)
    GROUP BY ALL
), stats AS (
    SELECT feature::INT AS feature, (SELECT count(*) FROM sparse_rows) AS n_rows,
           count(*) FILTER (value <> 0) AS n_nonzero, coalesce(sum(value), 0) AS total,
           coalesce(sum(value * value), 0) AS squares
    FROM range({SPARSE_WIDTH}) AS features(feature) LEFT JOIN cells USING (feature) GROUP BY features.feature
)"""


def sparse_frobenius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared Frobenius norm of the centred matrix from its stored entries."""
    return sparse_matrix(spark, data_dir).frobenius()


SPARSE_FROBENIUS_SQL = f"""
WITH {SPARSE_SQL}
SELECT n_rows, sum(squares - total * total / greatest(n_rows, 1)) AS sum_sq FROM stats GROUP BY n_rows"""


def sparse_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's nonzero count, mean and variance, accounting for implicit zeros."""
    return sparse_matrix(spark, data_dir).column_stats()


SPARSE_COLUMN_STATS_SQL = f"""
WITH {SPARSE_SQL}
SELECT feature, n_nonzero, total / n_rows AS mean, squares / n_rows - mean * mean AS variance
FROM stats WHERE n_rows > 0"""


def sparse_cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-product of the centred matrix and its latent scores under ``Model.patterned``."""
    model = Model.patterned(SPARSE_WIDTH)
    product = cross_product(sparse_matrix(spark, data_dir).by_rows(), model)
    values = np.zeros_like(model.components) if product is None else product
    return matrix_entries_to_df(spark, ("feature", "component"), value=values)


SPARSE_CROSS_PRODUCT_SQL = f"""
WITH {SPARSE_SQL}, {patterned_map_sql(SPARSE_WIDTH)}, uncentred AS (
    SELECT row_id, coalesce(sum(value * p0), 0) AS y0, coalesce(sum(value * p1), 0) AS y1
    FROM sparse_rows LEFT JOIN (cells JOIN latent_map USING (feature)) USING (row_id) GROUP BY row_id
), scores AS (
    SELECT row_id, y0 - avg(y0) OVER () AS x0, y1 - avg(y1) OVER () AS x1 FROM uncentred
), crossed AS (
    SELECT feature, coalesce(sum(value * x0), 0) AS a0, coalesce(sum(value * x1), 0) AS a1
    FROM pattern LEFT JOIN (cells JOIN scores USING (row_id)) USING (feature) GROUP BY feature
)
SELECT feature, unnest([0, 1]) AS component, unnest([a0, a1]) AS value FROM crossed"""


def sparse_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component model for ten iterations, saving the model and quarantining skipped entries."""
    model = fit_sparse(
        sparse_matrix(spark, data_dir),
        make_unique_path(spark, "counts"),
        FitSettings(max_iter=10),
    )
    return model_to_df(spark, model).drop("n_rows")


def sparse_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each row to two dense coordinates and report its reconstruction error."""
    return reduce_sparse(
        sparse_matrix(spark, data_dir),
        make_unique_path(spark, "counts"),
        FitSettings(dim=2, max_iter=10),
    )


def approx_sparse_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top five principal axes in a few passes over the data."""
    with sparse_matrix(spark, data_dir).by_rows().cached() as matrix:
        return loadings_to_df(spark, leading_axes(matrix, 5, tol=0.01, oversample=5))

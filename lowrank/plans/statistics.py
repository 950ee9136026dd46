"""Query plans for dense matrix summary statistics and the sufficient statistics of one EM iteration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lowrank.linalg import em
from lowrank.linalg.model import Model
from lowrank.operators import fitting, rows, statistics
from lowrank.operators.frames import (
    cells,
    matrix_entries_to_df,
    arrays_to_df,
    index_range,
)
from lowrank.operators.labels import encode_labels
from lowrank.operators.matrix import dense_matrix, moments_or_none
from lowrank.plans.inputs import (
    BATCH_WIDTH,
    OBSERVATION_WIDTH,
    OBSERVATIONS_SQL,
    PROFILE_WIDTH,
    PROFILES_SQL,
    is_complete_sql,
    observation_rows,
    patterned_map_sql,
    profile_rows,
)
from lowrank.sources.tables import read_table

EMPTY_MATRIX = np.empty((0, 0))


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, sum and mean of each feature over the complete observations."""
    return statistics.column_means(observation_rows(spark, data_dir))


COLUMN_MEANS_SQL = f"""
WITH {OBSERVATIONS_SQL}
SELECT feature, count(*) AS n_rows, sum(value) AS total, avg(value) AS mean FROM cells GROUP BY feature"""


def _observations_and_mean(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, np.ndarray]:
    observations = observation_rows(spark, data_dir)
    return (
        observations,
        dense_matrix(observations, width=OBSERVATION_WIDTH).column_summary().mean,
    )


def center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the column means from the complete observations and return one row per cell."""
    return cells(
        rows.center(*_observations_and_mean(spark, data_dir)), "centered", "obs_id"
    )


CENTER_SQL = (
    f"WITH {OBSERVATIONS_SQL} SELECT id AS obs_id, feature, z AS value FROM centred"
)


def row_sq_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete observation's squared distance from the mean vector."""
    return rows.row_sq_deviation(*_observations_and_mean(spark, data_dir)).select(
        "obs_id", "sq_deviation"
    )


ROW_SQ_DEVIATION_SQL = f"""
WITH {OBSERVATIONS_SQL}
SELECT id AS obs_id, sum(z * z) AS sq_deviation FROM centred GROUP BY id"""


def centered_frobenius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squares and Frobenius norm of the centred wide profiles in a single pass."""
    return statistics.centered_frobenius(
        profile_rows(spark, data_dir), "levels", PROFILE_WIDTH
    )


CENTERED_FROBENIUS_SQL = f"""
WITH {PROFILES_SQL}
SELECT count(DISTINCT id) AS n_rows, coalesce(sum(z * z), 0) AS sum_sq, sqrt(sum_sq) AS norm FROM centred"""

SCORES_SQL = """
scores AS (
    SELECT id, sum(z * p0) AS x0, sum(z * p1) AS x1 FROM centred JOIN latent_map USING (feature) GROUP BY id
), crossed AS (
    SELECT feature, sum(z * x0) AS a0, sum(z * x1) AS a1 FROM centred JOIN scores USING (id) GROUP BY feature
), gram AS (
    SELECT sum(x0 * x0) AS g00, sum(x0 * x1) AS g01, sum(x1 * x1) AS g11 FROM scores HAVING count(*) > 0
)"""

ONE_STEP_SQL = f"""
{OBSERVATIONS_SQL}, {patterned_map_sql(OBSERVATION_WIDTH)}, {SCORES_SQL},
stepped AS (
    SELECT feature, a0, a1, (g00 + a) * (g11 + d) - (g01 + b) * (g01 + b) AS det,
           (a0 * (g11 + d) - a1 * (g01 + b)) / det AS c0, (a1 * (g00 + a) - a0 * (g01 + b)) / det AS c1
    FROM crossed, gram, damped
), noise AS (
    SELECT (sum(z * z) - (SELECT sum(c0 * a0 + c1 * a1) FROM stepped)) / count(*) AS noise_variance FROM centred
)"""


def cross_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-product of the centred wide profiles and their latent scores under ``Model.patterned``."""
    matrix = dense_matrix(profile_rows(spark, data_dir), "levels", PROFILE_WIDTH)
    product = fitting.cross_product(matrix, Model.patterned(PROFILE_WIDTH))
    return matrix_entries_to_df(
        spark,
        ("feature", "component"),
        value=EMPTY_MATRIX if product is None else product,
    )


CROSS_PRODUCT_SQL = f"""
WITH {PROFILES_SQL}, {patterned_map_sql(PROFILE_WIDTH)}, {SCORES_SQL}
SELECT feature, unnest([0, 1]) AS component, unnest([a0, a1]) AS value FROM crossed"""


def latent_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix of the observations' latent scores under ``Model.patterned``."""
    matrix = dense_matrix(observation_rows(spark, data_dir), width=OBSERVATION_WIDTH)
    gram = fitting.latent_gram(matrix, Model.patterned(OBSERVATION_WIDTH))
    return matrix_entries_to_df(
        spark, ("i", "j"), value=EMPTY_MATRIX if gram is None else gram
    )


LATENT_GRAM_SQL = f"""
WITH {ONE_STEP_SQL}
SELECT unnest([0, 0, 1, 1]) AS i, unnest([0, 1, 0, 1]) AS j, unnest([g00, g01, g01, g11]) AS value FROM gram"""


def reconstruction_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the noise update's cross term between the ``Model.patterned`` scores and the updated components."""
    moments = moments_or_none(
        observation_rows(spark, data_dir), width=OBSERVATION_WIDTH
    )
    if moments is None or moments.n_rows < 2:
        return arrays_to_df(spark, value=0.0)
    model = Model.patterned(OBSERVATION_WIDTH)
    return arrays_to_df(
        spark,
        value=fitting.reconstruction_term(
            moments, model, em.step(moments, model).components
        ),
    )


RECONSTRUCTION_TERM_SQL = f"""
WITH {ONE_STEP_SQL}
SELECT coalesce(sum(z * (x0 * c0 + x1 * c1)), 0) AS value
FROM centred JOIN scores USING (id) JOIN stepped USING (feature)"""


def em_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the components and noise variance after one EM iteration from ``Model.patterned``."""
    model = fitting.em_step(
        observation_rows(spark, data_dir), Model.patterned(OBSERVATION_WIDTH)
    )
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        c=model.components,
        noise_variance=model.noise_variance,
    )


EM_STEP_SQL = (
    f"WITH {ONE_STEP_SQL} SELECT feature, c0, c1, noise_variance FROM stepped, noise"
)


def noise_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual variance per cell after one EM iteration from ``Model.patterned``."""
    model = fitting.em_step(
        observation_rows(spark, data_dir), Model.patterned(OBSERVATION_WIDTH)
    )
    return arrays_to_df(spark, noise_variance=model.noise_variance)


NOISE_VARIANCE_SQL = f"WITH {ONE_STEP_SQL} SELECT noise_variance FROM noise"


def matrix_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the batches by ``batch_id`` and sum their product matrices."""
    batches = read_table(spark, data_dir, "batch_sums").dropDuplicates(["batch_id"])
    return statistics.matrix_sum(batches, "products", (BATCH_WIDTH, BATCH_WIDTH))


MATRIX_SUM_SQL = f"""
WITH counted AS (
    SELECT DISTINCT batch_id, products FROM batch_sums
    WHERE len(products) = {BATCH_WIDTH}
      AND len(list_filter(products, lambda line: {is_complete_sql("line", BATCH_WIDTH)})) = {BATCH_WIDTH}
)
SELECT i::INT AS i, j::INT AS j, coalesce(sum(products[i + 1][j + 1]), 0) AS value, count(batch_id) AS n_matrices
FROM (SELECT * FROM range({BATCH_WIDTH}) AS down(i), range({BATCH_WIDTH}) AS across(j)) LEFT JOIN counted ON true
GROUP BY ALL"""


def matrix_sum_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each feature by class and return a square matrix with one row per class code."""
    encoded = encode_labels(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "class_codes"),
    )
    return statistics.matrix_sum_by_row(
        encoded, "code", "features", (OBSERVATION_WIDTH, OBSERVATION_WIDTH)
    )


MATRIX_SUM_BY_ROW_SQL = f"""
WITH {OBSERVATIONS_SQL}, totals AS (
    SELECT code AS i, feature AS j, sum(value) AS value
    FROM cells JOIN matrix USING (id) JOIN class_codes ON label = encode(class_name) GROUP BY ALL
)
SELECT i::INT AS i, j::INT AS j, coalesce(value, 0) AS value
FROM (SELECT * FROM range({OBSERVATION_WIDTH}) AS down(i), range({OBSERVATION_WIDTH}) AS across(j))
LEFT JOIN totals USING (i, j)"""

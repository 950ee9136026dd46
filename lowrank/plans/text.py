"""Query plans for text matrices and ARFF files stored as tables of lines, and for exporting tables as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.operators import arff, covariance, matrix_text
from lowrank.operators.fitting import fit
from lowrank.operators.frames import cells, arrays_to_df, index_range
from lowrank.operators.labels import encode_labels
from lowrank.plans.inputs import (
    OBSERVATION_WIDTH,
    OBSERVATIONS_SQL,
    PARSED_LINES_SQL,
    observation_rows,
    text_rows,
)
from lowrank.session import make_unique_path
from lowrank.sources import matrix_files
from lowrank.sources.arff_files import arff_from_lines
from lowrank.sources.tables import read_table
from lowrank.sources.text_files import TextFiles


def parse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every numeric line, regardless of width, and return one row per cell."""
    return cells(
        matrix_text.parse_rows(read_table(spark, data_dir, "matrix_lines")),
        "features",
        "line_id",
    )


PARSE_ROWS_SQL = f"""
WITH {PARSED_LINES_SQL}
SELECT line_id, (generate_subscripts(vector, 1) - 1)::INT AS feature, unnest(vector) AS value FROM parsed"""


def format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each complete observation as a text matrix line."""
    return matrix_text.format_rows(observation_rows(spark, data_dir)).select(
        "obs_id", "line"
    )


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shape of each text matrix and whether all of its lines are valid for fitting."""
    return matrix_text.matrix_shapes(
        matrix_text.parse_rows(read_table(spark, data_dir, "matrix_lines"))
    )


MATRIX_SHAPE_SQL = f"""
WITH {PARSED_LINES_SQL}, measured AS (
    SELECT file_name, len(vector)::INT AS width, arg_min(width, line_id) OVER (PARTITION BY file_name) AS n_cols
    FROM parsed
)
SELECT file_name, count(*) AS n_lines, count(*) FILTER (width = n_cols) AS n_rows, n_cols,
       min(width) AS min_width, max(width) AS max_width, n_rows = n_lines AS is_clean
FROM measured GROUP BY file_name, n_cols"""


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise column covariance and correlation, treating all text lines as one matrix."""
    return covariance.covariance_pairs(*text_rows(spark, data_dir))


COVARIANCE_MATRIX_SQL = f"""
WITH {PARSED_LINES_SQL}, cells AS (
    SELECT line_id, (generate_subscripts(vector, 1) - 1)::INT AS feature, unnest(vector) AS value
    FROM parsed WHERE len(vector) = (SELECT arg_min(len(vector), line_id) FROM parsed)
)
SELECT a.feature AS i, b.feature AS j, covar_pop(a.value, b.value) AS covariance,
       covariance / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS correlation
FROM cells AS a JOIN cells AS b USING (line_id) GROUP BY a.feature, b.feature"""


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by each principal axis of the text matrix."""
    return covariance.explained_variance(*text_rows(spark, data_dir))


def arff_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each numeric ARFF attribute by class: missing values, zeros, mean and standard deviation."""
    files = arff_from_lines(read_table(spark, data_dir, "arff_lines"))
    return arff.attribute_summary(
        arff.kept_rows(arff.parse_labelled_rows(files.lines, files.headers))
    )


def write_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete observations as a text matrix ordered by ID, then read it back as one row per cell."""
    path = make_unique_path(spark, "observations")
    matrix_files.write_matrix(
        observation_rows(spark, data_dir), path, order_by="obs_id"
    )
    reloaded = matrix_files.scan_matrix(TextFiles(spark, path), OBSERVATION_WIDTH).rows
    return cells(reloaded.withColumnRenamed("line_id", "row_no"), "features", "row_no")


WRITE_MATRIX_SQL = f"""
WITH {OBSERVATIONS_SQL}
SELECT dense_rank() OVER (ORDER BY id) - 1 AS row_no, feature, value FROM cells"""


def write_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the observations, write the components as text, then read them back."""
    path = make_unique_path(spark, "observations_C")
    model = fit(observation_rows(spark, data_dir), width=OBSERVATION_WIDTH)
    matrix_files.write_components(spark, model.components, path, as_folder=True)
    return arrays_to_df(
        spark,
        feature=index_range(model.width),
        c=matrix_files.read_components(spark, path),
    )


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export observations of the expected width to CSV with their class codes, then read them back."""
    path = make_unique_path(spark, "observations")
    observations = read_table(spark, data_dir, "observations").filter(
        F.size("features") == OBSERVATION_WIDTH
    )
    encoded = encode_labels(observations, read_table(spark, data_dir, "class_codes"))
    matrix_files.export_table(
        encoded.select("obs_id", "site_id", "features", "code"), path
    )
    features_ddl = ", ".join(f"f{index} double" for index in range(OBSERVATION_WIDTH))
    return spark.read.csv(
        path,
        f"obs_id bigint, site_id bigint, {features_ddl}, code int",
        mode="FAILFAST",
    )


FINITE_FEATURES_SQL = ", ".join(
    f"CASE WHEN isfinite(features[{index + 1}]) THEN features[{index + 1}] END AS f{index}"
    for index in range(OBSERVATION_WIDTH)
)

EXPORT_TABLE_SQL = f"""
SELECT obs_id, site_id, {FINITE_FEATURES_SQL}, code
FROM observations LEFT JOIN class_codes ON label = encode(class_name) WHERE len(features) = {OBSERVATION_WIDTH}"""

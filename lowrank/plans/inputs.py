"""Input matrix loaders for the query plans, and their SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowrank.linalg.axes import Axes, principal_axes
from lowrank.operators.labels import encode_labels
from lowrank.operators.matrix import moments_of
from lowrank.operators.matrix_text import find_width, matrix_rows, parse_rows
from lowrank.operators.rows import complete_rows
from lowrank.operators.sparse import SparseMatrix
from lowrank.sources.tables import read_table

# Expected vector width for each input table.
OBSERVATION_WIDTH = 16
PROFILE_WIDTH = 4096
EMBEDDING_WIDTH = 64
SPARSE_WIDTH = 25_000
BATCH_WIDTH = 6

# Typical schema of the screening ARFF files: numeric attributes followed by one of these class labels.
SCREENING_WIDTH = 8
SCREENING_CLASSES = ("screen_clear", "screen_flagged")

# Number of principal axes used to model the observations.
OBSERVATION_AXES = 3


def observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(read_table(spark, data_dir, "observations"), OBSERVATION_WIDTH)


def encoded_observation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_labels(
        observation_rows(spark, data_dir), read_table(spark, data_dir, "class_codes")
    )


def observation_axes(df: DataFrame) -> Axes:
    return principal_axes(moments_of(df, width=OBSERVATION_WIDTH), OBSERVATION_AXES)


def profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(
        read_table(spark, data_dir, "wide_profiles"), PROFILE_WIDTH, "levels"
    )


def embedding_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(
        read_table(spark, data_dir, "embeddings"), EMBEDDING_WIDTH, "embedding"
    )


def sparse_matrix(spark: SparkSession, data_dir: str) -> SparseMatrix:
    rows, entries = (
        read_table(spark, data_dir, name) for name in ("sparse_rows", "sparse_entries")
    )
    return SparseMatrix(rows, entries, SPARSE_WIDTH)


def text_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Parse all text lines as one matrix and return it with its width (empty, width 1, if no line is numeric)."""
    lines = read_table(spark, data_dir, "matrix_lines")
    width = find_width(lines) or 1
    return matrix_rows(parse_rows(lines), width), width


def is_complete_sql(vector: str, width: int | str) -> str:
    return f"(len({vector}) = {width} AND len(list_filter({vector}, lambda x: isfinite(x))) = {width})"


def patterned_map_sql(width: int) -> str:
    """Build the ``damped`` (inverse of M, as a, b, d) and ``latent_map`` CTEs for ``Model.patterned(width)``."""
    return f"""
pattern AS (
    SELECT j::INT AS feature, (14 * (j + 1) % 11 - 5) / 4 + (j = 0)::INT AS c0,
           (21 * (j + 1) % 11 - 5) / 4 + (j = 1)::INT AS c1
    FROM range({width}) AS features(j)
), damped AS (
    SELECT m11 / (m00 * m11 - m01 * m01) AS a, -m01 / (m00 * m11 - m01 * m01) AS b, m00 / (m00 * m11 - m01 * m01) AS d
    FROM (SELECT sum(c0 * c0) + 1 AS m00, sum(c0 * c1) AS m01, sum(c1 * c1) + 1 AS m11 FROM pattern)
), latent_map AS (
    SELECT feature, c0 * a + c1 * b AS p0, c0 * b + c1 * d AS p1 FROM pattern, damped
)"""


CENTRED_CELLS_SQL = """
cells AS (
    SELECT id, (generate_subscripts(vector, 1) - 1)::INT AS feature, unnest(vector)::DOUBLE AS value FROM matrix
), centred AS (
    SELECT id, feature, value - avg(value) OVER (PARTITION BY feature) AS z FROM cells
)"""

OBSERVATIONS_SQL = f"""
matrix AS (
    SELECT obs_id AS id, features AS vector, * FROM observations WHERE {is_complete_sql("features", OBSERVATION_WIDTH)}
), {CENTRED_CELLS_SQL}"""

PROFILES_SQL = f"""
matrix AS (
    SELECT profile_id AS id, levels AS vector FROM wide_profiles WHERE {is_complete_sql("levels", PROFILE_WIDTH)}
), {CENTRED_CELLS_SQL}"""

PADDING_SQL = "' ' || chr(9) || chr(13)"
DECIMAL_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

PARSED_LINES_SQL = f"""
split_lines AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, {PADDING_SQL})) AS fields
    FROM matrix_lines
), parsed AS (
    SELECT line_id, file_name, CASE WHEN list_bool_and(list_transform(
        fields, lambda field: regexp_full_match(field, {DECIMAL_SQL}) AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
    )) THEN try_cast(fields AS DOUBLE[]) END AS vector
    FROM split_lines
)"""

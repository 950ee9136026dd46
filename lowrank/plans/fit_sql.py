"""Recursive SQL reference implementation of the default three-dimensional fit. Matrices are lists of rows."""

from __future__ import annotations

import numpy as np

from lowrank.linalg.model import FitSettings

# Maximum matrix width covered by the initial values embedded in the SQL.
MAX_WIDTH = 32

_DEFAULTS = FitSettings()
_DRAWS = (
    np.random.RandomState(_DEFAULTS.seed).standard_normal(3 * MAX_WIDTH + 1).tolist()
)


def _matmul_transposed_sql(left: str, right: str) -> str:
    return f"list_transform({left}, lambda l: list_transform({right}, lambda r: list_dot_product(l, r)))"


def _transpose_sql(matrix: str) -> str:
    return f"list_transform([1, 2, 3], lambda k: list_transform({matrix}, lambda line: line[k]))"


def _matrix_3x3_sql(entry: str) -> str:
    return f"list_transform([1, 2, 3], lambda i: list_transform([1, 2, 3], lambda j: {entry}))"


def _inverse_transpose_sql(matrix: str) -> str:
    rows = [f"{matrix}[{index}]::DOUBLE[3]" for index in (1, 2, 3)]
    cofactors = [
        f"array_cross_product({rows[index - 2]}, {rows[index - 1]})::DOUBLE[]"
        for index in range(3)
    ]
    determinant = f"list_dot_product({matrix}[1], {cofactors[0]})"
    return _matrix_3x3_sql(f"[{', '.join(cofactors)}][i][j] / {determinant}")


# Expressions for one EM step in evaluation order, given the components c, noise variance s and scatter matrix.
_STEP_EXPRESSIONS = {
    "c_t": _transpose_sql("c"),
    "m": _matrix_3x3_sql("list_dot_product(c_t[i], c_t[j]) + s * (i = j)::INT"),
    "m_inverse": _inverse_transpose_sql("m"),
    "p_t": _matmul_transposed_sql("m_inverse", "c"),
    "a": _matmul_transposed_sql("scatter", "p_t"),
    "a_t": _transpose_sql("a"),
    "b": _matrix_3x3_sql("list_dot_product(p_t[i], a_t[j]) + s * m_inverse[i][j]"),
    "b_inverse_t": _inverse_transpose_sql("b"),
    "new_c": _matmul_transposed_sql("a", "b_inverse_t"),
    "new_s": "(sum_sq - list_dot_product(flatten(new_c), flatten(a))) / (n_rows * len(c))",
    "moved": "greatest(list_distance(flatten(new_c), flatten(c)), abs(new_s - s))",
}


def _em_step_sql(source: str) -> str:
    for name, expression in _STEP_EXPRESSIONS.items():
        source = f"(SELECT *, {expression} AS {name} FROM {source})"
    return source


# CTEs that aggregate `samples` (key, id, vector) into `scatters` (key, n_rows, mean, scatter, sum_sq).
SCATTERS_SQL = """
deviations AS MATERIALIZED (
    SELECT key, id, i, avg(value) OVER (PARTITION BY key, i) AS mean, value - mean AS z
    FROM (SELECT key, id, generate_subscripts(vector, 1) AS i, unnest(vector) AS value FROM samples)
), scatter_rows AS (
    SELECT key, i, any_value(n) AS n, any_value(mean) AS mean, list(total ORDER BY j) AS line
    FROM (SELECT key, a.i, b.i AS j, count(*) AS n, any_value(a.mean) AS mean, sum(a.z * b.z) AS total
          FROM deviations AS a JOIN deviations AS b USING (key, id) GROUP BY ALL)
    GROUP BY ALL
), scatters AS MATERIALIZED (
    SELECT key, any_value(n) AS n_rows, list(mean ORDER BY i) AS mean, list(line ORDER BY i) AS scatter,
           sum(line[i]) AS sum_sq
    FROM scatter_rows GROUP BY key
)"""

# Rank check: the keys of `scatters` with residual variance after regressing out their three highest-variance features.
VARYING_SQL = """
remainders AS (
    SELECT key, n_rows, scatter AS rest, 0 AS n_removed FROM scatters
    UNION ALL
    SELECT key, n_rows, list_transform(rest, lambda line: list_transform(
               line, lambda x, j: x - line[k] * rest[k][j] / rest[k][k])), n_removed + 1
    FROM (SELECT *, list_grade_up(list_transform(rest, lambda line, i: line[i]))[-1] AS k FROM remainders)
    WHERE n_removed < 4 AND rest[k][k] / n_rows > 1e-9
), varying AS (
    SELECT key FROM remainders WHERE n_removed = 4
)"""

_UNFINISHED_FITS_SQL = f"(FROM steps JOIN scatters USING (key) WHERE NOT converged AND iterations < {_DEFAULTS.max_iter})"

# CTEs that build `fits` from `samples`: the columns of `scatters`, the final c and s, `iterations` and `converged`.
FITS_SQL = f"""
{SCATTERS_SQL}, {VARYING_SQL}, steps AS (
    SELECT key, list_transform(scatter, lambda line, i: draws[3 * i - 2 : 3 * i]) AS c,
           draws[3 * len(scatter) + 1] AS s, 0 AS iterations, false AS converged
    FROM scatters JOIN varying USING (key), (SELECT '{_DRAWS}'::DOUBLE[] AS draws)
    UNION ALL
    SELECT key, new_c, new_s, iterations + 1, moved < {_DEFAULTS.tol} FROM {_em_step_sql(_UNFINISHED_FITS_SQL)}
), fits AS (
    SELECT * FROM steps JOIN scatters USING (key) WHERE converged OR iterations = {_DEFAULTS.max_iter}
), fitted_features AS (
    SELECT *, (i - 1)::INT AS feature, c[i][1] AS c0, c[i][2] AS c1, c[i][3] AS c2
    FROM (SELECT *, generate_subscripts(c, 1) AS i FROM fits)
)"""

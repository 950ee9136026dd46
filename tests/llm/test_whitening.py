"""Test whitening against NumPy's double-precision eigensolver. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowrank.llm import queries, refinement
from lowrank.llm.refinement import refine, refined_eigensystem
from lowrank.llm.whitening import WhiteningModel, fit_whitening, identity_error, whiten
from tests.llm.samples import embeddings, read_table_rows, with_columns
from tests.support import assert_close, get_executed_plan

INVALID_VECTORS = [
    None,
    [],
    [1.0] * 3,
    [1.0] * 9000,
    [None] + [1.0] * 9,
    [math.nan] * 10,
    [1.0] * 9 + [-math.inf],
]

SPECTRA = {
    "apart": np.linspace(1, 2, 60),
    "graded": np.logspace(-14, 0, 40),
    "clustered": np.concatenate(
        [1 + 1e-10 * np.arange(9), 2 + 1e-7 * np.arange(9), 3 + 1e-5 * np.arange(9)]
    ),
    "repeated": np.repeat([0.0, 1.0, 5.0], 7),
    "huge": np.linspace(1e200, 2e200, 9),
    "tiny": np.linspace(1e-200, 2e-200, 9),
    "zero": np.zeros(4),
    "single": np.array([3.0]),
}


def make_matrix_with_spectrum(spectrum, seed=0):
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
    ).Q
    matrix = rotation * spectrum @ rotation.T
    return (matrix + matrix.T) / 2, rotation


def assert_eigendecomposition(matrix, spectrum):
    eigenvalues, eigenvectors, _ = refined_eigensystem(matrix)
    tolerance = 2e-14 * np.abs(spectrum).max()
    assert np.abs(eigenvalues - np.sort(spectrum)[::-1]).max() <= tolerance
    assert np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max() <= tolerance
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= 1e-14


@pytest.mark.parametrize("spectrum", SPECTRA.values(), ids=SPECTRA)
def test_eigenvectors_reach_double_precision(spectrum):
    assert_eigendecomposition(make_matrix_with_spectrum(spectrum)[0], spectrum)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.floats(-17, 0), min_size=1, max_size=30), st.integers(0, 99))
def test_refinement_converges_for_any_eigengap(log_gaps, seed):
    spectrum = np.cumsum(10.0 ** np.array(log_gaps))
    assert_eigendecomposition(make_matrix_with_spectrum(spectrum, seed)[0], spectrum)


def test_refinement_converges_quadratically_from_single_precision_without_subspace_solve(
    monkeypatch,
):
    monkeypatch.delattr(refinement, "_separated")
    errors = refined_eigensystem(make_matrix_with_spectrum(SPECTRA["apart"])[0]).errors
    assert 1e-8 < errors[0] < 1e-5 and errors[1] < 1e-10 and len(errors) == 3


def test_subspace_solve_resolves_eigenvalue_cluster_below_single_precision():
    matrix, rotation = make_matrix_with_spectrum(
        np.array([1, 1 + 1e-9, 1 + 2e-9, 2, 3])
    )
    initial_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(
        float
    )
    assert np.abs(np.abs(initial_vectors.T @ rotation) - np.eye(5)).max() > 0.1
    assert (
        np.abs(
            np.abs(refine(matrix, initial_vectors)[0].T @ rotation) - np.eye(5)
        ).max()
        < 1e-5
    )


def expected_rows(rows):
    """Return the IDs, deviations, whitened coordinates and explained variance ratios for complete rows."""
    ids, vectors = zip(*sorted(rows, key=lambda row: row[0]))
    points = (
        np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
        + 100_000
    )
    deviations = ((len(points) * points - points.sum(axis=0)).astype(object) ** 2).sum(
        axis=1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    top_indices = np.flatnonzero(eigenvalues > 1e-6)[::-1][:8]
    whitened = (
        (points - points.mean(axis=0))
        @ eigenvectors[:, top_indices]
        / np.sqrt(eigenvalues[top_indices])
    )
    return ids, deviations, whitened, eigenvalues[top_indices] / eigenvalues.sum()


def assert_query_matches_reference(spark, data_dir, rows):
    ids, deviations, whitened, variance_ratios = expected_rows(rows)
    result = (
        queries.whitened_embeddings(spark, data_dir)
        .orderBy("component", "vec_id")
        .toArrow()
    )
    int64_deviations = [
        int(deviation) if deviation < 2**63 else None for deviation in deviations
    ]
    assert result["vec_id"].to_pylist() == list(ids) * len(variance_ratios)
    assert (
        result["component"].to_pylist()
        == np.repeat(range(1, len(variance_ratios) + 1), len(ids)).tolist()
    )
    assert result["deviation"].to_pylist() == int64_deviations * len(variance_ratios)
    assert set(result["n"].to_pylist()) == {len(ids)}
    actual = result["whitened"].to_numpy().reshape(-1, len(ids)).T
    assert_close(actual * np.sign(np.sum(actual * whitened, axis=0)), whitened, 1e-10)
    assert_close(result["explained"], np.repeat(variance_ratios, len(ids)), 1e-12)
    (error,) = set(result["identity_error"].to_pylist())
    assert error < 1e-12


def test_query_matches_reference(spark, tables):
    assert_query_matches_reference(
        spark, tables, read_table_rows(tables, "embeddings", "vec_id", "embedding")
    )


@pytest.mark.parametrize(("n_rows", "scale"), [(90, 1.0), (90, 1e4), (4, 1.0)])
def test_query_handles_edge_case_rows_small_inputs_and_deviation_overflow(
    spark, tmp_path, n_rows, scale
):
    rows = list(
        enumerate((scale * np.random.default_rng(2).normal(size=(n_rows, 10))).tolist())
    )
    rows += [rows[0]] * (n_rows // 2)
    invalid_rows = enumerate([*INVALID_VECTORS, [3e38] * 10], 1000)
    embeddings(spark, [*rows, *invalid_rows]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert_query_matches_reference(spark, str(tmp_path), rows)


@pytest.mark.parametrize(
    "vectors", [[], [None, []], [[1.0, 2.0]], [[0.1, 0.7] * 4] * 9]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = embeddings(spark, list(enumerate(vectors)))
    assert [row.whitened for row in whiten(df, fit_whitening(df)).collect()] == [
        [] for vector in vectors if vector
    ]
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitening_handles_equal_variances_and_large_offset(spark):
    points = 1e9 + np.vstack([np.eye(12), -np.eye(12)]) * np.repeat([1.0, 1e4], 6)
    df = spark.createDataFrame(
        [(row,) for row in points.tolist()], "embedding array<double>"
    )
    assert identity_error(whiten(df, fit_whitening(df)), 12) < 1e-7


def test_saved_model_whitens_new_rows_and_preserves_columns(spark, tmp_path):
    rows = np.random.default_rng(3).normal(size=(50, 6)).astype(np.float32) * [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    fit_whitening(embeddings(spark, [(None, row) for row in rows.tolist()]), 4).save(
        spark, f"{tmp_path}/model"
    )
    model = WhiteningModel.load(spark, f"{tmp_path}/model")
    scaled_df = spark.createDataFrame(
        [(row,) for row in (2 * rows).tolist()], "embedding array<float>"
    )
    result = whiten(with_columns(scaled_df, "Whitened carried width a.b"), model)
    assert result.columns == ["embedding", "carried", "width", "a.b", "whitened"]
    assert identity_error(result, 4) == pytest.approx(3)
    assert "Exchange" not in get_executed_plan(result)

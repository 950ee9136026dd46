"""Validate every plan against SQL, a brute-force reference, or its accuracy guarantee."""

import math

import numpy as np
import pandas as pd
import pytest

from lowrank.plans import (
    axes,
    fitting,
    labels,
    monitoring,
    reduction,
    sparse,
    statistics,
    text,
)
from tests import formulas
from tests.brute_force import ExpectedResults, get_field_values
from tests.support import assert_close, assert_same_rows, read_output_matrix, run_sql


@pytest.fixture(scope="module")
def expected(data_dir):
    return ExpectedResults(data_dir)


def select_numbered_columns(result, prefix):
    return result.filter(regex=rf"^{prefix}\d$").to_numpy()


def nearest_mean_accuracy(train_rows, train_labels, test_rows, test_labels):
    classes = np.unique(train_labels)
    distances = [
        np.sum(
            (test_rows - train_rows[train_labels == label].mean(axis=0)) ** 2, axis=1
        )
        for label in classes
    ]
    return np.mean(classes[np.argmin(distances, axis=0)] == test_labels)


def test_format_rows(spark, data_dir, expected):
    lines = text.format_rows(spark, data_dir).toPandas().sort_values("obs_id")
    assert lines.obs_id.tolist() == expected.ids
    assert [formulas.numbers(line) for line in lines.line] == expected.rows.tolist()


def test_fit_with_missing(spark, data_dir, expected):
    result = fitting.fit_with_missing(spark, data_dir).toPandas()
    rows = expected.gappy[1][~np.isnan(expected.gappy[1]).all(axis=1)]
    mean = result["mean"].to_numpy()
    components = select_numbered_columns(result, "c")
    covariance = components @ components.T + result.noise_variance[0] * np.eye(16)
    assert (result.n_rows[0], result.n_missing[0]) == (len(rows), np.isnan(rows).sum())
    assert result.log_likelihood[0] == pytest.approx(
        formulas.marginal_log_density(rows, mean, covariance), abs=1e-8
    )
    best_log_likelihood = formulas.marginal_log_density(
        rows, *formulas.fit_with_missing_values(rows, 3, steps=30)
    )
    assert result.log_likelihood[0] >= best_log_likelihood - 1e-7


def test_approx_sparse_axes(spark, data_dir, expected):
    result = sparse.approx_sparse_axes(spark, data_dir).toPandas()
    vectors = result.pivot(
        index="feature", columns="component", values="loading"
    ).to_numpy()
    variances = result.groupby("component").variance.first().to_numpy()
    active_columns = expected.sparse[:, expected.sparse.any(axis=0)]
    active_columns = active_columns - active_columns.mean(axis=0)
    optimal_variance = np.linalg.eigvalsh(active_columns @ active_columns.T)[
        -5:
    ].sum() / len(active_columns)
    assert_close(vectors.T @ vectors, np.eye(5))
    assert_close(variances, (expected.sparse @ vectors).var(axis=0))
    assert np.all(np.diff(variances) <= 0)
    assert variances.sum() >= 0.999 * optimal_variance


def test_approx_wide_spectrum(spark, data_dir, expected):
    result = axes.approx_wide_spectrum(spark, data_dir).toPandas()
    eigenvalues = formulas.compute_spectrum(expected.levels)[0]
    assert np.all(
        np.abs(result.variance - eigenvalues[:10]) <= 0.02 * eigenvalues[:10] + 1e-9
    )
    assert np.all(np.diff(result.variance) <= 0)
    assert_close(result.total_variance, [eigenvalues.sum()] * 10)
    assert_close(result.share, result.variance / eigenvalues.sum())


def test_approx_axes_by_sample(spark, data_dir, expected):
    result = axes.approx_axes_by_sample(spark, data_dir).toPandas()
    vectors = select_numbered_columns(result, "a")
    eigenvalues = formulas.compute_spectrum(expected.rows)[0]
    assert (result.n_rows[0], result.n_sampled[0]) == (
        len(expected.rows),
        min(2000, len(expected.rows)),
    )
    assert_close(vectors.T @ vectors, np.eye(3))
    assert_close(
        result.kept_share[0],
        (expected.rows @ vectors).var(axis=0).sum() / eigenvalues.sum(),
    )
    assert result.kept_share[0] >= 0.98 * eigenvalues[:3].sum() / eigenvalues.sum()


def test_fit_robust_writes_excluded_rows(spark, data_dir, expected, tmp_path):
    result = fitting.fit_robust(spark, data_dir, f"{tmp_path}/out").toPandas()
    inlier_mask = ~np.isin(
        expected.ids, pd.read_parquet(tmp_path / "out_left_out").obs_id
    )
    assert inlier_mask.sum() == result.n_kept[0] < len(inlier_mask)
    assert_close(result["mean"], expected.rows[inlier_mask].mean(axis=0))


def test_fit_from_sample_start(spark, data_dir, expected, tmp_path):
    result = fitting.fit_from_sample_start(
        spark, data_dir, f"{tmp_path}/out"
    ).toPandas()
    summary = result.iloc[0]
    warm_start = (select_numbered_columns(result, "start"), result.start_noise[0])

    def count_steps_to_converge(start):
        return next(
            (
                step[0]
                for step in formulas.fit(expected.levels, 3, start=start).history
                if step[3] < 1e-4
            ),
            100,
        )

    assert 3 < summary.n_sampled <= max(
        50, len(expected.levels) / 10
    ) and summary.n_rows == len(expected.levels)
    assert (summary.cold_steps, summary.warm_steps) == (
        count_steps_to_converge(None),
        count_steps_to_converge(warm_start),
    )
    assert summary.passes_saved == summary.cold_steps - summary.warm_steps
    warm_fit = formulas.fit(
        expected.levels, 3, steps=summary.warm_steps, start=warm_start
    )
    assert_close(select_numbered_columns(result, "c"), warm_fit.components)
    assert_close(summary.noise_variance, warm_fit.noise)
    assert (
        read_output_matrix(tmp_path / "out_C") == select_numbered_columns(result, "c")
    ).all()


def test_axis_standard_errors(spark, data_dir, expected):
    result = axes.axis_standard_errors(spark, data_dir).toPandas()
    loading_errors, variance_errors = formulas.bootstrap_errors(expected.rows, 2000)
    assert_close(result.loading, formulas.axes(expected.rows).T.ravel())
    assert_close(
        result.variance, formulas.compute_spectrum(expected.rows)[0][:3].repeat(16)
    )
    assert result.loading_se.tolist() == pytest.approx(
        loading_errors.T.ravel(), rel=0.15
    )
    assert result.variance_se.tolist() == pytest.approx(
        variance_errors.repeat(16), rel=0.15
    )

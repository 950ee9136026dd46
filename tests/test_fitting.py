"""Tests for model fitting on Spark: strategies, groups, missing values, sparse input and the ML estimator."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from lowrank.errors import BadInputError, TooFewRowsError
from lowrank.functions.vectors import spread
from lowrank.linalg.axes import all_axes
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings
from lowrank.linalg.moments import Moments
from lowrank.ml import ProbabilisticPCA
from lowrank.operators import rows as row_operators
from lowrank.operators.fitting import fit, fit_standardized
from lowrank.operators.group_fitting import fit_by_group
from lowrank.operators.missing import fit_with_missing
from lowrank.operators.outliers import fit_robust
from lowrank.operators.selection import cross_validate_dimension
from lowrank.operators.sparse import SparseMatrix
from lowrank.operators.statistics import matrix_shape
from tests import formulas
from tests.support import (
    assert_close,
    make_low_rank_rows,
    collect_column_array,
    vectors,
)

ROWS = make_low_rank_rows()
SHORT_FIT_SETTINGS = FitSettings(dim=2, max_iter=4)


@pytest.mark.parametrize("strategy", ["scatter", "iterative"])
@pytest.mark.parametrize("width", [4, 9])
def test_strategies_match_reference_with_large_offset(spark, strategy, width):
    rows = (make_low_rank_rows(width=width) * 64).round() / 64
    model = fit(vectors(spark, rows + 1e8), SHORT_FIT_SETTINGS, strategy=strategy)
    expected = formulas.fit(rows, 2, steps=4)
    assert_close(model.components, expected.components, 1e-7)
    assert_close(model.history, expected.history, 1e-7)


@pytest.mark.parametrize("strategy", ["scatter", "iterative"])
def test_standardized_fit_is_scale_invariant(spark, strategy):
    rows = np.column_stack([ROWS, np.full(len(ROWS), 0.1)])
    fitted = fit_standardized(
        vectors(spark, rows * [1e6, 1, 1, 1e-4, 1, 1, 1]),
        SHORT_FIT_SETTINGS,
        strategy=strategy,
    )
    assert fitted.scale[-1] == 1
    assert_close(
        fitted.model.components,
        formulas.fit(rows / formulas.standard_scale(rows), 2, steps=4).components,
    )


def test_matrix_shape(spark):
    assert matrix_shape(vectors(spark, ROWS)) == ROWS.shape
    assert matrix_shape(vectors(spark, [])) == (0, 0)
    for invalid_row in (None, [1.0]):
        with pytest.raises(BadInputError):
            matrix_shape(vectors(spark, [*ROWS, invalid_row]))


def test_fit_handles_matrix_too_wide_for_scatter_strategy(spark):
    rows = make_low_rank_rows(12, 25_000)
    assert_close(
        fit(vectors(spark, rows), SHORT_FIT_SETTINGS).components,
        formulas.fit(rows, 2, steps=4).components,
    )


@pytest.mark.parametrize("width", [3, 6])
@pytest.mark.parametrize("cell", [None, float("nan"), float("inf")])
def test_fit_rejects_null_or_non_finite_values(spark, width, cell):
    with pytest.raises(BadInputError):
        fit(vectors(spark, [*ROWS[:9, :width], [cell] * width]), SHORT_FIT_SETTINGS)


@pytest.mark.parametrize("width", [3, 6])
@pytest.mark.parametrize("odd_row", [None, [1.0], [1.0] * 7])
def test_fit_rejects_ragged_matrix(spark, width, odd_row):
    with pytest.raises((BadInputError, PySparkException), match="width|null"):
        fit(
            vectors(spark, [*ROWS[:9, :width], odd_row]),
            SHORT_FIT_SETTINGS,
            width=width,
        )


@pytest.mark.parametrize(
    "options", [{}, {"width": 3}, {"width": 6}, {"width": 6, "strategy": "iterative"}]
)
def test_fit_rejects_empty_input(spark, options):
    with pytest.raises(TooFewRowsError):
        fit(vectors(spark, []), SHORT_FIT_SETTINGS, **options)


@pytest.mark.parametrize("width", [3, 20])
def test_projection_is_uncentred_and_latent_scores_are_centred(spark, width):
    rows = make_low_rank_rows(width=width)
    model = fit_matrix(Moments.of(rows), SHORT_FIT_SETTINGS)
    df = row_operators.latent_scores(
        row_operators.project(vectors(spark, rows), model.components), model
    )
    assert_close(collect_column_array(df, "reduced"), rows @ model.components)
    expected = formulas.compute_latent_means(
        rows - rows.mean(axis=0), model.components, model.noise_variance
    )
    assert_close(collect_column_array(df, "latent"), expected)


@pytest.mark.parametrize("width", [3, 20])
def test_projection_propagates_nulls_and_rejects_width_mismatch(spark, width):
    def collect_projections(rows):
        df = row_operators.project(
            vectors(spark, rows, partitions=2), np.ones((width, 2))
        )
        return [row.reduced for row in df.orderBy("id").collect()]

    assert collect_projections([None, [1.0] * width, None, []]) == [
        None,
        [width, width],
        None,
        None,
    ]
    with pytest.raises(PySparkException):
        collect_projections([[1.0] * (width + 1)])


def test_groups_are_fitted_independently(spark):
    groups = {
        ("a", 1): make_low_rank_rows(60, 6),
        ("a", None): make_low_rank_rows(30, 4, seed=1),
        (None, 1): make_low_rank_rows(500, 6, seed=2),
    }
    groups |= {
        ("few", 1): ROWS[:3],
        ("flat", 1): np.ones((9, 6)),
        ("spoilt", 1): np.full((9, 6), np.nan),
    }
    names, numbers, rows = zip(
        *[(*key, row) for key, group_rows in groups.items() for row in group_rows]
    )
    models = fit_by_group(
        vectors(spark, rows, name=names, number=numbers),
        ["name", "number"],
        SHORT_FIT_SETTINGS,
    ).collect()
    assert {(model.name, model.number): model.n_rows for model in models} == {
        k: len(v) for k, v in groups.items()
    }
    for model in models:
        if model.name in ("few", "flat", "spoilt"):
            assert model.components is None
        else:
            assert_close(
                model.components,
                formulas.fit(groups[model.name, model.number], 2, steps=4).components,
            )


def test_sparse_fit_matches_dense_fit(spark):
    dense = np.array(
        [
            [0, 0, 0, 0],
            [1, 0, 0, 2],
            [0, 3, 0, 0],
            [0, 0, 0, 0],
            [4, 1, 0, 0],
            [0, 0, 0, 5.0],
        ]
    )
    entries = [
        (int(i), int(j), float(dense[i, j]) / 2) for i, j in np.argwhere(dense)
    ] * 2
    invalid_entries = {
        (None, 0, 1.0): "null_field",
        (1, 4, 1.0): "feature_out_of_range",
        (9, 0, 1.0): "unknown_row",
    }
    invalid_entries[1, 0, float("inf")] = "not_finite"
    zero_sum_entries = [(3, 2, 1.0), (3, 2, -1.0)]
    entries_df = spark.createDataFrame(
        [*entries, *zero_sum_entries, *invalid_entries],
        "row_id long, feature int, value double",
    )
    matrix = SparseMatrix(spark.range(6).toDF("row_id"), entries_df, 4)
    assert_close(
        fit_matrix(matrix.by_rows(), SHORT_FIT_SETTINGS).components,
        formulas.fit(dense, 2, steps=4).components,
    )
    assert_close(matrix.frobenius().first().sum_sq, dense.var(axis=0).sum() * 6)
    assert {
        tuple(row[:3]): row.reason for row in matrix.rejected().collect()
    } == invalid_entries


def test_fit_with_missing_value_in_every_row(spark):
    rows = ROWS + 1000
    rows[np.arange(len(rows)), np.arange(len(rows)) % 6] = np.nan
    fitted = fit_with_missing(vectors(spark, rows, partitions=1), 6, dim=2)
    assert fitted.n_missing == len(rows)
    assert (
        fitted.log_likelihood
        >= formulas.marginal_log_density(
            rows, *formulas.fit_with_missing_values(rows, 2, 80)
        )
        - 1e-7
    )


def test_robust_fit_excludes_outliers(spark):
    rows = ROWS.copy()
    rows[:4, 1] += 15
    df = vectors(spark, rows)
    fitted = fit_robust(df, 6, count=2)
    outlier_ids = collect_column_array(fitted.left_out(df), "id")
    assert set(range(4)) <= set(outlier_ids)
    assert len(outlier_ids) == len(rows) - fitted.axes.n_rows < 12
    assert fitted.axes.agreement(all_axes(Moments.of(ROWS)).first(2)) > 0.9999


def test_cross_validation_scores_held_out_rows_and_requires_two_folds(spark):
    scores_df = cross_validate_dimension(
        vectors(spark, ROWS), 6, F.col("id") % 5, range(1, 6)
    )
    expected = [
        formulas.held_out_log_density(ROWS, np.arange(len(ROWS)) % 5, dim)
        for dim in range(1, 6)
    ]
    assert_close([row.log_likelihood for row in scores_df.collect()], expected)
    assert [row.dim for row in scores_df.collect() if row.is_best] == [
        np.argmax(expected) + 1
    ]
    assert cross_validate_dimension(
        vectors(spark, ROWS), 6, F.lit(0), range(1, 6)
    ).isEmpty()


def test_estimator_round_trips_through_saved_pipeline(spark, tmp_path):
    df = vectors(spark, ROWS).select("id", *spread("features", "x", 6))
    assembler = VectorAssembler(inputCols=df.columns[1:], outputCol="all")
    Pipeline(
        stages=[assembler, ProbabilisticPCA(inputCol="all", dim=2, maxIter=4)]
    ).fit(df).save(str(tmp_path / "p"))
    loaded = PipelineModel.load(str(tmp_path / "p"))
    assert loaded.stages[1].model.iterations == 4
    assert_close(
        collect_column_array(loaded.transform(df), "reduced"),
        ROWS @ formulas.fit(ROWS, 2, steps=4).components,
    )

"""Unit tests for the local linear algebra routines, which do not require Spark."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowrank.errors import ConvergenceError, DimensionError, RankError, TooFewRowsError
from lowrank.linalg import em
from lowrank.linalg.axes import fix_signs, leading_axes, principal_axes
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Moments, CachedSweepMatrix
from lowrank.linalg.sketch import Sketch, sketch_size
from tests import formulas
from tests.support import assert_close, make_low_rank_rows

ROWS = make_low_rank_rows()
SPLIT_POINTS = st.sets(st.integers(1, len(ROWS) - 1), max_size=12).map(sorted)


@settings(deadline=None, database=None)
@given(SPLIT_POINTS)
def test_moments_are_independent_of_batch_boundaries(split_points):
    rows = np.column_stack([ROWS + 1e8, np.full(len(ROWS), 0.1)])
    merged = reduce(Moments.merge, map(Moments.of, np.split(rows, split_points)))
    assert_close(merged.covariance[:-1, :-1], np.cov(ROWS.T, bias=True))
    assert merged.mean[-1] == 0.1
    assert not merged.scatter[-1].any()


def test_seeded_initialization_preserves_negative_noise_variance():
    initial_model = Model.seeded(9, 2, seed=42)
    assert initial_model.components[0] == pytest.approx([0.496714, -0.138264], abs=1e-6)
    assert initial_model.noise_variance == pytest.approx(-0.908024, abs=1e-6)


@pytest.mark.parametrize(("posterior", "repeats"), [("once", 1), ("per_row", 20)])
def test_fit_converges_to_fixed_point(posterior, repeats):
    rows = make_low_rank_rows(20, 6, (2.0, 1.5), noise=0.7)
    eigenvalues = formulas.compute_spectrum(rows)[0]
    model = em.fit_matrix(
        Moments.of(rows), FitSettings(2, 20_000, 1e-10, posterior=posterior)
    )
    noise_variance = eigenvalues[2:].sum() / (6 - 2 * repeats / 20)
    assert model.converged
    assert not any(step.converged for step in model.history[:-1])
    assert model.noise_variance == pytest.approx(noise_variance)
    assert np.linalg.svdvals(model.components) ** 2 == pytest.approx(
        20 * eigenvalues[:2] / repeats - noise_variance
    )


def test_zero_iterations_return_initial_model():
    model = em.fit_matrix(Moments.of(ROWS), FitSettings(max_iter=0))
    assert (model.components == Model.seeded(6, 3, 42).components).all()
    assert (model.n_rows, model.iterations, model.converged) == (len(ROWS), 0, False)


def test_fitted_model_can_warm_start_fit_on_new_data():
    fit_settings = FitSettings(dim=2, max_iter=5)
    previous_model = em.fit_matrix(Moments.of(ROWS), fit_settings)
    new_rows = make_low_rank_rows(seed=1)
    expected = formulas.fit(
        new_rows, 2, 5, start=(previous_model.components, previous_model.noise_variance)
    )
    assert_close(
        em.fit_matrix(Moments.of(new_rows), fit_settings, previous_model).history,
        expected.history,
    )


def test_dimension_may_equal_rank():
    rows = np.column_stack([ROWS[:17, :2].round(), np.ones(17)])
    model = em.fit_matrix(Moments.of(rows), FitSettings(dim=2))
    assert_close(model.components, formulas.fit(rows, 2).components)
    assert not model.components[2].any()


def test_rank_is_scale_invariant():
    assert (
        em.fit_matrix(
            Moments.of(ROWS[:, :3] * [1e5, 1, 1e-3]), FitSettings(max_iter=1)
        ).iterations
        == 1
    )


@pytest.mark.parametrize(
    ("rows", "dim", "error"),
    [
        (ROWS, 7, DimensionError),
        (ROWS, 0, DimensionError),
        (ROWS[:1], 1, TooFewRowsError),
        (ROWS[:3], 3, RankError),
        (np.tile(ROWS[0], (9, 1)), 1, RankError),
        (ROWS[:, :2] @ [[1, 0, 0.3], [0, 1, -7]] + 20_000, 3, RankError),
    ],
)
def test_fit_validates_dimension_row_count_and_rank(rows, dim, error):
    with pytest.raises(error):
        em.fit_matrix(Moments.of(rows), FitSettings(dim=dim))


def test_batched_fits_stop_independently():
    groups = [
        Moments.of(make_low_rank_rows(50, noise=noise, seed=seed))
        for seed, noise in enumerate((0.05, 1.0, 2.0))
    ]
    fit_settings = FitSettings(dim=2, tol=1e-2, posterior="per_row")
    batch_results = em.fit_many(groups, [Model.seeded(6, 2, 42)] * 3, fit_settings)
    assert len({last_step.iteration for _, last_step in batch_results}) == 3
    for group, (model, last_step) in zip(groups, batch_results):
        unbatched_model = em.fit_matrix(group, fit_settings)
        assert_close(model.components, unbatched_model.components)
        assert last_step == pytest.approx(unbatched_model.history[-1])


def test_fix_signs_breaks_ties_by_first_entry():
    assert fix_signs(np.array([[-1.0, 0.0], [1.0, -2.0]])).tolist() == [[1, 0], [-1, 2]]


def test_opposite_loadings_break_ties_by_lowest_feature_index():
    rows = make_low_rank_rows(60, 200)
    rows[:, 7], rows[:, 3] = 50 * rows[:, 0], -50 * rows[:, 0]
    axes = leading_axes(Moments.of(rows), 1)
    assert axes.heaviest_features(2).tolist() == [[3, 7]]
    assert axes.vectors[3, 0] > 0


def test_principal_axes_require_residual_variance():
    with pytest.raises(RankError):
        principal_axes(Moments.of(ROWS[:4]), 3)


@pytest.mark.parametrize("shape", [(500, 300), (40, 300), (200, 5)])
def test_krylov_axes_match_eigenvectors_for_flat_spectrum(shape):
    rows = np.random.default_rng(1).normal(size=shape)
    eigenvalues, eigenvectors = formulas.compute_spectrum(rows)
    axes = leading_axes(Moments.of(rows), 3, oversample=4)
    assert_close(axes.variances, eigenvalues[:3])
    assert_close(axes.vectors, eigenvectors[:, :3], 1e-6)


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_krylov_axes_are_orthonormal_for_rank_deficient_input(n_rows):
    axes = leading_axes(Moments.of(make_low_rank_rows(n_rows, 80)), 5)
    assert axes.rank == n_rows - 1
    assert_close(axes.vectors.T @ axes.vectors, np.eye(5))


def test_krylov_raises_if_not_converged():
    with pytest.raises(ConvergenceError):
        leading_axes(Moments.of(make_low_rank_rows(500, 300)), 5, max_passes=2)


@settings(deadline=None, database=None, max_examples=25)
@given(SPLIT_POINTS)
def test_sketch_retains_direction_with_slowly_accumulating_variance(split_points):
    rows = np.vstack(
        [10 * np.eye(100, 120), np.outer(np.tile([2, -2], 150), np.eye(120)[-1])]
    )
    sketch = reduce(
        Sketch.merge,
        (
            Sketch.of(batch, sketch_size(3, 0.05))
            for batch in np.split(rows, split_points)
        ),
    )
    axes = sketch.axes(3)
    assert len(sketch.directions) <= 63
    assert_close(axes.total_variance, rows.var(axis=0).sum())
    assert (
        axes.sq_residuals(rows).mean()
        <= 1.05 * formulas.compute_spectrum(rows)[0][3:].sum()
    )


def test_sketch_of_identical_rows_returns_orthonormal_axes():
    vectors = Sketch.of(np.ones((90, 100)), 63).axes(3).vectors
    assert_close(vectors.T @ vectors, np.eye(3))


@pytest.mark.parametrize("slopes", [[1, 0, 0, 0, 0, 0], [1, -2, 0.3, 0, 0.01, 0]])
def test_rounding_error_in_sums_does_not_inflate_rank(slopes):
    rows = np.outer(
        np.random.default_rng(0).normal(size=500), slopes
    ) + 20.2 * np.arange(1, 7)
    moments = Moments.from_sums(500, sum(rows), sum(np.outer(row, row) for row in rows))
    with pytest.raises(RankError, match="rank 1"):
        em.fit_matrix(moments, FitSettings(dim=2))
    assert_close(
        em.fit_matrix(moments, FitSettings(1, 3)).components,
        formulas.fit(rows, 1, steps=3).components,
    )


@pytest.mark.parametrize("seed", range(5))
def test_extreme_column_scale_does_not_reduce_rank(seed):
    moments = Moments.of(make_low_rank_rows(seed=seed) * [1e13, 1, 1, 1, 1, 1])
    em._require_rank(moments, moments.sweep(Model.seeded(6, 3, 42).latent_map), 3)


def test_cached_sweeps_match_uncached_fit_in_fewer_passes():
    rows = make_low_rank_rows(300, 500, (9, 8, 7, 6.5, 6))
    probes = []

    class MomentsSpy(Moments):
        def sweep(self, probe):
            probes.append(probe)
            return super().sweep(probe)

    model = em.fit_matrix(CachedSweepMatrix(MomentsSpy.of(rows)), FitSettings(tol=0))
    assert model.iterations == 100 and len(probes) <= 25
    assert_close(
        model.components,
        em.fit_matrix(Moments.of(rows), FitSettings(tol=0)).components,
        1e-10,
    )

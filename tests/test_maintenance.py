"""Tests for data withdrawal, model alignment, archiving and text reduction. All input data is synthetic."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lowrank.cli import main
from lowrank.errors import RankError, TooFewRowsError
from lowrank.jobs.documents import reduce_texts
from lowrank.jobs.tables import align_models
from lowrank.jobs.withdrawals import fit_revocable, withdraw
from lowrank.linalg.axes import principal_axes
from lowrank.linalg.exact import MAX_EXACT_ROWS, ExactMoments
from lowrank.linalg.model import FitSettings
from lowrank.linalg.moments import Moments
from lowrank.operators import joins
from lowrank.operators.terms import build_vocabulary
from lowrank.sources.records import load_model, read_record
from tests import formulas
from tests.support import (
    assert_close,
    make_low_rank_rows,
    collect_column_array,
    vectors,
)

ROWS = make_low_rank_rows(90, 6, (6, 4, 2))
FIT_SETTINGS = FitSettings(dim=2, max_iter=6)


def matrices(max_abs):
    return arrays(
        float,
        st.tuples(st.integers(1, 5), st.just(2)),
        elements=st.floats(-max_abs, max_abs),
    )


@settings(deadline=None)
@given(matrices(1e150), matrices(1.7e308))
def test_moment_subtraction_is_exact_at_any_magnitude(retained_rows, removed_rows):
    remaining_moments = ExactMoments.from_record(
        ExactMoments.of(np.vstack([removed_rows, retained_rows])).to_record()
    ) - ExactMoments.of(removed_rows)
    assert remaining_moments.to_record() == ExactMoments.of(retained_rows).to_record()
    exact_rows = np.vectorize(Fraction)(retained_rows)
    centred = exact_rows - exact_rows.sum(axis=0) / len(retained_rows)
    assert (
        remaining_moments.rounded().scatter == (centred.T @ centred).astype(float)
    ).all()


def test_max_mantissa_values_accumulate_exactly_over_many_rows():
    value, n_rows = 2**53 - 1, 2 * MAX_EXACT_ROWS + 1
    record = ExactMoments.of(np.full((n_rows, 1), float(value))).to_record()
    assert (int(record["moment_integers"][1][1], 16), record["moment_exponent"]) == (
        n_rows * value**2,
        0,
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_withdrawals_match_full_refit_and_are_idempotent(
    spark, monkeypatch, tmp_path, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = ROWS.copy()
    rows[:3] *= 1e30
    df = vectors(
        spark, rows, who=["spiked"] * 3 + ["many"] * 30 + [None] * 7 + ["stays"] * 50
    )
    fit_revocable(df, f"{tmp_path}/all", 6, "who", FIT_SETTINGS)

    def make_requests_df(*names):
        return spark.createDataFrame(zip(names), "who string")

    first = withdraw(
        df.filter("id < 3"),
        make_requests_df("spiked", "spiked"),
        f"{tmp_path}/all",
        f"{tmp_path}/first",
    )
    second = withdraw(
        df,
        make_requests_df("spiked", "many", None, "unknown"),
        f"{tmp_path}/first",
        f"{tmp_path}/second",
    )
    assert (first.n_removed, second.n_removed) == (3, 30)
    assert_close(
        second.model.components, formulas.fit(ROWS[33:], 2, steps=6).components
    )
    fit_revocable(df.filter("id >= 33"), f"{tmp_path}/fresh", 6, "who", FIT_SETTINGS)
    np.testing.assert_equal(
        *(
            read_record(spark, f"{tmp_path}/{name}_model")
            for name in ("second", "fresh")
        )
    )


def test_withdrawing_all_rows_fails_without_writing_output(spark, tmp_path, capsys):
    vectors(spark, ROWS).write.parquet(f"{tmp_path}/in")
    input_args = f"--input={tmp_path}/in", "--width=6"
    assert (
        main(["fit-revocable", *input_args, "--key=id", f"--output={tmp_path}/all"])
        == 0
    )
    assert_close(
        load_model(spark, f"{tmp_path}/all_model").components,
        formulas.fit(ROWS, 3).components,
    )
    withdraw_args = (
        f"--model={tmp_path}/all",
        f"--requests={tmp_path}/in",
        f"--output={tmp_path}/none",
    )
    assert main(["withdraw", *input_args, *withdraw_args]) == 1
    assert "no rows" in capsys.readouterr().err and not list(tmp_path.glob("none*"))


def test_rotated_and_reflected_models_align_to_same_target(spark, tmp_path):
    axes = principal_axes(Moments.of(ROWS), 3)
    target = axes.vectors * np.sqrt(axes.variances)
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(3, 3))).Q
    components = {
        "turned": target @ rotation,
        "mirrored": -target @ rotation,
        "doubled": 2 * target,
        "huge": 1e200 * target,
        "blind": np.hstack([target[:, :2], formulas.axes(ROWS, 4)[:, 3:]]),
        "short": target[1:],
    }
    models_df = spark.createDataFrame(
        [(name, matrix.tolist()) for name, matrix in components.items()],
        ["name", "components"],
    )
    aligned = {
        row.name: row
        for row in align_models(models_df, axes, f"{tmp_path}/out").collect()
    }
    assert_close(
        [aligned[name].residual for name in ("turned", "mirrored", "doubled")],
        [0, 0, 1],
    )
    assert aligned["huge"].residual == pytest.approx(1e200)
    assert_close(
        ROWS @ components["mirrored"] @ aligned["mirrored"].rotation, ROWS @ target
    )
    unaligned_df = spark.read.parquet(f"{tmp_path}/out_unaligned").select(
        "name", "reason"
    )
    assert dict(unaligned_df.collect()) == {
        "blind": "no_unique_rotation",
        "short": "incomplete_components",
    }


@pytest.mark.parametrize(
    ("rows", "tolerance"),
    [(make_low_rank_rows(200, 300), 1), (ROWS, 0), (np.ones((4, 9)), 1)],
)
def test_archive_round_trips_all_values_within_tolerance(
    spark, tmp_path, rows, tolerance
):
    vectors(spark, [*rows, [1.0], None], note=["kept"] * (len(rows) + 2)).write.parquet(
        f"{tmp_path}/in"
    )
    options = f"--width={rows.shape[1]}", "--axes=2", f"--tolerance={tolerance}"
    assert (
        main(
            [
                "archive",
                f"--input={tmp_path}/in",
                f"--output={tmp_path}/small",
                *options,
            ]
        )
        == 0
    )
    assert (
        main(["restore", f"--input={tmp_path}/small", f"--output={tmp_path}/out"]) == 0
    )
    restored_df = spark.read.parquet(f"{tmp_path}/out")
    assert restored_df.columns == ["id", "note", "features"]
    assert (
        np.abs(collect_column_array(restored_df, "features") - rows).max() <= tolerance
    )
    n_patches = (
        spark.read.parquet(f"{tmp_path}/small_rows")
        .selectExpr("sum(size(patches))")
        .first()[0]
    )
    centred = rows - rows.mean(axis=0)
    basis = formulas.axes(rows, 2)
    assert n_patches == (np.abs(centred - centred @ basis @ basis.T) > tolerance).sum()
    quarantined_rows = sorted(
        spark.read.parquet(f"{tmp_path}/small_quarantine").collect()
    )
    assert [row.features for row in quarantined_rows] == [[1.0], None]


def test_vocabulary_is_lowercased_and_sorted_by_code_point_with_inclusive_min_share(
    spark,
):
    texts = [
        "Ab1cd ÉA ａ \U00010400",
        "ab_CD éa ａ \U00010428 é",
        "AB ab",
        None,
        *["", "1 2"] * 8,
    ]
    vocabulary = build_vocabulary(
        spark.createDataFrame(zip(texts), "text string"), min_share=0.1
    )
    assert vocabulary.terms["term"].to_pylist() == [
        "ab",
        "cd",
        "éa",
        "ａ",
        "\U00010428",
    ]
    assert_close(vocabulary.idf, np.log(20 / np.array([3, 2, 2, 2, 2])))


def test_reduce_texts_writes_reduced_rows_and_vocabulary(spark, tmp_path):
    texts = ["all a a b", "all b c", "all c d d", "all a d", "all"]
    spark.createDataFrame(enumerate(texts), "doc_id int, text string").write.parquet(
        f"{tmp_path}/in"
    )
    assert (
        main(
            [
                "reduce-texts",
                f"--input={tmp_path}/in",
                f"--output={tmp_path}/out",
                "--dim=1",
            ]
        )
        == 0
    )
    terms = sorted(spark.read.parquet(f"{tmp_path}/out_terms").collect())
    assert [row[:3] for row in terms] == [
        (0, "a", 2),
        (1, "all", 5),
        (2, "b", 2),
        (3, "c", 2),
        (4, "d", 2),
    ]
    reduced_rows = sorted(spark.read.parquet(f"{tmp_path}/out_reduced").collect())
    assert_close(reduced_rows[0], [0, 3, (2 * terms[0].c0 + terms[2].c0) / np.sqrt(5)])
    assert reduced_rows[4] == (4, 1, 0)


@pytest.mark.parametrize("texts", [["a b c"], ["", None], ["a b c"] * 5])
def test_reduce_texts_rejects_zero_variance_corpus(spark, tmp_path, texts):
    with pytest.raises(RankError if len(texts) > 1 else TooFewRowsError):
        reduce_texts(
            spark.createDataFrame(enumerate(texts), "doc_id long, text string"),
            f"{tmp_path}/out",
        )

"""End-to-end job tests, mostly run through the CLI. All input data is synthetic."""

import logging
import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from lowrank.cli import main
from lowrank.errors import StateMismatchError
from lowrank.jobs.resumable import fit_resumably
from lowrank.jobs.sparse import fit_sparse
from lowrank.jobs.tables import (
    CurrentModelTable,
    reduce_labelled_table,
    upsert_reduced_rows,
)
from lowrank.linalg.model import FitSettings
from lowrank.operators.sparse import SparseMatrix
from lowrank.plans.inputs import observation_rows
from lowrank.sources.records import load_model
from lowrank.sources.snapshots import KeyedTable
from lowrank.sources.tables import read_table
from tests import formulas
from tests.support import (
    to_csv_text,
    assert_close,
    read_output_matrix,
    make_low_rank_rows,
    collect_column_array,
    read_output_text,
    vectors,
)

ROWS = make_low_rank_rows(120, 9, (6, 4, 2))
FIT_SETTINGS = FitSettings(dim=2, max_iter=6)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that uses ``in`` and ``out`` under ``tmp_path`` and returns the exit code."""
    (tmp_path / "in").mkdir()
    return lambda command, *options: main(
        [command, f"--input={tmp_path}/in", f"--output={tmp_path}/out", *options]
    )


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / f"out_{name}"))


def make_arff_text(rows, labels, class_declaration="{yes,no,maybe}"):
    header = "".join(f"@attribute a{index} real\n" for index in range(rows.shape[1]))
    body = "".join(
        f"{line},{label}\n"
        for line, label in zip(to_csv_text(rows).splitlines(), labels)
    )
    return f"@relation trial\n{header}@attribute outcome {class_declaration}\n@data\n{body}"


@pytest.mark.parametrize("options", [(), ("--single-file",)])
def test_reduce(spark, run, output, configure, tmp_path, caplog, options):
    configure("spark.sql.files.maxPartitionBytes", 3000)
    (tmp_path / "in" / "a.txt").write_text("x,y\n" + to_csv_text(ROWS[:20]))
    (tmp_path / "in" / "b.txt").write_bytes(
        to_csv_text(ROWS[20:]).replace("\n", "\r\n").encode() + b"1,2"
    )
    with caplog.at_level(logging.INFO, "lowrank"):
        assert run("reduce", "--dim=2", "--maxIters=7", *options) == 0
    expected = formulas.fit(ROWS, 2, steps=7)
    assert_close(read_output_matrix(tmp_path / "out_C"), expected.components)
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"), ROWS @ expected.components
    )
    n_splits = sum(
        -(-path.stat().st_size // 3000) for path in (tmp_path / "in").iterdir()
    )
    assert len(list(tmp_path.glob("out_reduced/part-*"))) == (
        1 if options else n_splits
    )
    assert_close(load_model(spark, str(tmp_path / "out_model")).mean, ROWS.mean(axis=0))
    assert set(output("quarantine").collect()) == {
        ("a.txt", 0, "not_a_number", 0, "x,y"),
        ("b.txt", 100, "wrong_width", None, "1,2"),
    }
    logged_steps = [
        record.args for record in caplog.records if record.name == "lowrank.linalg.em"
    ]
    assert_close(logged_steps, [step[:2] for step in expected.history])


@pytest.mark.parametrize(
    ("text", "options", "message"),
    [
        (
            to_csv_text(ROWS) + "1,,3\n",
            ["--strict"],
            "m.txt, line 120, field 1 (counting from 0): empty_field",
        ),
        ("", [], "no numeric line"),
        ("1,2,3\n", [], "at least 2 rows"),
        ("1,2,3\n" * 9, [], "rank 0"),
        (to_csv_text(ROWS), ["--dim=10"], "exceeds the 9 columns"),
    ],
    ids=["strict", "empty", "one row", "equal rows", "too many dimensions"],
)
def test_reduce_reports_invalid_input(run, tmp_path, capsys, text, options, message):
    (tmp_path / "in" / "m.txt").write_text(text)
    assert run("reduce", *options) == 1
    assert message in capsys.readouterr().err
    assert not list(tmp_path.glob("out*"))


def test_cli_defaults_to_reduce(spark, tmp_path):
    (tmp_path / "m.txt").write_text(to_csv_text(ROWS))
    assert (
        main(
            [
                "--input",
                f"{tmp_path}/m.txt",
                "--dim",
                "2",
                "--maxIters",
                "5",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"),
        ROWS @ formulas.fit(ROWS, 2, steps=5).components,
    )


def test_reduce_fails_fast_if_output_exists(run, tmp_path):
    (tmp_path / "in" / "m.txt").write_text(to_csv_text(ROWS))
    (tmp_path / "out_reduced").write_text("precious")
    assert run("reduce") == 1
    assert [path.read_text() for path in tmp_path.glob("out*")] == ["precious"]


def test_components_runs_in_subprocess_from_another_directory(tmp_path):
    (tmp_path / "m.txt").write_text(to_csv_text(ROWS))
    command = [
        sys.executable,
        Path(__file__).parents[1] / "submit.py",
        "components",
        "--input=m.txt",
        "--output=c",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    environment["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[1] --conf spark.ui.enabled=false pyspark-shell"
    )
    subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
        capture_output=True,
    )
    assert_close(
        np.loadtxt(tmp_path / "c", delimiter=","), formulas.fit(ROWS, 3).components
    )


def test_apply_infers_width_from_components(run, output, tmp_path):
    (tmp_path / "in" / "m.txt").write_text("1,2\n" + to_csv_text(ROWS))
    (tmp_path / "c.txt").write_text(to_csv_text(formulas.patterned(9)))
    assert run("apply", f"--components={tmp_path}/c.txt") == 0
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"), ROWS @ formulas.patterned(9)
    )
    assert output("quarantine").first().line == "1,2"


def test_reduce_each(run, output, tmp_path):
    files = {
        "plain": ROWS,
        "narrow": ROWS[:30, :4],
        "flat": ROWS[:3],
        "wide": make_low_rank_rows(6, 30_000),
    }
    files |= {
        "wide and short": make_low_rank_rows(3, 30_000),
        "wide and flat": np.ones((6, 30_000)),
    }
    for name, rows in files.items():
        (tmp_path / "in" / name).write_text(
            to_csv_text(rows[:2]) + "junk\n" + to_csv_text(rows[2:])
        )
    (tmp_path / "in" / "words").write_text("junk\n")
    assert run("reduce-each", "--dim=2", "--maxIters=12") == 0
    assert set(output("unfitted").toPandas().file_name) == {
        "flat",
        "wide and short",
        "wide and flat",
        "words",
    }
    assert (output("quarantine").count(), output("models").count()) == (7, 3)
    for name, reduced_pdf in (
        output("reduced").toPandas().sort_values("row_no").groupby("file_name")
    ):
        assert reduced_pdf.row_no.tolist() == list(range(len(files[name])))
        assert_close(
            reduced_pdf[["c0", "c1"]],
            files[name] @ formulas.fit(files[name], 2, steps=12).components,
        )


def test_reduce_each_reports_overflow_at_and_above_scatter_width_limit(
    run, output, tmp_path
):
    files = {
        f"{kind} {width}": make_low_rank_rows(5, width)
        for kind in ("sound", "huge")
        for width in (2048, 2049)
    }
    for name, rows in files.items():
        rows[0, 0] = 1e200 if "huge" in name else 0
        (tmp_path / "in" / name).write_text(to_csv_text(rows))
    assert run("reduce-each", "--dim=2", "--maxIters=3") == 0
    assert set(output("unfitted").collect()) == {
        (f"huge {width}", 5, width, "overflow") for width in (2048, 2049)
    }
    assert output("reduced").count() == 10


def test_validate_infers_width_per_file(run, output, tmp_path):
    (tmp_path / "in" / "a").write_text("1,2\n1,2,3\n\n")
    (tmp_path / "in" / "b").write_text("1,1e999,x\n1,2,3\n")
    assert (
        main(["validate", f"--input={tmp_path}/in", f"--output={tmp_path}/out_bad"])
        == 0
    )
    assert set(output("bad").collect()) == {
        ("a", 1, "wrong_width", None, "1,2,3"),
        ("a", 2, "blank", None, ""),
        ("b", 0, "not_finite", 1, "1,1e999,x"),
    }


def test_arff_to_matrix_encodes_labels_in_given_class_order(run, output, tmp_path):
    (tmp_path / "in" / "a.arff").write_text(
        make_arff_text(np.arange(5.0)[:, None], ["yes", "no", "maybe", "?", "YES"])
    )
    (tmp_path / "in" / "notes.arff").write_text("no keywords here\n")
    assert (
        run("arff-to-matrix", "--class-column=outcome", "--classes", "no", "yes") == 0
    )
    assert (
        read_output_text(tmp_path / "out_matrix" / "file_name=a.arff")
        == "0.0,1.0\n1.0,0.0\n2.0,\n3.0,\n"
    )
    assert set(output("labels").collect()) == {
        ("yes", 1, 1),
        ("no", 1, 0),
        ("maybe", 1, None),
    }
    assert output("quarantine").collect() == [
        ("a.arff", 8, "undeclared_label", "4.0,YES")
    ]
    assert output("skipped").collect() == [("notes.arff", "no_data_section", [])]


def test_arff_reduce_includes_class_as_feature(run, output, tmp_path):
    labels = np.array(["yes", "no", "no"] * 40)
    (tmp_path / "in" / "a.arff").write_text(
        make_arff_text(ROWS[:50], labels[:50]) + "?," * 9 + "no\n" + "1," * 9 + "maybe"
    )
    (tmp_path / "in" / "b.arff").write_text(
        make_arff_text(ROWS[50:], labels[50:], "{no,yes}")
    )
    (tmp_path / "in" / "c.arff").write_text(make_arff_text(ROWS[:, :4], labels))
    assert (
        run(
            "arff-reduce",
            "--width=9",
            "--class-column=outcome",
            "--classes",
            "no",
            "yes",
        )
        == 0
    )
    rows = np.column_stack([ROWS, labels == "yes"])
    assert (read_output_matrix(tmp_path / "out_matrix") == rows).all()
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"),
        rows @ formulas.fit(rows, 3).components,
    )
    assert {row.reason for row in output("rejected").collect()} == {
        "missing_value",
        "unlisted_class",
    }
    assert output("skipped").drop("attributes").collect() == [
        ("c.arff", "other_layout")
    ]


def test_arff_reduce_infers_layouts_from_headers(run, output, tmp_path):
    labels = np.array(["yes", "no", "no"] * 40)
    class_first_arff = "@attribute 'outcome' {no,yes}\n" + "".join(
        f"@attribute b{index} {{1,2}}\n" for index in range(4)
    )
    class_first_arff += "@DATA\n" + "".join(
        f"{label},{to_csv_text([row[:4]])}" for label, row in zip(labels, ROWS)
    )
    file_contents = {
        "a": make_arff_text(ROWS[:50], labels[:50])
        + "?," * 9
        + "no\n"
        + "1," * 9
        + "maybe",
        "b": make_arff_text(ROWS[50:], labels[50:], "{no,yes}"),
        "class first": class_first_arff,
        "flat": make_arff_text(ROWS[:, :2], labels),
        "no rows": make_arff_text(ROWS[:0, :3], []),
        "no data": "@attribute a real\n",
    }
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    assert run("arff-reduce", "--class-column=outcome", "--classes", "no", "yes") == 0
    layouts = dict(output("layouts").select("file_name", "layout").collect())
    reduced_pdf = (
        output("reduced")
        .toPandas()
        .sort_values(["file_name", "row_no"])
        .set_index("file_name")
    )
    matrices = {
        ("a", "b"): [ROWS, labels == "yes"],
        ("class first",): [labels == "yes", ROWS[:, :4]],
    }
    for names, rows in zip(matrices, map(np.column_stack, matrices.values())):
        components = formulas.fit(rows, 3).components
        assert (
            np.vstack(
                [
                    read_output_matrix(tmp_path / "out_matrix" / f"file_name={name}")
                    for name in names
                ]
            )
            == rows
        ).all()
        assert_close(
            read_output_matrix(tmp_path / "out_C" / f"file_name={layouts[names[0]]}"),
            components,
        )
        assert_close(
            reduced_pdf.loc[list(names), ["c0", "c1", "c2"]], rows @ components
        )
    unfitted_reasons = dict(output("unfitted").select("layout", "reason").collect())
    assert unfitted_reasons == {
        layouts["flat"]: "too_little_variation",
        layouts["no rows"]: "no_rows",
    }
    assert {row.reason for row in output("rejected").collect()} == {
        "missing_value",
        "unlisted_class",
    }
    assert output("skipped").drop("attributes").collect() == [
        ("no data", "no_data_section")
    ]


def test_reduce_table_preserves_other_columns_and_reports_rejection_reasons(
    spark, run, output, tmp_path
):
    invalid_rows = [None, [1.0], [None] * 9, [float("nan")] * 9]
    vectors(spark, [*ROWS, *invalid_rows], note=["kept"] * 124).write.parquet(
        str(tmp_path / "in"), mode="append"
    )
    assert run("reduce-table", "--width=9", "--dim=1") == 0
    assert output("reduced").columns == ["id", "note", "c0"]
    assert_close(
        collect_column_array(output("reduced"), "c0"),
        ROWS @ formulas.fit(ROWS, 1).components[:, 0],
    )
    assert collect_column_array(output("quarantine"), "reason").tolist() == [
        "no_vector",
        "wrong_width",
        "null_cell",
        "not_finite",
    ]


def test_labelled_table_is_exported_in_id_order_with_encoded_labels(
    spark, output, tmp_path
):
    df = vectors(spark, [*ROWS, None], label=[b"b", b"a"] * 59 + [b"\xff", None, b"a"])
    reduce_labelled_table(df, str(tmp_path / "out"), 9, ["b", "a"], "id", FIT_SETTINGS)
    rows = np.column_stack([ROWS[:118], [0, 1] * 59])
    assert (read_output_matrix(tmp_path / "out_matrix") == rows).all()
    assert_close(
        read_output_matrix(tmp_path / "out_C"),
        formulas.fit(rows, 2, steps=6).components,
    )
    assert collect_column_array(output("quarantine"), "reason").tolist() == [
        "no_class_code",
        "no_class_code",
        "no_vector",
    ]


def test_fit_sparse_saves_model_and_quarantines_invalid_entries(
    spark, output, tmp_path
):
    entries = [(0, 0, 1.0), (1, 1, 2.0), (2, 2, 4.0), (2, 3, 1.0)]
    entries_df = spark.createDataFrame(
        entries, "row_id long, feature int, value double"
    )
    fit_sparse(
        SparseMatrix(spark.range(4).toDF("row_id"), entries_df, 3),
        str(tmp_path / "out"),
        FitSettings(1, 2),
    )
    expected = formulas.fit(np.eye(4, 3) * [1, 2, 4], 1, steps=2)
    assert_close(
        load_model(spark, str(tmp_path / "out_model")).history, expected.history
    )
    assert_close(read_output_matrix(tmp_path / "out_C"), expected.components)
    assert output("quarantine").collect() == [(2, 3, 1.0, "feature_out_of_range")]


def test_fit_resumable_can_be_rerun_with_same_settings(spark, run, tmp_path):
    vectors(spark, ROWS).write.parquet(str(tmp_path / "in"), mode="append")
    assert [
        run("fit-resumable", "--width=9", f"--maxIters={steps}") for steps in (3, 3, 4)
    ] == [0, 0, 1]
    assert_close(
        np.loadtxt(tmp_path / "out_C", delimiter=","),
        formulas.fit(ROWS, 3, steps=3).components,
    )


def test_fit_groups_reports_unfitted_groups(spark, run, output, tmp_path):
    vectors(spark, ROWS, site=["big"] * 118 + ["tiny"] * 2).write.parquet(
        str(tmp_path / "in"), mode="append"
    )
    assert run("fit-groups", "--width=9", "--keys", "site") == 0
    assert output("unfitted").collect() == [("tiny", 2, "too_little_variation")]
    assert_close(
        output("models").first().components, formulas.fit(ROWS[:118], 3).components
    )


def test_reduce_sparse(spark, run, output, tmp_path):
    dense = np.where(ROWS > np.quantile(ROWS, 0.8, axis=0), ROWS, 0)
    entries = [(int(i), int(j), float(dense[i, j])) for i, j in np.argwhere(dense)]
    spark.createDataFrame(
        entries, "row_id long, feature int, value double"
    ).write.parquet(f"{tmp_path}/in", "append")
    spark.range(120).toDF("row_id").write.parquet(str(tmp_path / "rows"))
    assert (
        run(
            "reduce-sparse",
            f"--rows={tmp_path}/rows",
            "--width=9",
            "--dim=2",
            "--maxIters=3",
        )
        == 0
    )
    reduced_rows = output("reduced").orderBy("row_id").select("c0", "c1").collect()
    assert_close(reduced_rows, dense @ formulas.fit(dense, 2, steps=3).components)


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path):
    fit_args = vectors(spark, ROWS), str(tmp_path / "fit"), 9, FIT_SETTINGS
    assert fit_resumably(*fit_args, stop_after=2)[1:] == (0, False)
    assert not (tmp_path / "fit_C").exists()
    (tmp_path / "fit_state" / "000000000003.parquet").write_bytes(b"")
    resumed = fit_resumably(*fit_args)
    expected = formulas.fit(ROWS, 2, steps=6)
    assert resumed[1:] == (2, True)
    assert_close(resumed.model.history, expected.history)
    assert_close(np.loadtxt(tmp_path / "fit_C", delimiter=","), expected.components)
    assert fit_resumably(*fit_args)[1:] == (6, True)


@pytest.mark.parametrize(
    "rows, settings",
    [
        (ROWS, FitSettings(2, 6, seed=1)),
        (ROWS[1:], FIT_SETTINGS),
        (ROWS + 1, FIT_SETTINGS),
    ],
)
def test_resume_rejects_mismatched_checkpoint(spark, tmp_path, rows, settings):
    fit_resumably(
        vectors(spark, ROWS), str(tmp_path / "fit"), 9, FIT_SETTINGS, stop_after=2
    )
    with pytest.raises(StateMismatchError):
        fit_resumably(vectors(spark, rows), str(tmp_path / "fit"), 9, settings)


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_upsert_ignores_batch_order_replays_and_invalid_rows(spark, tmp_path, order):
    batches = [
        [
            ("a", 1, 1, [1.0]),
            ("b", 5, 2, [2.0]),
            ("c", 5, 9, [3.0]),
            (None, 1, 4, [4.0]),
        ],
        [
            ("a", 2, 5, [5.0]),
            ("b", 9, 6, [None]),
            ("c", 5, 7, [7.0]),
            ("d", 0, 8, [8.0]),
        ],
    ]
    table = KeyedTable(spark, str(tmp_path), ["key"], ["time", "id"])
    for batch_index in order:
        batch_df = spark.createDataFrame(
            batches[batch_index], "key string, time int, id int, features array<double>"
        )
        upsert_reduced_rows(table, batch_df, np.array([[10.0]]))
    assert dict(table.read().select("key", "c0").collect()) == {
        "a": 50,
        "b": 20,
        "c": 30,
        "d": 80,
    }


def test_sites_that_cannot_be_refitted_keep_existing_model(
    spark, awkward_dir, tmp_path
):
    table = CurrentModelTable(spark, str(tmp_path))
    observations_df = observation_rows(spark, awkward_dir)
    table.adopt(read_table(spark, awkward_dir, "site_models"), 16)
    models_before = table.read().collect()
    table.refit(observations_df, FIT_SETTINGS)
    models_after = {model.site_id: model for model in table.read().collect()}
    assert {
        model.site_id for model in models_before if model == models_after[model.site_id]
    } == {5, 6, 8}
    assert {
        site_id for site_id, model in models_after.items() if model.revision == 1
    } == {1, 2, 3}
    assert_close(
        models_after[2].means,
        np.mean(
            [row.features for row in observations_df.where("site_id = 2").collect()],
            axis=0,
        ),
    )

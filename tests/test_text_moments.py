"""Test computing a text matrix's moments in a single scan. All input, including invalid lines, is synthetic."""

import numpy as np
import pytest

from lowrank.errors import BadInputError, TooFewRowsError
from lowrank.jobs.text import fit_components_file
from lowrank.linalg.model import FitSettings
from lowrank.session import materialize
from lowrank.sources import splits, text_files
from lowrank.sources.matrix_files import read_matrix
from lowrank.sources.text_files import TextFiles
from lowrank.sources.text_moments import read_moments
from tests import formulas
from tests.support import to_csv_text, assert_close, make_low_rank_rows

ROWS = make_low_rank_rows(300)
BOM = splits.BYTE_ORDER_MARK

FOLDERS = {
    "junk between splits": [
        "x,y\n" + to_csv_text(ROWS[:150]) + "\n1,2\n" + to_csv_text(ROWS[150:299]),
        to_csv_text(ROWS[299:]),
    ],
    "unusual first width": [
        to_csv_text(ROWS[:1]) + "1,2\n" * 9000 + to_csv_text(ROWS[1:])
    ],
    "byte-order marks": [
        BOM + to_csv_text(ROWS[:1] + 1e6) + to_csv_text(ROWS),
        BOM + to_csv_text(ROWS[:1]).strip(),
    ],
}


@pytest.mark.parametrize("texts", FOLDERS.values(), ids=FOLDERS)
def test_moments_and_invalid_lines_match_full_matrix(spark, configure, tmp_path, texts):
    configure("spark.sql.files.maxPartitionBytes", 9000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 31)
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.txt").write_text(text, encoding="utf-8")
    moments, invalid_lines = read_moments(TextFiles(spark, str(tmp_path)), sweeps=10)
    assert moments.n_rows == len(ROWS)
    assert_close(moments.mean, ROWS.mean(axis=0))
    assert_close(moments.covariance, np.cov(ROWS.T, bias=True))
    assert sorted(invalid_lines.rejected.collect()) == sorted(
        read_matrix(spark, str(tmp_path)).rejected.collect()
    )


def test_components_job_does_not_materialize_input_rows(spark, monkeypatch, tmp_path):
    materialized = []
    monkeypatch.setattr(
        text_files,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    (tmp_path / "m.txt").write_text(to_csv_text(make_low_rank_rows(5000)))
    assert (
        fit_components_file(spark, f"{tmp_path}/m.txt", f"{tmp_path}/out").n_rows
        == 5000
    )
    assert len(materialized) == 1
    assert materialized[0].count() <= 3 * materialized[0].rdd.getNumPartitions()


def test_wide_matrix_falls_back_to_iterative_fit(spark, tmp_path):
    rows = make_low_rank_rows(20, 201)
    settings = FitSettings(dim=2, max_iter=2)
    (tmp_path / "m.txt").write_text(to_csv_text(rows))
    assert (
        read_moments(TextFiles(spark, f"{tmp_path}/m.txt"), settings.max_iter) is None
    )
    model = fit_components_file(spark, f"{tmp_path}/m.txt", f"{tmp_path}/out", settings)
    assert_close(model.components, formulas.fit(rows, 2, steps=2).components)


@pytest.mark.parametrize(
    ("text", "strict", "error", "message"),
    [
        (to_csv_text(ROWS) + "1,,3\n", True, BadInputError, "line 300, field 1"),
        ("", False, TooFewRowsError, "no numeric line"),
        (f"{BOM}1,2,3\n", False, TooFewRowsError, "no numeric line"),
        ("1,2,3\n", False, TooFewRowsError, "at least 2 rows"),
    ],
    ids=["strict", "empty", "only a marked line", "one row"],
)
def test_invalid_input_raises_and_writes_no_output(
    spark, tmp_path, text, strict, error, message
):
    (tmp_path / "m.txt").write_text(text, encoding="utf-8")
    with pytest.raises(error, match=message):
        fit_components_file(
            spark, f"{tmp_path}/m.txt", f"{tmp_path}/out", strict=strict
        )
    assert not list(tmp_path.glob("out*"))

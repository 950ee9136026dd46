"""Test the file readers and writers. All malformed input is synthetic."""

import gzip

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowrank.errors import BadInputError
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Moments
from lowrank.operators.matrix_text import diagnose_lines, parse_rows
from lowrank.sources.lines import read_lines, write_line_files
from lowrank.sources.matrix_files import (
    export_table,
    read_components,
    read_matrix,
    write_components,
    write_matrix,
)
from lowrank.sources.records import RecordLog, load_model, save_model
from lowrank.sources.snapshots import KeyedTable, SnapshotTable
from tests import formulas
from tests.support import make_low_rank_rows, read_output_text, vectors

ARFF = """% made-up plant measurements
@RELATION plants
@attribute 'stem length' real
@Attribute\tshade\t{ 'deep red' , pale}\r
@attribute class {b,a}

@data
1.5,'deep red',a
% 9,pale,a
 ? , pale ,"b"\r
2,blue,a
3d,pale,a
4,pale
-1e2,?,?"""


def numbered(spark, path):
    return [
        tuple(row) for row in read_lines(spark, str(path)).orderBy("line_id").collect()
    ]


def test_line_numbers_are_preserved_across_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    lines = [
        f"{line_no}\r" if line_no % 7 else "x" * (9000 if line_no == 700 else 0)
        for line_no in range(6000)
    ]
    (tmp_path / "big.txt").write_bytes(
        "\n".join([*lines, "no final line feed"]).encode()
    )
    result = read_lines(spark, str(tmp_path / "big.txt"))
    assert result.rdd.getNumPartitions() > 8
    configure("spark.sql.files.maxPartitionBytes", 7777)
    assert dict(result.select("line_no", "line").collect()) == dict(
        enumerate([*lines, "no final line feed"])
    )


def test_files_are_read_in_filename_order(spark, tmp_path):
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "a b%20.txt").write_bytes(b"4\n")
    (tmp_path / "a b%20.txt").write_bytes(b"0\n\n")
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "part-99999").write_bytes(b"2\r2")
    (tmp_path / "part-100000.gz").write_bytes(gzip.compress(b"3\n"))
    assert numbered(spark, tmp_path) == [
        (0, "a b%20.txt", 0, "0"),
        (1, "a b%20.txt", 1, ""),
        (2, "part-99999", 0, "2\r2"),
        (3, "part-100000.gz", 0, "3"),
        (4, "sub/a b%20.txt", 0, "4"),
    ]


def test_empty_file_has_no_lines(spark, tmp_path):
    (tmp_path / "empty.txt").write_bytes(b"")
    assert numbered(spark, tmp_path) == []


def test_skewed_file_is_split_into_parts_and_round_trips(spark, tmp_path):
    lines_df = (
        spark.range(3000)
        .selectExpr("id", "if(id < 2900, 'big/one', 'small') AS file_name")
        .repartition(5)
    )
    write_line_files(lines_df, str(tmp_path / "out"), F.col("id").cast("string"), "id")
    assert len(list(tmp_path.glob("out/file_name=big*/part-*"))) > 4
    file_names = ["big/one"] * 2900 + ["small"] * 100
    assert numbered(spark, tmp_path / "out") == [
        (i, name, i % 2900, str(i)) for i, name in enumerate(file_names)
    ]


def test_parser_matches_reference_grammar_on_random_text(spark):
    fragments = [
        *"0159..eE+-,, \t\r",
        "1e999",
        "nan",
        "Inf",
        "d",
        "f",
        "0x",
        "p",
        "\x0b",
        " ",
        "５",
    ]
    rng = np.random.default_rng(3)
    lines = sorted(
        {"".join(rng.choice(fragments, rng.integers(0, 6))) for _ in range(20_000)}
    )
    for row in diagnose_lines(
        parse_rows(spark.createDataFrame(zip(lines), "line string")), 1
    ).collect():
        assert row.features == formulas.numbers(row.line), repr(row.line)
        assert (row.reason, row.bad_field) == (
            formulas.get_rejection_reason(row.line, 1) or (None, None)
        ), repr(row.line)


@pytest.mark.parametrize("single_file", [False, True])
def test_doubles_round_trip_through_text_exactly(spark, tmp_path, single_file):
    values = (
        np.random.default_rng(0).integers(0, 2**64, 3000, dtype=np.uint64).view(float)
    )
    rows = np.vstack([np.nan_to_num(values).reshape(-1, 3), [5e-324, -0.0, 2e23]])
    write_matrix(
        vectors(spark, rows),
        str(tmp_path / "out"),
        order_by="id",
        single_file=single_file,
    )
    loaded_rows = (
        read_matrix(spark, str(tmp_path / "out")).rows.orderBy("line_id").collect()
    )
    assert np.array([row.features for row in loaded_rows]).tobytes() == rows.tobytes()
    assert not single_file or len(list(tmp_path.glob("out/part-*"))) == 1
    with pytest.raises(FileExistsError):
        write_matrix(vectors(spark, rows), str(tmp_path / "out"))


def test_export_writes_null_and_non_finite_values_as_empty_fields(spark, tmp_path):
    rows = [(2**62 + 1, None, [None, float("nan"), 1.5], float("-inf"), None)]
    export_table(
        spark.createDataFrame(rows, "a long, b long, c array<double>, d double, e int"),
        str(tmp_path / "out"),
    )
    assert read_output_text(tmp_path / "out") == f"{2**62 + 1},,,,1.5,,\n"


@pytest.mark.parametrize("as_folder", [False, True])
def test_components_round_trip_through_text(spark, tmp_path, as_folder):
    write_components(spark, make_low_rank_rows(5, 2), str(tmp_path / "c[1]"), as_folder)
    assert (
        read_components(spark, str(tmp_path / "c[1]")) == make_low_rank_rows(5, 2)
    ).all()


@pytest.mark.parametrize("text", ["", "1,2\n3\n", "1,x\n", "1,nan\n"])
def test_read_components_rejects_invalid_input(spark, tmp_path, text):
    (tmp_path / "c").write_text(text)
    with pytest.raises(BadInputError):
        read_components(spark, str(tmp_path / "c"))


@pytest.mark.parametrize(
    "model",
    [fit_matrix(Moments.of(make_low_rank_rows()), FitSettings()), Model.patterned(4)],
)
def test_saved_model_round_trips(spark, tmp_path, model):
    save_model(spark, model, str(tmp_path / "model"))
    np.testing.assert_equal(
        vars(load_model(spark, str(tmp_path / "model"))), vars(model)
    )
    assert (
        spark.read.parquet(str(tmp_path / "model")).first().components
        == model.components.tolist()
    )


def test_record_log_ignores_truncated_record_and_prunes_only_records_it_wrote(
    spark, tmp_path
):
    log = RecordLog(spark, str(tmp_path))
    assert log.latest() is None
    log.append(9, {"value": 1})
    (tmp_path / "000000000010.parquet").write_bytes(b"PAR1 cut short")
    assert log.latest() == (9, {"value": 1})
    log.append(10, {"value": 2})
    assert log.latest() == (10, {"value": 2})
    for sequence_number in (11, 12, 13):
        log.append(sequence_number, {"value": 3})
    assert sorted(int(path.name[:12]) for path in tmp_path.glob("0*")) == [
        10,
        11,
        12,
        13,
    ]
    assert (tmp_path / "000000000010.parquet").exists()


def test_failed_write_leaves_previous_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read("id long").isEmpty()
    table.write(spark.range(3))
    with pytest.raises(Exception, match="power cut"):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('power cut')) AS id")
        )
    (tmp_path / "000000000007-snapshot-unfinished").mkdir()
    assert (table.version, table.read().count()) == (0, 3)


def test_snapshot_table_prunes_only_snapshots_it_wrote(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path)).write(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), keep=2)
    for _ in range(3):
        table.write(spark.range(1))
    assert sorted(int(folder.name[:12]) for folder in tmp_path.iterdir()) == [0, 2, 3]


def test_keyed_table_compacts_only_when_changes_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["revision"])
    for revision, n_rows in enumerate((20_000, 5, 7, 90_000, 3, 1)):
        table.upsert(spark.range(n_rows).withColumn("revision", F.lit(revision)))
    commit_types = [folder.name.split("-")[1] for folder in sorted(tmp_path.iterdir())]
    assert commit_types == [
        "snapshot",
        "changes",
        "changes",
        "changes",
        "snapshot",
        "changes",
    ]
    assert dict(table.read().groupBy("revision").count().collect()) == {
        3: 89_997,
        4: 2,
        5: 1,
    }


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_byte_order_mark_is_rejected_on_first_and_later_lines(
    spark, tmp_path, configure, ending
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    (tmp_path / "marked").write_bytes(
        ("\ufeff1,2\n3,4,5\n\ufeff6,7,8\n" + "9,9,9\n" * 99 + "0,0,0" + ending).encode()
    )
    (tmp_path / "plain").write_text("1,2,3")
    matrix = read_matrix(spark, str(tmp_path))
    assert (matrix.width, matrix.rows.count()) == (3, 102)
    assert sorted(matrix.rejected.collect()) == [
        ("marked", 0, "not_a_number", 0, "\ufeff1,2"),
        ("marked", 2, "not_a_number", 0, "\ufeff6,7,8"),
    ]


def test_width_is_inferred_from_first_numeric_line_even_if_atypical(spark, tmp_path):
    (tmp_path / "m").write_text("x\n1,2\n" + "1,2,3\n" * 5)
    matrix = read_matrix(spark, str(tmp_path))
    assert matrix.width == 2 and sorted(
        row.line for row in matrix.rejected.collect()
    ) == ["1,2,3"] * 5 + ["x"]

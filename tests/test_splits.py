"""Test pinned input splits, partial reads and the split-aligned sink. All input is synthetic."""

import bz2
import gzip
import json
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.readwriter import DataFrameWriter

from lowrank.cli import main
from lowrank.errors import BadInputError
from lowrank.jobs.arff import arff_to_matrix
from lowrank.jobs.text import apply_components, reduce_file
from lowrank.linalg.model import FitSettings
from lowrank.operators import joins
from lowrank.sources import splits, text_files
from lowrank.sources.lines import add_file_row_numbers, read_lines
from lowrank.sources.matrix_files import read_matrix
from lowrank.sources.split_sink import (
    ensure_split_partitioning,
    sift_by_split,
    write_by_split,
)
from lowrank.sources.splits import BYTE_ORDER_MARK as MARK
from lowrank.sources.text_files import TextFiles
from tests import formulas
from tests.support import (
    to_csv_text,
    assert_close,
    read_output_matrix,
    get_executed_plan,
    make_low_rank_rows,
    read_output_text,
)

ROWS = make_low_rank_rows(600)
HEADER = "% @data\n@relation trial\n7,no\n@attribute x real\n@attribute class {no,yes}\n @DATA \r\n"
ATTRIBUTES = [("x", None), ("class", ["no", "yes"])]

CODECS = {
    "gz": gzip.compress,
    "bz2": bz2.compress,
    "deflate": zlib.compress,
    "zst": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def make_number_lines(start, stop):
    return "".join(f"{number}\n" for number in range(start, stop))


def make_arff_rows(count):
    return "".join(
        f"{number}.5,{'yes' if number % 3 else 'no'}\n" for number in range(count)
    )


@pytest.fixture
def source(tmp_path, configure):
    """Create an input directory and configure Spark to split large files and pack small ones into shared tasks."""
    configure("spark.sql.files.maxPartitionBytes", 9000)
    configure("spark.sql.files.openCostInBytes", 1)
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def counted_files(source):
    """Write files of widely varying sizes in which each line contains its global line index."""
    for name, start, stop in (
        ("a", 0, 3),
        ("b 1%:é", 3, 5000),
        ("c", 5000, 5400),
        ("d", 5400, 5401),
        ("e", 5401, 9000),
    ):
        partition_dir = source / f"file_name={name.replace('%:', '%25%3A')}"
        partition_dir.mkdir()
        (partition_dir / "part-0").write_text(make_number_lines(start, stop))
    return str(source)


@pytest.fixture
def text_writes(monkeypatch):
    """Capture the physical plan of every text write."""
    plans, write = [], DataFrameWriter.text
    monkeypatch.setattr(
        DataFrameWriter,
        "text",
        lambda self, path: plans.append(get_executed_plan(self._df))
        or write(self, path),
    )
    return plans


@pytest.fixture
def checkpoints(monkeypatch):
    """Capture the rows of every checkpointed DataFrame."""
    rows = []
    original_checkpoint = DataFrame.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        rows.extend(checkpointed_df.collect())
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", spy_checkpoint)
    return rows


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Count the lines produced by file scans, excluding partial reads that only preview a file."""
    line_count = spark.sparkContext.accumulator(0)

    def count_lines(batches):
        for batch in batches:
            line_count.add(len(batch))
            yield batch

    def spy_with_ordinals(scan):
        return splits.with_ordinals(scan.mapInArrow(count_lines, scan.schema))

    monkeypatch.setattr(text_files, "with_ordinals", spy_with_ordinals)
    return line_count


def shuffles(plan):
    return plan.count("Exchange") - plan.count("BroadcastExchange")


def test_splits_are_unaffected_by_later_session_config_changes(
    spark, configure, counted_files
):
    lines = TextFiles(spark, counted_files).lines()
    for key, value in {
        "maxPartitionBytes": 777,
        "openCostInBytes": 10**6,
        "maxPartitionNum": 2,
    }.items():
        configure(f"spark.sql.files.{key}", value)
        assert lines.filter("line_id = line").count() == 9000
    configure("spark.sql.shuffle.partitions", 5)
    assert re.search(
        r"hashpartitioning\(line#\d+, 5\)", get_executed_plan(lines.repartition("line"))
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.LISTING_BROADCAST_BYTES, 0])
def test_part_files_preserve_split_order(
    spark, monkeypatch, counted_files, tmp_path, text_writes, broadcast_bytes
):
    monkeypatch.setattr(splits, "LISTING_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    lines = TextFiles(spark, counted_files).lines()
    write_by_split(lines, f"{tmp_path}/all", F.col("line"))
    write_by_split(lines, f"{tmp_path}/each", F.col("line"), per_file=True)
    assert read_output_text(tmp_path / "all") == make_number_lines(0, 9000)
    assert sorted(read_lines(spark, f"{tmp_path}/each").collect()) == sorted(
        lines.drop("split_no").collect()
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["all", "each", "in"]
    assert list(map(shuffles, text_writes)) == [0, 0]


def test_part_files_keep_order_and_extension_with_custom_output_config(
    spark, configure, counted_files, tmp_path
):
    configure("mapreduce.output.fileoutputformat.compress", True)
    configure("spark.sql.files.maxRecordsPerFile", 7)
    write_by_split(
        TextFiles(spark, counted_files).lines(), f"{tmp_path}/out", F.col("line")
    )
    parts = sorted(tmp_path.glob("out/part-*.txt.deflate"))
    assert b"".join(
        zlib.decompress(part.read_bytes()) for part in parts
    ).decode() == make_number_lines(0, 9000)


def test_task_retry_does_not_duplicate_output(spark, counted_files, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    lines = TextFiles(spark, counted_files).lines()
    write_by_split(
        lines.mapInArrow(fail_first_attempt, lines.schema),
        f"{tmp_path}/out",
        F.col("line"),
    )
    assert read_output_text(tmp_path / "out") == make_number_lines(0, 9000)


def test_write_fails_when_split_spans_multiple_tasks(spark, counted_files, tmp_path):
    with pytest.raises(ValueError, match="several tasks"):
        write_by_split(
            TextFiles(spark, counted_files).lines().repartition(3),
            f"{tmp_path}/out",
            F.col("line"),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_rejected_lines_round_trip_byte_for_byte(spark, source, tmp_path):
    invalid_lines = [b"\xff\xfe", b"", b'"\\\r\x00', MARK.encode()]
    (source / "m").write_bytes(b"\n".join([b"1", *invalid_lines, b"2"]))
    reject_col = F.when(~F.col("line").isin("1", "2"), F.struct("line_no", "line"))
    with sift_by_split(
        TextFiles(spark, str(source)).lines(),
        f"{tmp_path}/[1]/out",
        F.col("line"),
        reject_col,
    ) as rejected_df:
        assert dict(
            rejected_df.selectExpr("line_no", "binary(line)").collect()
        ) == dict(enumerate(invalid_lines, 1))
        assert not (tmp_path / "[1]" / "out").exists()
    assert read_output_text(tmp_path / "[1]" / "out") == "1\n2\n"


def test_table_with_interleaved_files_is_numbered_and_written(spark, tmp_path):
    df = (
        spark.range(900)
        .selectExpr("id AS line_id", "if(id % 3 = 0, '', 'b') AS file_name")
        .repartition(4)
    )
    filtered_df = ensure_split_partitioning(df).filter("line_id % 2 = 0")
    assert (
        add_file_row_numbers(filtered_df)
        .filter("file_name = '' AND line_id = 6 * row_no")
        .count()
        == 150
    )
    write_by_split(
        filtered_df, f"{tmp_path}/out", F.col("line_id").cast("string"), per_file=True
    )
    assert (
        read_lines(spark, f"{tmp_path}/out")
        .filter("file_name = '' AND line = 6 * line_no")
        .count()
        == 150
    )


def test_narrow_matrix_is_scanned_twice_without_materializing_or_shuffling_rows(
    spark, source, tmp_path, lines_read, checkpoints, text_writes
):
    (source / "a").write_text("x,y\n" + to_csv_text(ROWS[:9]))
    (source / "b").write_text(to_csv_text(ROWS[9:]))
    reduce_file(spark, str(source), f"{tmp_path}/out", FitSettings(dim=2))
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"),
        ROWS @ formulas.fit(ROWS, 2).components,
    )
    assert lines_read.value == 2 * 601
    assert (
        len(checkpoints) <= 1 + 2 * len(list(tmp_path.glob("out_reduced/part-*"))) < 25
    )
    assert list(map(shuffles, text_writes)) == [0]


def test_wide_matrix_is_written_from_cache(spark, source, tmp_path, lines_read):
    rows = make_low_rank_rows(30, 201)
    (source / "m").write_text(to_csv_text(rows))
    reduce_file(spark, str(source), f"{tmp_path}/out", FitSettings(dim=2, max_iter=2))
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"),
        rows @ formulas.fit(rows, 2, steps=2).components,
    )
    assert lines_read.value == 2 * 30


@pytest.mark.parametrize("single_file", [False, True])
def test_strict_mode_commits_no_output_on_invalid_line(
    spark, source, tmp_path, single_file
):
    (source / "m").write_text(to_csv_text(ROWS) + "1,x\n")
    (tmp_path / "c").write_text(to_csv_text(formulas.patterned(6)))
    job_args = spark, str(source), f"{tmp_path}/c", f"{tmp_path}/out"
    with pytest.raises(BadInputError, match="line 600, field 1"):
        apply_components(*job_args, strict=True, single_file=single_file)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["c", "in"]
    apply_components(*job_args, single_file=single_file)
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"), ROWS @ formulas.patterned(6)
    )


def test_large_arff_file_is_read_only_up_to_data_keyword(
    spark, monkeypatch, source, tmp_path
):
    """The gzip file is truncated, so reading it to the end would fail."""
    monkeypatch.setattr(text_files, "HEAD_BYTES", 1000)
    (source / "torn.gz").write_bytes(
        gzip.compress((HEADER + "1,no\n" * 20_000_000).encode(), 1)[:-100]
    )
    assert main(["arff-schemas", f"--input={source}", f"--output={tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [
        ("torn.gz", 5, ATTRIBUTES)
    ]


@pytest.mark.parametrize("ending", CODECS)
def test_compressed_file_with_bom_reads_same_as_uncompressed(spark, source, ending):
    texts = {"marked": f"{MARK}1,2\n3,4,5\n", "unmarked": "6,7,8"}
    for name, text in texts.items():
        (source / f"{name} %.{ending}").write_bytes(CODECS[ending](text.encode()))
    assert [row.line for row in sorted(read_lines(spark, str(source)).collect())] == [
        f"{MARK}1,2",
        "3,4,5",
        "6,7,8",
    ]
    matrix = read_matrix(spark, str(source))
    assert (matrix.width, matrix.rows.count()) == (3, 2)
    assert matrix.rejected.drop("file_name").collect() == [
        (0, "not_a_number", 0, f"{MARK}1,2")
    ]


def test_bom_excludes_first_row_of_compressed_file_from_fit(spark, source, tmp_path):
    (source / "m.gz").write_bytes(
        gzip.compress((MARK + to_csv_text(np.vstack([ROWS[:1] + 1e6, ROWS]))).encode())
    )
    assert reduce_file(
        spark, str(source), f"{tmp_path}/out", FitSettings(dim=2)
    ).n_rows == len(ROWS)
    assert_close(
        read_output_matrix(tmp_path / "out_reduced"),
        ROWS @ formulas.fit(ROWS, 2).components,
    )

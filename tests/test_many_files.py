"""Tests for text output partitioned by file name. All input data, including the corrupted text, is synthetic."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from lowrank.jobs.arff import arff_to_matrix, reduce_by_header
from lowrank.sources import storage
from lowrank.sources.lines import read_lines, write_line_files
from lowrank.sources.split_sink import sift_by_split, write_by_split
from tests.support import to_csv_text, make_low_rank_rows


def make_small_files_df(spark, n_files):
    """Return a two-partition DataFrame with three lines for each of ``n_files`` files."""
    columns = (
        "id AS line_id",
        "id div 3 AS split_no",
        "string(id div 3) AS file_name",
        "string(id) AS line",
    )
    return spark.range(0, 3 * n_files, 1, 2).selectExpr(*columns)


def read_partition_contents(path):
    partition_dirs = path.glob("file_name=*")
    return {
        directory.name: b"".join(
            part.read_bytes() for part in sorted(directory.glob("part-*"))
        )
        for directory in partition_dirs
    }


@pytest.fixture
def arff_folder(configure, tmp_path):
    """Write 60 three-row ARFF files to be read by a few tasks, and return their directory and rows."""
    configure("spark.sql.files.minPartitionNum", 4)
    header = (
        "".join(f"@attribute x{index} real\n" for index in range(6))
        + "@attribute class {no,yes}\n@data\n"
    )
    rows = make_low_rank_rows(180).reshape(60, 3, 6)
    (tmp_path / "in").mkdir()
    for file_index, file_rows in enumerate(rows):
        (tmp_path / "in" / str(file_index)).write_text(
            header + to_csv_text(file_rows).replace("\n", ",yes\n")
        )
    return str(tmp_path / "in"), rows


@pytest.fixture
def hadoop_parts(monkeypatch, tmp_path):
    """Record the part files written through Hadoop by ``DataFrameWriter.text``."""
    part_files = []
    original_write = DataFrameWriter.text

    def write_and_record(writer, path):
        original_write(writer, path)
        part_files.extend((tmp_path / path).rglob("part-*"))

    monkeypatch.setattr(DataFrameWriter, "text", write_and_record)
    return part_files


def test_output_is_identical_on_mounted_and_other_file_systems(
    spark, monkeypatch, configure, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    names = [
        None,
        "é 日本",
        "..",
        "aside",
        "a-b",
        "".join(map(chr, range(1, 40))),
        "".join(map(chr, range(40, 128))),
    ]
    texts = [b"1,2", None, b"", b"\xff\xfe\r", "é".encode()]
    rows = [
        (name, position, text) for name in names for position, text in enumerate(texts)
    ]
    lines_df = spark.createDataFrame(rows, "file_name string, place int, text binary")
    line_col = F.col("text").cast("string")
    write_line_files(lines_df, f"file://{tmp_path}/a [%20]/mounted", line_col, "place")
    monkeypatch.setattr(storage, "mounted_path", lambda *_: None)
    write_line_files(lines_df, f"{tmp_path}/other", line_col, "place")
    assert read_partition_contents(
        tmp_path / "a [%20]" / "mounted"
    ) == read_partition_contents(tmp_path / "other")
    assert list(read_partition_contents(tmp_path / "other").values()) == [
        b"1,2\n\n\n\xff\xfe\r\n\xc3\xa9\n"
    ] * len(names)


def test_only_successful_task_attempt_is_committed(spark, monkeypatch, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def write_with_task_failure(writer, path, original_write=DataFrameWriter.text):
        original_write(
            writer._df.mapInArrow(
                fail_first_attempt, writer._df.schema
            ).write.partitionBy("part"),
            path,
        )

    monkeypatch.setattr(DataFrameWriter, "text", write_with_task_failure)
    write_by_split(
        make_small_files_df(spark, 2), f"{tmp_path}/out", F.col("line"), per_file=True
    )
    assert read_partition_contents(tmp_path / "out") == {
        "file_name=0": b"0\n1\n2\n",
        "file_name=1": b"3\n4\n5\n",
    }
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_write_rejects_splits_shuffled_across_tasks(spark, tmp_path):
    with pytest.raises(ValueError, match="several tasks"):
        write_by_split(
            make_small_files_df(spark, 4).repartition(5),
            f"{tmp_path}/out",
            F.col("line"),
            per_file=True,
        )
    assert not list(tmp_path.iterdir())


def test_corrupted_lines_are_quarantined_unchanged(spark, tmp_path):
    quarantine_col = F.when(
        F.col("line_id") == 1,
        F.struct(F.lit(b"\xff\n\x00").cast("string").alias("line")),
    )
    with sift_by_split(
        make_small_files_df(spark, 2),
        f"{tmp_path}/out",
        F.col("line"),
        quarantine_col,
        per_file=True,
    ) as quarantined_df:
        assert quarantined_df.selectExpr("binary(line)").collect() == [(b"\xff\n\x00",)]
        assert not (tmp_path / "out").exists()
    assert read_partition_contents(tmp_path / "out") == {
        "file_name=0": b"0\n2\n",
        "file_name=1": b"3\n4\n5\n",
    }


def test_empty_input_writes_success_marker_and_no_partitions(spark, tmp_path):
    write_line_files(
        make_small_files_df(spark, 0), f"{tmp_path}/out", F.col("line"), "line_id"
    )
    assert (tmp_path / "out" / "_SUCCESS").exists() and not read_partition_contents(
        tmp_path / "out"
    )


def test_write_respects_session_compression_config(spark, configure, tmp_path):
    configure("mapreduce.output.fileoutputformat.compress", True)
    write_by_split(
        make_small_files_df(spark, 2), f"{tmp_path}/out", F.col("line"), per_file=True
    )
    assert len(list(tmp_path.glob("out/file_name=*/part-*.txt.deflate"))) == 2
    assert read_lines(spark, f"{tmp_path}/out").filter("line = line_id").count() == 6

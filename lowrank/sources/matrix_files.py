"""Read and write data matrices and component matrices as headerless CSV."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.errors import BadInputError
from lowrank.functions.text import join_decimals
from lowrank.functions.vectors import is_finite
from lowrank.operators.joins import LISTING_BROADCAST_BYTES, join_lookup
from lowrank.operators.matrix_text import (
    invalid_lines,
    is_valid_row,
    matrix_rows,
    parse_rows,
    shapes_from_counts,
    infer_width,
    nullify_valid_lines,
)
from lowrank.session import materialize
from lowrank.sources import storage
from lowrank.sources.lines import write_lines
from lowrank.sources.split_sink import write_by_split
from lowrank.sources.splits import collapse_unselected_lines
from lowrank.sources.text_files import TextFiles

QUARANTINE_COLUMNS = ("file_name", "line_no", "reason", "bad_field", "line")


@dataclass(frozen=True)
class TextMatrix:
    """Parsed text lines and the expected row width: an integer, or a column if it varies by file.

    ``suspects``, if set by an earlier scan, is a small materialized subset containing all invalid lines.
    """

    lines: DataFrame
    width: int | Column | None
    suspects: DataFrame | None = None

    @property
    def rows(self) -> DataFrame:
        """Valid rows, with their ``TextFiles`` position columns and ``features``."""
        return matrix_rows(self.lines, self.width).select(
            "line_id", "file_name", "line_no", "split_no", "features"
        )

    @property
    def rejected(self) -> DataFrame:
        """Invalid lines, with their original text, position and rejection reason."""
        return invalid_lines(
            self.lines if self.suspects is None else self.suspects, self.width
        ).select(*QUARANTINE_COLUMNS)

    def stored(self) -> TextMatrix:
        """Return a copy with the parsed lines checkpointed to avoid repeated parsing."""
        return replace(self, lines=materialize(self.lines))

    def require_clean(self) -> None:
        """Raise ``BadInputError`` for the first invalid line, if any."""
        require_no_rejected_lines(self.rejected)

    def screen(self, quarantine_path: str, strict: bool = False) -> DataFrame:
        """Return the valid rows. Invalid lines are written to ``quarantine_path``, or raise an error if ``strict``."""
        if strict:
            self.require_clean()
        else:
            self.rejected.write.parquet(quarantine_path)
        return self.rows


def require_no_rejected_lines(rejected_df: DataFrame) -> None:
    """Raise ``BadInputError`` for the first line in ``rejected_df``, if any."""
    if bad_row := rejected_df.drop("line").orderBy("file_name", "line_no").first():
        field = "" if bad_row.bad_field is None else f", field {bad_row.bad_field}"
        raise BadInputError(
            f"{bad_row.file_name}, line {bad_row.line_no}{field} (counting from 0): {bad_row.reason}"
        )


def read_matrix(spark: SparkSession, path: str, width: int | None = None) -> TextMatrix:
    """Read all files under ``path``, in name order, as one matrix.

    A single scan counts the lines and materializes the invalid ones. Valid rows are re-read from the
    files on each use. If ``width`` is omitted, it is inferred from a sample, and the scan is repeated
    in the rare case that the first numeric line has a different width.
    """
    return inspect_matrix(TextFiles(spark, path), width)


def inspect_matrix(files: TextFiles, width: int | None = None) -> TextMatrix:
    """Like ``read_matrix``, for files that have already been listed."""
    expected_width = infer_width(files.unnumbered) if width is None else width

    def collapse_valid_lines(lines: DataFrame) -> DataFrame:
        return parse_rows(
            collapse_unselected_lines(parse_rows(lines), ~is_valid_row(expected_width))
        )

    suspects, first_width = files.store(
        collapse_valid_lines,
        F.when(F.isnull("line"), expected_width).otherwise(F.array_size("features")),
    )
    if width is None and first_width not in (expected_width, None):
        return inspect_matrix(files, first_width)
    return scan_matrix(
        files, first_width if width is None else width, suspects.dropna(subset="line")
    )


def scan_matrix(
    files: TextFiles, width: int | None, suspects: DataFrame | None = None
) -> TextMatrix:
    """Read the files as a matrix of known width. Parsing is deferred until the rows or rejected lines are used."""
    return TextMatrix(
        nullify_valid_lines(parse_rows(files.lines()), width), width, suspects
    )


def read_matrices(spark: SparkSession, path: str) -> tuple[TextMatrix, DataFrame]:
    """Read each file under ``path`` as a matrix with its own width. Also return per-file ``n_rows`` and ``n_cols``.

    A single scan counts the lines by width. The files are re-read each time the matrices are used.
    """

    def count_by_width(lines: DataFrame) -> DataFrame:
        width = F.array_size("features").alias("width")
        return collapse_unselected_lines(
            parse_rows(lines), F.lit(False), width
        ).withColumn("n", F.col("_lines"))

    source = TextFiles(spark, path)
    counts_df, _ = source.store(count_by_width)
    shapes_df = materialize(
        shapes_from_counts(counts_df).select("file_name", "n_rows", "n_cols")
    )
    join_options = {
        "broadcast_bytes": LISTING_BROADCAST_BYTES,
        "reused": True,
        "together": "split_no",
    }
    lines = join_lookup(
        source.lines(), shapes_df.drop("n_rows"), ["file_name"], **join_options
    )
    return (
        TextMatrix(
            nullify_valid_lines(parse_rows(lines), F.col("n_cols")), F.col("n_cols")
        ),
        shapes_df,
    )


def write_matrix(
    df: DataFrame,
    path: str,
    column: str = "features",
    order_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Write a vector column to a new directory as text that round-trips losslessly. Ordering requires a shuffle."""
    storage.require_absent(df.sparkSession, path)
    write_lines(df, path, join_decimals(F.col(column)), order_by, single_file)


def write_in_input_order(
    rows: DataFrame, path: str, column: str = "features", single_file: bool = False
) -> None:
    """Like ``write_matrix``, for rows that still have their input partitioning. Only ``single_file`` shuffles."""
    if single_file:
        write_matrix(rows, path, column, "line_id", single_file)
    else:
        write_by_split(rows, path, join_decimals(F.col(column)))


def export_table(df: DataFrame, path: str) -> None:
    """Write numeric and vector columns, in column order, as one comma-separated line per row.

    The output has no header, index or quoting. Null and non-finite values are written as empty fields.
    """

    def nullify_non_finite(value: Column) -> Column:
        return F.when(is_finite(value.cast("double")), value)

    def format_column(name: str, dtype: str) -> Column:
        is_vector = dtype.startswith("array")
        text = (
            join_decimals(F.transform(df[name], nullify_non_finite))
            if is_vector
            else nullify_non_finite(df[name]).cast("string")
        )
        return F.coalesce(text, F.lit(""))

    storage.require_absent(df.sparkSession, path)
    write_lines(
        df,
        path,
        F.concat_ws(",", *(format_column(name, dtype) for name, dtype in df.dtypes)),
    )


def write_components(
    spark: SparkSession, components: np.ndarray, path: str, as_folder: bool = False
) -> None:
    """Write one line per feature, in feature order, to a plain file or a directory with a single part file."""
    storage.require_absent(spark, path)
    content = "".join(
        ",".join(map(repr, row)) + "\n" for row in components.tolist()
    ).encode()
    storage.write_bytes(spark, f"{path}/part-00000" if as_folder else path, content)
    if as_folder:
        storage.write_bytes(spark, f"{path}/_SUCCESS", b"")


def read_components(spark: SparkSession, path: str) -> np.ndarray:
    """Read a component matrix from a file or directory written by ``write_components``."""
    part_paths = storage.glob(spark, path, "part-*") or [path]
    lines = [
        line
        for part_path in part_paths
        for line in storage.read_bytes(spark, part_path).decode().splitlines()
    ]
    try:
        components = np.array([line.split(",") for line in lines], dtype=float)
    except ValueError as error:
        raise BadInputError(f"{path} is not a matrix of numbers") from error
    if not components.size or not np.isfinite(components).all():
        raise BadInputError(f"{path} is empty or holds non-finite numbers")
    return components

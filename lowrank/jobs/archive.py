"""Compress and restore wide matrices with a bounded per-element error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lowrank.functions.vectors import is_complete
from lowrank.linalg.axes import Axes, leading_axes
from lowrank.operators.compression import (
    COMPRESSED_COLUMNS,
    compress_rows,
    decompress_rows,
)
from lowrank.operators.matrix import dense_matrix, limit_batch_size
from lowrank.operators.rows import complete_rows, invalid_rows
from lowrank.session import side_jobs
from lowrank.sources.records import read_record, write_record
from lowrank.sources.storage import build_output_paths
from lowrank.sources.tables import write_table

# Axes at or below this variance are dropped, as they do not justify storing a coordinate per row.
MIN_VARIANCE = 1e-6


def archive_table(
    df: DataFrame,
    output: str,
    width: int,
    n_axes: int,
    tolerance: float,
    column: str = "features",
) -> None:
    """Compress a table's vectors using their leading axes, with a per-element error of at most ``tolerance``.

    Writes the mean and axes to ``_axes`` and the compressed table to ``_rows``. Incomplete rows are
    written unchanged to ``_quarantine`` so that none are lost. Reads the table once and does not
    shuffle rows.
    """
    spark = df.sparkSession
    paths = build_output_paths(spark, output, "axes", "rows", "quarantine")
    # Cache the completeness flag with the rows to avoid revalidating every element on each pass for the axes.
    flagged_df = df.withColumn("_complete", is_complete(column, width))
    source_df = flagged_df.drop("_complete")
    with dense_matrix(flagged_df.filter("_complete"), column, width).cached(
        source=flagged_df
    ) as matrix:
        axes = leading_axes(matrix, n_axes)
        axes = axes.first(int((axes.variances > MIN_VARIANCE).sum()))
        with limit_batch_size(spark, width), side_jobs(spark) as submit:
            submit(
                write_table, invalid_rows(source_df, width, column), paths.quarantine
            )
            write_table(
                compress_rows(
                    complete_rows(source_df, width, column), axes, tolerance, column
                ),
                paths.rows,
            )
    write_record(spark, paths.axes, vars(axes))


def open_archive(spark: SparkSession, prefix: str) -> tuple[DataFrame, Axes]:
    """Load the compressed rows and axes at ``prefix``, for filtering or joining before ``decompress_rows``."""
    axes = Axes(**read_record(spark, f"{prefix}_axes"))
    return spark.read.parquet(f"{prefix}_rows"), axes


def restore_table(
    spark: SparkSession, prefix: str, column: str = "features"
) -> DataFrame:
    """Restore a table's complete rows with double-precision vectors, using only the archive."""
    return decompress_rows(*open_archive(spark, prefix), column).drop(
        *COMPRESSED_COLUMNS
    )

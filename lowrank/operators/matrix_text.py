"""Parse, validate and format numeric matrices stored as text lines (``line_id, file_name, line``).

A line is numeric if each of its comma-separated fields is a finite decimal after trimming.
Unless a width is given, it is inferred from the first numeric line.
"""

from __future__ import annotations

from statistics import mode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.text import (
    field_error_reason,
    join_decimals,
    split_decimals,
    strip,
)
from lowrank.functions.vectors import all_finite
from lowrank.operators.frames import with_column_evaluated_once

# Number of leading line ids to search for the first numeric line before falling back to a full scan.
LEADING_IDS = 1000

# Number of numeric lines sampled to infer the width.
WIDTH_SAMPLE_LINES = 3


def parse_rows(
    lines: DataFrame, column: str = "line", output: str = "features"
) -> DataFrame:
    """Parse each line into a vector column, which is null for non-numeric lines."""
    parsed = with_column_evaluated_once(lines, output, split_decimals(F.col(column)))
    return parsed.withColumn(output, F.when(all_finite(output), F.col(output)))


def format_rows(
    df: DataFrame, column: str = "features", output: str = "line"
) -> DataFrame:
    """Format each vector as a comma-separated line that round-trips exactly through ``parse_rows``."""
    return df.withColumn(output, join_decimals(F.col(column)))


def first_width(parsed: DataFrame) -> int | None:
    """Return the width of the first numeric line, or ``None`` if there is none."""
    return (
        parsed.dropna(subset="features")
        .agg(F.min_by(F.size("features"), "line_id"))
        .collect()[0][0]
    )


def find_width(lines: DataFrame) -> int | None:
    """Return ``first_width`` for a stored table of unparsed lines, usually scanning only the leading lines."""
    min_id = lines.agg(F.min("line_id")).collect()[0][0] or 0
    leading_lines = lines.filter(
        F.col("line_id") < F.try_add(F.lit(min_id).cast("bigint"), F.lit(LEADING_IDS))
    )
    return first_width(parse_rows(leading_lines)) or first_width(parse_rows(lines))


def infer_width(lines: DataFrame) -> int | None:
    """Return the most common width among the first few numeric lines that Spark reads."""
    widths = (
        parse_rows(lines.select("line"))
        .select(F.array_size("features"))
        .dropna()
        .take(WIDTH_SAMPLE_LINES)
    )
    return mode(widths)[0] if widths else None


def nullify_valid_lines(parsed: DataFrame, width: int | None) -> DataFrame:
    """Set ``line`` to null for valid rows. The raw text is only needed to report invalid lines."""
    return parsed.withColumn("line", F.when(~is_valid_row(width), F.col("line")))


def is_valid_row(width: Column | int | None) -> Column:
    return F.coalesce(F.array_size("features") == F.lit(width), F.lit(False))


def matrix_rows(parsed: DataFrame, width: Column | int | None) -> DataFrame:
    """Return the numeric lines of the given width."""
    return parsed.filter(is_valid_row(width))


def diagnose_lines(parsed: DataFrame, width: Column | int | None) -> DataFrame:
    """Add the ``reason`` a line is invalid and the index of its first ``bad_field``, if any."""
    field_errors = F.transform(
        F.split("line", ","), lambda field: field_error_reason(strip(field))
    )
    with_errors = with_column_evaluated_once(
        parsed, "_faults", F.when(F.isnull("features"), field_errors)
    )
    first_error = F.get(F.array_compact("_faults"), 0)
    is_blank = strip(F.col("line")) == ""
    error_columns = {
        "reason": F.when(is_blank, "blank").when(
            ~is_valid_row(width), F.coalesce(first_error, F.lit("wrong_width"))
        ),
        "bad_field": F.when(
            ~is_blank, F.array_position("_faults", first_error) - 1
        ).cast("int"),
    }
    return with_errors.withColumns(error_columns).drop("_faults")


def invalid_lines(parsed: DataFrame, width: Column | int | None) -> DataFrame:
    """Return the invalid lines with their ``reason`` and ``bad_field``."""
    return diagnose_lines(parsed.filter(~is_valid_row(width)), width).drop("features")


def matrix_shapes(parsed: DataFrame) -> DataFrame:
    """Return each file's line count, matrix shape, min and max numeric width, and whether every line is valid."""
    return shapes_from_counts(
        parsed.withColumns({"width": F.array_size("features"), "n": F.lit(1)})
    )


def shapes_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``matrix_shapes`` from pre-aggregated counts: ``n`` lines of one ``width``, starting at ``line_id``."""
    by_width = counts.groupBy("file_name", "width").agg(
        F.sum("n").alias("n"), F.min("line_id").alias("first_line")
    )
    first_numeric = F.when(F.col("width").isNotNull(), F.col("first_line"))
    shapes = by_width.groupBy("file_name").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.min_by("n", first_numeric), F.lit(0)).alias("n_rows"),
        F.min_by("width", first_numeric).alias("n_cols"),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
    )
    return shapes.withColumn("is_clean", F.col("n_rows") == F.col("n_lines"))

"""Built-in expressions on vectors (``array<double>``) and matrices (arrays of vectors)."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def vector_literal(values: Iterable[float]) -> Column:
    """Build a constant vector from a single string literal, which is much faster than one literal per element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < math.inf


def all_finite(vector: ColumnOrName) -> Column:
    """Return true if all elements are finite, false if any is NaN or infinite, and null otherwise.

    ``array_contains`` returns null if the value is not found and the array has a null element. Unlike
    ``forall``, both functions used here support code generation.
    """
    return ~F.array_contains(vector, F.lit(-math.inf).cast("float")) & (
        F.array_max(vector) < math.inf
    )


def is_complete(vector: ColumnOrName, width: int) -> Column:
    """Check that a vector consists of exactly ``width`` finite numbers."""
    return (F.size(vector) == width) & all_finite(vector)


def is_complete_matrix(
    matrix: ColumnOrName, height: int, width: int | None = None
) -> Column:
    """Check for ``height`` rows of ``width`` finite numbers. Without ``width``, any uniform positive width is valid."""
    expected_width = F.size(F.get(matrix, 0)) if width is None else F.lit(width)
    widths_match = F.forall(matrix, lambda row: F.size(row) == expected_width)
    return (F.size(matrix) == height) & widths_match & all_finite(F.flatten(matrix))


def vector_error_reason(vector: ColumnOrName, width: int) -> Column:
    """Return the error reason for a vector, or null if it is complete."""
    return (
        F.when(is_complete(vector, width), None)
        .when(F.isnull(vector), "no_vector")
        .when(F.size(vector) != width, "wrong_width")
        .when(all_finite(vector).isNull(), "null_cell")
        .otherwise("not_finite")
    )


def subtract(left: ColumnOrName, right: ColumnOrName) -> Column:
    return F.zip_with(left, right, lambda a, b: a - b)


def squared_norm(vector: ColumnOrName) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def spread(vector_col: str, prefix: str, count: int) -> list[Column]:
    """Expand the first ``count`` elements into scalar columns named ``prefix0``, ``prefix1`` and so on."""
    return [
        F.expr(f"`{vector_col}`[{index}] AS {prefix}{index}") for index in range(count)
    ]

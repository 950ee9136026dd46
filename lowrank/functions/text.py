"""Column expressions for parsing and formatting comma-separated decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lowrank.functions.vectors import is_finite

# Whitespace allowed around a field: spaces, tabs and the CR of a CRLF line ending.
PADDING = " \t\r"

# Patterns for an ASCII decimal (with optional sign, exponent and padding) and for NaN/infinity literals.
DECIMAL = (
    rf"\A[{PADDING}]*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+[{PADDING}]*+\z"
)
NON_FINITE_WORD = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"

# Matches any character not allowed in a line of decimals. Spark's cast also accepts `7d`, `0x1p3`
# and `nan`; excluding these characters restricts it to decimals.
INVALID_CHARACTER = f"[^-+.,eE0123456789{PADDING}]"


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(PADDING))


def unquote(text: Column) -> Column:
    """Remove one pair of matching single or double quotes."""
    return F.regexp_replace(text, r"""(?s)\A(['"])(.*)\1\z""", "$2")


def split_decimals(line: Column) -> Column:
    """Parse a comma-separated line into an array of doubles.

    Malformed or empty fields become null, and values that overflow become infinite. Returns null for
    the whole line if it contains a character matching ``INVALID_CHARACTER``.
    """
    return F.when(
        ~line.rlike(INVALID_CHARACTER), F.split(line, ",").try_cast("array<double>")
    )


def field_error_reason(field: Column) -> Column:
    """Return the error reason for a trimmed field, or null if it is a finite decimal."""
    return (
        F.when(field == "", "empty_field")
        .when(
            field.rlike(DECIMAL),
            F.when(~is_finite(field.try_cast("double")), "not_finite"),
        )
        .when(field.rlike(NON_FINITE_WORD), "not_finite")
        .otherwise("not_a_number")
    )


def join_decimals(vector: Column) -> Column:
    """Format a vector as a comma-separated line. Doubles round-trip exactly; null elements become empty fields."""
    return F.array_join(vector.cast("array<double>").cast("array<string>"), ",", "")

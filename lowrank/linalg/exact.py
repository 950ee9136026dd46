"""Exact-arithmetic moments that support removing rows.

Subtracting floating-point moments suffers catastrophic cancellation: by the time an outlier of 10³⁰
is removed, the other rows' contribution has been lost to rounding. Here each double is split into short
integer digits, whose products BLAS sums exactly, and the totals are stored as Python integers. The
result of a subtraction is bit-for-bit identical to the moments of the remaining rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np

from lowrank.errors import BadInputError, TooFewRowsError
from lowrank.linalg.moments import Moments

# A sum of MAX_EXACT_ROWS products of two digits fits in 53 bits, which a double represents exactly.
DIGIT_BITS = 20
MAX_EXACT_ROWS = 1 << (53 - 2 * DIGIT_BITS)


@dataclass(frozen=True)
class ExactMoments:
    """The Gram matrix of the rows with a column of ones prepended, stored as ``integers`` times 2 ** ``exponent``."""

    integers: np.ndarray
    exponent: int = 0

    @classmethod
    def zero(cls, width: int) -> ExactMoments:
        return cls(np.zeros((width + 1, width + 1), object))

    @classmethod
    def of(cls, rows: np.ndarray) -> ExactMoments:
        if not np.isfinite(rows).all():
            raise BadInputError("the matrix holds null or non-finite cells")
        augmented = np.column_stack([np.ones(len(rows)), rows])
        chunks = (
            augmented[start : start + MAX_EXACT_ROWS]
            for start in range(0, len(rows), MAX_EXACT_ROWS)
        )
        return reduce(
            add,
            (term for chunk in chunks for term in _gram_terms(chunk)),
            cls.zero(rows.shape[1]),
        )

    @classmethod
    def from_record(cls, record: dict) -> ExactMoments:
        integers = [
            [int(cell, 16) for cell in row] for row in record["moment_integers"]
        ]
        return cls(np.array(integers, object), record["moment_exponent"])

    def to_record(self) -> dict:
        """Serialise in canonical form, so that the exponent leaks no information about removed rows."""
        combined_bits = np.bitwise_or.reduce(self.integers, axis=None)
        shift = (
            (combined_bits & -combined_bits).bit_length() - 1 if combined_bits else 0
        )
        integers = [
            [f"{cell >> shift:x}" for cell in row] for row in self.integers.tolist()
        ]
        return {
            "moment_integers": integers,
            "moment_exponent": self.exponent + shift if combined_bits else 0,
        }

    @property
    def width(self) -> int:
        return len(self.integers) - 1

    @property
    def n_rows(self) -> int:
        return self.integers[0, 0] >> -self.exponent

    def __add__(self, other: ExactMoments) -> ExactMoments:
        min_exp = min(self.exponent, other.exponent)
        return ExactMoments(
            (self.integers << self.exponent - min_exp)
            + (other.integers << other.exponent - min_exp),
            min_exp,
        )

    def __sub__(self, other: ExactMoments) -> ExactMoments:
        return self + ExactMoments(-other.integers, other.exponent)

    def rounded(self) -> Moments:
        """Return the means and the scatter matrix, with each entry rounded to the nearest double."""
        if self.n_rows < 1:
            raise TooFewRowsError("the matrix has no rows")
        count = self.integers[0, 0]
        sums = self.integers[0, 1:]
        products = self.integers[1:, 1:]
        try:
            scatter = (count * products - np.outer(sums, sums)) / (
                count << -self.exponent
            )
        except OverflowError as error:
            raise BadInputError("the matrix holds cells too large to square") from error
        return Moments(self.n_rows, (sums / count).astype(float), scatter.astype(float))


def _gram_terms(rows: np.ndarray) -> Iterator[ExactMoments]:
    digits = list(_split_digits(rows))
    for index, (left, left_exponent) in enumerate(digits):
        for right, right_exponent in digits[index:]:
            product = (left.T @ right).astype(np.int64)
            symmetric_term = product if right is left else product + product.T
            yield ExactMoments(
                symmetric_term.astype(object), left_exponent + right_exponent
            )


def _split_digits(rows: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield ``(digit, exponent)`` pairs whose terms ``digit * 2 ** exponent`` sum to ``rows``.

    Each ``digit`` is a matrix of integers with magnitude below 2 ** ``DIGIT_BITS``.
    """
    while max_abs := np.abs(rows).max():
        exponent = int(np.frexp(max_abs)[1]) - DIGIT_BITS
        digit = np.trunc(np.ldexp(rows, -exponent))
        yield digit, exponent
        rows = rows - np.ldexp(digit, exponent)

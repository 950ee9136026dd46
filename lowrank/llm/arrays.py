"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every bit of the result depends on every bit of the input."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def extend_hashes(sequences: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more item each."""
    return mix64(sequences * GOLDEN_GAMMA + items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges [start, start + length), one after another."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of integers or flags. Runs may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and wherever a row differs from the one before."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def find_sorted(
    haystack: np.ndarray, needles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """By binary search, where each needle belongs in a sorted array, and whether it is there."""
    places = np.searchsorted(haystack, needles)
    found = places < len(haystack)
    found[found] = haystack[places[found]] == needles[found]
    return places, found


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes, several times faster than NumPy's.

    Positions ride in the low bits through a plain sort. That leaves the hashes all but sorted, which
    the adaptive stable sort finishes in linear time.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~low_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= low_bits
    order = packed.view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


class HashGroups:
    """Equal hashes grouped together. ``keys`` are the distinct ones in ascending order."""

    def __init__(self, hashes: np.ndarray):
        self._order = argsort_hashes(hashes)
        ordered = hashes[self._order]
        self._is_first = run_starts(ordered)
        self._starts = np.flatnonzero(self._is_first)
        self.keys = ordered[self._starts]

    @property
    def firsts(self) -> np.ndarray:
        """The first position of each key."""
        return self._order[self._starts]

    def totals(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Per key, the number of its positions or the sum of their ``weights``."""
        if weights is None:
            return np.diff(self._starts, append=len(self._order))
        return np.add.reduceat(weights[self._order], self._starts)

    def spread(self, per_key: np.ndarray) -> np.ndarray:
        """Per position, the value of its key."""
        return self._in_place(np.repeat(per_key, self.totals()))

    def first_in_owner(self, owners: np.ndarray) -> np.ndarray:
        """Per position, whether it is the first with its key among those of its owner. ``owners`` ascend."""
        return self._in_place(self._is_first | run_starts(owners[self._order]))

    def count_in_owner(self, owners: np.ndarray) -> np.ndarray:
        """Per position, how often its owner has its key. ``owners`` ascend."""
        starts = np.flatnonzero(self._is_first | run_starts(owners[self._order]))
        lengths = np.diff(starts, append=len(owners))
        return self._in_place(np.repeat(lengths, lengths))

    def _in_place(self, ordered: np.ndarray) -> np.ndarray:
        values = np.empty_like(ordered)
        values[self._order] = ordered
        return values


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``list_array``. A null list counts as empty."""
    return lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    ), lists.flatten().to_numpy(zero_copy_only=False)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``binary_array``, also for strings. The bytes are not copied."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return offsets, np.zeros(0, np.uint8)
    values = values.cast(pa.binary())
    _, own_offsets, data = values.buffers()
    first = np.frombuffer(own_offsets, np.int32, 1, 4 * values.offset)[0]
    return offsets, np.frombuffer(data, np.uint8, offsets[-1], first)


def slice_bounds(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut rows into consecutive ranges whose ``sizes`` exceed ``budget`` by less than one row."""
    starts = np.flatnonzero(run_starts(lengths_to_offsets(sizes)[:-1] // budget))
    return pairwise([*starts.tolist(), len(sizes)])


def resize_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut and join batches so that each holds about ``budget`` bytes in ``column``, and a bounded number of rows."""
    row_overhead = 64

    def numbered() -> Iterator[tuple[int, pa.RecordBatch]]:
        used = 0
        for batch in batches:
            offsets = used + lengths_to_offsets(
                pc.binary_length(batch[column]).to_numpy() + row_overhead
            )
            used = offsets[-1]
            yield from _split_runs(batch, offsets[:-1] // budget)

    return _concat_runs(numbered())


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with the same integer in ``column``."""
    return _concat_runs(
        run for batch in batches for run in _split_runs(batch, batch[column].to_numpy())
    )


def _split_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise([*np.flatnonzero(run_starts(keys)).tolist(), len(keys)]):
        yield keys[start], batch.slice(start, end - start)


def _concat_runs(
    runs: Iterable[tuple[int, pa.RecordBatch]],
) -> Iterator[pa.RecordBatch]:
    for _, group in groupby(runs, key=lambda run: run[0]):
        parts = [batch for _, batch in group]
        yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)

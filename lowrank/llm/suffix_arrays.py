"""Vectorized NumPy construction of suffix and longest common prefix (LCP) arrays for one shard of text."""

from __future__ import annotations

import numpy as np

from lowrank.llm.arrays import run_starts
from lowrank.llm.words import sliding_integers

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1
_FIRST_DEPTH = (64 - _BITS) // 8


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of up to ``MAX_BYTES`` bytes by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that match up to the current depth form a group, ranked by its position in the array. Sorting
    each group by the rank of the remaining suffix doubles the depth. Singleton groups are not sorted again.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard can hold at most {MAX_BYTES} bytes")
    order = np.empty(n, np.int64)
    ranks = np.zeros(n + 1, np.int64)
    slots = suffixes = np.arange(n)
    keys = (sliding_integers(data, ">u8")[:n] >> (64 - 8 * _FIRST_DEPTH)).view(np.int64)
    depth = _FIRST_DEPTH
    while len(slots):
        # The input is zero-padded, so when suffixes differ only in trailing zero bytes, the shorter must sort first.
        keys <<= _BITS
        keys |= MAX_BYTES - suffixes
        keys.sort()
        suffixes = MAX_BYTES - (keys & MAX_BYTES)
        is_group_start = run_starts(keys >> _BITS)
        is_group_start[1:] |= suffixes[:-1] > n - depth
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = ranks[suffixes] << _BITS | ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    return order


def lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor (Kasai et al., 2001).

    In text order, the LCP decreases by at most one per position, and by exactly one where the predecessor
    also advances by one. Bytes are compared only at the remaining positions, in a single batch.
    """
    n = len(data)
    predecessors = np.empty(n, np.int64)
    predecessors[order] = np.append(n, order)[:n]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(n, np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - np.arange(n))[order]


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    windows = sliding_integers(data, "<u8")
    lengths = len(data) - np.maximum(left, right)
    pending, depth = np.flatnonzero(lengths), 0
    while len(pending):
        diff_bits = windows[left[pending] + depth] ^ windows[right[pending] + depth]
        mismatched = pending[diff_bits != 0]
        diff_bits = diff_bits[diff_bits != 0]
        equal_bytes = (
            np.bitwise_count((diff_bits - 1) & ~diff_bits).astype(np.int64) >> 3
        )
        lengths[mismatched] = np.minimum(lengths[mismatched], depth + equal_bytes)
        depth += 8
        pending = pending[lengths[pending] > depth]
    return lengths

"""Vectorized XXH64 hashing of overlapping slices of one buffer, without allocating a Python object per slice."""

from __future__ import annotations

import numpy as np

from lowrank.llm.words import sliding_integers

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5

_STRIPE_BYTES = 32

# Number of slices hashed at a time, chosen so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 14


def xxh64(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each slice ``data[start : start + length]``. Matches Spark's ``xxhash64`` when ``seed`` is 42."""
    lanes = sliding_integers(data, "<u8")
    hashes = np.full(len(starts), (seed + _P5) % 2**64, np.uint64)
    long_idx = np.flatnonzero(lengths >= _STRIPE_BYTES)
    hashes[long_idx] = _process_stripes(
        lanes, starts[long_idx], lengths[long_idx] // _STRIPE_BYTES, seed
    )
    for chunk_start in range(0, len(starts), _CHUNK_SIZE):
        chunk = slice(chunk_start, chunk_start + _CHUNK_SIZE)
        _finalize(hashes[chunk], lanes, starts[chunk] + lengths[chunk], lengths[chunk])
    return hashes


def _rotate_left(values: np.ndarray, bits: int | np.ndarray) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _mix_round(state: np.ndarray | int, lanes: np.ndarray) -> np.ndarray:
    return _rotate_left(state + lanes * _P2, 31) * _P1


def _process_stripes(
    lanes: np.ndarray, starts: np.ndarray, stripe_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Process all full stripes with four accumulators and return the merged hash state."""
    initial_state = np.array(
        [(seed + offset) % 2**64 for offset in (_P1 + _P2, _P2, 0, -_P1)], np.uint64
    )
    states = np.tile(initial_state, (len(starts), 1))
    pending = np.arange(len(starts))
    stripe_idx = 0
    while len(pending := pending[stripe_counts[pending] > stripe_idx]):
        states[pending] = _mix_round(
            states[pending],
            lanes[
                starts[pending, None] + stripe_idx * _STRIPE_BYTES + 8 * np.arange(4)
            ],
        )
        stripe_idx += 1
    hashes = _rotate_left(states, np.array([1, 7, 12, 18], np.uint64)).sum(axis=1)
    for state in states.T:
        hashes = (hashes ^ _mix_round(0, state)) * _P1 + _P4
    return hashes


def _finalize(
    hashes: np.ndarray, lanes: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> None:
    """Consume the bytes after the last stripe in 8-, 4- and 1-byte steps, then apply the final avalanche in place."""
    hashes += lengths.view(np.uint64)
    remaining = lengths & _STRIPE_BYTES - 1
    for offset in (0, 8, 16):
        idx = np.flatnonzero(remaining >= offset + 8)
        hashes[idx] = (
            _rotate_left(
                hashes[idx] ^ _mix_round(0, lanes[(ends - remaining)[idx] + offset]), 27
            )
            * _P1
            + _P4
        )
    remaining &= 7
    tails = lanes[ends - remaining]
    idx = np.flatnonzero(remaining >= 4)
    hashes[idx] = (
        _rotate_left(hashes[idx] ^ (tails[idx] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tails >>= (8 * (remaining & 4)).view(np.uint64)
    for offset in range(3):
        idx = np.flatnonzero(remaining & 3 > offset)
        hashes[idx] = (
            _rotate_left(hashes[idx] ^ (tails[idx] >> 8 * offset & 0xFF) * _P5, 11)
            * _P1
        )
    for shift, factor in (33, _P2), (29, _P3), (32, 1):
        hashes ^= hashes >> shift
        hashes *= factor

"""Find 64-bit fingerprints within a small Hamming distance using a meet-in-the-middle search.

Two fingerprints are within r bits of each other only if some *variant* lies within ceil(r/2) bits of
both. For r = 3 that is 2,081 variants per fingerprint, too many to shuffle individually. Variants are
therefore sharded by a linear hash: the parities of b interleaved groups of bits. A Hamming ball then
spans only 1 + b + b(b - 1)/2 shards. Only the fingerprint is sent to each shard, which regenerates
its variants from the fingerprint and the shard id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

from lowrank.llm.arrays import (
    GOLDEN_GAMMA,
    concat_ranges,
    run_starts,
    mix64,
    slice_bounds,
)

BITS = 64

_FILTER_BITS = 20


def ball_size(radius: int) -> int:
    """Return the number of variants per fingerprint for a search within ``radius``."""
    return sum(math.comb(BITS, n_flips) for n_flips in range(math.ceil(radius / 2) + 1))


class HammingBalls:
    """Hamming balls of half the search ``radius``, partitioned across 2 ** ``shard_bits`` shards.

    Bit i of a shard id is the parity of the variant's bits in ``groups[i]``. The ball around a
    fingerprint in shard s spans the shards s XOR ``offsets``.
    """

    def __init__(self, radius: int, shard_bits: int):
        self.radius = radius
        self.groups = np.array(
            [_mask(range(first, BITS, shard_bits)) for first in range(shard_bits)],
            np.uint64,
        )
        sizes = range(math.ceil(radius / 2) + 1)
        flips = np.array(
            [_mask(bits) for size in sizes for bits in combinations(range(BITS), size)],
            np.uint64,
        )
        self._flips = flips[np.argsort(self.shard_of(flips))]
        self.offsets, self._starts, _, self._counts = np.unique_all(
            self.shard_of(self._flips)
        )

    def shard_of(self, variants: np.ndarray) -> np.ndarray:
        parities = (
            np.bitwise_count(variants & group).astype(np.int64) & 1
            for group in self.groups
        )
        return sum(parity << bit for bit, parity in enumerate(parities))

    def variants_in(
        self, shard: int, fingerprints: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the variants that belong to ``shard``, each with the index of its source fingerprint.

        Batches hold up to roughly ``batch_size`` variants, and equal variants are always in the same batch.
        """
        offset_indices = np.searchsorted(
            self.offsets, self.shard_of(fingerprints) ^ shard
        )
        starts = self._starts[offset_indices]
        counts = self._counts[offset_indices]
        n_batches = math.ceil(counts.sum() / batch_size)

        def expand(batch: int, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
            variants = self._flips.take(
                concat_ranges(starts[start:end], counts[start:end])
            )
            variants ^= fingerprints[start:end].repeat(counts[start:end])
            sources = np.arange(start, end, dtype=np.int32).repeat(counts[start:end])
            in_batch = (
                mix64(variants) % n_batches == batch if n_batches > 1 else slice(None)
            )
            return variants[in_batch], sources[in_batch]

        for batch in range(n_batches):
            variants, sources = zip(
                *(expand(batch, *bounds) for bounds in slice_bounds(counts, batch_size))
            )
            yield np.concatenate(variants), np.concatenate(sources)

    def links_in(
        self, shard: int, fingerprints: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield pairs within the radius, enough to connect all such fingerprints that collide in ``shard``.

        Fingerprints that share a variant are paired only with the one nearest to that variant. This
        preserves connectivity: between two linked fingerprints lies a variant within floor(r/2) bits
        of one of them, and the fingerprint nearest to that variant is within r bits of both.
        """
        for variants, sources in self.variants_in(shard, fingerprints, batch_size):
            nearest, others = _find_collisions(fingerprints, variants, sources)
            pair_keys = np.sort(nearest * len(fingerprints) + others)
            pairs = fingerprints[
                np.stack(
                    np.divmod(pair_keys[run_starts(pair_keys)], len(fingerprints)),
                    axis=1,
                )
            ]
            yield pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= self.radius]


def _mask(bits) -> int:
    return sum(1 << bit for bit in bits)


def _find_collisions(
    fingerprints: np.ndarray, variants: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each shared variant, pair the index of its nearest source fingerprint with each of the others."""
    candidates = _find_duplicate_candidates(variants)
    order = candidates[np.argsort(variants[candidates])]
    is_first = run_starts(variants[order])
    group_ids = np.cumsum(is_first) - 1
    sources = sources[order].astype(np.int64)
    distances = np.bitwise_count(fingerprints[sources] ^ variants[order])
    sources = sources[np.lexsort((sources, group_ids * BITS + distances))]
    return sources[is_first][group_ids[~is_first]], sources[~is_first]


def _find_duplicate_candidates(variants: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicate variants, plus a few false positives, via a fast sort of short digests."""
    digests = (variants * GOLDEN_GAMMA >> 32).astype(np.uint32)
    sorted_digests = np.sort(digests)
    is_candidate = np.zeros(1 << _FILTER_BITS, bool)
    is_candidate[sorted_digests[~run_starts(sorted_digests)] >> 32 - _FILTER_BITS] = (
        True
    )
    return np.flatnonzero(is_candidate.take(digests >> 32 - _FILTER_BITS))

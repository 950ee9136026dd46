"""An LSH forest over one shard of vectors (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a 64-bit signature, one bit per random hyperplane through the shard's mean,
and is stored as a sorted array of these signatures. A tree node is a range of that array.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lowrank.llm.arrays import concat_ranges, run_starts, slice_bounds

HASH_BITS = 64

# Number of queries per search batch, and number of values gathered from the shard at a time.
BATCH_QUERIES = 64
GATHERED = 1 << 18


class Matches(NamedTuple):
    """Pairs of query index and vector id, with their distances."""

    query: np.ndarray
    vec_id: np.ndarray
    distance: np.ndarray

    def take(self, selection: np.ndarray) -> Matches:
        return Matches(*(column[selection] for column in self))

    @staticmethod
    def joined(*parts: Matches) -> Matches:
        return Matches(
            *map(
                np.concatenate,
                zip(
                    (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), *parts
                ),
            )
        )


class HashForest:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, n_trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._centre = vectors.mean(axis=0)
        self._centred = vectors - self._centre
        self._sq_lengths = np.vecdot(self._centred, self._centred)
        self._length_range = np.sqrt([self._sq_lengths.min(), self._sq_lengths.max()])
        shape = (n_trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._strings = self._hash(vectors)
        self._rows = np.empty(self._strings.shape, np.int32)
        for signatures, rows in zip(self._strings, self._rows):
            rows[:] = np.argsort(signatures)
            signatures[:] = signatures[rows]
        self.n_compared = 0

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signatures of ``vectors``, one row per tree."""
        centred = vectors - self._centre
        scaled = (
            centred / np.maximum(np.abs(centred).max(axis=1, keepdims=True), 1e-300)
        ).astype(np.float32)
        signatures = np.empty((len(self._planes), len(vectors)), np.uint64)
        for tree, planes in enumerate(self._planes):
            signatures[tree] = np.packbits(scaled @ planes > 0, axis=1).view(">u8")[
                :, 0
            ]
        return signatures

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        k: int,
        allowed_miss: float,
    ) -> Matches:
        """Find up to ``k`` nearest neighbours within each query's radius, excluding rows with the query's own id.

        Each true neighbour is missed with probability below ``allowed_miss``.
        """
        parts = []
        for start in range(0, len(queries), BATCH_QUERIES):
            batch = slice(start, start + BATCH_QUERIES)
            matches = self._ascend(
                ids[batch], queries[batch], radii[batch].copy(), k, allowed_miss
            )
            parts.append(matches._replace(query=matches.query + start))
        return Matches.joined(*parts)

    def _descend(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of entries sharing the query's hash prefix, indexed by query, prefix length and tree."""
        suffix_masks = np.array(
            [(1 << HASH_BITS - depth) - 1 for depth in range(HASH_BITS + 1)], np.uint64
        )
        starts, ends = np.empty(
            (2, signatures.shape[1], HASH_BITS + 1, len(signatures)), np.int64
        )
        for tree, (entries, keys) in enumerate(zip(self._strings, signatures)):
            starts[:, :, tree] = tree * len(entries) + np.searchsorted(
                entries, keys[:, None] & ~suffix_masks
            )
            ends[:, :, tree] = tree * len(entries) + np.searchsorted(
                entries, keys[:, None] | suffix_masks, "right"
            )
        return starts, ends

    def _ascend(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        k: int,
        allowed_miss: float,
    ) -> Matches:
        """Search all trees bottom-up from the longest prefix match, stopping each query once a nearer row is unlikely.

        ``radii`` is updated in place to the distance of each query's k-th match.
        """
        starts, ends = self._descend(self._hash(queries))
        norms = np.linalg.norm(queries - self._centre, axis=1)
        unseen = ids[:, None] != self._ids
        active = np.arange(len(queries))
        best = Matches.joined()
        for depth in range(
            np.flatnonzero((ends > starts).any(axis=(0, 2)))[-1], -1, -1
        ):
            for query_idx, rows in self._newly_reached(
                starts, ends, active, depth, unseen.reshape(-1)
            ):
                best = Matches.joined(
                    best, *self._within(queries, radii, query_idx, rows)
                )
                best = best.take(np.lexsort((best.vec_id, best.distance, best.query)))
                ranks = np.arange(len(best.query)) - np.searchsorted(
                    best.query, best.query
                )
                radii[best.query[ranks == k - 1]] = best.distance[ranks == k - 1]
                best = best.take(ranks < k)
            active = active[
                ~(
                    self._chance_missed(norms[active], radii[active], depth)
                    < allowed_miss
                )
            ]
            if not len(active):
                break
        return best

    def _newly_reached(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        active: np.ndarray,
        depth: int,
        unseen: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``unseen`` (query, row) pairs from the nodes at ``depth``, skipping visited children, in query order.

        Every root contains all rows, so only one tree is scanned at depth 0.
        """
        trees = slice(None if depth else 1)
        low = starts[active, depth, trees]
        high = ends[active, depth, trees]
        if depth < HASH_BITS:
            child_low = starts[active, depth + 1, trees]
            child_high = ends[active, depth + 1, trees]
            low, high = np.where(child_low == low, (child_high, high), (low, child_low))
        query_offsets = active.repeat(low.shape[1]) * len(self._ids)
        counts = (high - low).ravel()
        for start, end in slice_bounds(counts, GATHERED):
            pairs = self._rows.take(
                concat_ranges(low.ravel()[start:end], counts[start:end])
            )
            pairs += query_offsets[start:end].astype(np.int32).repeat(counts[start:end])
            pairs = np.sort(pairs.compress(unseen.take(pairs)))
            if len(pairs := pairs.compress(run_starts(pairs))):
                unseen[pairs] = False
                self.n_compared += len(pairs)
                query_idx = pairs // len(self._ids)
                yield query_idx, pairs - query_idx * len(self._ids)

    def _within(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
    ) -> Iterator[Matches]:
        """Yield the pairs within their query's radius, with exact distances.

        A single matrix product first prunes pairs that are too far apart even after allowing for rounding error.
        """
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[rows] = True
        span = slice(query_idx[0], query_idx[-1] + 1)
        centred = queries[span] - self._centre
        tol = 8 * np.finfo(np.float64).eps * (queries.shape[1] + 4)
        lower_bounds = (
            self._centred[is_candidate] @ (-2 * centred.T)
            + (1 - tol) * self._sq_lengths[is_candidate, None]
        )
        too_far = lower_bounds > radii[span] ** 2 - (1 - tol) * np.vecdot(
            centred, centred
        )
        close_pairs = np.flatnonzero(
            ~too_far[(np.cumsum(is_candidate) - 1).take(rows), query_idx - span.start]
        )
        for chunk in np.array_split(
            close_pairs, len(close_pairs) * queries.shape[1] // GATHERED + 1
        ):
            diffs = self._vectors[rows[chunk]] - queries[query_idx[chunk]]
            matches = Matches(
                query_idx[chunk],
                self._ids[rows[chunk]],
                np.sqrt(np.vecdot(diffs, diffs)),
            )
            yield matches.take(matches.distance <= radii[matches.query])

    def _chance_missed(
        self, norms: np.ndarray, radii: np.ndarray, depth: int
    ) -> np.ndarray:
        """Upper-bound the probability that a row within a query's radius shares its ``depth``-bit prefix in no tree.

        A random hyperplane separates two vectors with probability angle / pi.
        """
        angles = max_angle(norms, radii, *self._length_range)
        return (1 - (1 - angles / np.pi) ** depth) ** len(self._planes)


def max_angle(length, distance, min_length, max_length) -> np.ndarray:
    """Return the largest angle between a vector of ``length`` and any vector within ``distance`` of it.

    Uses the law of cosines, with the other vector's length limited to [``min_length``, ``max_length``].
    """
    other = np.clip(
        np.sqrt(np.maximum(length**2 - distance**2, 0)), min_length, max_length
    )
    product = 2 * length * other
    cosine = np.divide(
        length**2 + other**2 - distance**2,
        product,
        out=np.full_like(product, -1),
        where=product > 0,
    )
    return np.arccos(np.clip(cosine, -1, 1))


def likely_prefixes(
    margins: np.ndarray, angle: float, allowed_miss: float
) -> np.ndarray:
    """Return the prefixes to probe for a vector within ``angle`` of the query, with miss rate up to ``allowed_miss``.

    ``margins`` are the dot products of the query's direction with one standard normal vector per bit.
    The smaller a margin, the more likely the other vector lies on the opposite side of that hyperplane.
    """
    if not angle < np.pi / 2:
        return np.arange(1 << len(margins))
    prefixes = np.zeros(1, np.int64)
    probs = np.ones(1)
    for level, margin in enumerate(margins):
        p_one = math.erfc(-margin / max(math.tan(angle), 1e-9) / math.sqrt(2)) / 2
        prefixes = np.append(2 * prefixes, 2 * prefixes + 1)
        probs = np.append(probs * (1 - p_one), probs * p_one)
        order = np.argsort(probs)
        n_dropped = np.searchsorted(
            np.cumsum(probs[order]), allowed_miss / (len(margins) - level)
        )
        allowed_miss -= probs[order[:n_dropped]].sum()
        prefixes = prefixes[order[n_dropped:]]
        probs = probs[order[n_dropped:]]
    return prefixes

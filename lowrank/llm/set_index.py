"""Exact Jaccard similarity search over one tile of sets, with index- and answer-level skipping (Wang et al., 2017).

A set is represented by its size and its shared tokens, sorted by ascending frequency. Tokens unique
to the set are treated as sorting first, so they only offset the positions of the shared tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from lowrank.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_starts,
    run_sums,
)


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold p/q. Comparisons are exact and accept scalars, arrays or columns."""

    p: int
    q: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0.001 <= similarity <= 1:
            raise ValueError("the similarity threshold must be between 0.001 and 1")
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def is_met(self, overlap, size, other_size):
        return (self.p + self.q) * overlap >= self.p * (size + other_size)

    def scaled_reach(self, size, remaining):
        """Return p times the largest set size that can still match when only ``remaining`` tokens can overlap."""
        return (self.p + self.q) * remaining - self.p * size

    def min_overlap(self, size, other_size):
        return -(-self.p * (size + other_size) // (self.p + self.q))

    def min_size(self, size):
        return -(-self.p * size // self.q)


class SetIndex:
    """Inverted index for finding sets that are similar to a query set and no larger than it.

    Index-level skipping: each token's posting list of prefix entries is split into blocks by set size,
    each sorted by token position. Once a position leaves too few tokens to meet the threshold, the
    rest of the block is skipped.

    Answer-level skipping: the overlaps of one earlier query with all indexed sets are cached. For a
    similar query, they are updated incrementally from the posting lists of the few tokens that differ.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        offsets: np.ndarray,
        tokens: np.ndarray,
        threshold: JaccardThreshold,
    ):
        self._threshold = threshold
        self._sizes = sizes
        self._offsets = offsets
        self._vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        set_ids = offsets_to_run_ids(offsets)
        self._holders = set_ids[np.argsort(self._codes)]
        self._list_lengths = np.bincount(self._codes)
        self._list_starts = lengths_to_offsets(self._list_lengths)[:-1]

        size = sizes[set_ids]
        remaining = offsets[set_ids + 1] - np.arange(len(tokens))
        prefix = np.flatnonzero(threshold.is_met(remaining, size, size))
        self._span = int(sizes.max()) + 1
        block_keys = self._codes[prefix] * self._span + size[prefix]
        positions = (size - remaining)[prefix]
        order = np.lexsort((positions, block_keys))
        is_block_start = run_starts(block_keys[order])
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_keys = block_keys[order][is_block_start]
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._span + positions[
            order
        ]
        self._entry_owners = set_ids[prefix[order]]

        self._marks = np.zeros(len(self._vocabulary), bool)
        self._known_codes = np.zeros(0, np.int64)
        self._known_overlaps = np.zeros(len(sizes), np.int64)
        self._search_cost = self._credit = 0
        self.n_searched = self.n_derived = 0

    def similar(self, size: int, tokens: np.ndarray) -> np.ndarray:
        """Return the indices of the sets that meet the threshold and are no larger than the query set.

        Uses an incremental update when it costs no more than the searches since the last such update.
        """
        indices, found = find_sorted(self._vocabulary, tokens)
        codes = indices[found]
        remaining = len(tokens) - np.flatnonzero(found)
        added = codes[~self._among(codes, self._known_codes)]
        removed = self._known_codes[~self._among(self._known_codes, codes)]
        if (
            len(self._sizes)
            + self._list_lengths[added].sum()
            + self._list_lengths[removed].sum()
            <= self._credit
        ):
            self._known_codes = codes
            self._known_overlaps += self._count_holders(added) - self._count_holders(
                removed
            )
            set_ids = np.arange(len(self._sizes))
            overlaps = self._known_overlaps
            self._credit = self._search_cost
            self.n_derived += 1
        else:
            set_ids = self.candidates(size, codes, remaining)
            lengths = self._offsets[set_ids + 1] - self._offsets[set_ids]
            in_query = self._among(
                self._codes[concat_ranges(self._offsets[set_ids], lengths)], codes
            )
            overlaps = run_sums(in_query, lengths_to_offsets(lengths))
            self._search_cost = len(in_query)
            self._credit += self._search_cost
            self.n_searched += 1
        sizes = self._sizes[set_ids]
        return set_ids[self._threshold.is_met(overlaps, size, sizes) & (sizes <= size)]

    def candidates(
        self, size: int, codes: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Return the sets that pass the prefix, size and position filters, using binary search to skip entries."""
        threshold, span = self._threshold, self._span
        min_size = threshold.min_size(size)
        max_sizes = np.minimum(
            threshold.scaled_reach(size, remaining) // threshold.p, min(size, span - 1)
        )
        base_keys = codes[max_sizes >= min_size] * span
        max_sizes = max_sizes[max_sizes >= min_size]
        first_blocks = np.searchsorted(self._block_keys, base_keys + min_size)
        blocks = concat_ranges(
            first_blocks,
            np.searchsorted(self._block_keys, base_keys + max_sizes, "right")
            - first_blocks,
        )
        sizes = self._block_keys[blocks] % span
        starts = self._block_starts[blocks]
        last_positions = sizes - threshold.min_overlap(size, sizes)
        ends = np.searchsorted(
            self._entry_keys, blocks * span + last_positions, "right"
        )
        return np.flatnonzero(
            np.bincount(self._entry_owners[concat_ranges(starts, ends - starts)])
        )

    def _among(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        self._marks[other_codes] = True
        found = self._marks[codes]
        self._marks[other_codes] = False
        return found

    def _count_holders(self, codes: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            concat_ranges(self._list_starts[codes], self._list_lengths[codes])
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))

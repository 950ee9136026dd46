"""Tokenize a batch of texts into 64-bit word hashes without allocating a Python object per word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lowrank.llm.arrays import (
    GOLDEN_GAMMA,
    binary_parts,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

_PREFIX_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def make_translation_table(separators: str) -> bytes:
    """Build a translation table that lowercases A-Z and replaces ``separators`` with spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_TABLE = make_translation_table(string.whitespace)
PUNCTUATION_TABLE = make_translation_table(string.whitespace + string.punctuation)


def sliding_integers(data: bytes | np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` integer at every byte offset, including ``len(data)``, zero-padding past the end."""
    padded = bytes(data) + bytes(np.dtype(dtype).itemsize)
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


class TokenizedTexts:
    """A batch of texts split into words, with A-Z lowercased. Text i spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, table: bytes = WHITESPACE_TABLE):
        text_offsets, data = binary_parts(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        normalized = data.tobytes().translate(table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        self._starts = boundaries[::2].copy()
        self._eights = sliding_integers(normalized, "<u8")
        self._heads = self._eights[self._starts]
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Hash each full word in 8-byte chunks."""
        lengths = self.lengths
        hashes = mix64(
            (self._heads & _PREFIX_MASKS[np.minimum(lengths, 8)])
            - lengths.view(np.uint64) * GOLDEN_GAMMA
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_idx] - 1) >> 3
        word_idx = np.repeat(long_idx, n_extra_chunks)
        byte_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            self._eights[self._starts[word_idx] + byte_offsets]
            & _PREFIX_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks)[:-1],
        )
        return hashes

    def stem_hashes(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words of at least ``n_bytes`` (max 8) and hashes of their prefixes of that length."""
        long_idx = np.flatnonzero(self.lengths >= n_bytes)
        return long_idx, mix64(
            mix64(self._heads[long_idx] & _PREFIX_MASKS[n_bytes]) + np.uint64(n_bytes)
        )

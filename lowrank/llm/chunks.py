"""Tokenize texts by caching the token IDs of their distinct words.

Subword tokenizers have boundaries that no token spans, such as the space before a word. Splitting a
corpus at these boundaries yields mostly duplicate chunks. Each distinct chunk is tokenized once per
worker, and Arrow reassembles the token IDs of each text. This is about 20x faster and gives identical IDs.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lowrank.llm.arrays import (
    binary_array,
    binary_parts,
    list_array,
    lengths_to_offsets,
)

# Maximum chunks per tokenizer call, and the cache size limit per worker.
CHUNKS_PER_CALL = 4096
CACHE_BYTES = 32 << 20

IDS_TYPE = pa.list_(pa.int32())


def get_task_threads(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.task.cpus", "1"))


def set_tokenizer_threads(count: int) -> None:
    """Set the size of the tokenizers library's thread pool, which uses all cores by default.

    The pool is created once per process, so the first call in a worker determines its size.
    """
    os.environ.update(
        TOKENIZERS_PARALLELISM=str(count > 1).lower(), RAYON_NUM_THREADS=str(count)
    )


def encode_batch(tokenizer: Tokenizer, texts: pa.Array) -> list[list[int]]:
    encodings = tokenizer.encode_batch_fast(
        texts.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def never_cut(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


class ChunkCache:
    """Caches the output of ``encode_chunks``, which returns one row per chunk with at least an ``ids`` column.

    ``find_boundaries`` flags the UTF-8 bytes at which a chunk may start. When the cache is full, the
    newest half is evicted, since frequent words tend to appear early.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_chunks: Callable[[pa.Array], pa.RecordBatch],
    ):
        self._cuts = find_boundaries
        self._describe = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._rows = encode_chunks(pa.array([], pa.string()))

    def rows_of(self, texts: pa.Array) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the row offsets of each text and the rows for all chunks of ``texts``, in order."""
        text_offsets, data = binary_parts(texts)
        is_start = np.append(self._cuts(data), True)
        is_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_start)
        chunks = binary_array(chunk_offsets, data).dictionary_encode()
        cache_indices = self._places(chunks.dictionary)
        return np.searchsorted(chunk_offsets, text_offsets), self._rows.take(
            cache_indices
        ).take(chunks.indices)

    def _places(self, distinct_chunks: pa.Array) -> np.ndarray:
        if self._chunks.nbytes + self._rows.nbytes > CACHE_BYTES:
            self._chunks, self._rows = (
                self._chunks[: len(self._chunks) // 2],
                self._rows[: len(self._chunks) // 2],
            )
        matches = (
            pc.index_in(self._chunks, value_set=distinct_chunks)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        batch_bounds = pairwise(
            [*range(0, len(new_chunks), CHUNKS_PER_CALL), len(new_chunks)]
        )
        encoded = [
            self._describe(new_chunks[start:end].cast(pa.string()))
            for start, end in batch_bounds
        ]
        self._chunks, self._rows = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_batches([self._rows, *encoded])
        return cache_indices


def concat_chunk_ids(offsets: np.ndarray, rows: pa.RecordBatch) -> pa.ListArray:
    """Concatenate the output of ``ChunkCache.rows_of`` into one list of token IDs per text."""
    ids = rows["ids"]
    return list_array(
        lengths_to_offsets(ids.value_lengths().to_numpy())[offsets], ids.flatten()
    )

"""Store token ids in ORC files that support parallel reads for training and point lookups by document.

The ids of all documents in a stripe form one run-length encoded integer stream. Files and rows are sorted
by ``doc_id``, so stripe statistics and row indexes prune id ranges, and a Bloom filter per row group
also rules out individual ids that fall within a group's range.
"""

from __future__ import annotations

import json
import string
import zlib
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from lowrank.functions.kernels import Batches, arrow_function, map_batches
from lowrank.llm import chunks
from lowrank.llm.arrays import (
    binary_array,
    binary_parts,
    list_array,
    list_parts,
    lengths_to_offsets,
    resize_batches,
)
from lowrank.llm.frames import text_or_empty
from lowrank.operators.joins import join_lookup

ROWS_SCHEMA = (
    "doc_id bigint, part int, start_in_part bigint, n_tokens bigint, ids array<int>"
)
PARTS_SCHEMA = "part int, part_start bigint"

# Bytes of text per cache lookup, and the number of uncached chunks to concatenate for encoding.
_SLICE_BYTES = 6 << 20
_JOINED_CHUNKS = 64

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    *,
    stripe_bytes: int = 32 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each ``text``, append ``eos_id``, and write the ids to a new directory ``path`` in ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. A null or empty text yields only the
    EOS id. Rows with duplicate ids are all written, ordered by text, and null ids sort last. Other
    columns are dropped. The ``_parts`` directory is written last and holds each file's starting offset.
    Empty input produces an empty store. Processing a text takes about 15 times its size in memory.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    threads = chunks.get_task_threads(spark)

    def encode_partition(batches: Batches) -> Batches:
        chunks.set_tokenizer_threads(threads)
        cache = _build_chunk_cache(definition)
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in resize_batches(batches, "text", _SLICE_BYTES):
            offsets, ids = list_parts(
                chunks.concat_chunk_ids(*cache.rows_of(batch["text"]))
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": np.full(len(batch), partition_id, np.int32),
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": list_array(offsets, ids),
                }
            )
            tokens_written += offsets[-1]

    sort_key = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.stripe.size": stripe_bytes,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    ordered = texts.repartitionByRange(sort_key).sortWithinPartitions(sort_key, "text")
    map_batches(
        ordered.withColumn("text", F.make_valid_utf8("text")),
        encode_partition,
        ROWS_SCHEMA,
    ).write.options(**orc_options).orc(path)
    _write_part_offsets(spark, path)


def _write_part_offsets(spark: SparkSession, path: str) -> None:
    """Write each file's starting token offset. Collects one row per file, no more than Spark's own file listing."""
    per_file = (
        spark.read.schema(ROWS_SCHEMA)
        .orc(path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    sizes = per_file.toArrow().sort_by("part")
    parts = pa.table(
        {
            "part": sizes["part"],
            "part_start": lengths_to_offsets(sizes["n"].to_numpy())[:-1],
        }
    )
    spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1).write.orc(
        f"{path}/_parts/starts"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    Large files are split across tasks at stripe boundaries, and ``doc_id`` filters are pushed down to the ORC reader.
    """
    parts = spark.read.schema(PARTS_SCHEMA).orc(f"{path}/_parts/starts")
    rows = join_lookup(spark.read.schema(ROWS_SCHEMA).orc(path), parts, ["part"])
    return rows.select(
        "doc_id",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
        "n_tokens",
        "ids",
    )


def ids_crc32(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        offsets, values = list_parts(id_lists)
        data = values.astype("<i4", copy=False)
        return pa.array(
            [zlib.crc32(data[start:end]) for start, end in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return arrow_function(compute_checksums, "bigint")(ids)


@lru_cache(maxsize=1)
def _build_chunk_cache(definition: str) -> chunks.ChunkCache:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _splits_like_byte_level(tokenizer):
        return chunks.ChunkCache(chunks.never_cut, partial(_encode_each, tokenizer))
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return chunks.ChunkCache(
        _byte_level_boundaries, partial(_encode_concatenated, tokenizer, token_bytes)
    )


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(
        {"ids": pa.array(chunks.encode_batch(tokenizer, texts), chunks.IDS_TYPE)}
    )


def _encode_concatenated(
    tokenizer: Tokenizer, token_bytes: np.ndarray, texts: pa.Array
) -> pa.RecordBatch:
    """Encode like ``_encode_each`` in half the time by concatenating adjacent chunks that meet at a split boundary.

    A byte-level token has one character per byte, so token lengths determine where each chunk's ids end.
    """
    offsets, data = binary_parts(texts)
    is_group_start = ~_byte_level_boundaries(data)[offsets[:-1]]
    is_group_start[::_JOINED_CHUNKS] = True
    concatenated = binary_array(offsets[np.append(is_group_start, True)], data).cast(
        pa.string()
    )
    _, ids = list_parts(_encode_each(tokenizer, concatenated)["ids"])
    id_offsets = lengths_to_offsets(token_bytes[ids])
    if id_offsets[-1] != offsets[-1]:
        return _encode_each(tokenizer, texts)
    return pa.record_batch(
        {"ids": list_array(np.searchsorted(id_offsets, offsets), ids)}
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACE, _LETTER, _STOP = (
    _byte_mask(chars.encode()) for chars in (" \n", string.ascii_letters, ".,;:!?")
)
_MULTIBYTE_SPACE_MASK = _byte_mask(_MULTIBYTE_SPACE_BYTES)


def _byte_level_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where the byte-level regex always splits: at the start of whitespace, and between a letter and punctuation."""
    is_boundary = (_SPACE | _STOP)[data]
    candidates = np.flatnonzero(is_boundary)
    prev_byte = data[candidates - 1]
    second_prev_byte = data[np.maximum(candidates - 2, 0)]
    after_space = (prev_byte <= ord(" ")) | (
        (prev_byte >= 0x80) & _MULTIBYTE_SPACE_MASK[second_prev_byte]
    )
    is_boundary[candidates] = np.where(
        _SPACE[data[candidates]], ~after_space, _LETTER[prev_byte]
    )
    return is_boundary


def _splits_like_byte_level(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    if (
        config["type"] != "ByteLevel"
        or config["add_prefix_space"]
        or not config["use_regex"]
    ):
        return False
    return all(
        map(_has_no_chunk_boundary, tokenizer.get_added_tokens_decoder().values())
    )


def _has_no_chunk_boundary(token: AddedToken) -> bool:
    if token.lstrip or token.rstrip or token.single_word or not token.content.isascii():
        return False
    return not _byte_level_boundaries(
        np.frombuffer(token.content.encode(), np.uint8)
    ).any()

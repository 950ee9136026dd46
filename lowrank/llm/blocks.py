"""Compute corpus-wide n-gram counts and join them back to the documents.

Exploding every n-gram into a row, counting, and joining the counts back shuffles many times the
corpus size, and frequent n-grams cause skew. Instead, documents are packed into compressed blocks.
Each block sends its distinct keys once, with their local counts, to the shards that own them. Totals
come back in the same order, so responses can omit the keys. Above roughly 100 GB of text there are so
many shards that a block would have only a few keys for each. Keys are then routed through relays
(intermediate aggregation stages), which keeps shuffle rows large and pre-aggregates hot keys again.

Blocks and totals are checkpointed. A retried task therefore always sees the same blocks, and
(block, row) identifies a document regardless of its ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lowrank.functions.kernels import Batches, map_batches
from lowrank.llm.arrays import (
    HashGroups,
    binary_array,
    binary_parts,
    list_array,
    resize_batches,
    run_starts,
    mix64,
)
from lowrank.llm.frames import stored
from lowrank.llm.words import sliding_integers

# Target text bytes per block and keys per shard. A task needs about 25 bytes of memory per text byte and 80 per key.
BLOCK_BYTES = 4 << 20
SHARD_KEYS = 1 << 20

# Maximum number of request rows emitted by one block or relay.
MAX_FAN_OUT = 1 << 14

# Counts are encoded in one byte. This sentinel means the actual count is the next entry in the ``large`` list.
_COUNT_OVERFLOW = 255
_COUNTS_SCHEMA = "small binary, large array<bigint>"
_REQUEST_SCHEMA = f"block bigint, shard bigint, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = (
    f"block bigint, shard bigint, n_counted bigint, n_distinct bigint, {_COUNTS_SCHEMA}"
)

Columns = dict[str, np.ndarray | pa.Array | list]


@dataclass(frozen=True)
class Block:
    """A batch of documents. Adding a row's index to ``id`` gives a row ID that is unique across the corpus."""

    id: int
    rows: pa.RecordBatch

    @property
    def texts(self) -> pa.Array:
        return self.rows["text"]


class Corpus:
    """The rows of a DataFrame with a non-null ``text`` column, packed into blocks."""

    def __init__(self, docs: DataFrame):
        block_bytes = BLOCK_BYTES

        def pack_blocks(batches: Batches) -> Batches:
            block_id = TaskContext.get().partitionId() << 36
            for rows in resize_batches(batches, "text", block_bytes):
                yield pa.record_batch(
                    {
                        "block": [block_id],
                        "n_bytes": [rows["text"].nbytes],
                        "rows": [_compress(rows)],
                    }
                )
                block_id += len(rows)

        self.schema = docs.schema
        self._blocks = stored(
            map_batches(docs, pack_blocks, "block bigint, n_bytes bigint, rows binary")
        )
        self.n_bytes = self._blocks.agg(F.sum("n_bytes")).first()[0] or 0

    def count(
        self,
        count_block: Callable[[Block], tuple[np.ndarray, np.ndarray]],
        bytes_per_key: int,
        key_bytes: int,
    ) -> DataFrame:
        """Sum per-key counts over all blocks. ``count_block`` returns sorted distinct hashes and their counts.

        ``bytes_per_key`` is the expected text size per key and determines the number of shards. Within a
        shard, keys are truncated to ``key_bytes`` bytes. Collisions inflate about one total in 4,000 with
        4 bytes, and one in 250 million with 6; totals are never undercounted. Pass the result to
        ``map_counted``. Its ``n_counted`` column sums to the total of all counts, and ``n_distinct`` to
        the number of keys with a positive total.
        """
        stage = _ShuffleStage(
            self.n_bytes // (bytes_per_key * SHARD_KEYS) + 1, key_bytes, MAX_FAN_OUT
        )

        def build_requests(batches: Batches) -> Batches:
            for block in (
                _read_block(batch, index)
                for batch in batches
                for index in range(len(batch))
            ):
                yield stage.requests(block.id, 0, *count_block(block))

        return _aggregate_requests(
            map_batches(self._blocks, build_requests, _REQUEST_SCHEMA), stage
        )

    def map_counted(
        self,
        counts: Sequence[DataFrame],
        func: Callable[[Block, list[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its per-key totals, passed as one array per ``count`` result."""
        n_kinds = len(counts)

        def apply_with_totals(block: Block, responses: pa.Table) -> Columns:
            responses = responses.sort_by("shard")
            kinds = responses["kind"].to_numpy()
            return func(
                block,
                [
                    _unpack_counts(responses.filter(kinds == kind))
                    for kind in range(n_kinds)
                ],
            )

        tagged = reduce(
            DataFrame.union,
            (df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(counts)),
        )
        return self.map_with(
            tagged.drop("n_counted", "n_distinct"),
            apply_with_totals,
            StructType.fromDDL(schema),
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], Columns],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup blocks with ``side_input`` on ``block`` and apply ``func`` to each block and its matching rows."""
        arrow_schema = to_arrow_schema(schema)

        def apply_to_block(blocks: pa.Table, side_rows: pa.Table) -> pa.Table:
            return pa.table(func(_read_block(blocks, 0), side_rows)).cast(arrow_schema)

        return (
            self._blocks.groupBy("block")
            .cogroup(side_input.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


class _ShuffleStage:
    """One stage of routing keys to ``n_shards`` shards. Each target covers ``n_behind`` downstream shards."""

    def __init__(self, n_shards: int, key_bytes: int, max_fan_out: int):
        self._fan_out = min(n_shards, max_fan_out)
        self.n_behind = math.ceil(n_shards / self._fan_out)
        self._sent_bytes = min(key_bytes + math.ceil(math.log(self.n_behind, 256)), 8)
        self.onward = (
            _ShuffleStage(self.n_behind, key_bytes, max_fan_out)
            if self.n_behind > 1
            else None
        )

    def requests(
        self, sender_id: int, parent: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition sorted keys into one row per target by their high bits. Only the low bytes are sent."""
        targets = ((keys >> 32) * np.uint64(self._fan_out) >> 32).view(np.int64)
        starts = np.flatnonzero(run_starts(targets))
        offsets = np.append(starts, len(keys))
        low_bytes = (
            np.ndarray(len(keys), f"V{self._sent_bytes}", keys, strides=(8,))
            .copy()
            .view(np.uint8)
        )
        routing_columns = {
            "block": np.full(len(starts), sender_id),
            "shard": parent * self._fan_out + targets[starts],
        }
        packed_keys = binary_array(offsets * self._sent_bytes, low_bytes)
        return pa.record_batch(
            routing_columns | {"keys": packed_keys} | _pack_counts(offsets, counts)
        )

    def tally(self, requests: pa.Table) -> HashGroups:
        _, data = binary_parts(requests["keys"].combine_chunks())
        return HashGroups(
            mix64(
                sliding_integers(data, "<u8")[: -1 : self._sent_bytes]
                << (64 - 8 * self._sent_bytes)
            )
        )


def _aggregate_requests(requests: DataFrame, stage: _ShuffleStage) -> DataFrame:
    """Return one row of per-key totals for each request. Relays merge requests and forward them to the next stage."""

    def aggregate_shard(table: pa.Table) -> pa.Table:
        groups = stage.tally(table)
        totals = groups.totals(_unpack_counts(table))
        return _build_responses(
            table, groups.spread(totals), totals.sum(), np.count_nonzero(totals)
        )

    def forward_requests(table: pa.Table) -> pa.Table:
        groups = stage.tally(table)
        relay_id = table["relay"][0].as_py()
        target = table["shard"][0].as_py()
        return pa.table(
            stage.onward.requests(
                relay_id, target, groups.keys, groups.totals(_unpack_counts(table))
            )
        )

    def route_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
        totals = stage.tally(table).spread(_unpack_counts(responses.sort_by("shard")))
        return _build_responses(
            table,
            totals,
            *(responses[name].to_numpy().sum() for name in ("n_counted", "n_distinct")),
        )

    if stage.onward is None:
        return stored(
            requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)
        )
    relay_key = F.col("shard") * stage.n_behind + F.pmod(
        F.xxhash64("block"), F.lit(stage.n_behind)
    )
    relays = stored(requests.withColumn("relay", relay_key)).groupBy("relay")
    relay_responses = _aggregate_requests(
        relays.applyInArrow(forward_requests, _REQUEST_SCHEMA), stage.onward
    )
    return stored(
        relays.cogroup(relay_responses.groupBy("block")).applyInArrow(
            route_responses, _RESPONSE_SCHEMA
        )
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, n_counted: int, n_distinct: int
) -> pa.Table:
    offsets, _ = binary_parts(requests["small"].combine_chunks())
    is_first_row = np.arange(len(requests)) == 0
    stats = {
        "n_counted": is_first_row * n_counted,
        "n_distinct": is_first_row * n_distinct,
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"]}
        | stats
        | _pack_counts(offsets, totals)
    )


def _compress(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _read_block(blocks: pa.RecordBatch | pa.Table, index: int) -> Block:
    reader = pa.ipc.open_stream(
        blocks["rows"][index].as_buffer(),
        options=pa.ipc.IpcReadOptions(use_threads=False),
    )
    return Block(blocks["block"][index].as_py(), reader.read_next_batch())


def _pack_counts(offsets: np.ndarray, counts: np.ndarray) -> Columns:
    overflow_indices = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "small": binary_array(
            offsets, np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8)
        ),
        "large": list_array(
            np.searchsorted(overflow_indices, offsets), counts[overflow_indices]
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    _, small_counts = binary_parts(table["small"].combine_chunks())
    counts = small_counts.astype(np.int64)
    counts[small_counts == _COUNT_OVERFLOW] = (
        table["large"].combine_chunks().flatten().to_numpy()
    )
    return counts

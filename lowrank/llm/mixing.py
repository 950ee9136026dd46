"""Mix sources to target weights, into output shards that each resemble a random sample of the mix.

Each source's documents are concatenated in a pseudo-random order, once per epoch, and that stream is split
into equal-length blocks so that the source's target is a whole number of blocks. A binary tree then splits
the exact block quotas of all sources across the shards, with one multivariate hypergeometric draw per node.
Each shard takes its quota from a permutation of each source's blocks, and the mix consists of the documents
in the sampled blocks. This is equivalent to a global shuffle of the blocks, but each shard is computed independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.llm.arrays import extend_hashes, concat_ranges
from lowrank.llm.frames import (
    pack_passthrough_columns,
    stored,
    text_or_empty,
    word_count,
)
from lowrank.operators.joins import join_lookup
from lowrank.session import get_shuffle_partitions

# Per-source targets are computed on the driver and broadcast.
MAX_SOURCES = 100_000
# NumPy's sampler requires fewer than 10⁹ items, so the block size grows if a mix would exceed this limit.
MAX_BLOCKS = 900_000_000

_ADDED_COLUMNS = ("size", "epoch", "block", "shard", "position")

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """``targets`` has source, source_size, weight, target and n_blocks. ``documents`` has one row per sampled copy."""

    targets: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    block_size: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample ``share`` times the total size of ``docs`` (``doc_id``, ``source``, ``text``), allocated by ``weights``.

    ``weights`` is a mapping from source to weight (0 if missing), or a callable that receives all sources
    in code point order with null last. Each source is capped at ``max_epochs`` times its size, and any
    shortfall is redistributed to the others. Sizes default to word counts; if ``size`` is given, the
    text column is optional.

    Documents are never split, so a source deviates from its target by at most half a document. Documents
    of size 0 are never sampled. Duplicate rows count as separate documents, and null is a valid source.
    The result keeps all columns and adds ``size``, ``epoch``, the source ``block`` containing the copy's
    midpoint, its ``shard``, and its ``position`` within the shard, by which rows are sorted. The output
    depends only on the data and ``seed``, not on the partitioning. Empty input yields an empty mix. Text
    is only counted and shuffled, so a very long one needs memory for just a few copies of itself.
    """
    spark = docs.sparkSession
    hash_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    rows = docs.select(
        pack_passthrough_columns(docs, *_ADDED_COLUMNS),
        F.array(F.col("source").cast("string")).alias("source"),
        F.coalesce(
            word_count(text_or_empty()) if size is None else size.cast("bigint"),
            F.lit(0),
        ).alias("size"),
        F.xxhash64(F.lit(seed), *hash_columns).alias("draw"),
    ).withColumn(
        "range", F.shiftright("draw", 62 - get_shuffle_partitions(spark).bit_length())
    )
    range_sizes = stored(
        rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )

    plan = _plan_targets(range_sizes, weights, share, max_epochs)
    targets = plan["target"].to_numpy()
    block_size = max(block_size, math.ceil(targets.sum() / MAX_BLOCKS))
    quotas = np.ceil(targets / block_size).astype(np.int64)
    sources = spark.createDataFrame(plan.append_column("n_blocks", pa.array(quotas)))

    lookup = F.broadcast(sources.withColumn("source", F.array("source")))
    midpoint = (
        F.col("epoch") * F.col("source_size") + F.col("start") + F.col("size") / 2
    )
    last_epoch = F.least(
        F.floor(F.col("target") / F.col("source_size")), F.lit(max_epochs - 1)
    ).cast("int")
    copies = (
        _with_start_offsets(rows, range_sizes)
        .join(lookup, "source")
        .filter((F.col("size") > 0) & (F.col("n_blocks") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "block", F.floor(F.try_divide(midpoint, "target") * F.col("n_blocks"))
        )
    )
    shard_assignments = deal_blocks(spark, quotas, shard_blocks, seed)
    assigned = join_lookup(
        copies,
        shard_assignments,
        ["source_no", "block"],
        lookup_bytes=48 * int(quotas.sum()),
    )
    sort_keys = ("turn", "source_no", "start")
    shuffled = assigned.withColumn("turn", F.xxhash64("draw", "epoch")).repartition(
        "shard"
    )
    position = F.row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)) - 1
    numbered = shuffled.sortWithinPartitions("shard", *sort_keys).withColumn(
        "position", position
    )
    return Mix(sources.drop("source_no"), numbered.select("carried.*", *_ADDED_COLUMNS))


def _plan_targets(
    range_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> pa.Table:
    totals = (
        range_sizes.groupBy("source")
        .agg(F.sum("size"))
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can have at most {MAX_SOURCES} sources; group them first"
        )
    size_by_source = {source: size for (source,), size in totals}
    sources = sorted(size_by_source, key=lambda source: (source is None, source))
    sizes = [size_by_source[source] for source in sources]
    mix_weights = (
        list(weights(sources))
        if callable(weights)
        else [weights.get(source, 0) for source in sources]
    )
    targets = allocate_capped_shares(
        Fraction(share) * sum(sizes), mix_weights, [max_epochs * size for size in sizes]
    )
    return pa.table(
        {
            "source_no": np.arange(len(sources)),
            "source": pa.array(sources, pa.string()),
            "source_size": pa.array(sizes, pa.int64()),
            "weight": pa.array(mix_weights, pa.float64()),
            "target": pa.array(targets, pa.float64()),
        }
    )


def allocate_capped_shares(
    total: Fraction | int, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate ``total`` in proportion to ``weights``, redistributing any excess until no share exceeds its cap."""
    if len(weights) != len(caps) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs a weight of 0 or more")
    rationals = [Fraction(weight) for weight in weights]
    shares = [0.0] * len(caps)
    remaining_weight = sum(rationals)
    for index in sorted(
        (i for i, weight in enumerate(rationals) if weight),
        key=lambda i: caps[i] / rationals[i],
    ):
        share = min(caps[index], total * rationals[index] / remaining_weight)
        shares[index], total, remaining_weight = (
            float(share),
            total - share,
            remaining_weight - rationals[index],
        )
    return shares


def _with_start_offsets(rows: DataFrame, range_sizes: DataFrame) -> DataFrame:
    """Add ``start``, the cumulative size of the source's documents with a lower ``draw`` hash.

    Each window partition holds the documents of at most one hash range.
    """

    def preceding_size(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    range_offset = preceding_size(Window.partitionBy("source").orderBy("range")).alias(
        "offset"
    )
    relative = rows.withColumn(
        "start",
        preceding_size(Window.partitionBy("source", "range").orderBy("draw", "size")),
    )
    joined = relative.join(
        range_sizes.select("source", "range", range_offset), ["source", "range"]
    )
    return joined.withColumn("start", F.col("start") + F.col("offset"))


def deal_blocks(
    spark: SparkSession, quotas: np.ndarray, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each (``source_no``, ``block``) to a ``shard``. All shards but the last get ``shard_blocks`` blocks."""
    n_shards = math.ceil(quotas.sum() / shard_blocks)

    def sample_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = shard_quota(quotas, shard_blocks, shard, seed)
                sources = np.repeat(np.arange(len(quotas)), counts)
                blocks = permute(
                    concat_ranges(offsets, counts),
                    quotas[sources],
                    sources + seed * len(quotas),
                )
                yield pa.record_batch(
                    {
                        "source_no": sources,
                        "block": blocks,
                        "shard": np.full(len(blocks), shard),
                    }
                )

    shards = spark.range(
        n_shards, numPartitions=min(n_shards // 64 + 1, get_shuffle_partitions(spark))
    )
    return map_batches(
        shards, sample_blocks, "source_no bigint, block bigint, shard bigint"
    )


def shard_quota(
    quotas: np.ndarray, shard_blocks: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the split tree and return the per-source block counts for all earlier shards and for this shard.

    Each node is seeded by its shard range, so all shards under it compute the same split.
    """
    low = 0
    high = math.ceil(quotas.sum() / shard_blocks)
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = rng.multivariate_hypergeometric(
            counts, (mid - low) * shard_blocks
        )
        if shard < mid:
            high, counts = mid, left_counts
        else:
            low = mid
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def permute(values: np.ndarray, limits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each value through the pseudo-random permutation of [0, limit) selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    values, limits, keys = (array.astype(np.uint64) for array in (values, limits, keys))
    half_bits = ((np.frexp(limits)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(1, 5):
            left, right = right, left ^ (
                extend_hashes(4 * keys[pending] + np.uint64(round_no), right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= limits[pending]]
    return values.astype(np.int64)

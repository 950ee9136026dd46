"""Cluster near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated first, so a million exact duplicates
cost the same as one, and the number of fingerprints sharing a variant is bounded by the Hamming ball
size. The search is exact: it finds the same clusters as an all-pairs comparison of the fingerprints.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, arrow_function, map_batches
from lowrank.llm.arrays import (
    binary_parts,
    group_batches_by_key,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
)
from lowrank.llm.components import component_roots, compact_edges
from lowrank.llm.frames import pack_passthrough_columns, stored
from lowrank.llm.hamming import BITS, HammingBalls, ball_size
from lowrank.llm.words import WHITESPACE_TABLE
from lowrank.llm.xxh64 import xxh64
from lowrank.operators.joins import join_lookup
from lowrank.session import get_shuffle_partitions, tuned

SEED = 42

# Upper bound on the average variants per shard. A task sorts up to twice as many at a time, at 60 bytes each.
SHARD_VARIANTS = 1 << 20

# (min, max) shards per task. The minimum evens out skew in shard sizes; the maximum takes about a minute.
TASK_SHARDS = (8, 1024)

# The ball size is 43,745 at this radius and 679,121 at the next.
MAX_RADIUS = 6

_BATCH_BYTES = 1 << 20
_LOWEST_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: Column, shingle_words: int = 5) -> Column:
    """Compute a text's SimHash as a ``bigint``: a bit is set if it is set in more than half of the shingle hashes.

    Shingles are ``shingle_words`` consecutive words, ASCII-lowercased, joined by spaces and hashed by XXH64
    with seed 42. Every occurrence counts. A shorter text is a single shingle, and a text with no words yields 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(pc.binary_length(texts).to_numpy(), _BATCH_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _majority_bits(*_hash_shingles(texts[start:end], shingle_words))
                    for start, end in bounds
                ]
            )
        )

    return arrow_function(fingerprint_batch, "bigint")(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the count per text. Normalizing whitespace makes each shingle a contiguous slice."""
    text_offsets, data = binary_parts(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    normalized = np.frombuffer(data.tobytes().translate(WHITESPACE_TABLE), np.uint8)
    keep_mask = normalized != ord(" ")
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    word_offsets = lengths_to_offsets(ends - starts + 1)
    first_words = np.searchsorted(starts, text_offsets)
    widths = np.minimum(np.diff(first_words), width)
    counts = np.where(widths > 0, np.diff(first_words) - widths + 1, 0)
    word_indices = concat_ranges(first_words[:-1], counts)
    shingle_starts = word_offsets[word_indices]
    shingle_ends = word_offsets[word_indices + widths.repeat(counts)] - 1
    return (
        xxh64(
            normalized[keep_mask], shingle_starts, shingle_ends - shingle_starts, SEED
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of hashes. Each addition counts eight bits, one per byte lane (SWAR)."""
    is_nonempty = lengths > 0
    run_offsets = lengths_to_offsets(lengths)[:-1][is_nonempty]
    segment_starts = np.union1d(run_offsets, np.arange(0, len(hashes), 255))
    lanes = np.stack(
        [
            np.add.reduceat(hashes >> shift & _LOWEST_BITS, segment_starts)
            for shift in range(8)
        ],
        axis=1,
    )
    bit_counts = lanes.view(np.uint8).reshape(-1, 8, 8).swapaxes(1, 2).reshape(-1, BITS)
    votes = np.zeros((len(lengths), BITS), np.int64)
    votes[is_nonempty] = np.add.reduceat(
        bit_counts, np.searchsorted(segment_starts, run_offsets), dtype=np.int64
    )
    return np.packbits(2 * votes > lengths[:, None], bitorder="little").view(np.int64)


def fingerprint_links(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Return enough edges (``left``, ``right``) within ``radius`` bits to connect all fingerprints that close.

    The ``fingerprint`` values must be distinct. Materialize the input, since it is counted first.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must be between 0 and {MAX_RADIUS} bits")
    n_shards, (min_per_task, max_per_task) = (
        fingerprints.count() * ball_size(radius) // SHARD_VARIANTS,
        TASK_SHARDS,
    )
    n_tasks = max(
        get_shuffle_partitions(fingerprints.sparkSession), n_shards // max_per_task
    )
    balls = HammingBalls(radius, max(n_shards, min_per_task * n_tasks).bit_length())
    parities = (
        F.shiftleft(
            (F.bit_count(F.col("fingerprint").bitwiseAND(group_mask)) % 2).cast(
                "bigint"
            ),
            bit,
        )
        for bit, group_mask in enumerate(balls.groups.view(np.int64).tolist())
    )
    with_base_shard = fingerprints.select(
        "fingerprint", reduce(Column.bitwiseOR, parities).alias("home")
    )
    with_offsets = with_base_shard.withColumn("offset", F.explode(F.lit(balls.offsets)))
    replicated = with_offsets.select(
        F.col("home").bitwiseXOR(F.col("offset")).alias("shard"), "fingerprint"
    )
    shards = replicated.repartition(n_tasks, "shard").sortWithinPartitions("shard")
    return map_batches(
        shards,
        partial(_find_links, balls, 2 * SHARD_VARIANTS),
        "left bigint, right bigint",
    )


def _find_links(balls: HammingBalls, budget: int, batches: Batches) -> Batches:
    edge_batches = (
        edges
        for shard in group_batches_by_key(batches, "shard")
        for edges in balls.links_in(
            shard["shard"][0].as_py(),
            shard["fingerprint"].to_numpy().view(np.uint64),
            budget,
        )
    )
    for edges in compact_edges(edge_batches, budget):
        yield pa.record_batch(
            list(np.ascontiguousarray(edges.T).view(np.int64)), ["left", "right"]
        )


def simhash_components(
    docs: DataFrame, *, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in at most ``radius`` bits. Each connected component
    is identified by its minimum id. Null texts and texts with no words have fingerprint 0, which matches
    like any other. Duplicate rows are preserved. Rows with null ids are linked too, but ``component_id``
    is null only if all ids in the component are. Other columns are ignored, and empty input returns an
    empty result. Processing a text takes about 20 times its size in memory.
    """
    rows = _with_component_ids(docs, [], shingle_words, radius)
    return rows.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_simhash_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``simhash_components``. The schema is unchanged."""
    return (
        _with_component_ids(
            docs, [pack_passthrough_columns(docs)], shingle_words, radius
        )
        .filter("row = leader.row")
        .select("carried.*")
    )


def _with_component_ids(
    docs: DataFrame, payload: list[Column], shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's ``row`` number, id, fingerprint, ``payload`` and component representative (``leader``)."""
    fingerprinted = docs.select(
        F.col("doc_id").cast("bigint"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
        *payload,
    )
    with tuned(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        rows = stored(fingerprinted.withColumn("row", F.monotonically_increasing_id()))
    row_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    fingerprint_groups = stored(
        rows.groupBy("fingerprint").agg(
            F.min(row_key).alias("leader"), F.count("*").alias("n_rows")
        )
    )
    roots = component_roots(fingerprint_links(fingerprint_groups, radius)).toDF(
        "fingerprint", "root"
    )

    # Most documents are singletons and represent their own component, so only duplicates need a lookup.
    linked = roots.union(roots.select("root", "root").distinct())
    duplicates = fingerprint_groups.join(linked, "fingerprint", "left").filter(
        F.col("root").isNotNull() | (F.col("n_rows") > 1)
    )
    duplicates = stored(
        duplicates.select(
            "fingerprint", "leader", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    representatives = stored(
        duplicates.groupBy("root").agg(F.min("leader").alias("leader"))
    )
    representative_lookup = stored(
        join_lookup(duplicates.drop("leader"), representatives, ["root"]).drop("root")
    )
    return join_lookup(rows, representative_lookup, ["fingerprint"], "left").withColumn(
        "leader", F.coalesce("leader", row_key)
    )

"""Skew-resistant joins between a large fact table and a smaller lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.session import materialize, get_shuffle_partitions

# Default broadcast threshold, and the target maximum number of rows per join key in one task.
BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 500_000

# Broadcast threshold for listings with one short row per file or split: over a million rows, or well over 100 TB.
LISTING_BROADCAST_BYTES = 256 << 20


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_bytes: int | None = None,
    broadcast_bytes: int | None = None,
    rows_per_salt: int | None = None,
    reused: bool = False,
    together: str | None = None,
) -> DataFrame:
    """Inner or left join on ``keys``, using a broadcast join if ``lookup`` is small enough, else a salted join.

    If ``lookup_bytes`` is omitted, the lookup is scanned to estimate its size, so it should be a stored
    table or a checkpoint rather than an expensive query. Set ``reused`` if several jobs read the result:
    a salted join is then checkpointed so that the facts are shuffled only once. If ``together`` names a
    column of ``facts`` whose equal values share a partition, the result preserves that co-location.
    """
    size = estimate_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    if fits_broadcast(size, broadcast_bytes):
        return facts.join(F.broadcast(lookup), list(keys), how)
    joined = salted_join(facts, lookup, keys, how, rows_per_salt)
    joined = joined.repartition(together) if together in facts.columns else joined
    return materialize(joined) if reused else joined


def fits_broadcast(n_bytes: int, limit: int | None = None) -> bool:
    return n_bytes <= (BROADCAST_BYTES if limit is None else limit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate size from the rows as JSON. File sizes are unreliable, as repetitive rows can compress 1000x."""
    return df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys across tasks and replicates their lookup rows.

    With P shuffle partitions, only the P most frequent keys can exceed the average partition size,
    so the list of hot keys is bounded and other keys are joined unsalted. The salt is a hash of
    the row, so partitioning is deterministic across task retries. Lower ``rows_per_salt`` for
    fact tables with very large rows.
    """
    keys = list(keys)
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    key_counts = (
        facts.groupBy(keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > rows_per_salt)
    )
    salts_per_key = F.least(
        F.ceil(F.col("_rows") / rows_per_salt), F.lit(4 * n_partitions)
    ).alias("_salts")
    top_keys = (
        key_counts.orderBy(F.desc("_rows"), *keys)
        .limit(n_partitions)
        .select(*keys, salts_per_key)
    )
    hot_keys = F.broadcast(
        facts.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    )

    n_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*facts.columns)
    # Null keys never match, but a left join keeps their rows, so they can go to any partition.
    salt = F.when(reduce(or_, map(F.isnull, keys)), row_hash).otherwise(
        F.pmod(row_hash, n_salts)
    )
    salted = facts.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )

"""Tree aggregation of Arrow batches into mergeable state, either globally or per key."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.session import materialize, get_shuffle_partitions

State = TypeVar("State")

# Limits on the total size and number of partial aggregates that a task merges or the driver collects.
MERGE_BYTES = 128 << 20
MAX_FAN_IN = 256

PACKED_SCHEMA = "packed binary"


def tree_aggregate(
    df: DataFrame,
    summarise: Callable[[Batches], Iterable[State]],
    merge: Callable[[State, State], State],
    state_bytes: int,
) -> State | None:
    """Merge the partial aggregates of all batches of ``df``, or return ``None`` if there are none.

    Each task emits one partial aggregate of about ``state_bytes``, so the input rows are never shuffled.
    Partials are merged on the executors, level by level, until few enough remain to collect. Unlike
    accumulators, they are ordinary task results, so task retries cannot double-count them.
    """

    def merge_states(states: Iterable[State]) -> Iterable[State]:
        states = iter(states)
        for first in states:
            yield reduce(merge, states, first)

    partials = map_batches(
        df, lambda batches: _serialize(merge_states(summarise(batches))), PACKED_SCHEMA
    )
    fan_in = _fan_in(state_bytes)
    n_partitions = partials.rdd.getNumPartitions()
    if n_partitions > fan_in:
        # Getting the partition count already ran any shuffles in `df`. Reuse that RDD to avoid rerunning them.
        partials = partials.rdd.toDF(PACKED_SCHEMA)
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        partials = map_batches(
            partials.repartition(n_partitions),
            lambda batches: _serialize(merge_states(_deserialize(batches))),
            PACKED_SCHEMA,
        )
    return next(
        merge_states(pickle.loads(row.packed) for row in partials.collect()), None
    )


def tree_merge(
    partials: DataFrame,
    keys: Sequence[str],
    merge_groups: Callable[[Batches, list[str]], Batches],
    state_bytes: int | Column,
) -> DataFrame:
    """Tree-merge ``partials`` by key until each key's remaining partials fit in a single task.

    ``merge_groups`` receives batches and the columns they are sorted by, and must emit one row per group
    of equal values in those columns. Each tree node merges one key's partials from a bounded number of tasks;
    this fan-in shrinks as ``state_bytes`` grows. A key's nodes run in different tasks. With few partitions,
    no merging is needed. The partials are checkpointed, so losing an executor does not rescan the input.
    """
    level_df = materialize(partials.withColumn("_node", F.spark_partition_id()))
    n_nodes = level_df.rdd.getNumPartitions()
    if isinstance(state_bytes, Column):
        state_bytes = (
            (level_df.agg(F.max(state_bytes)).first()[0] or 0) if n_nodes > 2 else 0
        )
    fan_in = _fan_in(state_bytes)
    group_keys = [*keys, "_node"]
    while n_nodes > fan_in:
        n_nodes = math.ceil(n_nodes / fan_in)
        n_partitions = max(n_nodes, get_shuffle_partitions(partials.sparkSession))
        nodes_df = level_df.select(
            *keys, F.expr(f"_node div {fan_in} AS _node"), *partials.drop(*keys).columns
        )
        partition_id = F.pmod(F.hash(*keys) + F.col("_node"), F.lit(n_partitions)).cast(
            "int"
        )
        partitioned_df = nodes_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions(*group_keys)
        level_df = map_batches(
            partitioned_df,
            lambda batches: merge_groups(batches, group_keys),
            nodes_df.schema.toNullable(),
        )
    return level_df.drop("_node")


def _fan_in(state_bytes: int) -> int:
    return max(2, min(MAX_FAN_IN, MERGE_BYTES // max(state_bytes, 1)))


def _serialize(values: Iterable[object]) -> Batches:
    """Pickle NumPy-backed objects into a binary DataFrame column, one per row."""
    for value in values:
        yield pa.record_batch(
            {"packed": pa.array([pickle.dumps(value, protocol=5)], pa.binary())}
        )


def _deserialize(batches: Batches) -> Iterable:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch.column(0)
    )

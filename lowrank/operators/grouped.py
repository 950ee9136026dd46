"""Compute moments per group.

Each task pre-aggregates the rows of a frequent key into one small partial aggregate before the shuffle,
and the partials are tree-merged, so a heavily skewed group never ends up in a single task. Rows of rare keys
are shuffled unaggregated, since a partial would be larger, so this also scales to millions of small groups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowrank.functions.kernels import (
    Batches,
    coalesce_batches,
    map_batches,
    to_arrow,
    to_numpy,
)
from lowrank.linalg.moments import Moments, merge_optional
from lowrank.operators.aggregate import tree_merge, tree_aggregate

# Per-task limits: the bytes of input grouped at a time, and the size at which partial aggregates are flushed.
TASK_BUFFER_BYTES = 16 << 20
MOMENTS_BUFFER_BYTES = 40 << 20

# A key's rows are cheaper to shuffle unaggregated if a buffer has fewer than MIN_SUMMARISED_ROWS of them,
# or if their scatter matrix would be more than MAX_GROWTH times their size.
MIN_SUMMARISED_ROWS = 16
MAX_GROWTH = 4

# Maximum number of matrix entries that `collect_moments` collects to the driver.
MAX_COLLECT_CELLS = 1 << 25

MOMENTS_SCHEMA = "n_rows bigint, mean array<double>, scatter array<double>"
MOMENT_NAMES = ("n_rows", "mean", "scatter")

VECTOR = pa.list_(pa.float64())

Group = tuple[tuple, Moments]


def grouped_moments(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "features",
    max_width: int | None = None,
) -> DataFrame:
    """Return ``n_rows``, ``mean`` and the flattened ``scatter`` for each group, including null keys.

    Vector width may vary between groups, but not within a group. Pass ``max_width`` to skip the
    small job that computes the maximum.
    """
    keys = list(keys)
    schema = keyed_schema(df, keys, MOMENTS_SCHEMA)
    partials = map_batches(
        df.select(*keys, column),
        lambda batches: _summarise(batches, keys, column),
        schema,
    )
    width = max_width or F.size("mean").cast("bigint")
    merged = tree_merge(partials, keys, _merge_sorted_partials, 8 * width * width)
    sorted_partials = merged.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_partials, lambda batches: _merge_sorted_partials(batches, keys), schema
    )


def _summarise(batches: Batches, keys: list[str], column: str) -> Batches:
    """Pre-aggregate a task's rows into partial moments. An unaggregated row is its own mean, with an empty scatter."""
    partials: dict[tuple, Moments] = {}
    for batch in coalesce_batches(batches, TASK_BUFFER_BYTES):
        key_schema = batch.select(keys).schema
        groups = _group_row_indices(batch, keys)
        widths = to_numpy(batch[column].value_lengths().fill_null(0))[
            groups["_row_min"].to_numpy()
        ]
        min_rows = np.maximum(widths // MAX_GROWTH, MIN_SUMMARISED_ROWS)
        is_rare = pc.less(pc.list_value_length(groups["_rows"]), min_rows)
        raw_rows = batch.take(
            groups["_rows"].filter(is_rare).combine_chunks().flatten()
        )
        moment_cols = [
            np.ones(len(raw_rows), np.int64),
            raw_rows[column].cast(VECTOR),
            to_arrow(np.empty((len(raw_rows), 0))),
        ]
        yield pa.record_batch(
            [*raw_rows.select(keys).columns, *moment_cols], [*keys, *MOMENT_NAMES]
        )
        for key, indices in _iter_groups(groups.filter(pc.invert(is_rare)), keys):
            partials[key] = merge_optional(
                partials.get(key), Moments.of(to_numpy(batch[column].take(indices)))
            )
            if len(partials) * _estimate_bytes(partials[key]) > MOMENTS_BUFFER_BYTES:
                yield from _to_batches(partials.items(), key_schema)
                partials = {}
    if partials:
        yield from _to_batches(partials.items(), key_schema)


def _merge_sorted_partials(batches: Batches, keys: list[str]) -> Batches:
    """Merge partials sorted by key, keeping one batch and one running aggregate in memory at a time."""

    def iter_partials(batch: pa.RecordBatch) -> Iterator[Group]:
        is_raw = to_numpy(batch["n_rows"]) == 1
        for key, indices in _iter_groups(_group_row_indices(batch, keys), keys):
            raw_indices = indices[is_raw[indices]]
            partial_indices = indices[~is_raw[indices]]
            if len(raw_indices):
                yield key, Moments.of(to_numpy(batch["mean"].take(raw_indices)))
            if len(partial_indices):
                yield key, reduce(
                    Moments.merge, read_moments(batch.take(partial_indices))
                )

    first_batch = next(batches, None)
    if first_batch is not None:
        groups = groupby(
            chain.from_iterable(map(iter_partials, chain([first_batch], batches))),
            itemgetter(0),
        )
        merged = (
            (key, reduce(Moments.merge, map(itemgetter(1), group)))
            for key, group in groups
        )
        yield from _to_batches(merged, first_batch.select(keys).schema)


def read_moments(
    batch: pa.RecordBatch | pa.Table, prefix: str = ""
) -> list[Moments | None]:
    """Convert each row of a ``grouped_moments`` batch to ``Moments``, or ``None`` if its moments are null."""

    def to_moments(count: int, mean: pa.ListScalar, scatter: pa.ListScalar) -> Moments:
        return Moments(
            count,
            mean.values.to_numpy(),
            scatter.values.to_numpy().reshape(len(mean), len(mean)),
        )

    counts, means, scatters = (batch.column(prefix + name) for name in MOMENT_NAMES)
    return [
        to_moments(*row) if row[0] else None
        for row in zip(counts.to_pylist(), means, scatters)
    ]


def pool_moments(groups: DataFrame, width: int) -> Moments | None:
    """Merge per-group moments into the moments of the whole dataset."""
    return tree_aggregate(
        groups.select(*MOMENT_NAMES),
        lambda batches: (
            moments for batch in batches for moments in read_moments(batch)
        ),
        Moments.merge,
        state_bytes=8 * width**2,
    )


def collect_moments(
    df: DataFrame, key: str, width: int, column: str = "features"
) -> dict[object, Moments]:
    """Collect moments by a low-cardinality key, such as class or fold. Raise if there are too many groups."""
    max_groups = max(2, MAX_COLLECT_CELLS // (width**2 + 64))
    table = grouped_moments(df, [key], column, width).limit(max_groups + 1).toArrow()
    if len(table) > max_groups:
        raise ValueError(
            f"{key} has more than {max_groups} values; use grouped_moments to keep them distributed"
        )
    return dict(zip(table.column(key).to_pylist(), read_moments(table)))


def keyed_schema(df: DataFrame, keys: list[str], value_ddl: str) -> StructType:
    """Build a schema from the key columns of ``df``, made nullable, followed by the fields in ``value_ddl``."""
    return StructType(
        [*df.select(keys).schema.toNullable(), *StructType.fromDDL(value_ddl)]
    )


def _group_row_indices(batch: pa.RecordBatch, keys: list[str]) -> pa.Table:
    """Return each distinct key in order of first appearance, with its row indices in ``_rows``."""
    indexed = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed.group_by(keys, use_threads=False).aggregate(
        [("_row", "list"), ("_row", "min")]
    )
    return groups.sort_by("_row_min").rename_columns({"_row_list": "_rows"})


def _iter_groups(
    groups: pa.Table, keys: list[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    return zip(
        zip(*(groups[key].to_pylist() for key in keys)), groups["_rows"].to_numpy()
    )


def _estimate_bytes(moments: Moments) -> int:
    """Estimate the size of a partial aggregate in bytes, including Python object overhead."""
    return moments.scatter.nbytes + 1024


def _to_batches(groups: Iterable[Group], key_schema: pa.Schema) -> Batches:
    groups = iter(groups)
    for first_group in groups:
        chunk = [
            first_group,
            *islice(groups, TASK_BUFFER_BYTES // _estimate_bytes(first_group[1])),
        ]
        keys, summaries = zip(*chunk)
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*keys), key_schema)
        ]
        columns.append(pa.array([moments.n_rows for moments in summaries], pa.int64()))
        columns.append(pa.array([moments.mean for moments in summaries], VECTOR))
        columns.append(
            pa.array([moments.scatter.ravel() for moments in summaries], VECTOR)
        )
        yield pa.record_batch(columns, names=[*key_schema.names, *MOMENT_NAMES])

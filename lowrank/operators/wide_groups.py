"""Fit one model per group when the vectors are too wide for a scatter matrix.

Each small group is shuffled to a single task and fitted there. All larger groups are fitted
together, with one pass over their rows per iteration. Tasks emit a D x d partial result per group,
and these are merged by tree aggregation. The number of jobs does not depend on the number of
groups, and group keys are never collected to the driver.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches, to_numpy
from lowrank.linalg.group_fit import PendingFit
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Sweep
from lowrank.operators.aggregate import tree_merge
from lowrank.operators.joins import join_lookup
from lowrank.operators.matrix import DenseBlock
from lowrank.session import cached, materialize

# Maximum cells in a group fitted by a single task (64 MiB), and target cells per block of rows.
GATHERED_CELLS = 1 << 23
BLOCK_CELLS = 1 << 21

# A group is fragmented if it spans more than MAX_SPREAD partitions per CHUNK_BYTES chunk of its data.
MAX_SPREAD = 8
CHUNK_BYTES = 64 << 20

# Maximum rows and blocks of one group per task when a join needs a salted shuffle.
ROWS_PER_SALT = 4096
BLOCKS_PER_SALT = 8

# Schema for a pickled object keyed by group. A group is `open` while it takes part in the distributed passes.
_PACKED_SCHEMA = "group bigint, open boolean, packed binary"

PackedRow = tuple[int, bool, object]


class _PartialSweep(NamedTuple):
    """A sweep over a subset of rows, plus the ``scores`` of their mean so it can be merged without the probe."""

    sweep: Sweep
    scores: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, fit: PendingFit) -> _PartialSweep:
        """Compute a partial sweep, centring its scores on the group mean once that is known.

        The mean is available for every sweep that needs full numerical precision.
        """
        sweep = DenseBlock(rows).sweep(fit.probe)
        return cls(
            sweep,
            (sweep.mean - fit.model.mean if fit.sweeps else sweep.mean) @ fit.probe,
        )

    def merge(self, other: _PartialSweep) -> _PartialSweep:
        score_delta = other.scores - self.scores
        sweep = self.sweep.merge_by(other.sweep, score_delta)
        return _PartialSweep(
            sweep, self.scores + score_delta * (other.sweep.n_rows / sweep.n_rows)
        )


def fit_wide_groups(
    df: DataFrame,
    groups_df: DataFrame,
    init_models: Callable[[pa.RecordBatch], list[Model]],
    settings: FitSettings,
) -> DataFrame:
    """Fit each group and return its ``key`` and its completed ``PendingFit``, pickled in ``packed``.

    ``df`` has the columns ``key`` and ``vector``. ``groups_df`` has one row per ``key`` to fit, with
    ``n_cells`` and any columns that ``init_models`` needs.
    """
    group_cols = {
        "group": F.monotonically_increasing_id(),
        "open": F.col("n_cells") > GATHERED_CELLS,
    }
    groups_df = materialize(groups_df.withColumns(group_cols))
    indexed_df = join_lookup(
        df, groups_df.select("key", *group_cols), ["key"], rows_per_salt=ROWS_PER_SALT
    ).drop("key")
    blocks_df = map_batches(
        indexed_df, lambda batches: _serialize(_blocks(batches)), _PACKED_SCHEMA
    )
    blocks_df = materialize(blocks_df.sortWithinPartitions("group"))

    def init_fits(batches: Batches) -> Iterator[PackedRow]:
        for batch in batches:
            pending_fits = map(PendingFit.starting_at, init_models(batch))
            yield from zip(
                batch["group"].to_pylist(), batch["open"].to_pylist(), pending_fits
            )

    def fit_locally(fit: PendingFit, blocks: Iterable[np.ndarray]) -> PendingFit:
        block = DenseBlock(np.concatenate(list(blocks)))
        while fit.probe is not None:
            fit = fit.after(block.sweep(fit.probe), settings)
        return fit

    fits_df = map_batches(
        groups_df, lambda batches: _serialize(init_fits(batches)), _PACKED_SCHEMA
    )
    completed_df = _update_fits(
        fits_df.filter("NOT open"), blocks_df.filter("NOT open"), fit_locally
    )
    if not groups_df.filter("open").isEmpty():
        with cached(_repartition_by_group(blocks_df.filter("open"))) as open_blocks_df:
            completed_df = completed_df.union(
                _run_fits(materialize(fits_df.filter("open")), open_blocks_df, settings)
            )
    return completed_df.join(groups_df.select("group", "key"), "group").select(
        "key", "packed"
    )


def _run_fits(
    fits_df: DataFrame, blocks_df: DataFrame, settings: FitSettings
) -> DataFrame:
    """Run distributed passes over the blocks until every fit is complete."""

    def update_fit(
        fit: PendingFit, partial_sweeps: Iterable[_PartialSweep]
    ) -> PendingFit:
        return fit.after(reduce(_PartialSweep.merge, partial_sweeps).sweep, settings)

    size_aggs = F.sum(F.length("packed")).alias("total"), F.max(
        F.length("packed")
    ).alias("largest")
    while (n_bytes := fits_df.filter("open").agg(*size_aggs).first()).total:
        open_df = fits_df.filter("open").select("group", F.col("packed").alias("fit"))
        joined_df = join_lookup(
            blocks_df,
            open_df,
            ["group"],
            lookup_bytes=n_bytes.total,
            rows_per_salt=BLOCKS_PER_SALT,
        )
        sweeps_df = map_batches(
            joined_df,
            lambda batches: _serialize(_compute_partial_sweeps(batches)),
            _PACKED_SCHEMA,
        )
        fits_df = materialize(
            _update_fits(
                fits_df,
                tree_merge(sweeps_df, ["group"], _merge_runs, n_bytes.largest),
                update_fit,
            )
        )
    return fits_df


def _repartition_by_group(blocks_df: DataFrame) -> DataFrame:
    """Compact fragmented groups into large chunks with a one-time shuffle.

    Otherwise their partial results would soon exceed the size of their input rows.
    """
    n_chunks = F.ceil(F.sum(F.length("packed")) / CHUNK_BYTES).alias("n_pieces")
    grouped = blocks_df.withColumn("task", F.spark_partition_id()).groupBy("group")
    stats_df = grouped.agg(n_chunks, F.count_distinct("task").alias("n_tasks"))
    fragmented_df = materialize(
        stats_df.filter(F.col("n_tasks") > MAX_SPREAD * F.col("n_pieces")).drop(
            "n_tasks"
        )
    )
    if fragmented_df.isEmpty():
        return blocks_df
    chunks_df = join_lookup(
        blocks_df, fragmented_df, ["group"], "left", rows_per_salt=BLOCKS_PER_SALT
    )
    chunks_df = chunks_df.select(
        *blocks_df.columns, F.pmod(F.xxhash64("packed"), "n_pieces").alias("piece")
    )
    shuffled_df = (
        chunks_df.dropna(subset="piece")
        .repartition("group", "piece")
        .sortWithinPartitions("group")
    )
    compacted_df = materialize(
        map_batches(
            shuffled_df,
            lambda batches: _serialize(_concat_blocks(batches)),
            _PACKED_SCHEMA,
        )
    )
    return compacted_df.union(chunks_df.filter(F.isnull("piece")).drop("piece"))


def _blocks(batches: Batches) -> Iterator[PackedRow]:
    for batch in batches:
        group_ids = batch["group"].to_numpy()
        for group in np.unique(group_ids).tolist():
            group_batch = batch.filter(group_ids == group)
            vectors = to_numpy(group_batch["vector"])
            for block in np.array_split(
                vectors, min(vectors.size // BLOCK_CELLS + 1, len(vectors))
            ):
                yield group, group_batch["open"][0].as_py(), block


def _concat_blocks(batches: Batches) -> Iterator[PackedRow]:
    for group, rows in groupby(_rows(batches), itemgetter("group")):
        buffer, n_cells = [], 0
        for block in (pickle.loads(row["packed"]) for row in rows):
            if buffer and n_cells + block.size > BLOCK_CELLS:
                yield group, True, np.concatenate(buffer)
                buffer, n_cells = [], 0
            buffer.append(block)
            n_cells += block.size
        yield group, True, np.concatenate(buffer)


def _compute_partial_sweeps(batches: Batches) -> Iterator[PackedRow]:
    """Yield one partial sweep for each sequence of consecutive blocks in the same group."""
    for (group, serialized_fit), rows in groupby(
        _rows(batches), itemgetter("group", "fit")
    ):
        fit = pickle.loads(serialized_fit)
        yield group, True, reduce(
            _PartialSweep.merge,
            (_PartialSweep.of(pickle.loads(row["packed"]), fit) for row in rows),
        )


def _merge_runs(batches: Batches, columns: list[str]) -> Batches:
    for key_values, rows in groupby(_rows(batches), itemgetter(*columns)):
        merged = reduce(
            _PartialSweep.merge, (pickle.loads(row["packed"]) for row in rows)
        )
        row = dict(
            zip(columns, key_values), open=True, packed=pickle.dumps(merged, protocol=5)
        )
        yield pa.RecordBatch.from_pylist([row])


def _update_fits(
    fits_df: DataFrame,
    inputs_df: DataFrame,
    update_fn: Callable[[PendingFit, Iterable], PendingFit],
) -> DataFrame:
    """Update each unfinished fit by streaming its group's objects from ``inputs_df`` to ``update_fn``."""

    def apply_updates(batches: Batches) -> Iterator[PackedRow]:
        for group, rows in groupby(_rows(batches), itemgetter("group")):
            objects = (pickle.loads(row["packed"]) for row in rows)
            fit = next(objects)
            with np.errstate(all="ignore"):
                fit = fit if fit.probe is None else update_fn(fit, objects)
            yield group, fit.probe is not None, fit

    combined_df = fits_df.withColumn("turn", F.lit(0)).union(
        inputs_df.withColumn("turn", F.lit(1))
    )
    sorted_df = combined_df.repartition("group").sortWithinPartitions("group", "turn")
    return map_batches(
        sorted_df, lambda batches: _serialize(apply_updates(batches)), _PACKED_SCHEMA
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )


def _serialize(objects: Iterable[PackedRow]) -> Batches:
    for group, is_open, value in objects:
        yield pa.record_batch(
            {
                "group": [group],
                "open": [is_open],
                "packed": [pickle.dumps(value, protocol=5)],
            }
        )

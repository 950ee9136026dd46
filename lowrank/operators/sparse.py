"""Sparse matrices, represented by a DataFrame of row IDs and a DataFrame of coordinate (COO) entries.

Centring would make the matrix dense, so the mean is tracked separately instead. The cost scales
with the number of stored cells, and the results match those of the equivalent dense matrix.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowrank.functions.kernels import (
    Batches,
    coalesce_batches,
    map_batches,
    null_to_empty,
    to_numpy,
)
from lowrank.functions.vectors import is_finite
from lowrank.linalg.axes import squared_norms
from lowrank.linalg.model import Model
from lowrank.linalg.moments import Sweep
from lowrank.operators.joins import join_lookup
from lowrank.operators.matrix import BATCH_BYTES, RowMatrix
from lowrank.session import materialize, get_shuffle_partitions, tuned

# Minimum target block size in bytes. It is raised for wide matrices so a block stays larger than its dense summaries.
BLOCK_BYTES = 4 << 20

# Lower and upper bounds on the entries buffered per aggregation. Grouping needs several times their size in memory.
SUM_ENTRIES = (1 << 15, 1 << 19)

# A shuffle partition with more entries per cell than this is skewed: its entries are pre-aggregated before the shuffle.
MAX_ENTRIES_PER_CELL = 1.5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with one row per unique ``row_id`` in ``rows``, including rows without entries.

    Each cell is the sum of its ``row_id, feature, value`` entries. Entries with a null, a non-finite
    value, an unknown row or a feature outside ``0 .. width - 1`` are excluded.
    """

    rows: DataFrame
    entries: DataFrame
    width: int

    @cached_property
    def n_rows(self) -> int:
        return self.rows.count()

    def _fault(self) -> Column:
        return (
            F.when(
                F.isnull("row_id") | F.isnull("feature") | F.isnull("value"),
                "null_field",
            )
            .when(~is_finite("value"), "not_finite")
            .when(~F.col("feature").between(0, self.width - 1), "feature_out_of_range")
        )

    def _sound(self) -> DataFrame:
        valid_df = self.entries.filter(
            F.col("feature").between(0, self.width - 1) & is_finite("value")
        )
        return valid_df.dropna(subset="row_id").select(
            "row_id", "feature", F.col("value").cast("double")
        )

    def cells(self) -> DataFrame:
        """Return one record per non-zero cell, summing duplicate entries.

        The aggregation and the join share one shuffle on ``row_id``. A row has at most ``width`` cells,
        so only duplicates can overload a task. An initial scan detects that skew, and the affected
        entries are pre-aggregated.
        """
        valid_df = self._sound()
        is_skewed = _in_skewed_partition(valid_df)
        entries = valid_df.filter(~is_skewed).union(
            _sum_duplicate_entries(valid_df.filter(is_skewed))
        )
        return _summed_in_order(entries.repartition("row_id")).join(
            self.rows, "row_id", "left_semi"
        )

    def rejected(self) -> DataFrame:
        """Return the excluded entries with their rejection ``reason``."""
        unmatched_df = (
            self.entries.select("row_id")
            .dropna()
            .distinct()
            .join(self.rows, "row_id", "left_anti")
        )
        unmatched_df = materialize(
            unmatched_df.withColumn("reason", F.lit("unknown_row"))
        )
        flagged_df = join_lookup(self.entries, unmatched_df, ["row_id"], "left")
        return flagged_df.withColumn(
            "reason", F.coalesce(self._fault(), "reason")
        ).dropna(subset="reason")

    def _used_columns(self) -> DataFrame:
        """Compute statistics for the columns that have non-zero cells, accounting for implicit zeros."""
        stats_df = (
            self.cells()
            .groupBy("feature")
            .agg(
                F.count("*").alias("n_nonzero"),
                F.avg("value").alias("level"),
                F.var_pop("value").alias("spread"),
            )
        )
        density = F.col("n_nonzero") / max(self.n_rows, 1)
        nonzero_mean = F.col("level")
        variance = density * (
            F.col("spread") + (1 - density) * nonzero_mean * nonzero_mean
        )
        return stats_df.select(
            "feature",
            "n_nonzero",
            (density * nonzero_mean).alias("mean"),
            variance.alias("variance"),
        )

    def column_stats(self) -> DataFrame:
        """Return ``n_nonzero``, ``mean`` and ``variance`` per ``feature`` over all rows; empty if there are no rows."""
        features = self.rows.sparkSession.range(
            self.width if self.n_rows else 0
        ).selectExpr("int(id) AS feature")
        return features.join(self._used_columns(), "feature", "left").fillna(0)

    def frobenius(self) -> DataFrame:
        """Return ``n_rows`` and ``sum_sq``, the squared Frobenius norm of the centred matrix."""
        sum_sq = F.coalesce(F.sum("variance") * self.n_rows, F.lit(0.0))
        return self._used_columns().agg(
            F.lit(self.n_rows).cast("bigint").alias("n_rows"), sum_sq.alias("sum_sq")
        )

    def by_rows(self) -> RowMatrix:
        """Convert to one sparse vector per row, checkpointed so later passes do not repeat the join or shuffle.

        The entries are shuffled once, on ``row_id``. Map-side aggregation limits a row with very
        many entries to at most ``width`` records per flush.
        """
        array_columns = ("feature", "value")
        valid_df = self._sound()
        partial_sums_df = map_batches(
            valid_df, partial(_sum_entry_batches, self.width), valid_df.schema
        )
        grouped = _sum_duplicate_entries(partial_sums_df.repartition("row_id")).groupBy(
            "row_id"
        )
        # Both arrays are collected from the same null-free rows, so their elements stay aligned.
        arrays_df = grouped.agg(
            *(F.collect_list(column).alias(column) for column in array_columns)
        )
        array_exprs = (null_to_empty(column).alias(column) for column in array_columns)
        vectors_df = self.rows.join(arrays_df.hint("merge"), "row_id", "left").select(
            "row_id", *array_exprs
        )
        width = self.width

        def to_blocks(batches: Batches) -> Iterator[SparseBlock]:
            for batch in coalesce_batches(batches, block_bytes(width)):
                features, values = (
                    to_numpy(batch[column].flatten()) for column in array_columns
                )
                lengths = to_numpy(batch["feature"].value_lengths())
                yield SparseBlock(
                    width, to_numpy(batch["row_id"]), lengths, features, values
                )

        with tuned(
            vectors_df.sparkSession,
            {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES},
        ):
            return checkpoint_blocks(vectors_df, width, to_blocks)


def block_bytes(width: int) -> int:
    return max(BLOCK_BYTES, 32 * width)


def checkpoint_blocks(
    df: DataFrame, width: int, to_blocks: Callable[[Batches], Iterable[SparseBlock]]
) -> RowMatrix:
    """Build a matrix from ``df``, checkpointing serialized blocks so later passes avoid per-cell conversion."""

    def serialize_blocks(batches: Batches) -> Batches:
        for block in to_blocks(batches):
            features = block.features.astype(np.min_scalar_type(width))
            payload = pickle.dumps(
                (block.row_ids, block.lengths, features, block.values), protocol=5
            )
            yield pa.record_batch({"block": [payload]})

    def deserialize_blocks(batches: Batches) -> Iterator[SparseBlock]:
        return (
            SparseBlock(width, *pickle.loads(blob.as_buffer()))
            for batch in batches
            for blob in batch["block"]
        )

    return RowMatrix(
        materialize(map_batches(df, serialize_blocks, "block binary")),
        width,
        deserialize_blocks,
    )


def _sum_duplicate_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy("row_id", "feature")
        .agg(F.sum("value").alias("value"))
        .filter(F.col("value") != 0)
    )


def _summed_in_order(entries: DataFrame) -> DataFrame:
    """Sum duplicates like ``_sum_duplicate_entries``, but with a sort-based window.

    A join on ``row_id`` can reuse the sort, which avoids holding aggregation hash tables alongside it.
    """
    window = Window.partitionBy("row_id", "feature").orderBy(F.lit(0))
    total = F.sum("value").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sums_df = entries.select(
        "row_id",
        "feature",
        total.alias("value"),
        F.row_number().over(window).alias("_place"),
    )
    return sums_df.filter((F.col("_place") == 1) & (F.col("value") != 0)).drop("_place")


def _in_skewed_partition(entries: DataFrame) -> Column:
    """Return a predicate for entries that a shuffle on ``row_id`` would send to a skewed partition.

    The skew estimate is approximate, but affects only where entries are aggregated, not the result.
    """
    partition_id = F.pmod(
        F.hash("row_id"), F.lit(get_shuffle_partitions(entries.sparkSession))
    )
    entries_per_cell = F.count("*") / F.approx_count_distinct(
        F.xxhash64("row_id", "feature"), rsd=0.1
    )
    skew_df = entries.groupBy(partition_id.alias("partition")).agg(
        entries_per_cell.alias("per_cell")
    )
    return partition_id.isin(
        [
            row.partition
            for row in skew_df.filter(
                F.col("per_cell") > MAX_ENTRIES_PER_CELL
            ).collect()
        ]
    )


def _sum_entry_batches(width: int, batches: Batches) -> Batches:
    """Compute partial sums per cell, flushing the buffer once it exceeds roughly one row's worth of cells."""

    def sum_by_cell(entries: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(entries).group_by(
            ["row_id", "feature"], use_threads=False
        )
        sums = grouped.aggregate([("value", "sum")]).rename_columns(
            {"value_sum": "value"}
        )
        return [
            pa.record_batch(chunk.columns, entries[0].schema)
            for chunk in sums.select(column_names).to_batches()
        ]

    column_names = ["row_id", "feature", "value"]
    buffer_limit = np.clip(width, *SUM_ENTRIES)
    buffer, n_pending = [], 0
    for batch in batches:
        buffer.append(batch)
        n_pending += len(batch)
        if n_pending >= buffer_limit:
            buffer, n_pending = sum_by_cell(buffer), 0
            if sum(map(len, buffer)) > buffer_limit:
                yield from buffer
                buffer = []
    if buffer:
        yield from sum_by_cell(buffer)


class SparseBlock:
    """Consecutive rows in a CSR-like layout: the stored cells in row order, plus the length of each row.

    The scores X of the centred rows Z sum to zero, so ``Z.T @ X`` equals ``Y.T @ X`` for the
    uncentred rows Y, which needs only the stored cells.
    """

    def __init__(
        self,
        width: int,
        row_ids: np.ndarray,
        lengths: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
    ):
        self.width = width
        self.row_ids = row_ids
        self.lengths = lengths
        self.features = features.astype(np.intp)
        self.values = values
        self._filled = np.flatnonzero(self.lengths)
        self._starts = (np.cumsum(self.lengths) - self.lengths)[self._filled]

    def sum_by_row(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.lengths))
        sums[self._filled] = np.add.reduceat(terms, self._starts)
        return sums

    def sum_by_feature(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.features, terms, self.width).astype(float, copy=False)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the uncentred rows by a dense matrix."""
        return np.stack(
            [
                self.sum_by_row(column[self.features] * self.values)
                for column in matrix.T.copy()
            ]
        ).T

    def product_term(self, probe: np.ndarray, mean: np.ndarray) -> np.ndarray:
        """Compute this block's contribution to ``Z.T @ Z @ probe``, given the mean of the full matrix."""
        if not probe.size:
            return probe
        scores = self.times(probe) - mean @ probe
        return np.stack(
            [
                self.sum_by_feature(score.repeat(self.lengths) * self.values)
                for score in scores.T
            ]
        ).T

    def sweep(self, probe: np.ndarray) -> Sweep:
        n_rows = len(self.lengths)
        mean = self.sum_by_feature(self.values) / n_rows
        n_zeros = n_rows - np.bincount(self.features, minlength=self.width)
        sum_sq = (
            self.sum_by_feature((self.values - mean[self.features]) ** 2)
            + n_zeros * mean**2
        )
        return Sweep(n_rows, mean, sum_sq, self.product_term(probe, mean))


def reduce_sparse_rows(matrix: RowMatrix, model: Model) -> DataFrame:
    """Project each row onto the components, returning ``row_id``, ``reduced`` and ``sq_residual``.

    ``reduced`` is the uncentred row multiplied by the components. ``sq_residual`` is the squared
    distance of the centred row from the span of the components.
    """
    basis = np.linalg.qr(model.components).Q
    mean = model.mean

    def project_block(block: SparseBlock) -> dict[str, np.ndarray]:
        sq_deviation = mean @ mean + block.sum_by_row(
            block.values * (block.values - 2 * mean[block.features])
        )
        sq_projection = squared_norms(block.times(basis) - mean @ basis)
        return {
            "row_id": block.row_ids,
            "reduced": block.times(model.components),
            "sq_residual": np.maximum(sq_deviation - sq_projection, 0.0),
        }

    return matrix.transform(
        project_block, "row_id bigint, reduced array<double>, sq_residual double"
    )

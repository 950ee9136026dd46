"""Test that per-task memory usage does not grow with the size of a sparse matrix."""

import numpy as np
import pytest
from pyspark import AccumulatorParam

from lowrank.functions.kernels import map_batches
from lowrank.jobs.sparse import reduce_sparse
from lowrank.linalg.model import FitSettings
from lowrank.operators import matrix, sparse
from lowrank.operators.sparse import SparseMatrix


def make_max_accumulator(spark):
    class MaxAccumulatorParam(AccumulatorParam):
        def zero(self, value):
            return 0

        def addInPlace(self, left, right):
            return max(left, right)

    return spark.sparkContext.accumulator(0, MaxAccumulatorParam())


def counts(spark, n_rows, row_nnz, width):
    """Build a sparse matrix with ``row_nnz`` distinct cells per row and all entries in a single partition."""
    rows = spark.range(n_rows).toDF("row_id")
    exprs = (
        f"id div {row_nnz} AS row_id",
        f"int(id % {width}) AS feature",
        "double(1 + pmod(hash(id), 5)) AS value",
    )
    return SparseMatrix(
        rows, spark.range(0, n_rows * row_nnz, 1, 1).selectExpr(*exprs), width
    )


@pytest.fixture
def summing(spark, monkeypatch):
    """Track the maximum number of entries a task consumes before emitting sums, and the total sums emitted."""
    max_consumed = make_max_accumulator(spark)
    total_emitted = spark.sparkContext.accumulator(0)

    def spy_map_batches(df, func, schema):
        def instrumented(batches):
            batch_sizes = []
            for sums in func(
                batch_sizes.append(len(batch)) or batch for batch in batches
            ):
                max_consumed.add(sum(batch_sizes))
                total_emitted.add(len(sums))
                batch_sizes.clear()
                yield sums

        return map_batches(df, instrumented if schema == df.schema else func, schema)

    monkeypatch.setattr(sparse, "map_batches", spy_map_batches)
    return max_consumed, total_emitted


def track_max_batch_bytes(spark, monkeypatch, module):
    """Return an accumulator tracking the size in bytes of the largest batch that ``module`` sends to Python."""
    max_bytes = make_max_accumulator(spark)

    def spy_map_batches(df, func, schema):
        return map_batches(
            df,
            lambda batches: func(
                max_bytes.add(batch.nbytes) or batch for batch in batches
            ),
            schema,
        )

    monkeypatch.setattr(module, "map_batches", spy_map_batches)
    return max_bytes


def test_entries_are_summed_incrementally(spark, summing):
    max_consumed, total_emitted = summing
    assert counts(spark, 30_000, 10, 997).by_rows().column_summary().n_rows == 30_000
    assert total_emitted.value == 300_000
    assert max_consumed.value < 100_000


def test_skewed_row_emits_each_cell_once(spark, summing):
    _, total_emitted = summing
    skewed_matrix = counts(spark, 1, 300_000, 997)
    sums = (
        skewed_matrix.entries.groupBy("feature")
        .sum("value")
        .orderBy("feature")
        .collect()
    )
    assert np.array_equal(
        skewed_matrix.by_rows().column_summary().mean, [total for _, total in sums]
    )
    assert total_emitted.value == 997


def test_rows_are_reduced_one_block_at_a_time(spark, monkeypatch, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 1)
    max_bytes = track_max_batch_bytes(spark, monkeypatch, matrix)
    reduced = reduce_sparse(
        counts(spark, 110_000, 10, 997),
        f"{tmp_path}/out",
        FitSettings(dim=2, max_iter=1),
    )
    assert reduced.count() == 110_000
    assert 0 < max_bytes.value < 2 * sparse.BLOCK_BYTES


def test_long_rows_are_packed_one_block_at_a_time(spark, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", 1)
    max_bytes = track_max_batch_bytes(spark, monkeypatch, sparse)
    rows = counts(spark, 1000, 900, 997).by_rows()
    assert rows.fold(lambda block: len(block.values), np.add, 8) == 900_000
    assert 0 < max_bytes.value < sparse.BLOCK_BYTES

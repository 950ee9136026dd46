"""Test that sparse matrix statistics shuffle entries once and never send a whole skewed row to one task."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowrank.operators import sparse
from lowrank.operators.sparse import SparseMatrix
from lowrank.sources.tables import SCHEMAS
from tests.support import assert_close, get_executed_plan

# Synthetic data: null and duplicate row IDs, and entries that are summed, cancel out or must be filtered out.
EDGE_CASE_IDS = [0, 1, 1, 2, 3, None]
EDGE_CASE_ENTRIES = [
    *[(0, 0, 1.5)] * 3,
    (0, 1, 0.0),
    (1, 0, -2.0),
    (1, 2, 4.0),
    (2, 1, 7.0),
    (1, 2, 1.0),
    (2, 1, -7.0),
    (2, 2, 3.0),
    *[(2, 2, value) for value in (None, math.nan, math.inf)],
    *[(2, feature, 1.0) for feature in (None, -1, 4)],
    *[(row_id, 0, 1e200) for row_id in (None, 9)],
]
EDGE_CASE_DENSE = np.array(
    [[4.5, 0, 0, 0], [-2, 0, 5, 0], [0, 0, 3, 0], *np.zeros((3, 4))]
)


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(
    params=[0, 1.5, math.inf], ids=["all_crowded", "some_crowded", "none_crowded"]
)
def any_route(request, monkeypatch):
    monkeypatch.setattr(sparse, "MAX_ENTRIES_PER_CELL", request.param, raising=False)


def make_sparse_matrix(spark, ids, entries):
    rows = spark.createDataFrame(zip(ids), "row_id bigint")
    return SparseMatrix(
        rows, spark.createDataFrame(entries, SCHEMAS["sparse_entries"]), 4
    )


def make_sparse_ones(spark, row_id_expr="id div 10", feature_expr="id % 97"):
    """Build a matrix with 4,000 rows and 40,000 entries of 1, indexed by SQL expressions over the entry ``id``."""
    exprs = f"{row_id_expr} AS row_id", f"int({feature_expr}) AS feature", "1d AS value"
    return SparseMatrix(
        spark.range(4000).toDF("row_id"),
        spark.range(0, 40_000, 1, 4).selectExpr(*exprs),
        97,
    )


def assert_one_shuffle_of_entries(df):
    plan = get_executed_plan(df)
    assert len(re.findall(r"Exchange hashpartitioning\(row_id", plan)) == len(
        ["rows", "entries"]
    )
    assert len(re.findall(r"Sort \[row_id", plan)) == len(["rows", "entries"])
    assert "HashAggregate(keys=[row_id" not in plan
    assert "Broadcast" not in plan


def assert_column_stats(matrix, dense):
    stats = matrix.column_stats().orderBy("feature").toPandas()
    assert stats.n_nonzero.tolist() == np.count_nonzero(dense, axis=0).tolist()
    assert_close(stats["mean"], dense.mean(axis=0))
    assert_close(stats.variance, dense.var(axis=0))


def test_column_stats_shuffle_entries_once(spark):
    assert_one_shuffle_of_entries(make_sparse_ones(spark).column_stats())


def test_column_stats_match_dense_on_edge_cases(spark, any_route):
    assert_column_stats(
        make_sparse_matrix(spark, EDGE_CASE_IDS, EDGE_CASE_ENTRIES), EDGE_CASE_DENSE
    )


def test_column_stats_without_entries_or_rows(spark):
    assert_column_stats(make_sparse_matrix(spark, EDGE_CASE_IDS, []), np.zeros((6, 4)))
    assert make_sparse_matrix(spark, [], EDGE_CASE_ENTRIES).column_stats().isEmpty()


@pytest.mark.parametrize(
    ("row_id", "feature"),
    [
        ("if(id % 5 = 0, 7, id div 10)", "id % 97"),
        ("if(id % 5 = 0, 7, id div 10)", "if(id % 5 = 0, 3, id % 97)"),
    ],
    ids=["one_row", "one_cell"],
)
def test_partitions_stay_balanced_with_hot_key(
    spark, monkeypatch, configure, row_id, feature
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_sizes = []
    original_sum = sparse._summed_in_order

    def spy_sum(entries):
        partition_sizes.extend(
            size
            for _, size in entries.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_sum(entries)

    monkeypatch.setattr(sparse, "_summed_in_order", spy_sum)
    matrix = make_sparse_ones(spark, row_id, feature)
    dense = np.zeros((4000, 97))
    entries = matrix.entries.toPandas()
    np.add.at(dense, (entries.row_id, entries.feature), entries.value)
    assert_column_stats(matrix, dense)
    assert max(partition_sizes) < 1.25 * np.mean(partition_sizes)


def test_frobenius_norm_shuffles_entries_once(spark):
    assert_one_shuffle_of_entries(make_sparse_ones(spark).frobenius())


def test_frobenius_norm_matches_dense_on_edge_cases(spark, any_route):
    assert_close(
        make_sparse_matrix(spark, EDGE_CASE_IDS, EDGE_CASE_ENTRIES).frobenius().first(),
        [6, 6 * EDGE_CASE_DENSE.var(axis=0).sum()],
    )


def test_frobenius_norm_without_entries_or_rows(spark):
    assert make_sparse_matrix(spark, EDGE_CASE_IDS, []).frobenius().collect() == [
        (6, 0)
    ]
    assert make_sparse_matrix(spark, [], EDGE_CASE_ENTRIES).frobenius().collect() == [
        (0, 0)
    ]

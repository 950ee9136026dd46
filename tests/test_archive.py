"""Test that archiving scans the source table once, regardless of its contents. All inputs are synthetic."""

import math

import numpy as np
from pyspark.sql import functions as F

from lowrank.jobs.archive import archive_table, restore_table
from lowrank.operators import matrix
from lowrank.plans import reduction
from lowrank.plans.inputs import PROFILE_WIDTH
from lowrank.sources.tables import SCHEMAS
from tests.support import (
    assert_close,
    get_executed_plan,
    make_low_rank_rows,
    collect_column_array,
    vectors,
)


def with_read_counter(df, column):
    """Return an instrumented ``df`` and an accumulator that counts the values Spark reads from ``column``."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda value: read_counter.add(1) or value, df.schema[column].dataType
    )
    return df.withColumn(column, counting_udf(column)), read_counter


def count_cached_rdds(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def profiles(spark, keyed_levels):
    return spark.createDataFrame(
        [(key, 1, None, levels) for key, levels in keyed_levels],
        SCHEMAS["wide_profiles"],
    )


def test_archive_reads_table_once_and_unpersists_it(spark, tmp_path):
    rows = make_low_rank_rows(60, 40)
    cached_before = count_cached_rdds(spark)
    df, read_counter = with_read_counter(
        vectors(spark, [*rows, [1.0], None], reason=["kept"] * 62), "features"
    )
    archive_table(df, f"{tmp_path}/small", 40, n_axes=2, tolerance=0.5)
    assert read_counter.value == 62
    assert count_cached_rdds(spark) == cached_before
    restored_df = restore_table(spark, f"{tmp_path}/small")
    assert restored_df.columns == ["id", "reason", "features"]
    assert np.abs(collect_column_array(restored_df, "features") - rows).max() <= 0.5
    quarantined_rows = sorted(
        map(tuple, spark.read.parquet(f"{tmp_path}/small_quarantine").collect())
    )
    assert quarantined_rows == [(60, [1.0], "wrong_width"), (61, None, "no_vector")]


def test_aggregation_passes_share_one_cache_without_revalidating(
    spark, monkeypatch, awkward_dir
):
    passes = []
    original_aggregate = matrix.tree_aggregate
    cached_before = count_cached_rdds(spark)

    def aggregate_spy(df, *args):
        result = original_aggregate(df, *args)
        passes.append(
            (
                get_executed_plan(df).partition("InMemoryRelation")[0],
                count_cached_rdds(spark) - cached_before,
            )
        )
        return result

    monkeypatch.setattr(matrix, "tree_aggregate", aggregate_spy)
    reduction.compress_wide_profiles(spark, awkward_dir)
    assert passes
    assert all(
        "array_max" not in plan_above_cache and n_cached == 1
        for plan_above_cache, n_cached in passes
    )


def test_profiles_are_read_once_for_archive_and_once_for_comparison(spark, monkeypatch):
    levels = make_low_rank_rows(12, PROFILE_WIDTH).round().tolist()
    df, read_counter = with_read_counter(
        profiles(spark, enumerate([*levels, None])), "levels"
    )
    monkeypatch.setattr(reduction, "read_table", lambda *_: df)
    cached_before = count_cached_rdds(spark)
    comparison_df = reduction.compress_wide_profiles(spark, "unused")
    assert read_counter.value == 13
    assert count_cached_rdds(spark) == cached_before
    assert len(comparison_df.collect()) == 12
    assert read_counter.value == 2 * 13


def test_profile_join_handles_null_and_duplicate_ids(spark, monkeypatch):
    ones = [1.0] * PROFILE_WIDTH
    twos = [2.0] * PROFILE_WIDTH
    df = profiles(
        spark,
        [
            (1, ones),
            (1, ones),
            (2, twos),
            (2, None),
            (None, twos),
            (3, []),
            (4, [None, *ones[1:]]),
        ],
    )
    monkeypatch.setattr(reduction, "read_table", lambda *_: df)
    result = (
        reduction.compress_wide_profiles(spark, "unused")
        .orderBy("profile_id", "max_error")
        .collect()
    )
    assert [
        (row.profile_id, row.n_patched, row.max_error, row.sq_error) for row in result
    ] == [
        *[(1, 0, 0, 0)] * 4,
        (2, 0, None, None),
        (2, 0, 0, 0),
    ]
    assert_close(
        [row.restored_sum / PROFILE_WIDTH for row in result], [1, 1, 1, 1, 2, 2]
    )


def test_each_array_aggregate_is_computed_once(spark, awkward_dir):
    plan = get_executed_plan(reduction.compress_wide_profiles(spark, awkward_dir))
    assert [
        plan.count(expr)
        for expr in ("zip_with(", "aggregate(restored", "aggregate(errors")
    ] == [1, 1, 1]
    assert "transform(" not in plan


def test_error_magnitude_is_preserved_for_invalid_row_with_duplicate_id(
    spark, monkeypatch
):
    ones = [1.0] * PROFILE_WIDTH
    invalid_levels_by_id = {
        1: [math.inf, *ones[1:]],
        2: [math.nan, *ones[1:]],
        3: [None, 4.0, *ones[2:]],
        4: [-1.0],
    }
    df = profiles(
        spark,
        [*((key, ones) for key in invalid_levels_by_id), *invalid_levels_by_id.items()],
    )
    monkeypatch.setattr(reduction, "read_table", lambda *_: df)
    result = (
        reduction.compress_wide_profiles(spark, "unused")
        .where("max_error <> 0")
        .orderBy("profile_id")
        .toPandas()
    )
    np.testing.assert_array_equal(result.max_error, [math.inf, math.nan, 3, 2])
    np.testing.assert_array_equal(
        result.sq_error, [math.inf, math.nan, math.nan, math.nan]
    )

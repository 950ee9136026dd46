"""Shared test data builders and assertion helpers."""

import os
import uuid

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from lowrank.sources.tables import SCHEMAS


def make_low_rank_rows(
    n_rows=400, width=6, component_scales=(6.0, 3.0), noise=0.3, seed=0
):
    """Generate noisy rows near a low-dimensional subspace offset from the origin."""
    rng = np.random.default_rng(seed)
    loadings = (
        np.linalg.qr(rng.normal(size=(width, len(component_scales)))).Q
        * component_scales
    )
    signal = rng.normal(size=(n_rows, len(component_scales))) @ loadings.T
    return (
        signal + noise * rng.normal(size=(n_rows, width)) + rng.uniform(-20, 20, width)
    )


def vectors(spark, rows, partitions=3, **extra_columns):
    """Create a DataFrame with ``id``, ``features`` and any extra columns."""
    features = pa.array(list(rows), pa.list_(pa.float64()))
    table = pa.table(
        {"id": np.arange(len(rows)), "features": features, **extra_columns}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_column_array(df, column):
    """Collect a column into a NumPy array, ordered by ``id``."""
    return np.array([row[column] for row in df.orderBy("id").select(column).collect()])


def to_csv_text(rows):
    return "".join(",".join(map(repr, row)) + "\n" for row in np.asarray(rows).tolist())


def read_output_text(output_dir):
    """Concatenate the part files of a Spark output directory in filename order."""
    return "".join(
        part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))
    )


def read_output_matrix(output_dir):
    return np.array(
        [line.split(",") for line in read_output_text(output_dir).splitlines()],
        dtype=float,
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs(spark, action):
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))


def assert_close(actual, expected, tolerance=1e-8):
    """Assert that values match within ``tolerance`` times the largest finite expected magnitude."""
    expected = np.asarray(expected, dtype=float)
    scale = np.max(np.abs(expected), where=np.isfinite(expected), initial=0.0)
    np.testing.assert_allclose(
        np.asarray(actual, dtype=float),
        expected,
        rtol=0,
        atol=tolerance * scale + 1e-12,
    )


def assert_same_rows(df, expected, tolerance=1e-8):
    """Assert that ``df`` has the same columns and rows as an Arrow table or pandas DataFrame, ignoring row order."""
    actual = df.toArrow()
    if isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    expected = expected.cast(pa.schema(zip(actual.schema.names, actual.schema.types)))
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert actual[name].is_null() == expected[name].is_null(), name
            assert_close(actual[name], expected[name], tolerance)
        else:
            assert actual[name] == expected[name], name


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()

"""Helpers for building and reshaping DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.linalg.axes import Axes


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    The optimiser inlines a regular column's expression into every filter that references it. A generator
    prevents that inlining, and exploding a single-element array leaves the rows unchanged.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def cells(
    df: DataFrame, vector: Column | str, *keys: str, index: str = "feature"
) -> DataFrame:
    """Explode a vector column into one row per element, with the keys, the element's index and its ``value``."""
    # Exploding a plain column makes the optimiser infer a filter on it, which evaluates it a second time.
    wrapped_vector = F.coalesce(vector, F.array())
    return df.select(*keys, F.posexplode(wrapped_vector).alias(index, "value"))


def arrays_to_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from a model's arrays, repeating scalars on every row.

    A two-dimensional array ``c`` becomes the columns ``c0``, ``c1`` and so on. Column types follow the
    NumPy dtypes, and NaN becomes null.
    """
    arrays = {name: np.asarray(values) for name, values in columns.items()}
    n_rows = next((len(array) for array in arrays.values() if array.ndim), 1)
    flat = {}
    for name, array in arrays.items():
        if array.ndim == 2:
            flat.update(
                {f"{name}{index}": column for index, column in enumerate(array.T)}
            )
        else:
            flat[name] = array if array.ndim else np.full(n_rows, array)
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(array, from_pandas=True) for name, array in flat.items()}
        )
    )


def index_range(count: int, start: int = 0) -> np.ndarray:
    """Return consecutive int32 indices for an ``int`` column."""
    return np.arange(start, start + count, dtype=np.int32)


def matrix_entries_to_df(
    spark: SparkSession, indices: tuple[str, str], **matrices
) -> DataFrame:
    """Return one row per entry of same-shaped matrices, applying NumPy broadcasting to vectors and scalars."""
    grids = np.broadcast_arrays(*matrices.values())
    coords = np.indices(grids[0].shape, dtype=np.int32)
    return arrays_to_df(
        spark,
        **{
            name: grid.ravel()
            for name, grid in zip((*indices, *matrices), (*coords, *grids))
        },
    )


def loadings_to_df(spark: SparkSession, axes: Axes) -> DataFrame:
    """Return one row per ``component`` and ``feature``, with its ``loading`` and the component's ``variance``."""
    return matrix_entries_to_df(
        spark,
        ("component", "feature"),
        loading=axes.vectors.T,
        variance=axes.variances[:, None],
    )

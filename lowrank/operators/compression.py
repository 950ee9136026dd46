"""Lossy vector compression with a guaranteed per-element error bound.

Each row is stored as its coordinates on a few axes. Elements whose reconstruction error exceeds the tolerance
are also stored exactly, as patches, so an outlier costs one extra value rather than violating the bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lowrank.functions.kernels import (
    Batches,
    arrow_function,
    map_batches,
    to_arrow,
    to_numpy,
)
from lowrank.linalg.axes import Axes
from lowrank.operators.matrix import BLOCK_CELLS
from lowrank.operators.rows import expand_struct

COMPRESSED_COLUMNS = ("coordinates", "patched_features", "patches")


def compress_rows(
    df: DataFrame, axes: Axes, tolerance: float, column: str = "features"
) -> DataFrame:
    """Replace complete vectors with ``coordinates``, ``patched_features`` (indices) and ``patches`` (exact values)."""

    def compress_batch(vectors: pa.Array) -> pa.Array:
        rows = to_numpy(vectors).astype(np.float64)
        coordinates = axes.scores(rows)
        needs_patch = ~(
            np.abs(rows - _reconstruct_vectors(coordinates, axes)) <= tolerance
        )
        offsets = np.append(0, needs_patch.sum(axis=1).cumsum()).astype(np.int32)
        feature_idx = needs_patch.nonzero()[1].astype(np.int32)
        patches = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (feature_idx, rows[needs_patch])
        )
        return pa.StructArray.from_arrays(
            [to_arrow(coordinates), *patches], COMPRESSED_COLUMNS
        )

    schema = (
        "coordinates array<double>, patched_features array<int>, patches array<double>"
    )
    return expand_struct(df, arrow_function(compress_batch, schema)(column)).drop(
        column
    )


def decompress_rows(
    compressed_df: DataFrame, axes: Axes, output_column: str = "features"
) -> DataFrame:
    """Add the vectors reconstructed from the output of ``compress_rows``, processing a few megabytes at a time."""

    def decompress_batches(batches: Batches) -> Batches:
        block_size = BLOCK_CELLS // len(axes.mean) + 1
        for block in (
            batch.slice(start, block_size)
            for batch in batches
            for start in range(0, len(batch), block_size)
        ):
            coordinates, feature_idx, patches = map(block.column, COMPRESSED_COLUMNS)
            rows = _reconstruct_vectors(to_numpy(coordinates), axes)
            row_idx = np.repeat(
                np.arange(len(rows)), to_numpy(feature_idx.value_lengths())
            )
            rows[row_idx, to_numpy(feature_idx.flatten())] = to_numpy(patches.flatten())
            yield block.append_column(output_column, to_arrow(rows))

    return map_batches(
        compressed_df,
        decompress_batches,
        StructType(
            [*compressed_df.schema, StructField(output_column, ArrayType(DoubleType()))]
        ),
    )


def _reconstruct_vectors(coordinates: np.ndarray, axes: Axes) -> np.ndarray:
    """Reconstruct vectors one axis at a time. BLAS rounding varies across machines and could violate the error bound."""
    rows = np.tile(axes.mean, (len(coordinates), 1))
    for coordinate, axis in zip(coordinates.T, axes.vectors.T):
        rows += np.outer(coordinate, axis)
    return rows

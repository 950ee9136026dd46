"""Align multiple models to the same axes so that their reduced coordinates are comparable.

A fit determines its subspace only up to rotation. The orthogonal Procrustes rotation
(Schönemann, 1966) removes that ambiguity, so any residual is a real difference between models.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import arrow_function, to_arrow, to_numpy
from lowrank.functions.vectors import is_complete_matrix
from lowrank.linalg.axes import Axes
from lowrank.operators.rows import expand_struct

# The optimal rotation is not unique if a singular value of CᵀT is at or below this threshold.
MIN_OVERLAP = 1e-9

_ALIGNMENT_SCHEMA = "rotation array<array<double>>, aligned array<array<double>>, residual double, overlap double"


def align_components(models_df: DataFrame, axes: Axes) -> DataFrame:
    """Align the ``components`` C of each model with T, the ``axes`` scaled by their standard deviations.

    Adds the ``rotation`` R that maximises tr(TᵀCR), ``aligned`` = CR, and the ``residual`` ‖CR − T‖ / ‖T‖.
    R may reflect but never scales; multiplying a reduced row by R maps it to the shared coordinates. Models
    may have any dimension. When these three columns are null, ``reason`` is ``incomplete_components``, or
    ``no_unique_rotation`` if one of the model's directions has no overlap with the axes.
    """
    target = axes.vectors * np.sqrt(axes.variances)
    is_complete = F.coalesce(
        is_complete_matrix("components", len(target)), F.lit(False)
    )
    # Replace an incomplete model with a single column of zeros, which has zero overlap with the target.
    flat_components = F.when(is_complete, F.flatten("components")).otherwise(
        F.array_repeat(F.lit(0.0), len(target))
    )
    aligned_df = expand_struct(
        models_df,
        arrow_function(lambda batch: _align_batch(batch, target), _ALIGNMENT_SCHEMA)(
            flat_components
        ),
    )
    is_unique = F.col("overlap") > MIN_OVERLAP
    result_columns = {
        name: F.when(is_unique, F.col(name))
        for name in ("rotation", "aligned", "residual")
    }
    reason = F.when(~is_complete, "incomplete_components").when(
        ~is_unique, "no_unique_rotation"
    )
    return aligned_df.withColumns(result_columns | {"reason": reason}).drop("overlap")


def _align_batch(flat_components: pa.Array, target: np.ndarray) -> pa.Array:
    """Align a batch of models, solving those of the same dimension in one vectorized call."""
    sizes = to_numpy(flat_components.value_lengths())
    groups = [np.flatnonzero(sizes == size) for size in np.unique(sizes)]
    stacks = (
        to_numpy(flat_components.take(indices)).reshape(len(indices), len(target), -1)
        for indices in groups
    )
    results = pa.concat_arrays(
        [to_arrow(_procrustes(stack, target)) for stack in stacks]
    )
    return results.take(np.argsort(np.concatenate(groups)))


def _procrustes(components: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    with np.errstate(all="ignore"):
        cross_products = components.mT @ target
        cross_products[~np.isfinite(cross_products).all(axis=(1, 2))] = 0
        u, singular_values, vt = np.linalg.svd(cross_products, full_matrices=False)
        rotation = u @ vt
        aligned = components @ rotation
        residual = np.hypot.reduce(
            (aligned - target).reshape(len(aligned), -1), axis=1
        ) / np.linalg.norm(target)
    return {
        "rotation": rotation,
        "aligned": aligned,
        "residual": residual,
        "overlap": singular_values[:, -1],
    }

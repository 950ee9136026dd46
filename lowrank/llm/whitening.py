"""PCA whitening: transform embeddings into uncorrelated, unit-variance features so that no direction dominates.

The covariance is computed in a single pass. Each task centres its vectors before multiplying them, so a
large common offset causes no precision loss, and the partial matrices are tree-aggregated. Eigenvectors are
computed in single precision and refined with matrix products. Applying the transform requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.errors import DimensionError
from lowrank.functions.vectors import all_finite
from lowrank.linalg.axes import fix_signs
from lowrank.linalg.moments import Moments
from lowrank.llm.frames import pack_passthrough_columns
from lowrank.llm.refinement import refined_eigensystem
from lowrank.operators.matrix import dense_matrix, moments_or_none, require_finite
from lowrank.operators.rows import complete_rows, times
from lowrank.sources.records import read_record, write_record

# Every task holds a covariance matrix, which takes 128 MiB at this width.
MAX_WIDTH = 4096

# Below this fraction of the largest variance, rounding error in the covariance would affect the whitened output.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` of ``n_rows`` vectors and their unit-norm ``components`` as columns, by descending ``variances``."""

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def save(self, spark: SparkSession, path: str) -> None:
        write_record(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        return cls(**read_record(spark, path))


def most_common_width(df: DataFrame) -> int:
    """Return the most common width of the finite ``embedding`` vectors (the largest on a tie), or 1 if there are none."""
    width_counts = (
        df.filter(all_finite("embedding"))
        .groupBy(F.size("embedding").alias("width"))
        .count()
    )
    return (
        width_counts.agg(F.max_by("width", F.struct("count", "width"))).first()[0] or 1
    )


def fit_whitening(
    df: DataFrame, n_components: int | None = None, width: int | None = None
) -> WhiteningModel:
    """Fit on every ``embedding`` with ``width`` finite entries. By default, an extra pass finds the most common width.

    Uses the population covariance and does not deduplicate rows. Zero-variance directions cannot be
    whitened, so the model may have fewer than ``n_components`` components; it has none for an empty
    table, a single vector, or identical vectors. Each component's largest entry is positive.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    width = width or most_common_width(df)
    if width > MAX_WIDTH:
        raise DimensionError(
            f"cannot whiten {width} dimensions; reduce them to at most {MAX_WIDTH} first"
        )
    valid_df = complete_rows(df.select("embedding"), width, "embedding")
    if (first_row := valid_df.first()) is None:
        return WhiteningModel(
            0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0
        )
    # Shift by one of the vectors so that the per-task means are small and merge without losing precision.
    origin = np.array(first_row.embedding, np.float64)
    matrix = dense_matrix(valid_df, "embedding", width, min_rows=width)
    moments = matrix.fold(
        lambda block: Moments.of(block.rows - origin), Moments.merge, 8 * width**2
    )
    require_finite(moments.scatter)
    eigenvalues, components, _ = refined_eigensystem(moments.covariance)
    selected = np.flatnonzero(eigenvalues > MIN_VARIANCE_RATIO * eigenvalues[0])[
        :n_components
    ]
    total_variance = float(np.trace(moments.covariance))
    return WhiteningModel(
        moments.n_rows,
        origin + moments.mean,
        fix_signs(components)[:, selected],
        eigenvalues[selected],
        total_variance,
    )


def whiten(df: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add ``whitened``: the centred ``embedding`` projected onto each component and divided by its standard deviation.

    Drops rows whose vector is null, has the wrong width, or contains a null or non-finite entry.
    No ID column is needed, and other columns are passed through.
    """
    valid_df = complete_rows(df, len(model.mean), "embedding")
    whitened = times(
        "embedding", model.components / np.sqrt(model.variances), model.mean
    )
    return valid_df.select(
        pack_passthrough_columns(valid_df, "whitened"), whitened.alias("whitened")
    ).select("carried.*", "whitened")


def identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty.

    On the training rows this validates the computation end to end, and on new rows it measures drift.
    """
    moments = (
        moments_or_none(whitened_df, "whitened", n_components) if n_components else None
    )
    return (
        float(np.abs(moments.covariance - np.eye(n_components)).max())
        if moments
        else 0.0
    )

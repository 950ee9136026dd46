"""Summarise and compare groups of rows (classes, sites, months) in the reduced space."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.errors import TooFewRowsError
from lowrank.functions.kernels import Batches, map_batches
from lowrank.linalg.axes import Axes, all_axes, principal_axes
from lowrank.linalg.moments import Moments
from lowrank.operators.frames import arrays_to_df
from lowrank.operators.grouped import (
    MOMENT_NAMES,
    collect_moments,
    grouped_moments,
    keyed_schema,
    pool_moments,
    read_moments,
)
from lowrank.operators.rows import axis_scores
from lowrank.session import materialize


def class_centroids(
    df: DataFrame, width: int, n_components: int = 3, label_column: str = "code"
) -> DataFrame:
    """Return each class's ``n_rows``, mean scores ``m0, m1, ...`` on the global axes, and total score variance ``spread``.

    Rows with a null label contribute to the axes but belong to no class. A single pass computes the
    per-class moments, from which both the axes and the class statistics are derived.
    """
    class_moments = collect_moments(df, label_column, width)
    if not class_moments:
        raise TooFewRowsError("the matrix has no rows")
    axes = principal_axes(reduce(Moments.merge, class_moments.values()), n_components)
    score_moments = {
        key: moments.mapped(axes.vectors, axes.mean)
        for key, moments in class_moments.items()
        if key is not None
    }
    return arrays_to_df(
        df.sparkSession,
        **{label_column: np.int32(list(score_moments))},
        n_rows=np.int64([moments.n_rows for moments in score_moments.values()]),
        m=np.reshape(
            [moments.mean for moments in score_moments.values()], (-1, n_components)
        ),
        spread=[np.trace(moments.covariance) for moments in score_moments.values()],
    )


def density_grid(
    df: DataFrame, axes: Axes, cell_size: float, label_column: str = "code"
) -> DataFrame:
    """Bin rows into a grid over the first two axes and return each cell's row count and most frequent class.

    Ties go to the lowest label. A cell with no labelled rows has a null ``top_code`` and 0 ``top_rows``.
    """
    cell_columns = [
        F.floor(F.col("scores")[axis] / cell_size).alias(name)
        for axis, name in enumerate(("cell_x", "cell_y"))
    ]
    counts_df = (
        axis_scores(df, axes.first(2))
        .groupBy(*cell_columns, label_column)
        .agg(F.count("*").alias("n"))
    )
    sort_key = F.when(
        F.col(label_column).isNotNull(),
        F.struct((-F.col("n")).alias("minus_rows"), F.col(label_column).alias("code")),
    )
    grid_df = counts_df.groupBy("cell_x", "cell_y").agg(
        F.sum("n").alias("n_rows"), F.min(sort_key).alias("top")
    )
    return grid_df.selectExpr(
        "cell_x",
        "cell_y",
        "n_rows",
        "top.code AS top_code",
        "coalesce(-top.minus_rows, 0) AS top_rows",
    )


def _leading_axes_or_none(moments: Moments | None, n_components: int) -> Axes | None:
    """Return the leading axes, or ``None`` if there are no moments or the rank is below ``n_components``."""
    axes = moments and all_axes(moments)
    return axes.first(n_components) if axes and axes.rank >= n_components else None


def subspace_agreement(
    df: DataFrame, key: str, width: int, n_components: int = 3
) -> DataFrame:
    """Return each group's ``n_rows`` and the ``agreement`` between its leading axes and the global axes.

    The input is scanned once: the global axes are computed by pooling the per-group moments.
    """
    moments_df = materialize(grouped_moments(df, [key], max_width=width))
    global_axes = _leading_axes_or_none(pool_moments(moments_df, width), n_components)

    def compare_groups(batches: Batches) -> Batches:
        for batch in batches:
            group_axes = (
                _leading_axes_or_none(moments, n_components)
                for moments in read_moments(batch)
            )
            agreement = [
                axes.agreement(global_axes) if axes and global_axes else None
                for axes in group_axes
            ]
            yield batch.select([key, "n_rows"]).append_column(
                "agreement", pa.array(agreement, pa.float64())
            )

    return map_batches(
        moments_df,
        compare_groups,
        keyed_schema(df, [key], "n_rows bigint, agreement double"),
    )


def monthly_drift(df: DataFrame, time_column: str, n_components: int = 3) -> DataFrame:
    """Compute drift metrics between each calendar ``month`` and the previous one.

    ``mean_shift`` is the distance between their means, and ``agreement`` is the similarity of their subspaces.
    ``mean_sq_residual`` is the mean squared distance of this month's rows from the previous month's subspace.
    All three are derived from the monthly moments, and are null unless both months have a subspace.
    """
    dated_df = df.dropna(subset=time_column).withColumn(
        "month", F.trunc(F.col(time_column).cast("date"), "month")
    )
    monthly_df = materialize(grouped_moments(dated_df, ["month"]))
    prev_month_df = monthly_df.select(
        F.add_months("month", 1).alias("month"),
        *(F.col(name).alias(f"earlier_{name}") for name in MOMENT_NAMES),
    )
    metrics_schema = pa.schema(
        dict.fromkeys(("mean_shift", "agreement", "mean_sq_residual"), pa.float64())
    )

    def compute_drift(
        moments: Moments, prev_moments: Moments | None
    ) -> dict[str, float]:
        axes = _leading_axes_or_none(moments, n_components)
        prev_axes = _leading_axes_or_none(prev_moments, n_components)
        if not (axes and prev_axes):
            return {}
        mean_shift = float(np.linalg.norm(axes.mean - prev_axes.mean))
        return dict(
            zip(
                metrics_schema.names,
                (
                    mean_shift,
                    axes.agreement(prev_axes),
                    prev_axes.mean_sq_residual(moments),
                ),
            )
        )

    def compare_months(batches: Batches) -> Batches:
        for batch in batches:
            rows = list(
                map(compute_drift, read_moments(batch), read_moments(batch, "earlier_"))
            )
            metrics = pa.RecordBatch.from_pylist(rows, metrics_schema)
            yield pa.record_batch(
                [batch["month"], batch["n_rows"], *metrics],
                ["month", "n_rows", *metrics_schema.names],
            )

    schema = "month date, n_rows bigint, mean_shift double, agreement double, mean_sq_residual double"
    return map_batches(
        monthly_df.join(prev_month_df, "month", "left"), compare_months, schema
    )

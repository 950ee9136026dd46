"""Fit an independent model to each group of rows."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches, to_arrow, to_numpy
from lowrank.linalg.em import fit_many
from lowrank.linalg.group_fit import SINGULAR, covariance_error_reason
from lowrank.linalg.model import FitSettings, Model, Step
from lowrank.operators.grouped import (
    VECTOR,
    grouped_moments,
    keyed_schema,
    read_moments,
)
from lowrank.operators.matrix import MAX_SCATTER_WIDTH
from lowrank.operators.wide_groups import fit_wide_groups
from lowrank.session import materialize

MODEL_SCHEMA = (
    "n_rows bigint, means array<double>, components array<array<double>>, "
    "noise_variance double, iterations int, converged boolean, reason string"
)

# A group's model, paired with the final step on success or the error reason on failure.
FitResult = tuple[Model, Step | str]


def fit_by_group(
    df: DataFrame,
    keys: Sequence[str],
    settings: FitSettings = FitSettings(),
    column: str = "features",
    starts: DataFrame | None = None,
    max_width: int | None = None,
) -> DataFrame:
    """Fit each group independently and return a model table with one row per group.

    A failed group does not affect the others. Its row has null ``components`` and a ``reason``:
    ``too_little_variation`` if its covariance rank does not exceed the number of components,
    ``overflow`` if its values are too large to square, or ``singular`` if an EM step fails numerically.
    ``starts`` is an optional model table with one row per key. If given, each group warm-starts from
    its own model, using that model's latent dimension, and groups without a model are dropped.

    Groups may have any width. Pass ``max_width`` to skip the scan that computes the maximum.
    """
    keys, width = list(keys), F.size(column)
    max_width = max_width or df.agg(F.max(width)).first()[0] or 0
    if max_width <= MAX_SCATTER_WIDTH:
        return _fit_from_moments(
            grouped_moments(df, keys, column, max_width), keys, settings, starts
        )
    sizes = df.groupBy(F.struct(*keys).alias("key")).agg(
        F.max(width).alias("width"), F.sum(width).alias("n_cells")
    )
    groups = materialize(sizes)
    is_wide = F.col("width") > MAX_SCATTER_WIDTH
    wide_models = _fit_from_rows(
        df.filter(width > MAX_SCATTER_WIDTH),
        groups.filter(is_wide),
        keys,
        settings,
        column,
        starts,
    )
    if groups.filter(~is_wide).isEmpty():
        return wide_models
    moments = grouped_moments(df.filter(width <= MAX_SCATTER_WIDTH), keys, column)
    return wide_models.union(_fit_from_moments(moments, keys, settings, starts))


def _fit_from_moments(
    groups: DataFrame, keys: list[str], settings: FitSettings, starts: DataFrame | None
) -> DataFrame:
    if starts is not None:
        groups = groups.join(starts.select(*keys, "components", "noise_variance"), keys)

    def fit_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {key: batch.column(key) for key in keys}
                | _results_to_columns(_fit_batch(batch, settings))
            )

    return map_batches(groups, fit_batches, keyed_schema(groups, keys, MODEL_SCHEMA))


def _fit_batch(batch: pa.RecordBatch, settings: FitSettings) -> list[FitResult]:
    groups = read_moments(batch)
    starts = _starts(batch, [group.width for group in groups], settings)
    results, indices_by_shape = [], defaultdict(list)
    for index, (group, initial_model) in enumerate(zip(groups, starts)):
        error_reason = covariance_error_reason(group.covariance, initial_model.dim)
        results.append(
            (
                replace(initial_model, mean=group.mean, n_rows=group.n_rows),
                error_reason or SINGULAR,
            )
        )
        if not error_reason:
            indices_by_shape[initial_model.components.shape].append(index)
    for indices in indices_by_shape.values():
        fitted = fit_many(
            [groups[index] for index in indices],
            [starts[index] for index in indices],
            settings,
        )
        for index, result in zip(indices, fitted):
            results[index] = result or results[index]
    return results


def _fit_from_rows(
    df: DataFrame,
    groups: DataFrame,
    keys: list[str],
    settings: FitSettings,
    column: str,
    starts: DataFrame | None,
) -> DataFrame:
    key = F.struct(*keys).alias("key")
    rows = df.select(key, F.col(column).alias("vector"))
    if starts is not None:
        groups = groups.join(
            starts.dropna(subset=keys).select(key, "components", "noise_variance"),
            "key",
        )
    fits_df = fit_wide_groups(
        rows,
        groups,
        lambda batch: _starts(batch, batch["width"].to_pylist(), settings),
        settings,
    )

    def deserialise_fits(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            fits = map(pickle.loads, batch["packed"].to_pylist())
            results = [(fit.model, fit.fault or fit.model.last_step) for fit in fits]
            yield pa.record_batch(
                dict(zip(keys, batch["key"].flatten())) | _results_to_columns(results)
            )

    return map_batches(fits_df, deserialise_fits, keyed_schema(df, keys, MODEL_SCHEMA))


def _starts(
    batch: pa.RecordBatch, widths: list[int], settings: FitSettings
) -> list[Model]:
    if "components" in batch.column_names:
        stored_params = zip(
            batch.column("components"), batch.column("noise_variance").to_pylist()
        )
        return [
            Model(to_numpy(components.values), noise_variance)
            for components, noise_variance in stored_params
        ]
    return list(
        map(
            cache(lambda width: Model.seeded(width, settings.dim, settings.seed)),
            widths,
        )
    )


def _results_to_columns(results: list[FitResult]) -> dict[str, pa.Array]:
    models, outcomes = zip(*results)
    steps = [outcome if isinstance(outcome, Step) else None for outcome in outcomes]
    null_matrix = pa.nulls(1, pa.list_(VECTOR))
    components = [
        to_arrow(model.components[None]) if step else null_matrix
        for model, step in zip(models, steps)
    ]
    return {
        "n_rows": pa.array([model.n_rows for model in models], pa.int64()),
        "means": pa.array([model.mean for model in models], VECTOR),
        "components": pa.concat_arrays(components),
        "noise_variance": pa.array(
            [step and step.noise_variance for step in steps], pa.float64()
        ),
        "iterations": pa.array([step and step.iteration for step in steps], pa.int32()),
        "converged": pa.array([step and step.converged for step in steps], pa.bool_()),
        "reason": pa.array(
            [None if step else outcome for outcome, step in zip(outcomes, steps)],
            pa.string(),
        ),
    }

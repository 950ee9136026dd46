"""Checkpointed model fitting that can resume after an application failure."""

from __future__ import annotations

from dataclasses import asdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lowrank.errors import StateMismatchError
from lowrank.linalg.em import iterate
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.fitting import prepared
from lowrank.sources import storage
from lowrank.sources.matrix_files import write_components
from lowrank.sources.records import RecordLog


class ResumedFit(NamedTuple):
    """The current model, the number of iterations completed before this run, and whether the fit has finished."""

    model: Model
    resumed_after: int
    finished: bool


def fit_resumably(
    df: DataFrame,
    output: str,
    width: int,
    settings: FitSettings = FitSettings(),
    column: str = "features",
    stop_after: int | None = None,
) -> ResumedFit:
    """Fit a model, checkpointing to ``<output>_state`` after each iteration and resuming from it if present.

    The result matches an uninterrupted run no matter how often the fit fails or pauses at ``stop_after``
    total iterations. A checkpoint is rejected if the settings, row count or mean have changed. The run
    that finishes the fit writes the components to the file ``<output>_C``.
    """
    spark = df.sparkSession
    checkpoints = RecordLog(spark, f"{output}_state")
    components_path = f"{output}_C"
    parameters = asdict(settings) | {"width": width}
    model = Model.seeded(width, settings.dim, settings.seed)
    if latest := checkpoints.latest():
        _, record = latest
        if record["parameters"] != parameters:
            raise StateMismatchError(
                f"the saved fit has the parameters {record['parameters']}, not {parameters}"
            )
        model = Model.from_record(record)
    else:
        storage.require_absent(spark, components_path)
    initial_model = model

    def is_finished() -> bool:
        return model.converged or model.iterations >= settings.max_iter

    def should_pause() -> bool:
        return stop_after is not None and model.iterations >= stop_after

    if not is_finished() and not should_pause():
        with prepared(df, settings.max_iter, column, width) as matrix:
            for model in iterate(matrix, settings, initial_model):
                if initial_model.history and not _moments_match(initial_model, model):
                    raise StateMismatchError(
                        "the rows have changed since the fit was saved"
                    )
                checkpoints.append(
                    model.iterations, model.to_record() | {"parameters": parameters}
                )
                if should_pause():
                    break
    if is_finished() and not storage.exists(spark, components_path):
        write_components(spark, model.components, components_path)
    return ResumedFit(model, initial_model.iterations, is_finished())


def _moments_match(saved: Model, current: Model) -> bool:
    abs_tol = 1e-9 * np.sqrt(abs(saved.noise_variance))
    return saved.n_rows == current.n_rows and np.allclose(
        saved.mean, current.mean, rtol=1e-9, atol=abs_tol + 1e-12
    )

"""Models that support removing a subject's data later, without recomputing over the remaining rows."""

from __future__ import annotations

from dataclasses import asdict
from operator import add
from typing import NamedTuple

from pyspark.sql import DataFrame

from lowrank.errors import StateMismatchError
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.exact import ExactMoments
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.joins import join_lookup
from lowrank.operators.matrix import dense_matrix
from lowrank.session import materialize
from lowrank.sources.records import read_record, write_record
from lowrank.sources.storage import build_output_paths


class Withdrawal(NamedTuple):
    """The result of a withdrawal: the ``model`` fitted to the remaining rows and the number of rows removed."""

    model: Model
    n_removed: int


def fit_revocable(
    df: DataFrame,
    output: str,
    width: int,
    key: str,
    settings: FitSettings = FitSettings(),
    column: str = "features",
) -> Model:
    """Fit a model that supports withdrawals. Rows must be complete, and ``key`` identifies each row's subject.

    Writes ``_model``, which is readable by ``load_model`` and also stores the exact moments and the
    settings, and an empty ``_withdrawn`` table. Exact moments are practical up to a few hundred columns.
    """
    paths = build_output_paths(df.sparkSession, output, "model", "withdrawn")
    return _fit_and_save(
        _exact_moments(df, column, width), df.select(key).limit(0), settings, paths
    )


def withdraw(
    df: DataFrame,
    requests: DataFrame,
    model_prefix: str,
    output: str,
    column: str = "features",
) -> Withdrawal:
    """Remove the subjects in ``requests`` from the model at ``model_prefix`` and write the result to ``output``.

    ``df`` must contain these subjects' training rows; any other rows are ignored. The new model is
    identical to one fitted on the remaining rows. Null keys never match, and unknown subjects,
    duplicate requests and previously withdrawn subjects have no effect.
    """
    spark = df.sparkSession
    paths = build_output_paths(spark, output, "model", "withdrawn")
    record = read_record(spark, f"{model_prefix}_model")
    withdrawn_df = spark.read.parquet(f"{model_prefix}_withdrawn")
    moments, (key,) = ExactMoments.from_record(record), withdrawn_df.columns
    subjects_df = materialize(
        requests.select(key).dropna().distinct().join(withdrawn_df, key, "left_anti")
    )
    removed = _exact_moments(
        join_lookup(df.select(key, column), subjects_df, [key]), column, moments.width
    )
    if removed.n_rows > moments.n_rows:
        raise StateMismatchError(
            f"cannot remove {removed.n_rows} rows from a model of {moments.n_rows}"
        )
    model = _fit_and_save(
        moments - removed,
        withdrawn_df.union(subjects_df),
        FitSettings(**record["settings"]),
        paths,
    )
    return Withdrawal(model, removed.n_rows)


def _exact_moments(df: DataFrame, column: str, width: int) -> ExactMoments:
    total = dense_matrix(df, column, width).fold(
        lambda block: ExactMoments.of(block.rows), add, 64 * width**2
    )
    return total or ExactMoments.zero(width)


def _fit_and_save(
    moments: ExactMoments, withdrawn_df: DataFrame, settings: FitSettings, paths
) -> Model:
    """Fit and save the model, writing it last so that it never exists without its table of withdrawn subjects."""
    model = fit_matrix(moments.rounded(), settings)
    withdrawn_df.write.parquet(paths.withdrawn)
    record = model.to_record() | moments.to_record() | {"settings": asdict(settings)}
    write_record(withdrawn_df.sparkSession, paths.model, record)
    return model

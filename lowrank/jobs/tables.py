"""Jobs on keyed tables of feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.vectors import vector_error_reason
from lowrank.linalg.axes import Axes
from lowrank.linalg.model import FitSettings
from lowrank.operators.alignment import align_components
from lowrank.operators.fitting import fit
from lowrank.operators.group_fitting import fit_by_group
from lowrank.operators.labels import Classes, encode_labels
from lowrank.operators.matrix import limit_batch_size
from lowrank.operators.model_tables import current_models
from lowrank.operators.rows import complete_rows, invalid_rows, with_coordinates
from lowrank.session import cached, materialize, side_jobs
from lowrank.sources.matrix_files import write_components, write_matrix
from lowrank.sources.records import load_model, save_model
from lowrank.sources.snapshots import KeyedTable
from lowrank.sources.storage import build_output_paths
from lowrank.sources.tables import write_table


def reduce_table(
    df: DataFrame,
    output: str,
    width: int,
    settings: FitSettings = FitSettings(),
    column: str = "features",
) -> DataFrame:
    """Fit a model and replace the feature vectors with their projections, keeping the other columns.

    Writes ``_model``, ``_quarantine`` and ``_reduced``, and returns the reduced table. Rows are projected
    with the reloaded model, so the output exactly matches what later users of the saved model would get.
    """
    spark = df.sparkSession
    paths = build_output_paths(spark, output, "model", "reduced", "quarantine")
    valid_df = complete_rows(df, width, column)
    save_model(spark, fit(valid_df, settings, column, width), paths.model)
    with side_jobs(spark) as submit:
        submit(write_table, invalid_rows(df, width, column), paths.quarantine)
        return write_table(
            with_coordinates(
                valid_df, load_model(spark, paths.model).components, column
            ),
            paths.reduced,
        )


def reduce_labelled_table(
    df: DataFrame,
    output: str,
    width: int,
    classes: Classes,
    id_column: str,
    settings: FitSettings = FitSettings(),
    column: str = "features",
) -> DataFrame:
    """Encode each row's ``label``, append it as the last feature, then export, fit and reduce the rows.

    Writes the encoded rows as text to ``_matrix`` in id order, the components to ``_C``, and the
    tables ``_quarantine`` and ``_reduced`` (id, ``code`` and coordinates). Returns the reduced table.
    """
    spark = df.sparkSession
    paths = build_output_paths(spark, output, "matrix", "C", "reduced", "quarantine")
    encoded_df = encode_labels(df, classes)
    reason = F.coalesce(
        vector_error_reason(column, width), F.when(F.isnull("code"), "no_class_code")
    )
    element_type = (
        "float"
        if dict(df.dtypes)[column] == "array<float>" and _codes_fit_floats(classes)
        else "double"
    )
    features = F.concat(
        F.col(column).cast(f"array<{element_type}>"),
        F.array(F.col("code").cast(element_type)),
    )
    valid_df = complete_rows(encoded_df, width, column).dropna(subset="code")
    with limit_batch_size(spark, width), cached(
        valid_df.select(id_column, "code", features.alias("features"))
    ) as rows:
        model = fit(rows, settings, width=width + 1)
        with side_jobs(spark) as submit:
            submit(write_matrix, rows, paths.matrix, order_by=id_column)
            submit(
                write_table,
                encoded_df.withColumn("reason", reason).dropna(subset="reason"),
                paths.quarantine,
            )
            write_components(spark, model.components, paths.C, as_folder=True)
            return write_table(with_coordinates(rows, model.components), paths.reduced)


def _codes_fit_floats(classes: Classes) -> bool:
    """Check whether every class code is exactly representable as a 32-bit float.

    If so, float features are cached and sorted as floats, at half the size, and upcast only where they are used.
    """
    max_code = (
        classes.agg(F.max(F.abs("code"))).first()[0]
        if isinstance(classes, DataFrame)
        else len(classes)
    )
    return (max_code or 0) <= 1 << 24


def fit_groups(
    df: DataFrame,
    output: str,
    keys: Sequence[str],
    settings: FitSettings = FitSettings(),
    column: str = "features",
    max_width: int | None = None,
) -> DataFrame:
    """Fit one model per group of complete rows.

    Writes and returns ``_models``. Groups that cannot be fitted are written to ``_unfitted`` with a ``reason``.
    """
    paths = build_output_paths(df.sparkSession, output, "models", "unfitted")
    results_df = materialize(
        fit_by_group(df, keys, settings, column, max_width=max_width)
    )
    with side_jobs(df.sparkSession) as submit:
        submit(
            write_table,
            results_df.filter(F.isnull("components")).select(*keys, "n_rows", "reason"),
            paths.unfitted,
        )
        return write_table(
            results_df.dropna(subset="components").drop("reason"), paths.models
        )


def align_models(models_df: DataFrame, axes: Axes, output: str) -> DataFrame:
    """Rotate every model in a table onto the shared ``axes``; see ``align_components`` for details.

    Writes and returns ``_aligned``. Models that cannot be aligned are written to ``_unaligned`` with a ``reason``.
    """
    paths = build_output_paths(models_df.sparkSession, output, "aligned", "unaligned")
    results_df = materialize(align_components(models_df, axes))
    with side_jobs(models_df.sparkSession) as submit:
        submit(
            write_table,
            results_df.dropna(subset="reason").drop("rotation", "aligned", "residual"),
            paths.unaligned,
        )
        return write_table(
            results_df.filter(F.isnull("reason")).drop("reason"), paths.aligned
        )


def upsert_reduced_rows(
    table: KeyedTable, batch_df: DataFrame, components: np.ndarray
) -> None:
    """Reduce a batch and upsert it into a table that holds the latest row per key.

    Rows with a null key or incomplete ``features`` are dropped, so they never overwrite existing rows.
    """
    valid_df = complete_rows(batch_df.dropna(subset=table.keys), len(components))
    table.upsert(
        with_coordinates(
            valid_df.select(*table.keys, *table.newest_by, "features"), components
        )
    )


class CurrentModelTable(KeyedTable):
    """A persisted table of the current model for each key, updated by refits."""

    def __init__(self, spark: SparkSession, path: str, key: str = "site_id"):
        super().__init__(spark, path, [key], ["revision"])
        self._key = key

    def adopt(self, history_df: DataFrame, width: int) -> None:
        """Overwrite the table with the latest valid model for each key in a model history."""
        latest_df = current_models(history_df, width, self._key)
        model_exprs = (
            self._key,
            "model_id AS start_model_id",
            "means",
            "components",
            "noise_variance",
        )
        null_refit_exprs = (
            "bigint(NULL) AS n_rows",
            "int(NULL) AS iterations",
            "boolean(NULL) AS converged",
        )
        self.write(
            latest_df.selectExpr(*model_exprs, *null_refit_exprs, "0 AS revision")
        )

    def refit(self, df: DataFrame, settings: FitSettings = FitSettings()) -> DataFrame:
        """Refit each key's model on its complete rows, warm-starting from the stored parameters.

        Refitted models are upserted with an incremented ``revision`` and returned. Keys with too few
        rows or too little variance keep their existing model.
        """
        current_df = self.read()
        width = current_df.agg(F.max(F.size("components"))).first()[0]
        fits_df = fit_by_group(
            df, self.keys, settings, starts=current_df, max_width=width
        ).dropna(subset="components")
        lineage_df = current_df.select(
            self._key, "start_model_id", (F.col("revision") + 1).alias("revision")
        )
        updates_df = materialize(
            fits_df.join(lineage_df, self._key).select(*current_df.columns)
        )
        self.upsert(updates_df)
        return updates_df

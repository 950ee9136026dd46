"""Jobs for sparse matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lowrank.functions.vectors import spread
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.matrix import limit_batch_size
from lowrank.operators.sparse import SparseMatrix, reduce_sparse_rows
from lowrank.sources.matrix_files import write_components
from lowrank.sources.records import save_model
from lowrank.sources.storage import build_output_paths
from lowrank.sources.tables import write_table


def fit_sparse(
    matrix: SparseMatrix, output: str, settings: FitSettings = FitSettings()
) -> Model:
    """Fit a model to a sparse matrix. Writes ``_model``, ``_C`` (components) and ``_quarantine`` (rejected entries)."""
    spark = matrix.rows.sparkSession
    paths = build_output_paths(spark, output, "model", "C", "quarantine")
    with matrix.by_rows().cached() as rows:
        model = fit_matrix(rows, settings)
    write_table(matrix.rejected(), paths.quarantine)
    save_model(spark, model, paths.model)
    write_components(spark, model.components, paths.C, as_folder=True)
    return model


def reduce_sparse(
    matrix: SparseMatrix, output: str, settings: FitSettings = FitSettings()
) -> DataFrame:
    """Fit a model to a sparse matrix and reduce every row, grouping the entries only once.

    Writes ``_model`` and ``_reduced`` (``row_id``, coordinates and ``sq_residual``). Returns the ``_reduced`` table.
    """
    spark = matrix.rows.sparkSession
    paths = build_output_paths(spark, output, "model", "reduced")
    with matrix.by_rows().cached() as rows, limit_batch_size(spark, matrix.width):
        model = fit_matrix(rows, settings)
        save_model(spark, model, paths.model)
        reduced = reduce_sparse_rows(rows, model)
        return write_table(
            reduced.select("row_id", *spread("reduced", "c", model.dim), "sq_residual"),
            paths.reduced,
        )

"""Jobs on headerless comma-separated matrices."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.errors import TooFewRowsError
from lowrank.functions.text import join_decimals
from lowrank.jobs.groups import fit_listed_groups, reduce_by_group
from lowrank.linalg.em import fit_matrix
from lowrank.linalg.model import FitSettings, Model
from lowrank.linalg.moments import Moments
from lowrank.operators.fitting import fit
from lowrank.operators.matrix_text import diagnose_lines, is_valid_row
from lowrank.operators.rows import project
from lowrank.session import cached, side_jobs
from lowrank.sources.matrix_files import (
    QUARANTINE_COLUMNS,
    TextMatrix,
    read_components,
    read_matrices,
    require_no_rejected_lines,
    scan_matrix,
    inspect_matrix,
    write_components,
    write_in_input_order,
)
from lowrank.sources.records import save_model
from lowrank.sources.split_sink import sift_by_split
from lowrank.sources.storage import build_output_paths, require_absent
from lowrank.sources.tables import write_table
from lowrank.sources.text_files import TextFiles
from lowrank.sources.text_moments import read_moments


def reduce_file(
    spark: SparkSession,
    source: str,
    output: str,
    settings: FitSettings = FitSettings(),
    strict: bool = False,
    single_file: bool = False,
) -> Model:
    """Fit a model to a text matrix and reduce its rows.

    Writes ``_C`` (one line per feature), ``_reduced`` (one line per row, in input order) and the full
    ``_model``. Invalid lines are written to ``_quarantine``, or raise an error if ``strict`` is set.

    The input is scanned twice, once to fit and once to reduce. Rows are shuffled only for ``single_file``
    output, and cached only if the matrix is wide enough to need one pass per iteration.
    """
    paths = build_output_paths(spark, output, "C", "reduced", "model", "quarantine")
    moments, matrix = _first_scan(spark, source, settings, strict)
    with nullcontext(matrix.rows) if moments else cached(matrix.rows) as valid_df:
        model = (
            fit_matrix(moments, settings)
            if moments
            else fit(valid_df, settings, width=matrix.width)
        )
        with side_jobs(spark) as submit:
            submit(
                write_in_input_order,
                project(valid_df, model.components),
                paths.reduced,
                "reduced",
                single_file,
            )
            if not strict:
                submit(write_table, matrix.rejected, paths.quarantine)
            save_model(spark, model, paths.model)
            write_components(spark, model.components, paths.C, as_folder=True)
    return model


def fit_components_file(
    spark: SparkSession,
    source: str,
    output: str,
    settings: FitSettings = FitSettings(),
    strict: bool = False,
) -> Model:
    """Fit a model to a text matrix and write only its components to the plain file ``output``.

    The input is scanned once and not cached, unless the matrix is wide enough to need one pass per iteration.
    """
    require_absent(spark, output)
    paths = build_output_paths(spark, output, "quarantine")
    moments, matrix = _first_scan(spark, source, settings, strict)
    model = (
        fit_matrix(moments, settings)
        if moments
        else fit(matrix.rows, settings, width=matrix.width)
    )
    if not strict:
        write_table(matrix.rejected, paths.quarantine)
    write_components(spark, model.components, output)
    return model


def _first_scan(
    spark: SparkSession, source: str, settings: FitSettings, strict: bool
) -> tuple[Moments | None, TextMatrix]:
    """Scan the input and return ``(moments, matrix)``. The moments are ``None`` if the matrix is too wide."""
    files = TextFiles(spark, source)
    moments, matrix = read_moments(files, settings.max_iter) or (
        None,
        inspect_matrix(files),
    )
    if strict:
        matrix.require_clean()
    if matrix.width is None:
        raise TooFewRowsError("the input has no numeric line")
    return moments, matrix


def apply_components(
    spark: SparkSession,
    source: str,
    components_path: str,
    output: str,
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Reduce a text matrix with previously saved components. Writes ``_reduced`` and ``_quarantine``.

    Unless ``single_file`` is set, the input is parsed once, and nothing is persisted or shuffled.
    """
    paths = build_output_paths(spark, output, "reduced", "quarantine")
    components = read_components(spark, components_path)
    files = TextFiles(spark, source)
    width = len(components)
    if single_file:
        valid_df = inspect_matrix(files, width).screen(paths.quarantine, strict)
        write_in_input_order(
            project(valid_df, components), paths.reduced, "reduced", single_file
        )
        return
    lines_df = diagnose_lines(scan_matrix(files, width).lines, width)
    reduced_df = project(
        lines_df.withColumn("features", F.when(is_valid_row(width), F.col("features"))),
        components,
    )
    quarantine_record = F.when(
        F.col("reason").isNotNull(), F.struct(*QUARANTINE_COLUMNS)
    )
    with sift_by_split(
        reduced_df, paths.reduced, join_decimals(F.col("reduced")), quarantine_record
    ) as rejected_df:
        if strict:
            require_no_rejected_lines(rejected_df)
        else:
            write_table(rejected_df, paths.quarantine)


def reduce_each_file(
    spark: SparkSession,
    source: str,
    output: str,
    settings: FitSettings = FitSettings(),
    strict: bool = False,
) -> DataFrame:
    """Fit and reduce each file in a directory with its own model and width.

    Writes the tables ``_models`` (one row per fitted file), ``_unfitted`` (the other files, each with a
    ``reason``), ``_quarantine`` and ``_reduced`` (``file_name, row_no, c0, ...``). Returns the reduced table.
    """
    paths = build_output_paths(
        spark, output, "models", "unfitted", "reduced", "quarantine"
    )
    matrices, files = read_matrices(spark, source)
    valid_df = matrices.stored().screen(paths.quarantine, strict)
    models_df = fit_listed_groups(
        valid_df, files, "file_name", settings, paths.models, paths.unfitted
    )
    return reduce_by_group(
        valid_df, models_df, "file_name", settings.dim, paths.reduced
    )


def validate_matrix_files(
    spark: SparkSession, source: str, quarantine_path: str
) -> DataFrame:
    """Quarantine and return every line that would fail or corrupt the fit of its file."""
    require_absent(spark, quarantine_path)
    matrices, _ = read_matrices(spark, source)
    return write_table(matrices.rejected, quarantine_path)

"""Jobs for labelled ARFF files."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.functions.text import join_decimals
from lowrank.jobs.groups import fit_listed_groups, reduce_by_group
from lowrank.jobs.text import reduce_file
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.arff import (
    coded_vectors,
    encoded_cells,
    has_layout,
    kept_rows,
    labelled_vectors,
    layout_id,
    parse_labelled_rows,
    without_kept_text,
)
from lowrank.operators.labels import encode_labels
from lowrank.session import materialize, side_jobs
from lowrank.sources.arff_files import REJECTED_COLUMNS, ArffFiles, rejected_lines
from lowrank.sources.lines import write_line_files
from lowrank.sources.split_sink import (
    ensure_split_partitioning,
    sift_by_split,
    write_by_split,
)
from lowrank.sources.storage import build_output_paths
from lowrank.sources.tables import write_table


def arff_to_matrix(
    files: ArffFiles, output: str, classes: Sequence[str], class_column: str = "class"
) -> DataFrame:
    """Convert each ARFF file to numeric text, encoding class labels by their position in ``classes``.

    Writes ``_matrix`` (one text directory per file, row order preserved, missing values as empty fields)
    and the tables ``_quarantine``, ``_skipped`` (files without ``@data``) and ``_labels`` (each observed
    class label with its row count and code). Returns the ``_labels`` table.

    Rows are parsed and written in a single pass within their input partition, without caching or shuffling.
    """
    spark = files.headers.sparkSession
    paths = build_output_paths(
        spark, output, "matrix", "quarantine", "skipped", "labels"
    )
    parsed = parse_labelled_rows(
        ensure_split_partitioning(files.lines), files.headers, class_column
    )
    text = F.when(F.isnull("reason"), join_decimals(encoded_cells(classes))).otherwise(
        F.col("line")
    )
    rows = parsed.withColumns({"line": text, "n_rows": F.lit(None).cast("bigint")})
    report_columns = (*REJECTED_COLUMNS, "label", "n_rows")
    rows = rows.select("split_no", "line_id", *report_columns)
    rows_with_counts = map_batches(rows, _with_label_counts, rows.schema.toNullable())
    report = F.when(
        F.expr("reason IS NOT NULL OR n_rows IS NOT NULL"), F.struct(*report_columns)
    )
    split_writer = sift_by_split(
        rows_with_counts, paths.matrix, F.col("line"), report, per_file=True
    )
    with split_writer as reports, side_jobs(spark) as submit:
        submit(write_table, rejected_lines(reports), paths.quarantine)
        submit(write_table, _skipped_files(files.headers), paths.skipped)
        label_counts = (
            reports.dropna(subset="n_rows")
            .groupBy("label")
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        return write_table(encode_labels(label_counts, classes), paths.labels)


def _with_label_counts(batches: Batches) -> Batches:
    """Yield each batch, followed by one count row per distinct label with only ``label`` and ``n_rows`` set."""
    for batch in batches:
        labels, counts = batch["label"].drop_null().value_counts().flatten()
        null_columns = {
            field.name: pa.nulls(len(labels), field.type) for field in batch.schema
        }
        yield pa.record_batch(dict(zip(batch.column_names, batch.columns)))
        yield pa.record_batch(null_columns | {"label": labels, "n_rows": counts})


def arff_reduce(
    files: ArffFiles,
    output: str,
    classes: Sequence[str],
    n_numeric: int,
    class_column: str = "class",
    settings: FitSettings = FitSettings(),
) -> Model:
    """Reduce all files with ``n_numeric`` numeric columns followed by the class, which is included as a feature.

    Writes complete rows as text to ``_matrix``, then fits them with ``reduce_file``, which adds its own
    outputs. Other rows go to ``_rejected``, and files with a different layout are listed in ``_skipped``.
    """
    spark = files.headers.sparkSession
    paths = build_output_paths(
        spark,
        output,
        "matrix",
        "rejected",
        "skipped",
        "C",
        "reduced",
        "model",
        "quarantine",
    )
    parsed = labelled_vectors(
        ensure_split_partitioning(files.lines),
        files.headers,
        n_numeric,
        classes,
        class_column,
    )
    text = join_decimals(F.array_append("features", F.col("code").cast("double")))
    rejection = F.when(F.col("reason").isNotNull(), F.struct(*REJECTED_COLUMNS))
    with sift_by_split(parsed, paths.matrix, text, rejection) as rejected, side_jobs(
        spark
    ) as submit:
        submit(
            write_table,
            _skipped_files(files.headers, ~has_layout(n_numeric, class_column)),
            paths.skipped,
        )
        write_table(rejected, paths.rejected)
    return reduce_file(spark, paths.matrix, output, settings, strict=True)


def reduce_by_header(
    files: ArffFiles,
    output: str,
    classes: Sequence[str],
    class_column: str = "class",
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Reduce ARFF files with arbitrary layouts, treating files with the same attribute names as one matrix.

    Writes complete rows as text to ``_matrix`` (one directory per file) and components as text to ``_C``
    (one directory per layout, one line per attribute). Also writes the tables ``_layouts`` (each file's
    layout), ``_models``, ``_unfitted``, ``_rejected``, ``_skipped`` (files without ``@data``) and
    ``_reduced`` (``file_name, row_no, c0, ...``). Returns the ``_reduced`` table.
    """
    output_names = (
        "matrix",
        "C",
        "layouts",
        "models",
        "unfitted",
        "rejected",
        "skipped",
        "reduced",
    )
    paths = build_output_paths(files.headers.sparkSession, output, *output_names)
    encoded = coded_vectors(
        ensure_split_partitioning(files.lines), files.headers, classes, class_column
    )
    parsed = materialize(without_kept_text(encoded))
    valid_rows = kept_rows(parsed)
    with side_jobs(valid_rows.sparkSession) as submit:
        submit(write_table, rejected_lines(parsed), paths.rejected)
        submit(write_table, _skipped_files(files.headers), paths.skipped)
        write_by_split(
            valid_rows, paths.matrix, join_decimals(F.col("features")), per_file=True
        )

    columns = (
        "file_name",
        layout_id(),
        F.col("attributes.name").alias("names"),
        F.size("attributes").alias("n_cols"),
    )
    layouts = write_table(
        files.headers.dropna(subset="data_line").select(*columns), paths.layouts
    )
    distinct_layouts = layouts.drop("file_name").distinct()
    models = fit_listed_groups(
        valid_rows, distinct_layouts, "layout", settings, paths.models, paths.unfitted
    )
    loadings = models.select(
        F.col("layout").alias("file_name"),
        F.posexplode("components").alias("feature", "row"),
    )
    write_line_files(loadings, paths.C, join_decimals(F.col("row")), "feature")
    return reduce_by_group(valid_rows, models, "layout", settings.dim, paths.reduced)


def _skipped_files(headers: DataFrame, layout_mismatch=False) -> DataFrame:
    reason = F.when(F.isnull("data_line"), "no_data_section").when(
        F.lit(layout_mismatch), "other_layout"
    )
    return headers.select("file_name", reason.alias("reason"), "attributes").dropna(
        subset="reason"
    )

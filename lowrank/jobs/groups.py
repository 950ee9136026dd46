"""Shared helpers for jobs that reduce many files with one model per file or group of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.row_models import pack_model
from lowrank.functions.vectors import spread
from lowrank.linalg.model import FitSettings
from lowrank.operators.group_fitting import fit_by_group
from lowrank.operators.joins import join_lookup, estimate_size_bytes
from lowrank.operators.model_tables import broadcast_models
from lowrank.session import materialize
from lowrank.sources.lines import add_file_row_numbers
from lowrank.sources.tables import write_table


def fit_listed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    settings: FitSettings,
    models_path: str,
    unfitted_path: str,
) -> DataFrame:
    """Fit one model per entry in ``groups`` (``key``, ``n_cols``). Writes models, and unfitted groups with reasons."""
    max_width = groups.agg(F.max("n_cols")).first()[0] or 1
    fit_results = materialize(fit_by_group(rows, [key], settings, max_width=max_width))
    unfitted = groups.join(
        fit_results.select(key, "reason", "converged"), key, "left"
    ).filter(F.isnull("converged"))
    write_table(unfitted.drop("converged").fillna("no_rows", "reason"), unfitted_path)
    return write_table(
        fit_results.dropna(subset="components").drop("reason"), models_path
    )


def reduce_by_group(
    rows: DataFrame, models: DataFrame, key: str, dim: int, path: str
) -> DataFrame:
    """Write and return ``file_name, row_no, c0, ...`` for the rows whose group has a model."""
    packed_models = models.select(key, pack_model("components").alias("model"))
    lookup, row_models = broadcast_models(
        packed_models, "model", estimate_size_bytes(packed_models)
    )
    reduced = row_models.project("features", "model").alias("reduced")
    joined = join_lookup(rows, lookup, [key], together="split_no")
    numbered = add_file_row_numbers(
        joined.select("file_name", "split_no", "line_id", reduced)
    )
    return write_table(
        numbered.select("file_name", "row_no", *spread("reduced", "c", dim)), path
    )

"""Query plans for dimensionality reduction using newly fitted or saved models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.vectors import squared_norm, subtract
from lowrank.jobs import tables
from lowrank.jobs.archive import archive_table, open_archive
from lowrank.jobs.documents import reduce_texts
from lowrank.linalg.model import FitSettings
from lowrank.operators.compression import COMPRESSED_COLUMNS, decompress_rows
from lowrank.operators.fitting import fit, fit_standardized
from lowrank.operators.frames import cells, with_column_evaluated_once
from lowrank.operators.model_tables import ModelSchedule
from lowrank.operators.rows import assemble, complete_rows, with_coordinates
from lowrank.plans.inputs import (
    EMBEDDING_WIDTH,
    OBSERVATION_WIDTH,
    OBSERVATIONS_SQL,
    PROFILE_WIDTH,
    is_complete_sql,
    embedding_rows,
    observation_rows,
)
from lowrank.session import make_unique_path
from lowrank.sources.tables import read_table

LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def reduce_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each embedding to two dimensions."""
    embeddings = embedding_rows(spark, data_dir)
    model = fit(embeddings, FitSettings(dim=2), "embedding", EMBEDDING_WIDTH)
    return with_coordinates(embeddings, model.components, "embedding")


def reduce_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce four line item measures to two dimensions, standardising them first so their units do not matter."""
    width = len(LINEITEM_MEASURES)
    line_items = complete_rows(
        assemble(read_table(spark, data_dir, "lineitem"), LINEITEM_MEASURES), width
    )
    fitted = fit_standardized(line_items, FitSettings(dim=2), width=width)
    return with_coordinates(line_items.drop(*LINEITEM_MEASURES), fitted.projection)


def reduce_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the observations to three dimensions, saving the model and the output table."""
    observations = read_table(spark, data_dir, "observations")
    reduced = tables.reduce_table(
        observations, make_unique_path(spark, "observations"), OBSERVATION_WIDTH
    )
    return reduced.select("obs_id", "site_id", "c0", "c1", "c2")


def reduce_wide_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the labelled wide profiles to two dimensions, using the class code as an additional feature."""
    return tables.reduce_labelled_table(
        read_table(spark, data_dir, "wide_profiles"),
        make_unique_path(spark, "profiles"),
        PROFILE_WIDTH,
        read_table(spark, data_dir, "class_codes"),
        id_column="profile_id",
        settings=FitSettings(dim=2, max_iter=10),
        column="levels",
    )


def reduce_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each document's TF-IDF vector to three dimensions, using a minimum document frequency of 0.1%."""
    return reduce_texts(
        read_table(spark, data_dir, "documents"), make_unique_path(spark, "documents")
    )


def compress_wide_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress the wide profiles with eight axes and a per-cell tolerance of 10, and measure reconstruction error."""
    profiles = read_table(spark, data_dir, "wide_profiles")
    archive_path = make_unique_path(spark, "profiles")
    archive_table(
        profiles, archive_path, PROFILE_WIDTH, n_axes=8, tolerance=10, column="levels"
    )
    compressed, axes = open_archive(spark, archive_path)
    joined = compressed.select("profile_id", *COMPRESSED_COLUMNS).join(
        profiles.select("profile_id", "levels"), "profile_id"
    )
    with_errors = with_column_evaluated_once(
        decompress_rows(joined, axes, "restored"),
        "errors",
        subtract("restored", "levels"),
    )
    metrics = with_errors.select(
        "profile_id",
        F.size("patches").alias("n_patched"),
        F.aggregate("restored", F.lit(0.0), lambda acc, x: acc + x).alias(
            "restored_sum"
        ),
        F.greatest(F.array_max("errors"), -F.array_min("errors")).alias("max_error"),
        squared_norm("errors").alias("sq_error"),
    )
    # _zero_if_negligible references its argument twice, so pass computed columns to avoid repeating the aggregations.
    return metrics.withColumns(
        {name: _zero_if_negligible(F.col(name)) for name in ("max_error", "sq_error")}
    )


def _zero_if_negligible(error: Column) -> Column:
    return F.when(error < 1e-6, 0.0).otherwise(error)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each observation by the components of its site's model as of the measurement time."""
    schedule = ModelSchedule.of_components(
        read_table(spark, data_dir, "site_models"), OBSERVATION_WIDTH
    )
    return _explode_components(
        schedule.project(observation_rows(spark, data_dir)), "reduced"
    )


PROJECT_SQL = f"""
WITH {OBSERVATIONS_SQL}, usable AS (
    SELECT * FROM site_models
    WHERE len(components) = {OBSERVATION_WIDTH} AND len(components[1]) > 0
      AND len(list_filter(components, lambda line: {is_complete_sql("line", "len(components[1])")})) = len(components)
), in_force AS (
    SELECT obs_id, model_id, features, components
    FROM matrix JOIN usable USING (site_id) WHERE valid_from <= measured_at
    QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY valid_from DESC, model_id DESC) = 1
)
SELECT obs_id, (k - 1)::INT AS component, model_id,
       list_dot_product(features, list_transform(components, lambda line: line[k])) AS value
FROM (SELECT *, generate_subscripts(components[1], 1) AS k FROM in_force)"""


def latent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's latent posterior mean using its site's model as of the measurement time."""
    schedule = ModelSchedule.of_whole_models(
        read_table(spark, data_dir, "site_models"), OBSERVATION_WIDTH
    )
    return _explode_components(
        schedule.score(observation_rows(spark, data_dir)), "latent"
    )


def _explode_components(scored: DataFrame, column: str) -> DataFrame:
    entries = cells(scored, column, "obs_id", "model_id", index="component")
    return entries.select("obs_id", "component", "model_id", "value")

"""Query plans that compare observations across classes, sites and months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowrank.functions.vectors import spread
from lowrank.jobs import tables
from lowrank.operators import comparison
from lowrank.operators.frames import cells
from lowrank.plans.inputs import (
    OBSERVATION_AXES,
    OBSERVATION_WIDTH,
    encoded_observation_rows,
    observation_axes,
    observation_rows,
)
from lowrank.session import make_unique_path
from lowrank.sources.tables import read_table


def class_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid and dispersion of each known class in the reduced space."""
    centroids = comparison.class_centroids(
        encoded_observation_rows(spark, data_dir), OBSERVATION_WIDTH, OBSERVATION_AXES
    )
    return (
        read_table(spark, data_dir, "class_codes")
        .join(centroids, "code", "left")
        .fillna({"n_rows": 0})
    )


def score_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all rows into a grid over the first two principal axes, for a scatter plot coloured by class."""
    observations = encoded_observation_rows(spark, data_dir)
    return comparison.density_grid(
        observations, observation_axes(observations), cell_size=0.5
    )


def site_subspace_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the similarity of each site's subspace to the global one. Low values suggest instrument anomalies."""
    observations = observation_rows(spark, data_dir)
    agreement = comparison.subspace_agreement(
        observations, "site_id", OBSERVATION_WIDTH, OBSERVATION_AXES
    )
    return (
        read_table(spark, data_dir, "sites")
        .join(agreement, "site_id", "left")
        .fillna({"n_rows": 0})
    )


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each month's drift from the previous month's model to detect when a refit is needed."""
    return comparison.monthly_drift(
        observation_rows(spark, data_dir), "measured_at", OBSERVATION_AXES
    )


def align_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate each stored site model onto the global principal axes and report the alignment residual."""
    axes = observation_axes(observation_rows(spark, data_dir))
    aligned = tables.align_models(
        read_table(spark, data_dir, "site_models"),
        axes,
        make_unique_path(spark, "site_models"),
    )
    loadings = cells(
        aligned.withColumn("dim", F.size("rotation")),
        "aligned",
        "model_id",
        "site_id",
        "dim",
        "residual",
    )
    return loadings.select(
        "model_id",
        "feature",
        "site_id",
        *spread("value", "a", OBSERVATION_AXES),
        "dim",
        "residual",
    )

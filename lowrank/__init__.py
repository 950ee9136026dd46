"""Probabilistic principal component analysis of large dense, sparse and streaming matrices on Spark.

This module re-exports the most commonly used names. See the README for the rest of the API.
"""

from lowrank.errors import LowRankError
from lowrank.linalg.axes import Axes, principal_axes
from lowrank.linalg.model import FitSettings, Model
from lowrank.operators.fitting import fit, fit_standardized
from lowrank.operators.group_fitting import fit_by_group
from lowrank.operators.matrix import moments_of
from lowrank.operators.rows import (
    assemble,
    axis_scores,
    complete_rows,
    latent_scores,
    project,
)
from lowrank.sources.records import load_model, save_model

__version__ = "0.1.0"

__all__ = [
    "Axes",
    "FitSettings",
    "LowRankError",
    "Model",
    "assemble",
    "axis_scores",
    "complete_rows",
    "fit",
    "fit_by_group",
    "fit_standardized",
    "latent_scores",
    "load_model",
    "moments_of",
    "principal_axes",
    "project",
    "save_model",
]

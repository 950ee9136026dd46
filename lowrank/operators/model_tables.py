"""Point-in-time scoring against a table of saved models, matching rows by key and timestamp.

A model table has a key column plus ``model_id``, ``valid_from``, ``means``, ``components`` (one
inner array per feature) and ``noise_variance``. Models may differ in latent dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowrank.functions.row_models import RowModels, pack_model
from lowrank.functions.vectors import is_complete, is_complete_matrix, is_finite
from lowrank.operators.joins import fits_broadcast, join_lookup
from lowrank.operators.ranking import latest_per_key
from lowrank.operators.rows import expand_struct

# Maximum models per key for a join on the key alone. Above this, the join is also bucketed by time.
MAX_SCANNED_MODELS = 64


def filter_valid_models(models: DataFrame, width: int) -> DataFrame:
    """Return models with complete components and means, and a positive finite noise variance."""
    has_valid_noise = is_finite("noise_variance") & (F.col("noise_variance") > 0)
    return models.filter(
        is_complete_matrix("components", width)
        & is_complete("means", width)
        & has_valid_noise
    )


def current_models(models: DataFrame, width: int, key: str = "site_id") -> DataFrame:
    """Return the latest valid model per key by ``valid_from``, breaking ties by highest ``model_id``."""
    return latest_per_key(
        filter_valid_models(models, width), [key], ["valid_from", "model_id"]
    )


def broadcast_models(
    df: DataFrame, column: str, n_bytes: int
) -> tuple[DataFrame, RowModels]:
    """Broadcast the packed models if they are small enough, replacing ``column`` with their hash keys."""
    if not fits_broadcast(n_bytes):
        return df, RowModels()
    models_by_hash = dict(df.select(F.xxhash64(column), column).collect())
    return df.withColumn(column, F.xxhash64(column)), RowModels(
        df.sparkSession.sparkContext.broadcast(models_by_hash)
    )


class ModelSchedule:
    """Point-in-time lookup of packed models by key.

    A model is effective from its ``valid_from`` until the next model's, with ties broken by highest
    ``model_id``. Validity intervals do not overlap, so each row joins to at most one model. The input
    rows are never sorted or grouped by key.
    """

    def __init__(self, models: DataFrame, key: str, *param_columns: str):
        packed_df = models.select(
            key, "model_id", "valid_from", pack_model(*param_columns).alias("_model")
        )
        stats_df = packed_df.groupBy(key).agg(
            F.count("*").alias("n"), F.sum(F.octet_length("_model")).alias("bytes")
        )
        self._longest, self._bytes = (
            stats_df.agg(F.max("n"), F.sum("bytes")).fillna(0).collect()[0]
        )
        packed_df, self._models = broadcast_models(packed_df, "_model", self._bytes)
        next_valid_from = F.lead("valid_from").over(
            Window.partitionBy(key).orderBy("valid_from", "model_id")
        )
        self._intervals = packed_df.withColumn("_until", next_valid_from).filter(
            "NOT valid_from <=> _until"
        )
        self._key = key

    @classmethod
    def of_components(
        cls, models: DataFrame, width: int, key: str = "site_id"
    ) -> ModelSchedule:
        """Build a schedule for ``project`` from models with complete components, ignoring means and noise."""
        return cls(
            models.filter(is_complete_matrix("components", width)), key, "components"
        )

    @classmethod
    def of_whole_models(
        cls, models: DataFrame, width: int, key: str = "site_id"
    ) -> ModelSchedule:
        """Build a schedule for ``score`` from models with valid components, means and noise variance."""
        return cls(
            filter_valid_models(models, width),
            key,
            "components",
            "means",
            "noise_variance",
        )

    def project(self, rows: DataFrame, at: str = "measured_at") -> DataFrame:
        """Add ``model_id`` and ``reduced``, the uncentred ``features`` multiplied by that model's components.

        Both this method and ``score`` drop rows with no effective model at their ``at`` timestamp.
        """
        reduced = self._models.project("features", "_model").alias("reduced")
        return self._join(rows, at).select(*rows.columns, "model_id", reduced)

    def score(self, rows: DataFrame, at: str = "measured_at") -> DataFrame:
        """Add ``model_id``, the ``latent`` scores and the squared reconstruction ``error``."""
        scored_df = expand_struct(
            self._join(rows, at), self._models.score("features", "_model")
        )
        return scored_df.select(*rows.columns, "model_id", "latent", "error")

    def _join(self, rows: DataFrame, at: str) -> DataFrame:
        if self._longest <= MAX_SCANNED_MODELS:
            joined = join_lookup(
                rows, self._intervals, [self._key], lookup_bytes=self._bytes
            )
        else:
            joined = self._join_by_period(rows, F.col(at))
        return joined.filter(
            (F.col("valid_from") <= F.col(at))
            & (F.isnull("_until") | (F.col(at) < F.col("_until")))
        )

    def _join_by_period(self, rows: DataFrame, at: Column) -> DataFrame:
        """Join on key and time bucket, using as many equal-width buckets as the key has models.

        Each validity interval is replicated to every bucket it overlaps, which at most doubles the model table.
        """
        key, bounds = self._key, F.col("_calendar")
        bounds_df = self._intervals.groupBy(key).agg(
            F.expr(
                "struct(min(valid_from) AS first, max(valid_from) AS last, count(*) AS periods) AS _calendar"
            )
        )

        def time_bucket(timestamp: Column) -> Column:
            elapsed = F.timestamp_diff(
                "SECOND", bounds.first, F.least(timestamp, bounds.last)
            )
            return F.floor(
                elapsed
                / (F.timestamp_diff("SECOND", bounds.first, bounds.last) + 1)
                * bounds.periods
            )

        buckets = F.explode(
            F.sequence(time_bucket(F.col("valid_from")), time_bucket(F.col("_until")))
        )
        bucketed_models = (
            self._intervals.join(bounds_df, key)
            .withColumn("_period", buckets)
            .drop("_calendar")
        )
        bucketed_rows = (
            join_lookup(rows, bounds_df, [key])
            .withColumn("_period", time_bucket(at))
            .drop("_calendar")
        )
        return join_lookup(
            bucketed_rows,
            bucketed_models,
            [key, "_period"],
            lookup_bytes=2 * self._bytes,
        )

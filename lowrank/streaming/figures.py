"""Running aggregates per key, upserted into a persisted table on every micro-batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lowrank.functions.kernels import Batches, map_batches, to_numpy
from lowrank.linalg.axes import VARIANCE_FLOOR
from lowrank.operators.model_tables import ModelSchedule
from lowrank.operators.rows import complete_rows
from lowrank.operators.statistics import filter_valid_batches
from lowrank.sources.snapshots import MergedTable


class _RunningTotals:
    """A table of running sums and maxima, versioned by the ID of the last committed micro-batch.

    The table is the only copy of the totals, so late rows can update any key without duplicating
    the totals in a state store. Each batch upserts only the keys it affects.
    """

    schema: str
    keys: tuple[str, ...]
    maxima: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, output_dir: str):
        self._folder = output_dir
        self._table = MergedTable(spark, f"{output_dir}/totals", self._added_up)

    def _writer(
        self, stream_df: DataFrame, compute_updates: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._table.version >= batch_id:
                # Already applied, but upstream operators only commit their state if the batch is executed.
                batch_df.write.format("noop").mode("append").save()
                return
            self._table.upsert(compute_updates(batch_df), batch_id)

        return stream_df.writeStream.foreachBatch(upsert_batch).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )

    def _added_up(self, df: DataFrame) -> DataFrame:
        metric_columns = [name for name in df.columns if name not in self.keys]
        agg_exprs = (
            (F.max if name in self.maxima else F.sum)(name).alias(name)
            for name in metric_columns
        )
        return df.groupBy(*self.keys).agg(*agg_exprs)

    def _totals(self) -> DataFrame:
        return self._table.read(self.schema)


def _deduplicate_by_key(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its key.
    Deduplicating each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(batches: Batches) -> Batches:
        return (
            batch.take(np.unique(to_numpy(batch[key]), return_index=True)[1])
            for batch in batches
        )

    return map_batches(stream_df, deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


class SiteMoments(_RunningTotals):
    """Column means and variances per site, from a stream of batch sums that may contain duplicates.

    Duplicates can arrive arbitrarily late, so the state store retains every ``batch_id``, but no other data.
    """

    schema = "site_id bigint, feature int, n_batches bigint, n_rows bigint, total double, squares double"
    keys = ("site_id", "feature")

    def writer(self, batch_sums_df: DataFrame, width: int) -> DataStreamWriter:
        """Build the stream writer, skipping invalid batches and those with a null ``site_id``."""

        def compute_updates(batch_df: DataFrame) -> DataFrame:
            exploded_df = batch_df.select(
                "site_id",
                "n_rows",
                "diagonal",
                F.posexplode("totals").alias("feature", "total"),
            )
            return exploded_df.selectExpr(
                *self.keys,
                "1L AS n_batches",
                "n_rows",
                "total",
                "diagonal[feature] AS squares",
            )

        diagonal = F.transform("products", lambda row, index: row[index]).alias(
            "diagonal"
        )
        valid_df = filter_valid_batches(batch_sums_df.dropna(subset="site_id"), width)
        selected_df = valid_df.select(
            "batch_id", "site_id", "n_rows", "totals", diagonal
        )
        return self._writer(
            _deduplicate_by_key(selected_df, "batch_id"), compute_updates
        )

    def current(self) -> DataFrame:
        """Return the current ``n_batches``, ``n_rows``, ``mean`` and ``variance`` per site and feature."""
        mean = F.col("total") / F.col("n_rows")
        variance = F.col("squares") / F.col("n_rows") - mean * mean
        variance = F.when(variance < VARIANCE_FLOOR, 0.0).otherwise(variance)
        return self._totals().select(
            *self.keys,
            "n_batches",
            "n_rows",
            mean.alias("mean"),
            variance.alias("variance"),
        )


class DailyResiduals(_RunningTotals):
    """Residual errors of incoming observations under the saved models, per site and measurement date."""

    schema = "site_id bigint, day date, n_rows bigint, n_late bigint, total_error double, max_error double"
    keys = ("site_id", "day")
    maxima = ("max_error",)

    def writer(
        self,
        observations_df: DataFrame,
        models_df: DataFrame,
        width: int,
        late_hours: int = 24,
    ) -> DataStreamWriter:
        """Build the stream writer. Rows received more than ``late_hours`` after measurement count as late.

        ``models_df`` is assumed to be static while the query runs. Restart the query to pick up new models.
        """
        schedule = ModelSchedule.of_whole_models(models_df, width)

        def compute_updates(batch_df: DataFrame) -> DataFrame:
            return schedule.score(batch_df).selectExpr(
                "site_id",
                "date(measured_at) AS day",
                "1L AS n_rows",
                f"if(received_at > measured_at + INTERVAL {late_hours:d} HOURS, 1L, 0L) AS n_late",
                "error AS total_error",
                "error AS max_error",
            )

        selected_df = complete_rows(observations_df, width).select(
            "site_id", "measured_at", "received_at", "features"
        )
        return self._writer(selected_df, compute_updates)

    def current(self) -> DataFrame:
        """Return the current ``n_rows``, ``n_late``, ``mean_error`` and ``max_error`` per site and day."""
        return self._totals().selectExpr(
            *self.keys,
            "n_rows",
            "n_late",
            "total_error / n_rows AS mean_error",
            "max_error",
        )

"""Synthetic data sampled from each group's fitted model, for sharing in place of the real data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.errors import DimensionError
from lowrank.functions.kernels import Batches, map_batches, to_arrow
from lowrank.linalg.axes import VARIANCE_FLOOR, all_axes
from lowrank.linalg.moments import Moments
from lowrank.operators.grouped import grouped_moments, keyed_schema, read_moments
from lowrank.session import get_shuffle_partitions

# Maximum number of samples per RNG stream. Changing this changes the generated values.
DRAWS_PER_CHUNK = 50_000


def simulate_groups(
    df: DataFrame, key: str, dim: int = 3, column: str = "features", seed: int = 42
) -> DataFrame:
    """Sample one row (``draw_no``, ``column``) per input row from the maximum-likelihood model of its ``key``.

    Groups whose model has no noise variance are skipped, since their samples could leak the source
    rows. Large groups are sampled in chunks across tasks. Each chunk seeds its own RNG, so reruns
    and task retries produce the same values.
    """

    def generate_samples(batches: Batches) -> Batches:
        for batch in batches:
            chunks = zip(
                read_moments(batch),
                batch["stream"].to_pylist(),
                batch["first"].to_pylist(),
            )
            for index, (moments, key_hash, offset) in enumerate(chunks):
                if (cov_sqrt := _covariance_sqrt(moments, dim)) is not None:
                    sample_ids = np.arange(
                        offset, min(offset + DRAWS_PER_CHUNK, moments.n_rows)
                    )
                    rng = np.random.default_rng([seed, key_hash % 2**64, offset])
                    samples = (
                        moments.mean
                        + rng.normal(size=(len(sample_ids), len(cov_sqrt))) @ cov_sqrt
                    )
                    keys = batch[key].take(np.full(len(sample_ids), index))
                    yield pa.record_batch(
                        {key: keys, "draw_no": sample_ids, column: to_arrow(samples)}
                    )

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("n_rows") - 1, F.lit(DRAWS_PER_CHUNK))
    )
    chunks_df = (
        grouped_moments(df, [key], column)
        .withColumn("first", offsets)
        .withColumn("stream", F.xxhash64(key))
    )
    shuffled_df = chunks_df.repartition(
        get_shuffle_partitions(df.sparkSession), "stream", "first"
    )
    return map_batches(
        shuffled_df,
        generate_samples,
        keyed_schema(df, [key], f"draw_no bigint, `{column}` array<double>"),
    )


def _covariance_sqrt(moments: Moments, dim: int) -> np.ndarray | None:
    """Return the model covariance's symmetric square root, which is stable under rounding, unlike its eigenvectors."""
    if not 1 <= dim < moments.width:
        raise DimensionError(
            f"dim must lie between 1 and {moments.width - 1}, not {dim}"
        )
    if not np.isfinite(moments.scatter).all():
        return None
    axes = all_axes(moments)
    top_axes = axes.first(dim)
    noise_variance = axes.variances[dim:].mean()
    if noise_variance <= VARIANCE_FLOOR:
        return None
    excess_stddev = np.sqrt(top_axes.variances) - np.sqrt(noise_variance)
    return top_axes.vectors * excess_stddev @ top_axes.vectors.T + np.sqrt(
        noise_variance
    ) * np.eye(moments.width)

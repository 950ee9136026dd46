"""K-means clustering of embeddings using Lloyd's algorithm and Orchard's nearest-neighbour search.

Vectors are first quantized to an integer grid. Sums and distances are then exact, so results are
bit-for-bit reproducible regardless of partitioning, hardware or task retries.
Vectors are never shuffled: each iteration sends the centroids to the tasks and merges their partial sums.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import (
    Batches,
    map_batches,
    apply_batched,
    to_arrow,
    to_numpy,
)
from lowrank.llm.arrays import run_starts
from lowrank.llm.frames import pack_passthrough_columns, stored
from lowrank.llm.orchard import ExactSearch, NearestCentroids, to_python_ints
from lowrank.operators.aggregate import tree_aggregate
from lowrank.operators.frames import index_range
from lowrank.operators.rows import complete_rows

# Every task receives the neighbour lists of all centroids, which take 160 MiB at this limit.
MAX_CLUSTERS = 4096

# Target vector components per block, and a row limit because each vector needs a visited flag per centroid.
BLOCK_CELLS = 1 << 20
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Grid:
    """Quantizes vectors of ``width`` finite components, mapping each x to the integer ``floor(scale * x)``."""

    width: int
    scale: float = 256

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize ``vectors`` to the narrowest integer type that fits, falling back to doubles beyond 32 bits."""
        points = np.floor(vectors.astype(np.float64) * self.scale)
        max_abs = int(np.abs(points).max(initial=0))
        return (
            points.astype(np.min_scalar_type(-max_abs - 1))
            if max_abs < 2**31
            else points
        )

    def blocks(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        block_size = min(BLOCK_CELLS // self.width + 1, BLOCK_ROWS)
        return (
            self.points(vectors[start : start + block_size])
            for start in range(0, len(vectors), block_size)
        )


@dataclass(frozen=True)
class Centroids:
    """Centroids quantized to ``grid``. Row i of ``points`` is the centroid of cluster i, as Python integers."""

    grid: Grid
    points: np.ndarray


def fit_centroids(
    vectors: DataFrame, grid: Grid, n_clusters: int, *, steps: int = 20, seed: int = 0
) -> Centroids:
    """Fit k-means to the rows of ``vectors`` (``vec_id``, ``embedding``) that have ``grid.width`` finite components.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order; ties are broken by embedding, and null IDs sort last. Each iteration sets a centroid to the
    floor of its cluster's mean, or leaves it unchanged if the cluster is empty. Fitting stops early only
    on exact convergence. Rows are not deduplicated. With fewer vectors than ``n_clusters`` there is one
    centroid per vector, so empty input yields no centroids.

    The quantized vectors are checkpointed in packed blocks, usually at one or two bytes per component.
    """
    if not 1 <= n_clusters <= MAX_CLUSTERS:
        raise ValueError(f"the number of clusters must be between 1 and {MAX_CLUSTERS}")
    valid_rows = complete_rows(
        vectors.select("vec_id", "embedding"), grid.width, "embedding"
    )
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        valid_rows.orderBy(sample_key.asc_nulls_last(), "embedding")
        .limit(n_clusters)
        .collect()
    )
    centroids = to_python_ints(
        grid.points(
            np.reshape([row.embedding for row in initial_rows], (-1, grid.width))
        )
    )
    if initial_rows and steps:
        blocks = _pack_points(valid_rows, grid)
        for _ in range(steps):
            previous = centroids
            centroids = _update_centroids(blocks, centroids)
            if np.array_equal(previous, centroids):
                break
    return Centroids(grid, centroids)


def _pack_points(valid_rows: DataFrame, grid: Grid) -> DataFrame:
    def pack_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for points in grid.blocks(to_numpy(batch["embedding"])):
                yield pa.record_batch({"points": [pickle.dumps(points, protocol=5)]})

    return stored(
        map_batches(valid_rows.select("embedding"), pack_blocks, "points binary")
    )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one Lloyd iteration. Sums that could overflow 64 bits are promoted to Python integers."""
    search = ExactSearch(centroids)

    def compute_partial_totals(batches: Batches) -> Iterator[np.ndarray]:
        for points in (
            pickle.loads(blob.as_buffer())
            for batch in batches
            for blob in batch["points"]
        ):
            clusters = search.nearest(points).cluster
            order = np.argsort(clusters)
            starts = np.flatnonzero(run_starts(clusters[order]))
            augmented = np.column_stack([points[order], np.ones(len(points), np.int64)])
            augmented = (
                to_python_ints(augmented)
                if augmented.dtype == np.float64
                else augmented
            )
            totals = np.zeros(
                (len(search.centroids), augmented.shape[1]), augmented.dtype
            )
            totals[clusters[order[starts]]] = np.add.reduceat(augmented, starts)
            yield totals

    def merge_totals(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        may_overflow = max(np.abs(left).max(), np.abs(right).max()) >= 1 << 62
        return left.astype(object) + right if may_overflow else left + right

    totals = to_python_ints(
        tree_aggregate(blocks, compute_partial_totals, merge_totals, centroids.nbytes)
    )
    sums, counts = totals[:, :-1], totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids)


def assign_clusters(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the nearest ``cluster``, the squared ``distance`` to it in grid units, and the search cost ``n_measured``.

    Ties go to the lowest cluster ID. A distance that overflows ``bigint`` is null, but the assignment is
    still exact. Rows are dropped if their ``embedding`` is null, has the wrong width, or contains a null
    or non-finite component. All rows are dropped if there are no centroids. Row IDs are not used, other
    columns are preserved, and no shuffle is needed.
    """
    grid = centroids.grid
    valid_rows = complete_rows(vectors, grid.width, "embedding").filter(
        F.lit(len(centroids.points) > 0)
    )
    search = ExactSearch(centroids.points) if len(centroids.points) else None

    def assign_batch(batch: np.ndarray) -> dict[str, np.ndarray]:
        results = map(search.nearest, grid.blocks(batch))
        return dict(zip(NearestCentroids._fields, map(np.concatenate, zip(*results))))

    nearest = apply_batched(
        assign_batch, "cluster int, distance bigint, n_measured int", "embedding"
    )
    assigned = valid_rows.select(
        pack_passthrough_columns(valid_rows, *NearestCentroids._fields),
        nearest.alias("nearest"),
    )
    return assigned.select("carried.*", "nearest.*").withColumn(
        "distance", F.nullif("distance", F.lit(-1))
    )


def describe_clusters(assigned: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``centroid`` (in original units), ``n_vectors`` and ``inertia`` per ``cluster``, including empty ones.

    Inertia is the sum of the squared distances, or null if it overflows ``bigint``.
    """
    centres = centroids.points.astype(np.float64) / centroids.grid.scale
    centroid_table = pa.table(
        {"cluster": index_range(len(centres)), "centroid": to_arrow(centres)}
    )
    stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), exact_sum("distance").alias("inertia")
    )
    summary = assigned.sparkSession.createDataFrame(centroid_table).join(
        stats, "cluster", "left"
    )
    return summary.withColumn(
        "inertia", F.nvl2("n_vectors", "inertia", F.lit(0))
    ).fillna(0, "n_vectors")


def exact_sum(column: str) -> Column:
    """Sum an integer column, returning null if any value is null or the sum overflows ``bigint``."""
    return F.when(
        F.count(column) == F.count("*"),
        F.sum(F.col(column).cast("decimal(28, 0)")).try_cast("bigint"),
    )

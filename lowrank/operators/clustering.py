"""k-means on all rows of a table, initialized with k-means‖ (Bahmani et al., 2012).

A few passes sample candidate centres, weighting each row by its squared distance to the current candidates,
so that even a small, isolated group of rows gets one. Restarts run on the candidates' micro-clusters, which
summarise all rows, and the best restarts are then refined and compared in shared passes over the full data.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.errors import TooFewRowsError
from lowrank.functions.kernels import apply_batched
from lowrank.linalg.axes import squared_norms
from lowrank.operators.matrix import (
    BLOCK_CELLS,
    DenseBlock,
    RowMatrix,
    dense_matrix,
    vector_width,
)
from lowrank.operators.sampling import uniform_draw

log = logging.getLogger(__name__)

# Number of sampling passes, candidates per cluster in each pass, and restarts refined on the full data.
SEEDING_PASSES = 5
CANDIDATES_PER_CLUSTER = 10
NUM_FINALISTS = 4

RowTransform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Clusters:
    """Rows are assigned to the nearest of the ``anchors``. ``cost`` is their sum of squared distances to the ``centres``."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    cost: float
    converged: bool = False

    def assign(self, df: DataFrame, column: str = "scores") -> DataFrame:
        """Add a ``cluster`` column with each row's cluster label."""
        anchors = self.anchors
        return df.withColumn(
            "cluster",
            apply_batched(lambda rows: np.int32(nearest(rows, anchors)), "int", column),
        )


@dataclass(frozen=True)
class MicroClusters:
    """A summary of the full data for k-means: the means and sizes of many small clusters."""

    means: np.ndarray
    sizes: np.ndarray

    def best_centres(self, k: int, restarts: int, seed: int) -> list[np.ndarray]:
        """Return each restart's final centres, lowest cost first. Too few micro-clusters give fewer than ``k`` centres."""
        rng, results = np.random.default_rng(seed), []
        for _ in range(restarts):
            centres = self._spread_centres(k, rng)
            for _ in range(30):
                centres = _means(
                    *_totals(
                        self.means,
                        self.sizes,
                        nearest(self.means, centres),
                        len(centres),
                    ),
                    centres,
                )
            results.append(centres)
        return sorted(
            results, key=lambda centres: self.sizes @ _sq_distances(self.means, centres)
        )

    def _spread_centres(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centres with greedy k-means++."""
        points, weights = self.means, self.sizes
        selected = [rng.choice(len(points), p=weights / weights.sum())]
        distances = squared_norms(points - points[selected[0]])
        while len(selected) < k and distances.any():
            candidates = rng.choice(
                len(points), size=5, p=weights * distances / (weights @ distances)
            )
            candidate_distances = np.stack(
                [
                    np.minimum(distances, squared_norms(points - points[index]))
                    for index in candidates
                ]
            )
            best = (candidate_distances @ weights).argmin()
            selected.append(candidates[best])
            distances = candidate_distances[best]
        return points[selected]


def cluster_scores(
    scores_df: DataFrame,
    id_column: str,
    k: int,
    column: str = "scores",
    restarts: int = 16,
    max_reassigned_fraction: float = 0.01,
    max_iter: int = 100,
    seed: int = 42,
) -> Clusters:
    """Run k-means on a materialized table until an iteration reassigns at most ``max_reassigned_fraction`` of the rows.

    If ``max_iter`` is reached first, logs a warning and leaves ``converged`` false.
    """
    width = vector_width(scores_df, column)
    anchor_sets = build_micro_clusters(
        scores_df, id_column, column, width, k, seed
    ).best_centres(k, restarts, seed)[:NUM_FINALISTS]
    matrix = dense_matrix(scores_df, column, width)
    prev_anchor_sets = [None] * len(anchor_sets)
    for iteration in range(1, max_iter + 1):
        results = _lloyd_pass(matrix, anchor_sets, prev_anchor_sets)
        best, n_reassigned = min(results, key=lambda result: result[0].cost)
        log.info("pass %d: cost %r, %d rows moved", iteration, best.cost, n_reassigned)
        if n_reassigned <= max_reassigned_fraction * best.sizes.sum():
            return replace(best, converged=True)
        prev_anchor_sets = anchor_sets
        anchor_sets = [clusters.centres for clusters, _ in results]
    log.warning(
        "k-means has not settled after %d passes: the last moved %d rows",
        max_iter,
        n_reassigned,
    )
    return best


def build_micro_clusters(
    df: DataFrame,
    id_column: str,
    column: str,
    width: int,
    k: int,
    seed: int,
    transform: RowTransform = np.asarray,
) -> MicroClusters:
    """Apply ``transform`` to the rows and group them around candidate centres sampled from the full data."""
    candidates = None
    for iteration in range(SEEDING_PASSES):
        draw = uniform_draw(id_column, seed + iteration)
        draws_df = df.select(
            F.array_append(F.col(column).cast("array<double>"), draw).alias("features")
        )
        sampled = _sample_candidates(
            dense_matrix(draws_df, width=width + 1),
            transform,
            candidates,
            CANDIDATES_PER_CLUSTER * k,
        )
        candidates = np.unique(
            sampled if candidates is None else np.vstack([candidates, sampled]), axis=0
        )

    def aggregate_block(block: DenseBlock) -> np.ndarray:
        points = transform(block.rows)
        return np.column_stack(
            _totals(
                points,
                np.ones(len(points)),
                nearest(points, candidates),
                len(candidates),
            )
        )

    totals = dense_matrix(df, column, width).fold(
        aggregate_block, np.add, 2 * candidates.nbytes
    )
    totals = totals[totals[:, 0] > 0]
    return MicroClusters(totals[:, 1:] / totals[:, :1], totals[:, 0])


def _sample_candidates(
    matrix: RowMatrix,
    transform: RowTransform,
    candidates: np.ndarray | None,
    n_samples: int,
) -> np.ndarray:
    """Draw a weighted reservoir sample in one pass, keeping the rows with the smallest Exp(weight) random keys."""

    def keep_smallest_keys(*samples: np.ndarray) -> np.ndarray:
        rows = np.vstack(samples)
        return rows[np.argsort(rows[:, 0])[:n_samples]]

    def sample_block(block: DenseBlock) -> np.ndarray:
        points = transform(block.rows[:, :-1])
        exp_draws = -np.log1p(-block.rows[:, -1])
        weights = (
            np.ones(len(points))
            if candidates is None
            else _sq_distances(points, candidates)
        )
        return keep_smallest_keys(
            np.column_stack(
                [exp_draws[weights > 0] / weights[weights > 0], points[weights > 0]]
            )
        )

    reservoir = matrix.fold(
        sample_block, keep_smallest_keys, 8 * n_samples * matrix.width
    )
    if reservoir is None:
        raise TooFewRowsError("the matrix has no rows")
    return reservoir[:, 1:]


def _lloyd_pass(
    matrix: RowMatrix, anchor_sets: list[np.ndarray], prev_anchor_sets: list
) -> list[tuple[Clusters, int]]:
    """Run one Lloyd iteration for each set of anchors, returning its clusters and the number of reassigned rows."""

    def aggregate_rows(
        rows: np.ndarray, anchors: np.ndarray, prev_anchors: np.ndarray | None
    ) -> np.ndarray:
        labels = nearest(rows, anchors)
        reassigned = (
            np.ones(len(rows))
            if prev_anchors is None
            else labels != nearest(rows, prev_anchors)
        )
        terms = np.column_stack(
            [reassigned, squared_norms(rows - anchors[labels]), rows]
        )
        return np.column_stack(_totals(terms, np.ones(len(rows)), labels, len(anchors)))

    def build_clusters(anchors: np.ndarray, totals: np.ndarray) -> tuple[Clusters, int]:
        sizes, n_reassigned, sq_distances = totals.T[:3]
        centres = _means(sizes, totals[:, 3:], anchors)
        cost = float(sq_distances.sum() - sizes @ squared_norms(centres - anchors))
        return Clusters(anchors, centres, sizes.astype(np.int64), cost), int(
            n_reassigned.sum()
        )

    all_totals = matrix.fold(
        lambda block: [
            aggregate_rows(block.rows, *pair)
            for pair in zip(anchor_sets, prev_anchor_sets)
        ],
        lambda left, right: list(map(np.add, left, right)),
        state_bytes=4 * sum(anchors.nbytes for anchors in anchor_sets),
    )
    return list(map(build_clusters, anchor_sets, all_totals))


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre."""
    half_sq_norms = squared_norms(centres) / 2
    chunks = np.array_split(rows, len(rows) * len(centres) // BLOCK_CELLS + 1)
    return np.concatenate(
        [(chunk @ centres.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _sq_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_norms(rows - centres[nearest(rows, centres)])


def _totals(
    rows: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sums = [np.bincount(labels, weights * column, k) for column in rows.T]
    return np.bincount(labels, weights, k), np.stack(sums, axis=1)


def _means(sizes: np.ndarray, sums: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.divide(
        sums, sizes[:, None], out=fallback.copy(), where=sizes[:, None] > 0
    )

"""Test centroid clustering against a plain Python reference implementation. All vectors are synthetic."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from lowrank.llm import centroids, queries
from lowrank.llm.centroids import (
    Grid,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from lowrank.llm.orchard import ExactSearch, NeighbourLists
from lowrank.operators import aggregate
from tests.llm.samples import sort_rows, embeddings, with_columns
from tests.support import assert_same_rows, get_executed_plan, run_sql

GRID = Grid(width=4, scale=8)
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 3,
    [1.0] * 5,
    [None, 1.0, 1.0, 1.0],
    [math.nan] * 4,
    [1.0, 1.0, 1.0, -math.inf],
]
OUTLIER_VECTORS = [
    [3.4e38, 1.0, 0.0, 0.0],
    [3.4e38, -1.0, 0.5, 0.0],
    [0.0, 0.2, 3e8, 0.0],
    [-1e17, 0.0, 0.0, 1.0],
]


def null_on_overflow(number):
    return number if number < 2**63 else None


def nearest(point, centres):
    distance, cluster = min(
        (sum((a - b) ** 2 for a, b in zip(point, centre)), i)
        for i, centre in enumerate(centres)
    )
    return cluster, distance


def reference_kmeans(rows, n_clusters, steps, seed):
    """Return the centroids and an (id, cluster, squared distance) tuple for each valid row."""
    valid_rows = [
        (id, v)
        for id, v in rows
        if len(v or ()) == 4 and all(x is not None and math.isfinite(x) for x in v)
    ]
    valid_rows.sort(
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest(),
            row[1],
        )
    )
    points = [
        [math.floor(8 * float(np.float32(x))) for x in vector]
        for _, vector in valid_rows
    ]
    centres = points[:n_clusters]
    for _ in range(steps):
        clusters = [nearest(point, centres)[0] for point in points]
        groups = [
            [point for point, cluster in zip(points, clusters) if cluster == i]
            for i in range(len(centres))
        ]
        centres = [
            [sum(xs) // len(group) for xs in zip(*group)] or centre
            for group, centre in zip(groups, centres)
        ]
    return centres, [
        (id, *nearest(point, centres)) for (id, _), point in zip(valid_rows, points)
    ]


def small_points(max_points):
    return arrays(
        np.int64,
        st.tuples(st.integers(1, max_points), st.just(2)),
        elements=st.integers(-4, 4),
    )


@settings(deadline=None, max_examples=300)
@given(small_points(12), small_points(30), st.integers(0, 11))
def test_search_is_exact_from_any_start_with_ties(centres, points, start):
    result = NeighbourLists(centres).search(
        points, np.full(len(points), start % len(centres))
    )
    assert list(zip(result.cluster, result.distance)) == [
        nearest(point, centres) for point in points
    ]
    assert (result.n_measured <= len(centres)).all()


def test_search_prunes_only_centroids_beyond_twice_the_distance():
    result = NeighbourLists(np.array([[4], [0], [-5], [9]])).search(
        np.array([[2]]), np.array([1])
    )
    assert [int(column[0]) for column in result] == [0, 4, 2]


def test_clustered_vectors_need_few_distance_computations():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (300, 6))
    points = centres[rng.integers(0, 300, 5000)] + rng.integers(-30, 30, (5000, 6))
    result = ExactSearch(centres).nearest(points)
    assert (
        result.cluster == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    ).all()
    assert result.n_measured.mean() < 15


@pytest.mark.parametrize(
    ("count", "steps", "partitions", "outliers"),
    [
        (7, 3, 5, []),
        (7, 0, 1, []),
        (1, 2, 2, []),
        (500, 2, 3, []),
        (9, 4, 2, OUTLIER_VECTORS),
        (3, 1, 2, OUTLIER_VECTORS),
    ],
)
def test_clusters_match_brute_force(
    spark, monkeypatch, count, steps, partitions, outliers
):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 16)
    monkeypatch.setattr(aggregate, "MAX_FAN_IN", 4)
    vectors = [
        *np.random.default_rng(1).normal(size=(140, 4)).tolist(),
        *[[0.3, -0.3, 0.0, -1e-9]] * 70,
        *INVALID_VECTORS,
    ]
    rows = [
        *enumerate(vectors + outliers, -9),
        (3, vectors[12]),
        (4, vectors[0]),
        (None, vectors[1]),
        (None, None),
    ]
    df = embeddings(spark, rows, partitions)
    model = fit_centroids(df, GRID, count, steps=steps, seed=5)
    centres, expected = reference_kmeans(rows, count, steps, 5)
    assert model.points.tolist() == centres
    assigned_df = assign_clusters(df, model)
    actual = assigned_df.select("vec_id", "cluster", "distance").collect()
    assert sort_rows(actual) == sort_rows(
        (*row, null_on_overflow(distance)) for *row, distance in expected
    )
    distances = [
        [distance for _, cluster, distance in expected if cluster == i]
        for i in range(len(centres))
    ]
    expected_summary = [
        (i, [x / 8 for x in centres[i]], len(group), null_on_overflow(sum(group)))
        for i, group in enumerate(distances)
    ]
    assert sort_rows(describe_clusters(assigned_df, model).collect()) == sort_rows(
        expected_summary
    )


@pytest.mark.parametrize("rows", [[], list(enumerate(INVALID_VECTORS))])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    model = fit_centroids(embeddings(spark, rows), GRID, 3)
    assigned_df = assign_clusters(embeddings(spark, [*rows, (9, [1.0] * 4)]), model)
    assert (
        assigned_df.collect() == describe_clusters(assigned_df, model).collect() == []
    )


def test_assign_clusters_preserves_other_columns_without_shuffle(spark):
    base_df = spark.createDataFrame(
        [(1, [1.0] * 4)], "vec_id long, embedding array<float>"
    )
    df = with_columns(base_df, "cluster Distance nearest carried points a.b")
    assigned_df = assign_clusters(df, fit_centroids(df, GRID, 2))
    assert assigned_df.collect() == [
        (1, [1.0] * 4, "nearest", "carried", "points", "a.b", 0, 0, 1)
    ]
    assert "Exchange" not in get_executed_plan(assigned_df)


def test_query_matches_reference_sql(spark, tables):
    assert_same_rows(
        queries.embedding_clusters(spark, tables),
        run_sql(queries.EMBEDDING_CLUSTERS_SQL, tables),
    )


def test_query_handles_empty_table(spark, tmp_path):
    embeddings(spark, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []

import numpy as np
import pytest

from lowrank.llm import hash_forest, neighbours, queries
from lowrank.llm.hash_forest import HashForest, likely_prefixes
from tests.llm.samples import sort_rows, read_table_rows, with_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(rows, query_ids, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        top_k = [
            i for i in np.lexsort((ids, distances))[: k + 2] if ids[i] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(top_k, 1)
        )


def make_vectors(distribution, count, rng):
    noise = rng.standard_normal((count, 32))
    if distribution == "sphere":
        return noise / np.linalg.norm(noise, axis=1, keepdims=True)
    if distribution == "uneven lengths":
        return noise * rng.lognormal(0, 1, (count, 1))
    return (
        1000
        + rng.standard_normal((100, 32))[rng.integers(100, size=count)]
        + 0.1 * noise
    )


@pytest.mark.parametrize(
    "shape, most_compared",
    [("sphere", 0.5), ("uneven lengths", 1), ("far clusters", 0.05)],
)
def test_meets_recall_target_within_comparison_budget(shape, most_compared):
    vectors = make_vectors(shape, 5000, np.random.default_rng(12))
    ids = np.arange(5000)
    forest = HashForest(ids, vectors, n_trees=96, seed=0)
    result = forest.search(
        ids[:100], vectors[:100], np.full(100, np.inf), 10, allowed_miss=0.1
    )
    actual_pairs = set(zip(result.query, result.vec_id))
    assert (
        np.mean(
            [
                (row[0], row[2]) in actual_pairs
                for row in brute_force_knn(list(zip(ids, vectors)), range(100))
            ]
        )
        >= 0.9
    )
    assert forest.n_compared <= most_compared * 100 * 5000


@pytest.mark.parametrize("batch_queries, gathered", [(1, 1 << 18), (64, 500)])
def test_batch_search_is_exact_for_duplicates_and_close_vectors_far_from_mean(
    monkeypatch, batch_queries, gathered
):
    monkeypatch.setattr(hash_forest, "BATCH_QUERIES", batch_queries)
    monkeypatch.setattr(hash_forest, "GATHERED", gathered)
    rng = np.random.default_rng(16)
    ids = np.arange(400)
    vectors = 1e6 * rng.choice([-1, 1], (400, 1)) + 1e-4 * rng.standard_normal((400, 8))
    vectors[::3] = vectors[0]
    result = HashForest(ids, vectors, n_trees=8, seed=0).search(
        ids[:70], vectors[:70], np.full(70, np.inf), 10, 0
    )
    expected = brute_force_knn(list(zip(ids, vectors)), range(70))
    assert list(zip(*result)) == [
        pytest.approx((query_id, neighbour_id, distance))
        for query_id, _, neighbour_id, distance in expected
    ]


def test_search_across_shards_and_query_blocks_is_exact_at_full_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 200_000)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_BYTES", 10_000)
    vectors = make_vectors("sphere", 600, np.random.default_rng(13))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    query_df = df.filter("vec_id % 20 = 0")
    exact_df = neighbours.nearest_neighbours(df, query_df, recall=1)
    assert sorted(map(tuple, exact_df.collect())) == [
        pytest.approx(row) for row in brute_force_knn(rows, range(0, 600, 20))
    ]
    assert (
        neighbours.measure_recall(neighbours.nearest_neighbours(df, query_df), exact_df)
        >= 0.9
    )


@pytest.mark.parametrize("angle, most_probed", [(0.2, 0.005), (0.6, 0.15)])
def test_likely_prefixes_meet_recall_target(angle, most_probed):
    rng = np.random.default_rng(14)
    hits = []
    probed_fractions = []
    for query_projections, orthogonal_projections in rng.standard_normal((500, 2, 14)):
        prefixes = likely_prefixes(query_projections, angle, allowed_miss=0.05)
        hits.append(
            (
                np.cos(angle) * query_projections
                + np.sin(angle) * orthogonal_projections
                > 0
            )
            @ 2 ** np.arange(14)[::-1]
            in prefixes
        )
        probed_fractions.append(len(prefixes) / 2**14)
    assert np.mean(hits) > 0.92 and np.mean(probed_fractions) < most_probed


@pytest.mark.parametrize("shift", [-1000, 0])
def test_search_on_clustered_vectors_probes_few_partitions_regardless_of_origin(
    spark, monkeypatch, shift
):
    calls, original_search = [], neighbours._search
    monkeypatch.setattr(
        neighbours,
        "_search",
        lambda *args: calls.append(args) or original_search(*args),
    )
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 50_000)
    rows = list(
        enumerate(
            (
                make_vectors("far clusters", 4000, np.random.default_rng(15)) + shift
            ).tolist()
        )
    )
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual_pairs = {
        row[::2]
        for row in neighbours.nearest_neighbours(
            df, df.filter("vec_id < 100")
        ).collect()
    }
    assert (
        np.mean([row[::2] in actual_pairs for row in brute_force_knn(rows, range(100))])
        >= 0.9
    )
    assert sum(probes_df.count() for *_, probes_df in calls) < 0.2 * 100 * 128
    partitioned_df = calls[0][0]
    assert max(
        size for _, size in partitioned_df.groupBy("prefix").count().collect()
    ) < 0.1 * len(rows)


def test_handles_invalid_duplicate_and_mixed_dimension_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [5.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    df = with_columns(df, "width shard rank distance")
    assert sort_rows(neighbours.nearest_neighbours(df, df).collect()) == [
        *[(1, 1, 2, 3.0), (1, 2, 2, 3.0), (1, 3, 3, 4.0)],
        *[(2, 1, 1, 3.0), (2, 2, 3, 5.0)],
        *[(3, 1, 1, 4.0), (3, 2, 2, 5.0), (3, 3, 2, 5.0)],
    ]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df).collect() == []


def test_query_recall_and_distances(spark, tables):
    rows = read_table_rows(tables, "embeddings", "vec_id", "embedding")
    vectors = dict(rows)
    result = queries.nearest_embeddings(spark, tables).collect()
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            rows, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    assert (
        len(result) == len(expected)
        and np.mean([(row.query_id, row.vec_id) in expected for row in result]) >= 0.9
    )
    for row in result:
        difference = np.subtract(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(np.linalg.norm(difference), rel=1e-12)

"""Approximate nearest-neighbour search by Euclidean distance, using hash-prefix (LSH) forests.

A short hash prefix, computed from random hyperplanes through the mean vector, assigns each vector to a
*region* of about one shard's size, and each shard has its own forest. Skewed regions are split into
several shards by id. A query first searches its own region to bound its search radius, then probes
only the regions that are likely to contain a closer vector.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches, to_numpy
from lowrank.llm.arrays import group_batches_by_key
from lowrank.llm.frames import stored
from lowrank.llm.hash_forest import HashForest, likely_prefixes, max_angle
from lowrank.operators.joins import join_lookup

# Memory budgets for one shard's vectors and trees, and for one block of queries.
SHARD_BYTES = 32 << 20
QUERY_BLOCK_BYTES = 16 << 20

# Fraction of the allowed miss rate allocated to unprobed regions. The rest goes to the forest searches.
REGION_SHARE = 0.3

_REGION_KEYS = ["width", "prefix"]
_PROBE_COLUMNS = ["vec_id", "embedding", "radius", *_REGION_KEYS]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.9,
    n_trees: int = 96,
    seed: int = 0,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``distance`` for each query's top ``k`` neighbours.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is indexed.
    The search continues until each true neighbour has been found with probability at least
    ``recall``, so it compares few vectors when neighbours are well separated and many when they are not;
    ``recall=1`` is exhaustive. Distances are exact doubles, and ties are broken by the smaller id.

    A query is not compared with rows that share its id or have a different dimension. Rows are dropped
    if the id is null, or the vector is null, zero, or has a null or non-finite component. Duplicate rows
    in ``vectors`` count as separate neighbours. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    rows = _filter_valid_vectors(vectors)
    n_shards = _n_parts(12 * n_trees, SHARD_BYTES).alias("n_shards")
    width_stats = _summarise_by_width(rows, n_shards)

    def assign_regions(df: DataFrame) -> DataFrame:
        schema = df.withColumns(
            {"prefix": F.lit(0).cast("bigint"), "length": F.lit(0.0)}
        ).schema
        return map_batches(
            join_lookup(df, width_stats, ["width"]),
            partial(_with_prefixes, seed, df.columns),
            schema,
        )

    assigned = stored(assign_regions(rows))
    regions = stored(assigned.groupBy(*_REGION_KEYS).agg(n_shards))
    norm_bounds = assigned.groupBy("width").agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest")
    )
    search = partial(
        _search,
        assigned.drop("length"),
        regions,
        k,
        (1 - REGION_SHARE) * (1 - recall),
        n_trees,
        seed,
    )

    min_vector = F.min(F.struct("embedding", "width")).alias("least")
    unique_queries = stored(
        assign_regions(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(min_vector)
            .select("vec_id", "least.*")
        )
    )
    initial_top_k = stored(
        _rank_top_k(search(unique_queries.withColumn("radius", F.lit(np.inf))), k)
    )
    radii = initial_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "distance AS radius"
    )
    bounded = unique_queries.join(radii, "vec_id", "left").fillna(np.inf, "radius")
    bounded = join_lookup(
        bounded, stored(width_stats.join(norm_bounds, "width")), ["width"]
    )
    probes = map_batches(
        bounded,
        partial(_visits, REGION_SHARE * (1 - recall), seed),
        bounded.select(_PROBE_COLUMNS).schema,
    )
    return _rank_top_k(initial_top_k.drop("rank").union(search(stored(probes))), k)


def measure_recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of (query, neighbour) pairs in ``exact`` that are in ``found``; 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        found.select(*join_keys, F.lit(1).alias("hit")).distinct(), join_keys, "left"
    )
    return hits.agg(F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))).first()[
        0
    ]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < np.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return df.select(
        F.col("vec_id").cast("bigint"), "embedding", F.size("embedding").alias("width")
    ).filter(is_valid)


def _n_parts(overhead_bytes: int, budget_bytes: int) -> Column:
    return F.ceil(F.count("*") * (8 * F.col("width") + overhead_bytes) / budget_bytes)


def _summarise_by_width(rows: DataFrame, n_shards: Column) -> DataFrame:
    """Compute the mean vector (``centre``) and hash prefix length (``depth``) for each ``width``."""
    components = rows.select("width", F.posexplode("embedding").alias("at", "value"))
    means = components.groupBy("width", "at").agg(
        F.avg("value").alias("mean"), n_shards
    )
    centre = F.sort_array(F.collect_list(F.struct("at", "mean")))["mean"].alias(
        "centre"
    )
    return stored(
        means.groupBy("width").agg(
            centre, F.ceil(F.log2(F.max("n_shards"))).alias("depth")
        )
    )


def _rank_top_k(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "distance").filter(
        F.col("rank") <= k
    )


def _split_by_width(batches: Batches) -> Batches:
    return (
        rows for batch in batches for rows in group_batches_by_key([batch], "width")
    )


def _margins(seed: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Centre vectors of a single width and return their norms and dot products with the region hyperplane normals."""
    vectors = to_numpy(rows["embedding"]) - to_numpy(rows["centre"][:1])
    depth = rows["depth"][0].as_py()
    normals = np.random.default_rng([seed, 1]).standard_normal(
        (vectors.shape[1], depth)
    )
    return np.linalg.norm(vectors, axis=1), vectors @ normals


def _with_prefixes(seed: int, columns: list[str], batches: Batches) -> Batches:
    for rows in _split_by_width(batches):
        norms, margins = _margins(seed, rows)
        prefixes = (margins > 0) @ (1 << np.arange(margins.shape[1])[::-1])
        yield pa.record_batch(
            {name: rows[name] for name in columns}
            | {"prefix": prefixes, "length": norms}
        )


def _visits(allowed_miss: float, seed: int, batches: Batches) -> Batches:
    """Yield one copy of each query for every additional region it must probe."""
    for queries in _split_by_width(batches):
        norms, margins = _margins(seed, queries)
        angles = max_angle(
            norms,
            *(queries[name].to_numpy() for name in ("radius", "shortest", "longest")),
        )
        for i, query_prefix in enumerate(queries["prefix"].to_numpy()):
            prefixes = likely_prefixes(
                margins[i] / (norms[i] or 1), angles[i], allowed_miss
            )
            if len(other_prefixes := prefixes[prefixes != query_prefix]):
                copies = queries.select(_PROBE_COLUMNS[:-1]).take(
                    np.full(len(other_prefixes), i)
                )
                yield copies.append_column("prefix", pa.array(other_prefixes))


def _search(
    placed: DataFrame,
    regions: DataFrame,
    k: int,
    allowed_miss: float,
    n_trees: int,
    seed: int,
    visits: DataFrame,
) -> DataFrame:
    """Cogroup each of a region's query blocks with each of its shards, and search every pair."""
    block_counts = visits.groupBy(*_REGION_KEYS).agg(
        _n_parts(48 * k, QUERY_BLOCK_BYTES).alias("n_blocks")
    )
    bucket_counts = stored(regions.join(block_counts, _REGION_KEYS))

    def group_by_bucket(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        bucketed = (
            join_lookup(df, bucket_counts, _REGION_KEYS)
            .withColumn("shard", shard)
            .withColumn("block", block)
        )
        return bucketed.drop("n_shards", "n_blocks").groupBy(
            *_REGION_KEYS, "shard", "block"
        )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        forest = HashForest(*_ids_and_vectors(shard.sort_by("vec_id")), n_trees, seed)
        query_ids, queries = _ids_and_vectors(block)
        matches = forest.search(
            query_ids, queries, block["radius"].to_numpy(), k, allowed_miss
        )
        return pa.table(
            {
                "query_id": query_ids[matches.query],
                "vec_id": matches.vec_id,
                "distance": matches.distance,
            }
        )

    shards = group_by_bucket(
        placed, _hash_bucket("n_shards"), _explode_buckets("n_blocks")
    )
    blocks = group_by_bucket(
        visits.select(_PROBE_COLUMNS),
        _explode_buckets("n_shards"),
        _hash_bucket("n_blocks"),
    )
    return shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, distance double"
    )


def _hash_bucket(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count)


def _explode_buckets(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["vec_id"].to_numpy(), to_numpy(
        rows["embedding"].combine_chunks()
    ).astype(np.float64)

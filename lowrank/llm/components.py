"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.llm.frames import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. Each step flattens the components while preserving connectivity, until
    each is a star. Neighbours are only aggregated or joined, never collected into lists, and both join
    sides are materialized, so adaptive query execution can split partitions skewed by high-degree nodes.
    """
    links = _canonicalize_edges(edges)
    for step in cycle((_small_star, _large_star)):
        symmetric_edges = links.toDF("node", "other").union(
            links.select("parent", "child")
        )
        min_neighbour = F.min(F.least("node", "other")).alias("least")
        nodes = stored(
            symmetric_edges.groupBy("node").agg(min_neighbour, F.count("*").alias("n"))
        )
        if not nodes.filter(
            (F.col("least") < F.col("node")) & (F.col("n") > 1)
        ).count():
            return links.toDF("node", "root")
        links = _canonicalize_edges(step(links, nodes.select("node", "least")))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.select(
        F.greatest(*edges.columns).alias("child"),
        F.least(*edges.columns).alias("parent"),
    )
    return stored(oriented.filter(F.col("child") != F.col("parent")).distinct())


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return links.join(nodes.withColumnRenamed("node", "parent"), "parent").select(
        "child", "least"
    )


def _small_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node in its neighbourhood."""
    source_node = F.when(F.col("parent") == F.col("least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return links.join(nodes.withColumnRenamed("node", "child"), "child").select(
        source_node.alias("moved"), "least"
    )


def compact_edges(
    edge_batches: Iterable[np.ndarray], buffer_size: int
) -> Iterator[np.ndarray]:
    """Contract a task's edges (node pairs) to stars with the same connectivity, buffering about ``buffer_size`` edges."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered > buffer_size:
            buffer = [_contract_to_stars(np.concatenate(buffer))]
            if len(buffer[0]) > buffer_size // 2:
                yield buffer.pop()
            n_buffered = sum(map(len, buffer))
    if n_buffered:
        yield _contract_to_stars(np.concatenate(buffer))


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Hook each root to its smallest adjacent root and compress paths, until no edges remain between trees."""
    nodes, endpoints = np.unique_inverse(edges)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]], axis=1)[nodes != nodes[roots]]

"""Partition large groups of similar sets into small cells without losing any matching pair.

A *crowd* is a group of similar sets, such as pages built from one template. Even a set's rarest tokens
occur in a fixed fraction of its crowd, so no single token is selective, but a combination of a few is.
Tokens that occur in the same sets are merged into one weighted *item*, and items are sorted by ascending
frequency. A *cell* is a candidate bucket keyed by a sequence of items. It contains the sets that can
still reach the similarity threshold with another set when these are exactly their first common items.
Cells are split recursively on the next common item as long as this reduces the comparison cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowrank.llm.frames import stored
from lowrank.llm.set_index import JaccardThreshold
from lowrank.operators.joins import join_lookup

_CELL_SCHEMA = "crowd bigint, cell bigint, n_tiles bigint, id bigint, n_tokens bigint, member boolean"


def partition_crowds(
    sets: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Assign materialized ``sets`` (``crowd``, ``id``, ``size``, ``tokens``) to cells, one row per (``cell``, ``id``).

    Every matching pair in a crowd shares a cell in which the smaller set is a ``member``. A cell's members
    fill ``n_tiles`` tiles of ``tile_tokens`` tokens, and every set in the cell must probe each tile. Crowds
    that do not benefit from splitting produce no rows, and sets with a null ``crowd`` are ignored.
    """
    finalized = sets.sparkSession.createDataFrame([], _CELL_SCHEMA).limit(0)
    n_tokens = F.size("tokens").cast("bigint")
    totals = (
        sets.dropna(subset="crowd").groupBy("crowd").agg(F.sum(n_tokens).alias("total"))
    )
    large_crowds = stored(totals.filter(F.col("total") > tile_tokens).select("crowd"))
    if large_crowds.isEmpty():
        return finalized
    sets_to_split = join_lookup(
        sets.select("crowd", "id", "size", "tokens"), large_crowds, ["crowd"]
    )
    items = _weighted_items(sets_to_split)
    initial_columns = {
        "cell": F.col("crowd"),
        "n_tokens": n_tokens,
        "possible": n_tokens,
        "at": F.lit(0),
    }
    entries = _assign_roles(
        sets_to_split.withColumns(initial_columns).drop("tokens"),
        threshold,
        tile_tokens,
    )
    while not (oversized := entries.filter(F.col("n_tiles") > 1)).isEmpty():
        child_entries = _assign_roles(
            stored(_split_by_next_item(oversized, items, threshold)),
            threshold,
            tile_tokens,
        )
        cells_to_split = _select_cells_to_split(oversized, child_entries)
        unsplit_entries = join_lookup(entries, cells_to_split, ["cell"], "left").filter(
            F.col("saved").isNull()
        )
        finalized = finalized.union(unsplit_entries.select(finalized.columns))
        entries = stored(
            join_lookup(
                child_entries,
                cells_to_split.select(F.col("cell").alias("parent")),
                ["parent"],
            )
        )
    return stored(
        finalized.union(entries.select(finalized.columns)).filter(
            F.col("cell") != F.col("crowd")
        )
    )


def _weighted_items(sets: DataFrame) -> DataFrame:
    """Return each set's items with their ``weight`` in tokens and ``start``, the total weight of preceding items.

    Every set ends with the same zero-weight sentinel item, which groups pairs with no further common items.
    """
    exploded = sets.select("crowd", "id", F.explode("tokens").alias("item"))
    tokens = exploded.groupBy("crowd", "item").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("holders")
    )
    merged = tokens.groupBy("crowd", "n", "holders").agg(
        F.min("item").alias("item"), F.count("*").alias("weight")
    )
    items = join_lookup(
        exploded, stored(merged.drop("holders")), ["crowd", "item"]
    ).select("id", "n", "item", "weight")
    sentinels = sets.select("id", F.lit(None), F.lit(-1), F.lit(0))
    cum_weight = F.sum("weight").over(
        Window.partitionBy("id").orderBy(F.col("n").asc_nulls_last(), "item")
    )
    return stored(
        items.union(sentinels).select(
            "id", "item", "weight", (cum_weight - F.col("weight")).alias("start")
        )
    )


def _split_by_next_item(
    entries: DataFrame, items: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each set to a child cell per later item, unless the skipped items make the threshold unreachable."""
    max_overlap = F.col("possible") - (F.col("start") - F.col("at"))
    is_candidate = (F.col("start") >= F.col("at")) & (
        threshold.q * max_overlap >= threshold.p * F.col("size")
    )
    child_columns = {
        "parent": F.col("cell"),
        "cell": F.xxhash64("cell", "item"),
        "at": F.col("start") + F.col("weight"),
    }
    child_entries = (
        entries.join(items, "id")
        .filter(is_candidate)
        .withColumns(child_columns | {"possible": max_overlap})
    )
    return child_entries.select(
        "crowd", "id", "size", "n_tokens", "possible", *child_columns
    )


def _assign_roles(
    entries: DataFrame, threshold: JaccardThreshold, tile_tokens: int
) -> DataFrame:
    """Flag sets that can match an equal-sized set as ``member``; drop sets that cannot match the cell's smallest member."""

    def can_match(size_col: str) -> Column:
        return threshold.is_met(F.col("possible"), F.col("size"), F.col(size_col)) & (
            F.col(size_col) <= F.col("size")
        )

    flagged = entries.withColumn("member", can_match("size"))
    cell_stats = flagged.groupBy("cell").agg(
        F.count("*").alias("n_sets"),
        F.min(F.when(F.col("member"), F.col("size"))).alias("smallest"),
        F.ceil(F.sum(F.when(F.col("member"), F.col("n_tokens"))) / tile_tokens).alias(
            "n_tiles"
        ),
    )
    candidate_cells = stored(
        cell_stats.filter(F.col("n_sets") > 1).dropna().drop("n_sets")
    )
    return stored(
        join_lookup(flagged, candidate_cells, ["cell"])
        .filter(can_match("smallest"))
        .drop("smallest")
    )


def _select_cells_to_split(entries: DataFrame, child_entries: DataFrame) -> DataFrame:
    """Return the cells for which splitting reduces the total probe cost (tokens times tiles)."""
    cost = F.col("n_tokens") * F.col("n_tiles")
    signed_costs = entries.select("cell", cost.alias("saved")).union(
        child_entries.select("parent", -cost)
    )
    return stored(
        signed_costs.groupBy("cell")
        .agg(F.sum("saved").alias("saved"))
        .filter(F.col("saved") > 0)
    )

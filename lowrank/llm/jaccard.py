"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Shingles are counted over the corpus and ordered from rare to frequent. A document with too many
   shingles that occur nowhere else cannot match anything, which prunes most documents.
2. Documents with the same size and the same shared shingles have the same matches, so they are
   deduplicated into one set on the ``twins`` key. This covers exact duplicates, and copies that differ
   by a serial number or a date.
3. Similar sets are partitioned into *tiles* of bounded size. Where they span many tiles, those linked
   to a representative pivot form a *star*. They belong to the pivot's component and need not be
   compared with each other, which keeps the work linear on very large groups of near-duplicates.
   Those not linked to the pivot form a *crowd*, which is split into small cells with their own tiles.
4. The inverted index holds one block per prefix token and tile. A set skips the blocks that fail the
   positional filter, and skips all blocks of its own star or split crowd at once.
5. Each set probes the ``SetIndex`` of each remaining tile. A tile emits only link counts and one
   edge per set, never the full list of pairs.

Shingles are compared by hashes of 57 bits or more.
"""

from __future__ import annotations

from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.llm.arrays import (
    HashGroups,
    extend_hashes,
    group_batches_by_key,
    list_array,
    list_parts,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from lowrank.llm.blocks import Block, Columns, Corpus
from lowrank.llm.components import component_roots
from lowrank.llm.crowds import partition_crowds
from lowrank.llm.frames import (
    pack_passthrough_columns,
    stored,
    text_or_empty,
    restore_columns_with_text,
)
from lowrank.llm.set_index import SetIndex, JaccardThreshold
from lowrank.llm.words import TokenizedTexts
from lowrank.operators.joins import join_lookup

# Target token counts for the sets in one tile, and for the probe sets in one lane (a task's batch for a tile).
TILE_TOKENS = 1 << 18
LANE_TOKENS = 1 << 21

_BYTES_PER_SHINGLE = 6
_HASH_BITS = 57
_NO_STAR = -1
_SET_COLUMNS = ("family", "size", "id", "copies", "tokens")
_SET_SCHEMA = "block bigint, row bigint, doc_id bigint, size bigint, twins binary, family bigint, tokens array<bigint>"


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Two rows are linked if their shingle sets have at least the given Jaccard ``similarity`` after ASCII
    lowercasing. ``component_id`` is the smallest id in the connected component. A text shorter than a
    shingle has one shingle, and a null or blank text has no shingles and no links. Repeated rows are treated
    as duplicates. A row with a null id links normally, but is skipped when choosing the component id.
    Other columns are ignored. Empty input gives an empty result. A text needs about 15 times its size in memory.

    ``count_links`` adds each row's exact ``n_links``. Every link must then be found exactly once, so stars
    and cells are disabled, and the runtime is quadratic in the number of distinct near-duplicates of a text.
    """
    corpus = Corpus(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )
    linked = _link_documents(
        corpus, shingle_words, JaccardThreshold.of(similarity), count_links
    )
    result = linked.selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one row, with the smallest id, per component of ``jaccard_components``. All columns are preserved."""
    extra_columns = F.col("text").isNotNull().alias(
        "has_text"
    ), pack_passthrough_columns(docs, "text")
    corpus = Corpus(
        docs.select(
            F.col("doc_id").cast("bigint"),
            text_or_empty().alias("text"),
            *extra_columns,
        )
    )
    linked = _link_documents(
        corpus, shingle_words, JaccardThreshold.of(similarity), count_links=False
    )
    duplicates = linked.filter(F.col("row") != F.col("leader.row")).select(
        "block", "row"
    )

    def drop_duplicate_rows(block: Block, block_duplicates: pa.Table) -> Columns:
        rows = block.rows.filter(
            ~np.isin(
                block.id + np.arange(len(block.rows)),
                block_duplicates["row"].to_numpy(),
            )
        )
        return dict(zip(rows.column_names, rows.columns))

    deduped = corpus.map_with(duplicates, drop_duplicate_rows, corpus.schema)
    return deduped.select(
        restore_columns_with_text(
            docs, F.col("carried"), F.when(F.col("has_text"), F.col("text"))
        )
    )


def _link_documents(
    corpus: Corpus, shingle_words: int, threshold: JaccardThreshold, count_links: bool
) -> DataFrame:
    """Return each document's block, row, id, size, component representative (``leader``) and number of links found."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    frequencies = corpus.count(
        partial(_count_shingles, shingle_words), _BYTES_PER_SHINGLE, key_bytes=4
    )
    documents = stored(
        corpus.map_counted(
            [frequencies],
            partial(_build_ordered_sets, shingle_words, threshold),
            _SET_SCHEMA,
        )
    )
    doc_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    sets = stored(
        documents.filter(F.col("twins").isNotNull())
        .groupBy("twins", "size", "family")
        .agg(
            F.min("row").alias("id"),
            F.count("*").alias("copies"),
            F.min(doc_key).alias("leader"),
            F.first("tokens").alias("tokens"),
        )
    )
    ungrouped_columns = {"star": F.lit(_NO_STAR), "crowd": F.lit(None).cast("bigint")}
    grouped = (
        sets.withColumns(ungrouped_columns)
        if count_links
        else _assign_stars(sets, threshold)
    )
    cells = partition_crowds(grouped, threshold, TILE_TOKENS)
    star_leaves = grouped.filter(~F.col("star").isin(_NO_STAR, F.col("id")))
    star_edges = star_leaves.selectExpr(
        "explode(array(id, star)) AS id", "star AS root", "1 AS n_links"
    )
    edges = stored(
        _find_links(_assign_tiles(grouped, cells), cells, threshold).union(star_edges)
    )
    components = _resolve_components(sets, edges, threshold)
    joined = join_lookup(
        documents.drop("tokens", "family"), components, ["twins"], "left"
    )
    return joined.withColumns(
        {
            "leader": F.coalesce("leader", doc_key),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
    )


def _hash_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle. Short texts are padded to one shingle."""
    words = TokenizedTexts(block.texts)
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()
    hashes = padded
    for step in range(1, width):
        hashes = extend_hashes(hashes[:-1], padded[step:])
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return hashes[concat_ranges(padded_offsets[:-1], counts)], offsets_to_run_ids(
        lengths_to_offsets(counts)
    )


def _count_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    hashes, doc_idx = _hash_shingles(width, block)
    groups = HashGroups(hashes)
    return groups.keys, groups.totals(groups.first_in_owner(doc_idx).astype(np.int64))


def _build_ordered_sets(
    width: int, threshold: JaccardThreshold, block: Block, totals: list[np.ndarray]
) -> Columns:
    """Build sorted token sets. A token is a shingle's hash prefixed with its log frequency, so rare ones sort first."""
    hashes, doc_idx = _hash_shingles(width, block)
    n_rows = len(block.rows)
    groups = HashGroups(hashes)
    is_first_in_doc = groups.first_in_owner(doc_idx)
    frequencies = groups.spread(totals[0])
    is_shared = is_first_in_doc & (frequencies > 1)
    sizes, n_shared = (
        np.bincount(doc_idx[mask], minlength=n_rows)
        for mask in (is_first_in_doc, is_shared)
    )
    is_candidate = (sizes > 0) & (n_shared >= threshold.min_size(sizes))

    mask = is_shared & is_candidate[doc_idx]
    short_hashes = (hashes[mask] >> (64 - _HASH_BITS)).view(np.int64)
    tokens = (1.5 * np.log2(frequencies[mask] + 0.5)).astype(
        np.int64
    ) << _HASH_BITS | short_hashes
    offsets = lengths_to_offsets(n_shared * is_candidate)
    dedup_keys = [None] * n_rows
    min_hashes = np.zeros(n_rows, np.int64)
    for row in np.flatnonzero(is_candidate):
        span = slice(offsets[row], offsets[row + 1])
        tokens[span].sort()
        dedup_keys[row] = blake2b(
            tokens[span], digest_size=16, salt=sizes[row].tobytes()
        ).digest()
        min_hashes[row] = short_hashes[span].min()
    return {
        "block": np.full(n_rows, block.id),
        "row": block.id + np.arange(n_rows),
        "doc_id": block.rows["doc_id"],
        "size": sizes,
        "twins": pa.array(dedup_keys, pa.binary()),
        "family": min_hashes,
        "tokens": list_array(offsets, tokens),
    }


def _n_tiles() -> Column:
    return F.ceil(F.sum(F.size("tokens")) / TILE_TOKENS).alias("n_tiles")


def _tile_id(*group: str) -> Column:
    return F.xxhash64(
        *group, F.pmod(F.xxhash64("id"), F.coalesce("n_tiles", F.lit(1)))
    ).alias("tile")


def _assign_stars(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Compare each set with one pivot, and store the pivot's id in ``star`` if they match or in ``crowd`` if not.

    A family is a group of sets with the same MinHash. The pivot of a large family is the set with the highest
    fraction of shared shingles, then the most frequent rarest token. Each set is compared with the pivot that
    contains its median token, preferring the largest family. That token is neither a rare edit nor the most
    common boilerplate.
    """
    score = F.struct(
        F.size("tokens") / F.col("size"),
        F.shiftright(F.col("tokens")[0], _HASH_BITS),
        "copies",
        "id",
    )
    pivot = F.max_by(F.struct("id", "size", "tokens"), score).alias("pivot")
    pivots = stored(
        sets.groupBy("family").agg(_n_tiles(), pivot).filter(F.col("n_tiles") > 1)
    )
    entries = pivots.select(
        F.explode("pivot.tokens").alias("middle"),
        F.struct("n_tiles", "pivot.id").alias("entry"),
    )
    lookup = stored(entries.groupBy("middle").agg(F.max("entry")["id"].alias("tried")))
    assigned = join_lookup(
        sets.withColumn("middle", F.expr("tokens[size(tokens) div 2]")),
        lookup,
        ["middle"],
        "left",
    )
    paired = join_lookup(
        assigned,
        pivots.select(F.col("pivot.id").alias("tried"), "pivot"),
        ["tried"],
        "left",
    )
    overlap = F.array_size(F.array_intersect("pivot.tokens", "tokens")).cast("bigint")
    is_linked = threshold.is_met(overlap, F.col("size"), F.col("pivot.size"))
    with_star = paired.withColumn(
        "star", F.when(is_linked, F.col("tried")).otherwise(_NO_STAR)
    )
    crowd = F.when(F.col("star") == _NO_STAR, F.col("tried")).alias("crowd")
    return stored(with_star.select(*_SET_COLUMNS, "star", crowd))


def _assign_tiles(sets: DataFrame, cells: DataFrame) -> DataFrame:
    """Hash-partition each (family, star) group into as many tiles as it needs. Results do not depend on ``tile``.

    The sets of a crowd split into ``cells`` are compared there, so the index treats that crowd as another star.
    """
    split_crowds = stored(
        cells.select(
            "crowd", (_NO_STAR - 1 - F.col("crowd")).alias("as_star")
        ).distinct()
    )
    large_groups = stored(
        sets.groupBy("family", "star").agg(_n_tiles()).filter(F.col("n_tiles") > 1)
    )
    with_tile_counts = join_lookup(
        sets, large_groups, ["family", "star"], "left", reused=True
    )
    joined = join_lookup(with_tile_counts, split_crowds, ["crowd"], "left", reused=True)
    return joined.select(
        _tile_id("family", "star"),
        F.coalesce("as_star", "star").alias("star"),
        *_SET_COLUMNS,
    )


def _visits(
    sets: DataFrame, cells: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the candidate (set, tile) pairs that the index cannot prune, plus those within ``cells``.

    For any two sets, the one that sorts later by (size, id) is the probe side.
    """
    p, q = threshold.p, threshold.q
    size, n_tokens = F.col("size"), F.size("tokens")

    def explode_prefixes(min_overlap: Column) -> DataFrame:
        prefix = F.slice(
            "tokens", 1, F.greatest(n_tokens - min_overlap + 1, F.lit(0)).cast("int")
        )
        entries = sets.select(
            "*", n_tokens.alias("n_tokens"), F.posexplode(prefix).alias("at", "token")
        ).drop("tokens")
        remaining = (F.col("n_tokens") - F.col("at")).cast("bigint")
        return entries.withColumn("reach", threshold.scaled_reach(size, remaining))

    def aggregate_bounds(entries: DataFrame, *keys: str) -> DataFrame:
        return entries.groupBy(*keys).agg(
            F.min("first").alias("first"), F.max("best_reach").alias("best_reach")
        )

    def prune(probes: DataFrame) -> DataFrame:
        within_bounds = (p * size <= F.col("best_reach")) & (
            p * F.col("first.size") <= F.col("reach")
        )
        return probes.filter(
            (F.col("first") < F.struct("size", "id")) & within_bounds
        ).drop("first", "best_reach")

    index = explode_prefixes(F.ceil(2 * p * size / (p + q)))
    index = index.withColumns(
        {"first": F.struct("size", "id"), "best_reach": F.col("reach")}
    )
    blocks = stored(aggregate_bounds(index, "token", "star", "tile"))
    probes = (
        explode_prefixes(F.ceil(p * size / q))
        .drop("tile")
        .withColumnRenamed("star", "own_star")
    )
    outside_star = (F.col("star") != F.col("own_star")) | (F.col("star") == _NO_STAR)
    candidates = prune(
        probes.join(stored(aggregate_bounds(blocks, "token", "star")), "token").filter(
            outside_star
        )
    )
    index_pairs = (
        prune(candidates.join(blocks, ["token", "star"]))
        .select("id", "n_tokens", "tile")
        .distinct()
    )
    cell_pairs = cells.withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    )
    return index_pairs.union(
        cell_pairs.select("id", "n_tokens", F.xxhash64("cell", "number"))
    )


def _find_links(
    sets: DataFrame, cells: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return (``id``, ``root``, ``n_links``) rows. Hot tiles are replicated across salted lanes to limit skew."""
    candidates = stored(_visits(sets, cells, threshold))
    lanes = stored(
        candidates.groupBy("tile").agg(
            F.ceil(F.sum("n_tokens") / LANE_TOKENS).alias("n_lanes")
        )
    )

    def assign_lane(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        lane = F.xxhash64("tile", "number").alias("lane")
        return df.withColumn("number", salt).select(
            lane, F.lit(is_probe).alias("visiting"), *_SET_COLUMNS
        )

    tiled = sets.unionByName(
        cells.filter("member")
        .select("id", _tile_id("cell"))
        .join(sets.drop("tile"), "id")
    )
    build_side = assign_lane(
        tiled.join(lanes, "tile"),
        F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)),
        False,
    )
    with_tokens = candidates.join(lanes, "tile").join(sets.drop("tile"), "id")
    probe_side = assign_lane(with_tokens, F.pmod(F.xxhash64("id"), "n_lanes"), True)
    rows = (
        build_side.union(probe_side)
        .repartition("lane")
        .sortWithinPartitions("lane", "visiting", "family", "size")
    )

    def process_lanes(batches: Batches) -> Batches:
        return (
            _find_lane_links(lane, threshold)
            for lane in group_batches_by_key(batches, "lane")
        )

    return map_batches(rows, process_lanes, "id bigint, root bigint, n_links bigint")


def _find_lane_links(
    lane: pa.RecordBatch, threshold: JaccardThreshold
) -> pa.RecordBatch:
    """Find links in one lane. Build-side rows must come first. ``root`` is the smallest id in the local component."""
    ids, sizes, copies = (lane[name].to_numpy() for name in ("id", "size", "copies"))
    offsets, tokens = list_parts(lane["tokens"])
    n_indexed = lane["visiting"].false_count
    index = SetIndex(
        sizes[:n_indexed],
        offsets[: n_indexed + 1],
        tokens[: offsets[n_indexed]],
        threshold,
    )
    n_links = np.zeros(len(lane), np.int64)
    labels = np.arange(len(lane))
    for probe in range(n_indexed, len(lane)):
        matches = index.similar(
            sizes[probe], tokens[offsets[probe] : offsets[probe + 1]]
        )
        matches = matches[(sizes[matches] < sizes[probe]) | (ids[matches] < ids[probe])]
        if not len(matches):
            continue
        n_links[probe] = copies[matches].sum()
        n_links[matches] += copies[probe]
        matched_labels = labels[matches]
        labels[probe] = matched_labels[0]
        if (matched_labels != matched_labels[0]).any():
            labels[np.flatnonzero(np.isin(labels[:n_indexed], matched_labels))] = (
                matched_labels[0]
            )
    labels = labels[labels]
    roots = ids.copy()
    np.minimum.at(roots, labels, ids)
    return pa.record_batch(
        {"id": ids, "root": roots[labels], "n_links": n_links}
    ).filter(n_links > 0)


def _resolve_components(
    sets: DataFrame, edges: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return ``n_links`` and ``leader`` for each ``twins`` group with a link, either internal or to another group."""
    copies_match = threshold.is_met(
        F.size("tokens").cast("bigint"), F.col("size"), F.col("size")
    )
    linked = stored(
        sets.select(
            "twins",
            "id",
            "leader",
            F.when(copies_match, F.col("copies") - 1).otherwise(0).alias("n_twins"),
        )
        .join(edges.groupBy("id").agg(F.sum("n_links").alias("n_others")), "id", "left")
        .join(
            component_roots(edges.select("id", "root")).toDF("id", "root"), "id", "left"
        )
        .withColumn("n_links", F.col("n_twins") + F.coalesce("n_others", F.lit(0)))
        .filter(F.col("n_links") > 0)
        .select("twins", "leader", "n_links", F.coalesce("root", "id").alias("root"))
    )
    leaders = stored(linked.groupBy("root").agg(F.min("leader").alias("leader")))
    return stored(linked.drop("leader").join(leaders, "root").drop("root"))

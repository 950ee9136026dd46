"""Exact substring deduplication with sharded suffix arrays.

Removes every substring of a given length (a *window*) that occurs more than once in a corpus.
Comparing all pairs of shards would take quadratic time, so windows are partitioned by content:

1. *Anchors* are short substrings at content-defined positions, counted across the corpus. A window
   that contains a unique anchor is itself unique, and is pruned before sorting.
2. Each remaining window is keyed by its minimum anchor hash. Adjacent windows with the same key are
   shuffled as one *piece*. Pieces are sorted by anchor and split into shards of equal size.
3. Each shard's suffix array and longest common prefix (LCP) array identify its duplicate windows.
4. Only a shard's first and last anchors can also appear in other shards; a hot anchor spans many.
   The sorted runs of their distinct windows are merged across shards by binary search.

Hashes are used only for pruning and partitioning. Bytes are removed only after an exact match.
Longer windows share a shard with the shortest window at the same offset, so one sort serves several lengths.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lowrank.functions.kernels import Batches, map_batches
from lowrank.llm import arrays
from lowrank.llm.blocks import Block, Columns, Corpus
from lowrank.llm.frames import (
    pack_passthrough_columns,
    stored,
    text_or_empty,
    restore_columns_with_text,
)
from lowrank.llm.suffix_arrays import lcp_array, suffix_array
from lowrank.llm.words import sliding_integers
from lowrank.operators.joins import join_lookup
from lowrank.session import get_shuffle_partitions

# Bytes of text per shard, and bytes of windows per lane (a hash bucket of the cross-shard merge).
SHARD_BYTES = 1 << 19
LANE_BYTES = 16 << 20
# Duplicate pieces are much cheaper to process than distinct ones, so keep range partitions small to limit skew.
RANGE_PIECES = 8192
RANGES_PER_PARTITION = 16
# Window length bounds. A piece is at most five windows long and must fit in a shard.
MIN_LENGTH, MAX_LENGTH = 8, 100_000

_ANCHOR_SPACING = 16
_NO_ANCHOR = np.iinfo(np.uint64).max
_ADDED_SCHEMA = "n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
_PIECE_SCHEMA = "anchor bigint, digest bigint, block bigint, start bigint, n_starts bigint, text binary"
_MATCH_SCHEMA = (
    "length int, block bigint, start bigint, end bigint, "
    "anchor bigint, shard bigint, rank bigint, repeated boolean, window binary"
)


class RepeatSettings(NamedTuple):
    """Deduplication settings, matching the arguments of ``find_repeats``."""

    length: int
    whole_characters: bool = False


def find_repeats(
    docs: DataFrame, length: int = 400, *, whole_characters: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes.

    A UTF-8 byte is removed if it falls in a substring of ``length`` bytes that also occurs at another
    position in any text, including overlapping positions. All occurrences are removed, including the
    first. ``spans`` are the maximal removed ranges as byte offsets; ``whole_characters`` extends them
    so that ``kept`` is valid UTF-8. Nothing is removed from null texts or texts shorter than ``length``.
    Duplicate rows count as repeats of each other. Ids are ignored, all other columns are preserved,
    and empty input returns an empty result. A text is never split across blocks, and takes about 25
    times its size in memory.
    """
    packed_df = docs.select(
        "text",
        pack_passthrough_columns(
            docs, "text", *StructType.fromDDL(_ADDED_SCHEMA).names
        ).alias("rest"),
    )
    return find_repeats_at(
        packed_df, {"found": RepeatSettings(length, whole_characters)}
    ).select("rest.*", "found.*")


def find_repeats_at(docs: DataFrame, cuts: Mapping[str, RepeatSettings]) -> DataFrame:
    """Replace ``text`` with one struct per named setting in ``cuts``, holding the columns that ``find_repeats`` adds."""
    lengths = sorted({settings.length for settings in cuts.values()})
    if not MIN_LENGTH <= lengths[0] <= lengths[-1] <= MAX_LENGTH:
        raise ValueError(
            f"the length must be between {MIN_LENGTH} and {MAX_LENGTH} bytes"
        )
    corpus = Corpus(
        docs.select(
            text_or_empty().alias("text"), pack_passthrough_columns(docs, "text", *cuts)
        )
    )
    anchor_counts = corpus.count(
        partial(_count_anchors, lengths[0]), _ANCHOR_SPACING, key_bytes=4
    )
    pieces = stored(
        corpus.map_counted(
            [anchor_counts], partial(_pieces, lengths[0], lengths[-1]), _PIECE_SCHEMA
        )
    )

    sort_keys = ("anchor", "digest", "block", "start")
    n_partitions = min(
        pieces.count() // RANGE_PIECES + 1,
        RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession),
    )
    sorted_pieces = pieces.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    matches = stored(
        map_batches(
            sorted_pieces, partial(_search_shards, lengths, SHARD_BYTES), _MATCH_SCHEMA
        )
    )
    within_shard_spans = matches.filter(F.col("window").isNull()).select(
        "block", "start", "end", "length"
    )
    cross_shard_spans = (
        _find_cross_shard_repeats(matches.filter(F.length("window") == length), length)
        for length in lengths
    )

    schema = StructType(
        [
            corpus.schema["carried"],
            *(StructField(name, StructType.fromDDL(_ADDED_SCHEMA)) for name in cuts),
        ]
    )
    spans = reduce(DataFrame.union, cross_shard_spans, within_shard_spans)
    return corpus.map_with(
        spans, partial(_remove_spans_per_setting, dict(cuts)), schema
    ).select("carried.*", *cuts)


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove repeated substrings from ``text`` on character boundaries (see ``find_repeats``). Null text becomes empty."""
    repeats_df = find_repeats(
        docs.select("text", pack_passthrough_columns(docs, "text").alias("rest")),
        length,
        whole_characters=True,
    )
    return repeats_df.select(
        restore_columns_with_text(docs, F.col("rest"), F.col("kept").cast("string"))
    )


def _anchor_bytes(length: int) -> int:
    return min(max(length // 16, 1), 8) * 8


def _select_anchors(length: int, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the content-defined anchors in ``data``.

    Selection hashes both ends of a substring, so substrings that span a change in repetitive text can
    also be selected. Runs of a single byte are excluded, as they could have an anchor at every position.
    """
    width = _anchor_bytes(length)
    u32_values = sliding_integers(data, "<u4")
    u64_values = sliding_integers(data, "<u8")
    n_positions = max(len(data) - width + 1, 0)
    multiplier = np.uint32(arrays.GOLDEN_GAMMA >> 32)
    sample_hashes = u32_values[:n_positions] * multiplier
    sample_hashes ^= u32_values[width - 4 : width - 4 + n_positions]
    sample_hashes *= multiplier
    positions = np.flatnonzero(sample_hashes < (1 << 32) // _ANCHOR_SPACING)
    positions = positions[u32_values[positions] != u32_values[positions + 1]]
    hashes = arrays.mix64(u64_values[positions])
    for offset in range(8, width, 8):
        hashes = arrays.extend_hashes(hashes, u64_values[positions + offset])
    return positions, hashes


def _count_anchors(length: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    anchor_groups = arrays.HashGroups(
        _select_anchors(length, arrays.binary_parts(block.texts)[1])[1]
    )
    return anchor_groups.keys, anchor_groups.totals()


def _pieces(
    length: int, longest: int, block: Block, totals: list[np.ndarray]
) -> Columns:
    """Group a block's candidate windows into pieces keyed by minimum anchor hash.

    ``start`` is a byte offset into the block. A piece owns the windows that start in its first ``n_starts`` bytes.
    """
    offsets, data = arrays.binary_parts(block.texts)
    positions, hashes = _select_anchors(length, data)
    max_anchor_offset = length - _anchor_bytes(length)

    # Exclude windows that contain a unique anchor or cross a document boundary.
    unique_positions = positions[arrays.HashGroups(hashes).spread(totals[0]) == 1]
    excluded = np.append(
        unique_positions - max_anchor_offset, offsets - length + 1
    ), np.append(unique_positions + 1, offsets)
    excluded_starts, excluded_ends = _merge_intervals(*excluded)
    candidate_starts = excluded_ends[:-1]
    candidate_ends = excluded_starts[1:]

    # A window's minimum anchor can change only where an anchor enters or leaves it.
    breakpoints = np.sort(
        np.concatenate(
            [
                candidate_starts,
                candidate_ends,
                positions - max_anchor_offset,
                positions + 1,
            ]
        )
    )
    is_candidate = np.searchsorted(
        candidate_starts, breakpoints[:-1], "right"
    ) > np.searchsorted(candidate_ends, breakpoints[:-1], "right")
    is_candidate &= breakpoints[:-1] < breakpoints[1:]
    starts, ends = breakpoints[:-1][is_candidate], breakpoints[1:][is_candidate]
    anchor_ranges = np.stack(
        [
            np.searchsorted(positions, starts),
            np.searchsorted(positions, starts + max_anchor_offset, "right"),
        ],
        1,
    )
    min_hashes = np.minimum.reduceat(
        np.append(hashes, np.uint64(_NO_ANCHOR)), anchor_ranges.ravel()
    )[::2]
    min_hashes[anchor_ranges[:, 0] == anchor_ranges[:, 1]] = _NO_ANCHOR

    is_piece_start = arrays.run_starts(min_hashes)
    is_piece_start[1:] |= starts[1:] != ends[:-1]
    starts, ends, min_hashes = (
        starts[is_piece_start],
        ends[np.roll(is_piece_start, -1)],
        min_hashes[is_piece_start],
    )

    # Periodic text has the same minimum anchor throughout, so split long pieces.
    max_starts = 4 * length
    n_parts = -((starts - ends) // max_starts)
    starts = np.repeat(starts, n_parts) + max_starts * arrays.concat_ranges(0, n_parts)
    n_starts = np.minimum(np.repeat(ends, n_parts) - starts, max_starts)
    # A longer window can repeat only if every minimum-length window within it is a candidate.
    max_ends = (
        candidate_ends[np.searchsorted(candidate_ends, starts, "right")] + length - 1
    )
    ends = np.minimum(starts + n_starts + longest - 1, max_ends)
    texts = [
        data[start:end].tobytes() for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        "anchor": np.repeat(min_hashes, n_parts).view(np.int64),
        "digest": np.fromiter(map(zlib.crc32, texts), np.int64),
        "block": np.full(len(texts), block.id),
        "start": starts,
        "n_starts": n_starts,
        "text": pa.array(texts, pa.binary()),
    }


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent [start, end) intervals."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new = np.ones(len(starts), bool)
    is_new[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new], max_ends[np.roll(is_new, -1)]


def _search_shards(
    lengths: Sequence[int], shard_bytes: int, batches: Batches
) -> Batches:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, pieces in enumerate(
        arrays.resize_batches(batches, "text", shard_bytes), first_shard_id
    ):
        shard = _Shard(shard_id, pieces)
        for length in lengths:
            yield from shard.search(length)


class _Shard:
    """A suffix array over a batch of pieces. Identical pieces are indexed once and weighted by their count."""

    def __init__(self, number: int, pieces: pa.RecordBatch):
        self._number, self._pieces = number, pieces
        text_codes = pieces["text"].dictionary_encode().indices.to_numpy()
        n_starts = pieces["n_starts"].to_numpy()
        _, self._examples, self._codes, self._weights = np.unique_all(
            n_starts * len(pieces) + text_codes
        )
        self._n_starts = n_starts[self._examples]
        self._offsets, self._data = arrays.binary_parts(
            pieces["text"].take(self._examples)
        )
        suffixes = suffix_array(self._data)
        piece_ids = arrays.offsets_to_run_ids(self._offsets)[suffixes]
        owned_ranks = np.flatnonzero(
            suffixes - self._offsets[piece_ids] < self._n_starts[piece_ids]
        )
        self._order = suffixes[owned_ranks]
        self._owners = piece_ids[owned_ranks]
        # The LCP of two suffixes is the minimum LCP of the adjacent pairs between them.
        lcp = lcp_array(self._data, suffixes)[: owned_ranks[-1] + 1]
        self._shared = np.minimum.reduceat(lcp, np.append(0, owned_ranks[:-1] + 1))

    def search(self, length: int) -> Batches:
        """Yield the spans repeated within the shard, then the sorted distinct windows of its first and last anchors."""
        anchors, blocks, starts = (
            self._pieces[name].to_numpy() for name in ("anchor", "block", "start")
        )
        offsets, codes = self._offsets, self._codes
        is_window = self._order + length <= offsets[self._owners + 1]
        suffixes = self._order[is_window]
        piece_ids = self._owners[is_window]
        group_ids = np.cumsum(self._shared < length)[is_window]
        is_repeated = np.zeros(len(self._data), bool)
        is_repeated[suffixes] = (
            np.bincount(group_ids, self._weights[piece_ids])[group_ids] > 1
        )

        run_edges = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        run_offsets = np.searchsorted(run_edges[::2], offsets)
        n_runs = np.diff(run_offsets)[codes]
        runs = arrays.concat_ranges(run_offsets[codes], n_runs)
        rows = np.repeat(np.arange(len(codes)), n_runs)
        shifts = starts - offsets[codes]
        run_starts = shifts[rows] + run_edges[2 * runs]
        run_ends = shifts[rows] + run_edges[2 * runs + 1]
        yield _build_match_batch(
            length, blocks[rows], run_starts, run_ends + length - 1
        )

        has_boundary_anchor = np.isin(anchors[self._examples], anchors[[0, -1]])
        is_selected = arrays.run_starts(group_ids) & has_boundary_anchor[piece_ids]
        positions = suffixes[is_selected]
        rows = self._examples[piece_ids[is_selected]]
        for batch_start, batch_end in arrays.slice_bounds(
            np.full(len(positions), length), 4 << 20
        ):
            batch_positions = positions[batch_start:batch_end]
            batch_rows = rows[batch_start:batch_end]
            windows = np.lib.stride_tricks.sliding_window_view(self._data, length)[
                batch_positions
            ]
            yield _build_match_batch(
                length,
                blocks[batch_rows],
                shifts[batch_rows] + batch_positions,
                shifts[batch_rows] + batch_positions + length,
                anchor=anchors[batch_rows],
                shard=np.full(len(batch_positions), self._number),
                rank=np.arange(batch_start, batch_end),
                repeated=is_repeated[batch_positions],
                window=arrays.binary_array(
                    np.arange(len(batch_positions) + 1) * length, windows
                ),
            )


def _build_match_batch(
    length: int,
    blocks: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **window_columns,
) -> pa.RecordBatch:
    types = dict.fromkeys(("anchor", "shard", "rank"), pa.int64()) | {
        "repeated": pa.bool_(),
        "window": pa.binary(),
    }
    optional_columns = window_columns or {
        name: pa.nulls(len(blocks), dtype) for name, dtype in types.items()
    }
    lengths = np.full(len(blocks), length, np.int32)
    return pa.record_batch(
        {"length": lengths, "block": blocks, "start": starts, "end": ends}
        | optional_columns
    )


def _find_cross_shard_repeats(windows: DataFrame, length: int) -> DataFrame:
    """Return the spans of windows that are unique within their shard but also occur in another.

    The windows of each multi-shard anchor are hash-partitioned by their full content into lanes, whose
    number scales with the data size. Within a lane, each shard's windows stay sorted and usually form
    one long run.
    """
    is_multi_shard = (F.min("shard") < F.max("shard")).alias("is_divided")
    anchors = stored(
        windows.groupBy("anchor")
        .agg(F.count("*").alias("n"), is_multi_shard)
        .filter("is_divided")
    )
    rows_per_partition = (
        anchors.agg(F.sum("n")).first()[0] or 0
    ) // get_shuffle_partitions(windows.sparkSession) + 1
    n_lanes = F.ceil(F.col("n") / min(LANE_BYTES // length, rows_per_partition))
    lane = F.xxhash64("anchor", F.pmod(F.xxhash64("window"), n_lanes))
    bucketed_windows = join_lookup(
        windows, anchors.drop("is_divided"), ["anchor"]
    ).withColumn("lane", lane)
    sorted_windows = (
        bucketed_windows.drop("anchor", "n")
        .repartition("lane")
        .sortWithinPartitions("lane", "shard", "rank")
    )

    def merge_partition(batches: Batches) -> Batches:
        for _, runs in groupby(
            arrays.group_batches_by_key(batches, "run"),
            key=lambda run: run["lane"][0].as_py(),
        ):
            for duplicates in merge_runs(_sorted_run(run, length) for run in runs):
                yield pa.record_batch(
                    {
                        name: duplicates[name].copy()
                        for name in ("block", "start", "end")
                    }
                )

    runs = sorted_windows.withColumn("run", F.xxhash64("lane", "shard"))
    return map_batches(
        runs, merge_partition, "block bigint, start bigint, end bigint"
    ).withColumn("length", F.lit(length))


def _sorted_run(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    names = ("block", "start", "end", "repeated")
    records = np.rec.fromarrays(
        [rows[name].to_numpy(zero_copy_only=False) for name in names], names=names
    )
    return arrays.binary_parts(rows["window"])[1].view(f"S{length}"), np.asarray(
        records
    )


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """Merge sorted runs of distinct windows and their records, yielding the records newly found to be ``repeated``.

    Runs of similar length are merged first, so each window takes part in a logarithmic number of
    merges. Windows that appear in several runs are deduplicated.
    """
    stack: list[tuple[np.ndarray, np.ndarray]] = []

    def merge_last_two() -> np.ndarray:
        (new_windows, new_records), (windows, records) = stack.pop(), stack.pop()
        positions, is_match = arrays.find_sorted(windows, new_windows)
        duplicates = np.concatenate(
            [records[positions[is_match]], new_records[is_match]]
        )
        records["repeated"][positions[is_match]] = True
        insert_at = positions[~is_match]
        stack.append(
            (
                np.insert(windows, insert_at, new_windows[~is_match]),
                np.insert(records, insert_at, new_records[~is_match]),
            )
        )
        return duplicates[~duplicates["repeated"]]

    for run in runs:
        stack.append(run)
        while len(stack) > 1 and len(stack[-2][0]) <= 2 * len(stack[-1][0]):
            yield merge_last_two()
    while len(stack) > 1:
        yield merge_last_two()


def _remove_spans_per_setting(
    cuts: dict[str, RepeatSettings], block: Block, spans: pa.Table
) -> Columns:
    lengths = spans["length"].to_numpy()
    results = {
        name: _remove_spans(
            settings.whole_characters, block, spans.filter(lengths == settings.length)
        )
        for name, settings in cuts.items()
    }
    return {"carried": block.rows["carried"]} | results


def _remove_spans(
    whole_characters: bool, block: Block, spans: pa.Table
) -> pa.StructArray:
    offsets, data = arrays.binary_parts(block.texts)
    starts = spans["start"].to_numpy()
    ends = spans["end"].to_numpy()
    rows = np.searchsorted(offsets, starts, "right") - 1
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]

    # Leave a one-byte gap between documents so that spans are not merged across document boundaries.
    starts, ends = _merge_intervals(starts + rows, ends + rows)
    padded_offsets = offsets + np.arange(len(offsets))
    span_offsets = np.searchsorted(starts, padded_offsets)
    rows = arrays.offsets_to_run_ids(span_offsets)
    n_removed = arrays.run_sums(ends - starts, span_offsets)
    edges = np.stack([starts - rows, ends - rows], 1).ravel()
    is_kept = np.repeat(
        np.arange(len(edges) + 1) % 2 == 0, np.diff(edges, prepend=0, append=len(data))
    )
    relative_spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[rows], ends - padded_offsets[rows]], ["start", "end"]
    )
    fields = {
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "spans": arrays.list_array(span_offsets, relative_spans),
        "kept": arrays.binary_array(
            offsets - arrays.lengths_to_offsets(n_removed), data[is_kept]
        ),
    }
    return pa.record_batch(fields).to_struct_array()

"""Compute the moments of a text matrix in a single scan, without materializing its rows.

Each task aggregates its rows into partial moments while parsing. Only the partial moments, the invalid
lines, and one row per split and batch are checkpointed, which is enough to number every line.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import (
    Batches,
    coalesce_batches,
    map_batches,
    null_to_empty,
    to_numpy,
)
from lowrank.linalg.moments import Moments, merge_optional
from lowrank.operators.aggregate import tree_aggregate
from lowrank.operators.fitting import should_use_scatter
from lowrank.operators.matrix import require_finite, limit_batch_size
from lowrank.operators.matrix_text import parse_rows, infer_width, nullify_valid_lines
from lowrank.sources.matrix_files import TextMatrix, scan_matrix
from lowrank.sources.text_files import TextFiles

_PARTIAL_MOMENTS_SCHEMA = (
    "_path string, _split bigint, _ordinal bigint, _file_bytes bigint, line string, features array<double>, "
    "_bytes bigint, _lines bigint, moments binary"
)


def read_moments(files: TextFiles, sweeps: int) -> tuple[Moments, TextMatrix] | None:
    """Return the row moments and the equivalent of ``inspect_matrix``, computed in the same scan.

    Returns ``None`` if there is no numeric line, or if the rows are so wide that ``sweeps`` passes
    over them are cheaper. Rescans the files if the first numeric line does not have the inferred width.
    """
    width = infer_width(files.unnumbered)
    while width is not None and should_use_scatter(width, sweeps):
        assumed_width = width
        with limit_batch_size(files.unnumbered.sparkSession, assumed_width):
            lines_df, width = files.store(
                partial(_compute_partial_moments, assumed_width),
                F.array_size("features"),
            )
        if width == assumed_width:
            return _merge_partial_moments(lines_df, width), scan_matrix(
                files, width, lines_df.dropna(subset="line").drop("moments")
            )
    return None


def _compute_partial_moments(width: int, raw: DataFrame) -> DataFrame:
    parsed_df = nullify_valid_lines(parse_rows(raw), width).withColumn(
        "features", null_to_empty("features")
    )
    selected_df = parsed_df.select(
        "_path", "_split", "_ordinal", "_file_bytes", "line", "features", "_bytes"
    )
    aggregated_df = map_batches(
        selected_df, partial(_aggregate_batches, width), _PARTIAL_MOMENTS_SCHEMA
    )
    return aggregated_df.withColumn(
        "features", F.when(F.size("features") > 0, F.col("features"))
    )


def _aggregate_batches(width: int, batches: Batches) -> Batches:
    """Yield the representative rows, then the dropped rows' ``moments`` on a copied row with zero counts."""
    moments = placeholder_row = None
    for batch in coalesce_batches(batches, 8 * width**2):
        representatives = _get_representative_indices(batch)
        keep_mask = representatives == np.arange(len(batch))
        n_lines, n_bytes = (
            np.bincount(representatives, weights, len(batch))
            for weights in (None, to_numpy(batch["_bytes"]))
        )
        yield _append_summary_columns(
            batch.filter(keep_mask), n_bytes[keep_mask], n_lines[keep_mask]
        )
        if not keep_mask.all():
            moments = merge_optional(
                moments, Moments.of(to_numpy(batch["features"].filter(~keep_mask)))
            )
            placeholder_row = batch.take([representatives[~keep_mask][0]])
    if moments:
        yield _append_summary_columns(
            placeholder_row, np.zeros(1), np.zeros(1), pickle.dumps(moments, protocol=5)
        )


def _get_representative_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Map each invalid line to its own index, and each valid line to the first valid line of its split."""
    is_split_start = np.ones(len(batch), bool)
    is_split_start[1:] = pc.or_(
        *(
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("_path", "_split")
        )
    )
    valid_indices = np.flatnonzero(to_numpy(batch["line"].is_null()))
    split_ids = np.cumsum(is_split_start)[valid_indices]
    representatives = np.arange(len(batch))
    representatives[valid_indices] = valid_indices[
        np.searchsorted(split_ids, split_ids)
    ]
    return representatives


def _append_summary_columns(
    batch: pa.RecordBatch,
    n_bytes: np.ndarray,
    n_lines: np.ndarray,
    moments: bytes | None = None,
) -> pa.RecordBatch:
    return (
        batch.drop_columns("_bytes")
        .append_column("_bytes", pa.array(n_bytes.astype(np.int64)))
        .append_column("_lines", pa.array(n_lines.astype(np.int64)))
        .append_column(
            "moments", pa.repeat(pa.scalar(moments, pa.binary()), len(batch))
        )
    )


def _merge_partial_moments(lines_df: DataFrame, width: int) -> Moments:
    """Merge the per-task partial moments with the moments of the representative rows."""

    def iter_partial_moments(batches: Batches) -> Iterator[Moments]:
        for batch in batches:
            yield from (
                pickle.loads(payload.as_buffer())
                for payload in batch["moments"].drop_null()
            )
            if len(rows := batch["features"].filter(batch["moments"].is_null())):
                yield Moments.of(to_numpy(rows))

    partials_df = lines_df.filter(F.isnull("line")).select("features", "moments")
    moments = tree_aggregate(
        partials_df, iter_partial_moments, Moments.merge, 8 * width**2
    )
    require_finite(moments.scatter)
    return moments

"""Grade document toxicity with ordinal regression on sparse word features.

Features are words and their four- and six-byte prefixes, which act as language-independent stems.
Feature values are log-scaled counts without length normalization, so an insult is not diluted in a
long document. All grades share one weight vector.

Every feature in the labelled texts is a candidate, and feature selection is left to the L1 penalty.
The executors aggregate the gradient over all features. Those that would reduce the loss are added to
a working set and its weights are refitted, until no remaining feature would reduce the loss.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowrank.functions.kernels import Batches, map_batches
from lowrank.llm.arrays import (
    HashGroups,
    find_sorted,
    offsets_to_run_ids,
    resize_batches,
)
from lowrank.llm.frames import stored, text_or_empty
from lowrank.llm.ordinal import (
    TOLERANCE,
    OrdinalFit,
    SparseRows,
    exceedance_probabilities,
    fit_ordinal,
    gradients,
)
from lowrank.llm.words import PUNCTUATION_TABLE, TokenizedTexts

STEM_BYTES = (4, 6)

# Each pass grows the working set by up to max(LEAST_GROWTH, its current size), for at most MAX_PASSES passes.
LEAST_GROWTH = 512
MAX_PASSES = 50

_SLICE_BYTES = 2 << 20
_FILTER_BITS = 20
_SEVERITY_SCHEMA = "doc_id bigint, toxic boolean, toxic_probability double, expected_severity double, grade int"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per hash in the sorted ``features``. Grades range from 0 to ``len(thresholds)``.

    ``converged`` is true if the fit reached the optimum over all features, including those with zero weight.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    converged: bool = True

    def to_json(self) -> str:
        return json.dumps(
            {name: np.asarray(value).tolist() for name, value in vars(self).items()}
        )

    @classmethod
    def from_json(cls, text: str) -> SeverityModel:
        params = json.loads(text)
        arrays = (
            np.array(params["features"], np.uint64),
            np.array(params["weights"]),
            np.array(params["thresholds"]),
        )
        return cls(*arrays, params.get("converged", True))


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    *,
    max_rows: int = 25_000,
    l1: float = 1.0,
    split_top_grade: bool = False,
) -> SeverityModel:
    """Fit a model to the ``docs`` (``doc_id``, ``text``) labelled in ``grades`` (``doc_id``, ``grade``; 0 is non-toxic).

    Samples the ``max_rows`` labelled ids with the smallest hashes. Texts stay on the executors, and only
    the working set's feature counts are collected to the driver. A larger ``l1`` gives a sparser model.
    Labels are deduplicated by id and by text, keeping the highest grade. Null ids and null or negative
    grades are dropped. If there is no grade above 0, as with empty input, the model predicts non-toxic
    for every document.

    For binary labels, ``split_top_grade`` adds a grade: top-grade examples that score above their median
    in an initial fit move up one grade, and the model is refitted. The top two grades then reflect the
    strength of the evidence rather than an annotated severity.
    """
    labelled = grades.filter(F.col("doc_id").isNotNull() & (F.col("grade") >= 0))
    max_grade = F.max(F.col("grade").cast("bigint")).alias("grade")
    sampled_labels = (
        labelled.groupBy("doc_id")
        .agg(max_grade)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = _TrainingSample(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(max_grade),
        max_rows,
    )

    labels = sample.grades
    model, scores = _fit(
        sample,
        labels,
        l1,
        SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0)),
    )
    if split_top_grade and len(model.thresholds):
        is_top_grade = labels == len(model.thresholds)
        model, _ = _fit(
            sample,
            labels + (is_top_grade & (scores > np.median(scores[is_top_grade]))),
            l1,
            model,
        )
    return model


def _fit(
    sample: _TrainingSample, grades: np.ndarray, l1: float, start: SeverityModel
) -> tuple[SeverityModel, np.ndarray]:
    """Fit a model, warm-starting from ``start``, and return it with its scores on the sample."""
    features = start.features
    fit = OrdinalFit(start.weights, start.thresholds, False)
    for _ in range(MAX_PASSES):
        matrix = sample.columns(features)
        fit = fit_ordinal(matrix, grades, l1=l1, start=fit)
        scores = matrix.times(fit.weights)
        is_active = fit.weights != 0
        score_gradients, _ = gradients(scores, fit.thresholds, grades)
        new_features = sample.steepest(
            score_gradients,
            l1 + TOLERANCE,
            max(LEAST_GROWTH, int(is_active.sum())),
            features,
        )
        model = SeverityModel(
            features[is_active],
            fit.weights[is_active],
            fit.thresholds,
            fit.converged and not len(new_features),
        )
        if not len(new_features):
            break
        insert_indices = np.searchsorted(model.features, new_features)
        features = np.insert(model.features, insert_indices, new_features)
        fit = fit._replace(weights=np.insert(model.weights, insert_indices, 0))
    return model, scores


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxic_probability``, ``expected_severity`` and the median ``grade`` per row.

    A document is toxic if P(grade > 0) > 0.5, so a score exactly on a threshold gets the lower grade.
    Predictions for null or empty texts depend only on the thresholds. Duplicate rows and null ids are
    scored normally, other columns are ignored, and empty input returns an empty result. No shuffle is
    needed. Processing a text takes about 10 times its size in memory.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in resize_batches(batches, "text", _SLICE_BYTES):
            exceedance = exceedance_probabilities(
                extract_features(batch["text"], model.features).times(model.weights),
                model.thresholds,
            )
            grade = (exceedance > 0.5).sum(axis=1, dtype=np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": grade > 0,
                    "toxic_probability": exceedance.max(axis=1, initial=0),
                    "expected_severity": exceedance.sum(axis=1),
                    "grade": grade,
                }
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text")),
        score_batches,
        _SEVERITY_SCHEMA,
    )


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all occurrences, one feature type at a time."""
    words = TokenizedTexts(texts, PUNCTUATION_TABLE)
    row_indices = offsets_to_run_ids(words.offsets)
    yield row_indices, words.hashes()
    for n_bytes in STEM_BYTES:
        long_enough, stems = words.stem_hashes(n_bytes)
        yield row_indices[long_enough], stems


def extract_features(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Return log2(1 + count) per text and feature. A hash-prefix filter avoids the binary search for most words."""
    may_match = np.zeros(1 << _FILTER_BITS, bool)
    may_match[features >> (64 - _FILTER_BITS)] = True
    flat_indices = []
    for row_indices, hashes in _iter_feature_hashes(texts):
        candidates = np.flatnonzero(
            may_match[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        columns, found = find_sorted(features, hashes[candidates])
        flat_indices.append(
            row_indices[candidates[found]] * len(features) + columns[found]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseRows(
        len(texts),
        len(features),
        *np.divmod(flat_indices, max(len(features), 1)),
        np.log2(1 + counts),
    )


class _FeatureCounts(NamedTuple):
    """Inverted index of the texts identified by ``keys``. Each feature has ``n_texts`` consecutive entries in ``texts``."""

    keys: np.ndarray
    features: np.ndarray
    n_texts: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _FeatureCounts:
        row_indices, hashes = map(
            np.concatenate, zip(*_iter_feature_hashes(rows["text"]))
        )
        groups = HashGroups(hashes)
        flat_indices, counts = np.unique_counts(
            groups.spread(np.arange(len(groups.keys))) * len(rows) + row_indices
        )
        arrays = (
            np.bincount(flat_indices // len(rows)),
            flat_indices % len(rows),
            counts,
        )
        downcast = (
            values.astype(np.min_scalar_type(values.max(initial=0)))
            for values in arrays
        )
        return cls(rows["key"].to_numpy(), groups.keys, *downcast)

    def entries(
        self, sampled_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index into ``sampled_keys``, the feature index and the count for each entry of a sampled text."""
        rows, is_sampled = find_sorted(sampled_keys, self.keys)
        mask = is_sampled[self.texts]
        return (
            rows[self.texts[mask]],
            np.repeat(np.arange(len(self.features)), self.n_texts)[mask],
            self.counts[mask],
        )


class _TrainingSample:
    """Counts of all features in a sample of labelled texts, materialized in blocks. Rows are ordered by text hash."""

    def __init__(self, texts: DataFrame, max_rows: int):
        def build_blocks(batches: Batches) -> Batches:
            for batch in resize_batches(batches, "text", _SLICE_BYTES):
                labels = pa.ListArray.from_arrays(
                    [0, len(batch)], batch.select(["key", "grade"]).to_struct_array()
                )
                yield pa.record_batch(
                    {
                        "rows": labels,
                        "counts": [pickle.dumps(_FeatureCounts.of(batch), protocol=5)],
                    }
                )

        schema = "rows array<struct<key: bigint, grade: bigint>>, counts binary"
        self._blocks = stored(
            map_batches(
                texts.withColumn("key", F.xxhash64("text")), build_blocks, schema
            )
        )
        labels = (
            self._blocks.select(F.inline("rows"))
            .orderBy("key")
            .limit(max_rows)
            .toArrow()
        )
        self._keys = labels["key"].to_numpy()
        self.grades = labels["grade"].to_numpy()

    def columns(self, features: np.ndarray) -> SparseRows:
        """Collect the sparse matrix for ``features``. The entry order is independent of the partitioning."""
        keys = self._keys

        def select_features(block: _FeatureCounts) -> dict[str, np.ndarray]:
            (rows, local_indices, counts), (columns, is_selected) = block.entries(
                keys
            ), find_sorted(features, block.features)
            mask = is_selected[local_indices]
            return {
                "cell": rows[mask] * len(features) + columns[local_indices[mask]],
                "n": counts[mask].astype(np.int32),
            }

        entries = self._from_blocks(select_features, "cell bigint, n int").filter(
            F.lit(len(features) > 0)
        )
        collected = entries.toArrow().sort_by("cell")
        coordinates = np.divmod(collected["cell"].to_numpy(), max(len(features), 1))
        return SparseRows(
            len(keys),
            len(features),
            *coordinates,
            np.log2(1 + collected["n"].to_numpy()),
        )

    def steepest(
        self,
        score_gradients: np.ndarray,
        min_gradient: float,
        count: int,
        excluded: np.ndarray,
    ) -> np.ndarray:
        """Select up to ``count`` features with the largest frequency-normalized gradient, given abs(gradient) > ``min_gradient``."""
        keys = self._keys

        def compute_gradients(block: _FeatureCounts) -> dict[str, np.ndarray]:
            rows, local_indices, counts = block.entries(keys)
            sums = np.bincount(
                local_indices,
                score_gradients[rows] * np.log2(1.0 + counts),
                len(block.features),
            ).astype(np.float64)
            columns = {
                "feature": block.features.view(np.int64),
                "slope": sums,
                "n": block.n_texts.astype(np.int32),
            }
            is_new = ~find_sorted(excluded, block.features)[1]
            return {name: values[is_new] for name, values in columns.items()}

        block_gradients = self._from_blocks(
            compute_gradients, "feature bigint, slope double, n int"
        )
        total_gradients = block_gradients.groupBy("feature").agg(
            F.abs(F.sum("slope")).alias("slope"), F.sum("n").alias("n")
        )
        priority = F.round(F.col("slope") / F.sqrt("n"), 6)
        top_features = stored(
            total_gradients.filter(F.col("slope") > min_gradient)
            .orderBy(priority.desc(), "feature")
            .limit(count)
        )
        return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))

    def _from_blocks(
        self, function: Callable[[_FeatureCounts], dict[str, np.ndarray]], schema: str
    ) -> DataFrame:
        def map_blocks(batches: Batches) -> Batches:
            blobs = (blob for batch in batches for blob in batch["counts"])
            return (
                pa.record_batch(function(pickle.loads(blob.as_buffer())))
                for blob in blobs
            )

        return map_batches(self._blocks.select("counts"), map_blocks, schema)

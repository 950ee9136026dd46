"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

    P_n(w | h) = lambda * c(h w) / c(h) + (1 - lambda) * P_(n-1)(w | h without its first word),    P_0 = 1 / (V + 1)

The interpolation weight lambda depends on the order and on the bucket of the context count c(h). It is fitted
by leave-one-out estimation: each training document is removed from the counts and predicted from the rest, and
expectation-maximisation finds the weights that maximise the likelihood of these held-out tokens.

No n-gram is pruned, and the counts are never collected on one machine. N-grams are identified by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.llm.arrays import (
    HashGroups,
    extend_hashes,
    offsets_to_run_ids,
    run_sums,
    mix64,
)
from lowrank.llm.blocks import Block, Columns, Corpus
from lowrank.llm.frames import stored, text_or_empty
from lowrank.llm.words import TokenizedTexts

MAX_ORDER = 4
# Minimum context count of each bucket after bucket 0, which holds unseen contexts.
BUCKET_EDGES = np.array(
    [1, 2, 3, 5, 9, 17, 33, 65, 257, 1025, 4097, 16385, 65537, 1 << 20]
)

_START, _END = np.uint64(1), np.uint64(2)
# Order -> (bytes of text per distinct n-gram in a block, hash bytes shuffled per n-gram).
_SIZING = {1: (24, 8), 2: (8, 6), 3: (6, 6), 4: (6, 6)}
_N_BUCKETS = len(BUCKET_EDGES) + 1
_SCORE_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, "
    "unigram_score double, score double, left_out_score double, perplexity double"
)


@dataclass(frozen=True)
class TrainingSize:
    n_docs: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class ScoringResult:
    """``weights[n - 1, bucket]`` is the interpolation weight for order n. ``scores`` has one row per document."""

    size: TrainingSize
    weights: np.ndarray
    scores: DataFrame


def score_documents(docs: DataFrame, train: Column, order: int = 3) -> ScoringResult:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``train`` is true, and score all rows.

    Tokens are the ASCII-lowercased words followed by an end token, so a null or empty text has
    one token. The scores contain ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in
    training), the text's log10 probability as ``score``, and a baseline ``unigram_score`` with add-one
    smoothing. The model overfits its training texts, so rank or filter by ``left_out_score``, which
    excludes a row's own n-grams from the counts, or by the corresponding ``perplexity``.

    Duplicate rows are counted and scored individually, a null ``train`` is treated as false, and without
    training rows every score is 0. Other columns are ignored, and empty input gives no scores. A text is never
    split across blocks, and needs about 25 times its size in memory.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
    is_training = F.coalesce(train, F.lit(False)).alias("trained")
    corpus = Corpus(
        docs.select(
            F.col("doc_id").cast("bigint"), is_training, text_or_empty().alias("text")
        )
    )
    counts = [
        corpus.count(partial(_count, n), *_SIZING[n]) for n in range(1, order + 1)
    ]
    n_tokens, n_types = counts[0].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
    size = TrainingSize(docs.filter(is_training).count(), n_tokens or 0, n_types or 0)
    weights = fit_weights(
        *_held_out_counts(corpus, counts, size), uniform=1 / (size.n_types + 1)
    )
    return ScoringResult(
        size,
        weights,
        corpus.map_counted(counts, partial(_score_block, size, weights), _SCORE_SCHEMA),
    )


class _Tokens:
    """The tokens of a block. Document i spans tokens ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, block: Block):
        words = TokenizedTexts(block.texts)
        self.hashes = np.insert(words.hashes(), words.offsets[1:], _END)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.lengths = np.diff(self.offsets)
        self.trained = np.repeat(
            block.rows["trained"].to_numpy(zero_copy_only=False), self.lengths
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hash of the n-gram ending at each token, for increasing n. N-grams never span documents."""
        ngrams = self.hashes
        while True:
            yield ngrams
            ngrams = extend_hashes(self.previous(ngrams, _START), self.hashes)

    def previous(self, values: np.ndarray, fill_value: int | np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token. A context's count is that of the (n-1)-gram ending at the previous token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def _count(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(block)
    groups = HashGroups(next(islice(tokens.ngrams(), n - 1, None)))
    return groups.keys, groups.totals(tokens.trained.astype(np.int64))


def get_context_buckets(n: int, context_counts: np.ndarray) -> np.ndarray:
    """Map context counts to bucket indices. Unigrams have a single context, and therefore a single weight."""
    return (
        np.minimum(context_counts, 1)
        if n == 1
        else np.searchsorted(BUCKET_EDGES, context_counts, "right")
    )


def _held_out_counts(
    corpus: Corpus, counts: list[DataFrame], size: TrainingSize
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate held-out tokens into cells, returning buckets and mean frequencies per order, and token counts.

    Tokens in a cell have the same buckets, and frequencies within a factor of four. The number of
    cells is therefore bounded regardless of corpus size: under a million for trigrams.
    """
    sum_columns = [f"sum_{n}" for n in range(1, len(counts) + 1)]
    schema = ", ".join(
        ["cell bigint", "n bigint", *(f"{name} double" for name in sum_columns)]
    )
    cells = corpus.map_counted(counts, partial(_held_out_cells, size), schema)
    merged = stored(
        cells.groupBy("cell").agg(
            *(F.sum(name).alias(name) for name in ("n", *sum_columns))
        )
    )
    table = merged.toArrow().sort_by("cell")
    keys = table["cell"].to_numpy()
    n_events = table["n"].to_numpy()
    buckets = np.stack([keys >> (8 * index + 4) & 15 for index in range(len(counts))])
    return (
        buckets,
        np.stack([table[name].to_numpy() / n_events for name in sum_columns]),
        n_events,
    )


def _held_out_cells(
    size: TrainingSize, block: Block, totals: list[np.ndarray]
) -> Columns:
    tokens = _Tokens(block)
    doc_idx = offsets_to_run_ids(tokens.offsets)
    is_training = tokens.trained
    context_counts = size.n_tokens - tokens.lengths[doc_idx]
    cells = np.zeros(np.count_nonzero(is_training), np.int64)
    frequencies = []
    for n, (total, ngrams) in enumerate(zip(totals, tokens.ngrams()), 1):
        groups = HashGroups(ngrams)
        leave_one_out_counts = groups.spread(total) - groups.count_in_owner(doc_idx)
        context_counts = context_counts[is_training]
        frequency = leave_one_out_counts[is_training] / np.maximum(context_counts, 1)
        frequency_bin = np.where(
            frequency > 0, np.minimum((3 - np.frexp(frequency)[1]) >> 1, 15), 0
        )
        cells |= (get_context_buckets(n, context_counts) << 4 | frequency_bin) << 8 * (
            n - 1
        )
        frequencies.append(frequency)
        context_counts = tokens.previous(leave_one_out_counts, size.n_docs - 1)
    groups = HashGroups(mix64(cells.view(np.uint64)))
    sums = {
        f"sum_{n}": groups.totals(frequency)
        for n, frequency in enumerate(frequencies, 1)
    }
    return {"cell": cells[groups.firsts], "n": groups.totals()} | sums


def fit_weights(
    buckets: np.ndarray,
    frequencies: np.ndarray,
    n_events: np.ndarray,
    uniform: float,
    tol: float = 1e-6,
    max_iter: int = 1000,
) -> np.ndarray:
    """Fit the interpolation weights by expectation-maximisation.

    ``buckets`` and ``frequencies`` have one row per order and one column per event type.
    A pseudocount of 0.5 on each side keeps fitted weights away from 0 and 1, so no text has zero probability.
    """

    def sum_by_bucket(expected: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.bincount(bucket, events, _N_BUCKETS)
                for bucket, events in zip(buckets, expected)
            ]
        )

    weights = np.full((len(buckets), _N_BUCKETS), 0.5)
    weights[:, 0] = 0
    for _ in range(max_iter):
        terms = np.empty_like(frequencies)
        remaining_mass = np.ones(len(n_events))
        for index in reversed(range(len(buckets))):
            weight = weights[index, buckets[index]]
            terms[index], remaining_mass = remaining_mass * weight * frequencies[
                index
            ], remaining_mass * (1 - weight)
        cumulative = np.cumsum(terms, axis=0) + remaining_mass * uniform
        scale = n_events / cumulative[-1]
        updated = (sum_by_bucket(terms * scale) + 0.5) / (
            sum_by_bucket(cumulative * scale) + 1
        )
        updated[:, 0] = 0
        weights, change = updated, np.abs(updated - weights).max()
        if change < tol:
            break
    return weights


def _score_block(
    size: TrainingSize, weights: np.ndarray, block: Block, totals: list[np.ndarray]
) -> Columns:
    """Score a block. Row 0 of the arrays uses the full model; row 1 excludes each training document's own counts."""
    tokens = _Tokens(block)
    starts = tokens.offsets[:-1]
    doc_idx = offsets_to_run_ids(tokens.offsets)
    probabilities = np.full((2, len(doc_idx)), 1 / (size.n_types + 1))
    context_counts = [
        np.full(len(doc_idx), size.n_tokens),
        size.n_tokens - tokens.trained * tokens.lengths[doc_idx],
    ]
    for n, (total, ngrams) in enumerate(zip(totals, tokens.ngrams()), 1):
        groups = HashGroups(ngrams)
        counts = groups.spread(total)
        leave_one_out_counts = counts - tokens.trained * groups.count_in_owner(doc_idx)
        if n == 1:
            n_known = run_sums(counts > 0, tokens.offsets)
            unigram_scores = np.add.reduceat(
                np.log10((counts + 1) / (size.n_tokens + size.n_types + 1)), starts
            )
        for prob, count, n_context in zip(
            probabilities, (counts, leave_one_out_counts), context_counts
        ):
            prob += weights[n - 1][get_context_buckets(n, n_context)] * (
                count / np.maximum(n_context, 1) - prob
            )
        n_other_docs = size.n_docs - tokens.trained[starts]
        context_counts = [
            tokens.previous(counts, size.n_docs),
            tokens.previous(leave_one_out_counts, n_other_docs),
        ]
    scores, leave_one_out_scores = np.add.reduceat(
        np.log10(probabilities), starts, axis=1
    )
    return {
        "doc_id": block.rows["doc_id"],
        "trained": block.rows["trained"],
        "n_tokens": tokens.lengths,
        "n_known": n_known,
        "unigram_score": unigram_scores,
        "score": scores,
        "left_out_score": leave_one_out_scores,
        "perplexity": 10 ** (-leave_one_out_scores / tokens.lengths),
    }

"""Quality filters with adaptive thresholds per language and source, using only built-in SQL functions.

A fixed cutoff on capitalization or word length tuned for English news rejects good German or good code.
Instead, each (language, source) group has a quantile sketch per signal, and a document fails when it
falls far outside its group's quartiles. Unlike percentile trimming, this rejects nothing in a clean group.

A sketch counts values in logarithmic buckets (Masson, Rim and Lee, 2019). Sketches merge by adding
counts, so the thresholds do not depend on how the documents are partitioned or batched.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowrank.llm.frames import (
    WORD_PATTERN,
    pack_passthrough_columns,
    let,
    stored,
    text_or_empty,
)
from lowrank.operators.frames import with_column_evaluated_once
from lowrank.operators.joins import join_lookup

# Base rule applied to every group: a minimum word count and a maximum share of words in repeated n-grams.
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Ratio between adjacent buckets, which bounds the relative quantile error at 0.5%. Per-document
# counts (always below 2^31) and their ratios fall into fewer than 4,400 buckets.
BUCKET_RATIO = 1.01

_LENGTH = "length"


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as a ratio of two counts. ``min_spread`` is a floor on its interquartile range."""

    name: str
    numerator: str
    denominator: str
    min_spread: float

    def value(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 1.0),
    Signal("symbols", "n_symbols", "word_chars", 0.005),
    Signal("capitals", "n_capitals", "word_chars", 0.04),
    Signal("non_letters", "n_non_letters", "word_chars", 0.04),
    Signal("dup_lines", "n_dup_lines", "n_lines", 0.1),
)


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``base_failed`` for each ``text``, without a shuffle.

    ``word_chars`` counts code points in words. ``n_lines`` counts lines that contain a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    5-gram that occurs more than once. Null or empty text gets zero counts and fails the base rule.
    Processing a text takes about 50 times its size in memory.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        _split_words(text),
        lambda word_list: let(
            lines, lambda line_list: _counts(text, word_list, line_list)
        ),
    )
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    return (
        docs.select(
            pack_passthrough_columns(docs, *COUNT_COLUMNS), counts.alias("counts")
        )
        .select("carried.*", "counts.*")
        .withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words),
        )
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
    }
    return F.struct(
        *(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )


def _split_words(text: Column) -> Column:
    """Split text into words. Equivalent to matching ``WORD_PATTERN``, but twice as fast."""
    normalized = reduce(
        lambda acc, whitespace: F.replace(acc, F.lit(whitespace), F.lit(" ")),
        "\t\n\v\f\r",
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified word for word."""

    def ngram_at(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(WINDOW_WORDS)]

    def hash_ngrams(word_hashes: Column) -> Column:
        start_hashes = F.slice(
            word_hashes,
            1,
            F.greatest(F.size(word_hashes) - (WINDOW_WORDS - 1), F.lit(0)),
        )
        return F.transform(
            start_hashes, lambda _, start: F.xxhash64(*ngram_at(word_hashes, start))
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, n_words: acc + n_words)

    def count_from_hashes(ngram_hashes: Column) -> Column:
        candidate_starts = _duplicate_key_starts(
            F.transform(ngram_hashes, _key_start_struct)
        )
        ngrams = F.transform(
            candidate_starts,
            lambda start: _key_start_struct(
                F.concat_ws(" ", *ngram_at(words, start)), start
            ),
        )
        has_repeats = F.size(F.array_distinct(ngram_hashes)) < F.size(ngram_hashes)
        return F.when(
            has_repeats,
            let(F.sort_array(_duplicate_key_starts(ngrams)), count_covered_words),
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_from_hashes,
    )


def _key_start_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_key_starts(entries: Column) -> Column:
    """Return the start positions of entries with duplicate keys. Sorting makes this O(n log n) rather than O(n^2)."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                F.get(sorted_entries, i - 1)["key"], F.get(sorted_entries, i + 1)["key"]
            )

        return F.filter(sorted_entries, is_duplicate)["start"]

    return let(F.sort_array(entries), find_duplicate_starts)


def _group_key() -> Column:
    """Build the [lang, source] key. Using an array makes it null-safe in both grouping and joins."""
    return F.array(F.col("lang").cast("string"), F.col("source").cast("string")).alias(
        "group"
    )


def signal_sketches(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per [lang, source] ``group`` and ``signal``, with a count ``n`` per bucket ``value``.

    Only documents that pass the base rule are counted. Each task partially aggregates before the
    shuffle, and the buckets of a large source are spread across tasks. Sketches from several batches
    can be saved, unioned and passed to ``adaptive_thresholds``.
    """
    values = {_LENGTH: F.col("n_words").cast("double")} | {
        signal.name: signal.value() for signal in SIGNALS
    }
    signal_structs = F.array(
        *(
            F.struct(F.lit(name).alias("signal"), value.alias("value"))
            for name, value in values.items()
        )
    )
    bucket = F.coalesce(
        F.pow(BUCKET_RATIO, F.rint(F.log(BUCKET_RATIO, "value"))), F.lit(0.0)
    ).alias("value")
    signals_df = metrics_df.filter(~F.col("base_failed")).select(
        _group_key(), F.inline(signal_structs)
    )
    return signals_df.groupBy("group", "signal", bucket).agg(F.count("*").alias("n"))


def adaptive_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = 3.0,
    language_prior_size: int = 64,
    corpus_prior_size: int = 8,
) -> DataFrame:
    """Compute a ``limits`` map per ``group``, with each signal's quartiles and the ``margin`` allowed beyond them.

    The margin is ``iqr_multiplier`` times the interquartile range. Each group's sketch is smoothed with
    ``language_prior_size`` pseudo-observations at evenly spaced quantiles of its language. A group of n
    documents therefore has weight n / (n + ``language_prior_size``) in its thresholds, and by default
    determines both quartiles from about 200 documents. Languages are smoothed the same way with
    ``corpus_prior_size``, which is smaller because languages differ more.
    """
    sketches, prior = stored(sketches), None
    for depth, prior_size in enumerate((corpus_prior_size, language_prior_size)):
        probs = F.lit([(i + 0.5) / prior_size for i in range(prior_size)]).cast(
            "array<double>"
        )
        prior_buckets = F.transform(
            probs,
            lambda prob: F.struct(_quantile(prob).alias("value"), F.lit(1).alias("n")),
        )
        parent_sketches = _merge_sketches(sketches, depth, prior)
        prior = stored(
            parent_sketches.select(
                F.col("group").alias("parent"),
                "signal",
                prior_buckets.alias("imagined"),
            )
        )

    lower, median, upper = (_quantile(F.lit(prob)) for prob in (0.25, 0.5, 0.75))
    quartiles = _merge_sketches(sketches, 2, prior).withColumns(
        {"lower": lower, "median": median, "upper": upper}
    )
    min_spreads = F.create_map(
        *(
            F.lit(item)
            for signal in SIGNALS
            for item in (signal.name, signal.min_spread)
        )
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), F.try_element_at(min_spreads, F.col("signal"))
    )
    limits = F.struct(
        "signal", F.struct("lower", "median", "upper", margin.alias("margin"))
    )
    return quartiles.groupBy("group").agg(
        F.map_from_entries(F.collect_list(limits)).alias("limits")
    )


def _merge_sketches(
    sketches: DataFrame, depth: int, prior: DataFrame | None
) -> DataFrame:
    """Roll up sketches by the first ``depth`` key fields into sorted ``buckets``, adding the parent's ``prior``."""
    bucket_counts = sketches.groupBy(
        F.slice("group", 1, depth).alias("group"), "signal", "value"
    ).agg(F.sum("n").alias("n"))
    merged_df = bucket_counts.groupBy("group", "signal").agg(
        F.collect_list(F.struct("value", "n")).alias("buckets")
    )
    if prior is not None:
        joined_df = join_lookup(
            merged_df.withColumn("parent", F.slice("group", 1, depth - 1)),
            prior,
            ["parent", "signal"],
        )
        merged_df = joined_df.select(
            "group", "signal", F.concat("buckets", "imagined").alias("buckets")
        )
    total = F.aggregate("buckets.n", F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    return with_column_evaluated_once(
        with_column_evaluated_once(merged_df, "total", total),
        "buckets",
        F.sort_array("buckets"),
    )


def _quantile(prob: Column) -> Column:
    """Return the first value in the sorted ``buckets`` whose cumulative count reaches ``prob`` times ``total``."""

    def accumulate(acc: Column, bucket: Column) -> Column:
        updated = F.struct(
            bucket["value"].alias("value"), (acc["n"] + bucket["n"]).alias("n")
        )
        return F.when(acc["n"] < prob * F.col("total"), updated).otherwise(acc)

    return F.aggregate(
        "buckets", F.expr("named_struct('value', 0D, 'n', 0L)"), accumulate
    )["value"]


def apply_quality_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame | None = None
) -> DataFrame:
    """Add the ``kept`` flag and ``failed_signals`` names to the output of ``measure_quality``.

    By default ``thresholds`` are computed from ``metrics_df``, which is then read twice and should be
    materialized. Ratios are noisier in short texts, so for texts below the median length the margins
    scale by sqrt(median length / length). Values exactly on a threshold pass, as do groups without
    thresholds. A null ``lang`` or ``source`` forms its own group, duplicate rows are counted and
    evaluated individually, and empty input returns an empty result.
    """
    if thresholds is None:
        thresholds = stored(adaptive_thresholds(signal_sketches(metrics_df)))
    values = F.struct(*(signal.value().alias(signal.name) for signal in SIGNALS)).alias(
        "values"
    )
    signals_df = metrics_df.select(
        pack_passthrough_columns(metrics_df, "kept", "failed_signals"),
        _group_key(),
        values,
        "n_words",
        "base_failed",
    )
    margin_scale = F.sqrt(
        F.greatest(
            F.try_divide(F.col("limits")[_LENGTH]["median"], "n_words"), F.lit(1.0)
        )
    )

    def name_if_failed(signal: Signal) -> Column:
        value = F.col("values")[signal.name]
        limit = F.col("limits")[signal.name]
        excess = F.greatest(limit["lower"] - value, value - limit["upper"])
        return F.when(excess > limit["margin"] * margin_scale, signal.name)

    failed_signals = F.array_compact(F.array(*map(name_if_failed, SIGNALS)))
    is_kept = ~F.col("base_failed") & (F.size(failed_signals) == 0)
    joined_df = join_lookup(signals_df, thresholds, ["group"], "left")
    return joined_df.select(
        "carried.*", is_kept.alias("kept"), failed_signals.alias("failed_signals")
    )


def filter_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass ``apply_quality_thresholds``, with the same columns.

    Requires ``text``, ``lang`` and ``source`` columns.
    """
    packed_df = docs.select(
        pack_passthrough_columns(docs).alias("document"), "text", "lang", "source"
    )
    return (
        apply_quality_thresholds(stored(measure_quality(packed_df).drop("text")))
        .filter("kept")
        .select("document.*")
    )

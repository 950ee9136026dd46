from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowrank.llm import blocks
from lowrank.llm.arrays import HashGroups, argsort_hashes, list_array
from lowrank.llm.frames import text_or_empty
from lowrank.llm.words import TokenizedTexts
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    split_lowercase_words,
    with_edge_case_rows,
)


@settings(deadline=None)
@given(
    st.lists(
        st.text("aAé\0 \n", max_size=30) | st.text("ab", min_size=15, max_size=18),
        max_size=6,
    )
)
def test_hashes_match_iff_words_match(texts):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [split_lowercase_words(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)))
def test_argsort_hashes_is_stable_even_when_only_low_bits_differ(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


@pytest.mark.parametrize("max_fan_out, key_bytes", [(1000, 4), (4, 6), (8, 8)])
def test_global_word_counts_are_correct_for_any_fan_out(
    spark, small_blocks, monkeypatch, max_fan_out, key_bytes
):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", max_fan_out)
    generator = TextGenerator(24)
    rows = with_edge_case_rows([generator.text(100) for _ in range(100)])
    expected = Counter(word for _, text in rows for word in split_lowercase_words(text))

    def count_block_words(block):
        groups = HashGroups(TokenizedTexts(block.texts).hashes())
        return groups.keys, groups.totals()

    def attach_word_counts(block, totals):
        words = TokenizedTexts(block.texts)
        return {
            "text": block.texts,
            "counts": list_array(
                words.offsets, HashGroups(words.hashes()).spread(totals[0])
            ),
        }

    corpus = blocks.Corpus(documents(spark, rows).select(text_or_empty().alias("text")))
    counts_df = corpus.count(count_block_words, 5, key_bytes)
    assert counts_df.groupBy().sum("n_counted", "n_distinct").first() == (
        expected.total(),
        len(expected),
    )
    actual = corpus.map_counted(
        [counts_df], attach_word_counts, "text string, counts array<bigint>"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (text or "", [expected[word] for word in split_lowercase_words(text)])
        for _, text in rows
    )

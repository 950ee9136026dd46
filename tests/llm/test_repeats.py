import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lowrank.llm import queries, repeats
from lowrank.llm.suffix_arrays import lcp_array, suffix_array
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)


def brute_force_repeats(rows, length):
    """Yield each row's ID, byte count, removed byte count, repeated spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removed_mask = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removed_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        remaining = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), int(removed_mask.sum()), list(
            zip(boundaries[::2], boundaries[1::2])
        ), remaining


def collect_repeats(docs, length):
    rows = repeats.find_repeats(docs, length).collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            [*map(tuple, row.spans)],
            bytes(row.kept),
        )
        for row in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"abab", b"\0" * 9]), max_size=40
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    expected = [
        len(os.path.commonprefix([text[current:], text[previous:]]))
        for current, previous in zip(order, [len(text), *order])
    ]
    assert lcp_array(data, order).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from(b"\0a\xff")] * 3).map(bytes), min_size=1),
        max_size=12,
    )
)
def test_merge_runs_reports_each_duplicate_window_once_per_run(runs):
    def build_sorted_run(run_id, windows):
        records = [(run_id, rank, False) for rank in range(len(windows))]
        return np.array(sorted(windows), "S3"), np.array(
            records, [("run", int), ("rank", int), ("repeated", bool)]
        )

    merged = repeats.merge_runs(build_sorted_run(*run) for run in enumerate(runs))
    counts = Counter(window for run in runs for window in run)
    expected = [
        (run_id, rank)
        for run_id, run in enumerate(runs)
        for rank, window in enumerate(sorted(run))
        if counts[window] > 1
    ]
    assert (
        sorted(record[:2] for batch in merged for record in batch.tolist()) == expected
    )


@pytest.mark.parametrize("length", [12, 400])
def test_spans_match_brute_force_over_many_shards(
    spark, small_blocks, monkeypatch, length
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4000)
    monkeypatch.setattr(repeats, "LANE_BYTES", 500 * length)
    text_gen = TextGenerator(5)
    shared_passage = text_gen.text(150)
    intra_doc_passage = text_gen.text(90)
    texts = [text_gen.text(text_gen.random.randint(1, 200)) for _ in range(20)]
    texts += [
        f"{text_gen.text(20)} {shared_passage[text_gen.random.randrange(200) :]} {text_gen.text(20)}"
        for _ in range(40)
    ]
    texts += [text_gen.edited(shared_passage, 2) for _ in range(10)] + [
        f"{intra_doc_passage} between {intra_doc_passage}",
        "é" * 4000,
        "\0" * 900,
    ]
    at_threshold, below_threshold = (
        "".join(text_gen.random.choices("abcdefgh", k=size))
        for size in (length, length - 1)
    )
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:5],
        at_threshold[5:],
        text_gen.text(100),
    ]
    rows = with_edge_case_rows(texts)
    assert sort_rows(collect_repeats(documents(spark, rows), length)) == sort_rows(
        brute_force_repeats(rows, length)
    )


def test_long_periodic_text_is_removed_as_one_span(spark):
    text_gen = TextGenerator(6)
    rows = [(1, f"{text_gen.text(50)}|{'tick tock ' * 300_000}|{text_gen.text(50)}")]
    ((_, _, n_removed, spans, _),) = collect_repeats(documents(spark, rows), 400)
    assert (n_removed, len(spans)) == (3_000_000, 1)


def test_remove_repeats_preserves_utf8_boundaries_and_all_columns(spark):
    """In UTF-8, é and è share their first byte, and é and © share their last byte."""
    shared_passage = " the same passage in both "
    rows = [(1, f"aé{shared_passage}éb"), (2, f"c©{shared_passage}èd"), (3, None)]
    expected = [(1, "ab"), (2, "cd"), (3, "")]
    extra_columns = "kept spans carried rest block"
    deduplicated_df = repeats.remove_repeats(
        with_columns(documents(spark, rows), extra_columns).drop("n_chars"), 16
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        with_columns(documents(spark, expected), extra_columns)
        .drop("n_chars")
        .collect()
    )


def test_empty_table(spark):
    assert collect_repeats(documents(spark, []), 400) == []


def test_table_with_only_null_texts(spark):
    assert (
        repeats.remove_repeats(
            documents(spark, [(1, None)] * 2).select("text")
        ).collect()
        == [("",)] * 2
    )


def test_finds_repeats_of_multiple_lengths_with_single_sort(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 4000)
    text_gen = TextGenerator(8)
    shared_passage = text_gen.text(100)
    randrange = text_gen.random.randrange
    texts = [
        text_gen.text(randrange(9))
        + shared_passage[randrange(300) : randrange(200, 600)]
        + text_gen.text(randrange(3))
        for _ in range(60)
    ]
    rows = with_edge_case_rows(texts)
    lengths = (20, 150, 400)
    result = repeats.find_repeats_at(
        documents(spark, rows), {f"at{n}": repeats.RepeatSettings(n) for n in lengths}
    ).collect()
    for length in lengths:
        fields = ((row.doc_id, *row[f"at{length}"]) for row in result)
        actual = (
            (*id_and_counts, [*map(tuple, spans)], bytes(remaining))
            for *id_and_counts, spans, remaining in fields
        )
        assert sort_rows(actual) == sort_rows(brute_force_repeats(rows, length))


def test_query_matches_brute_force(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    result = {
        row.doc_id: row for row in queries.repeated_passages(spark, tables).collect()
    }
    assert len(result) == len(rows)
    for doc_id, n_bytes, n_removed, spans, remaining in brute_force_repeats(rows, 400):
        assert result[doc_id][1:5] == (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
    for (doc_id, text), (*_, spans, _) in zip(
        rows, brute_force_repeats(rows, queries.PASSAGE_BYTES)
    ):
        boundaries = [0, *(boundary for span in spans for boundary in span), None]
        remaining_segments = (
            text.encode()[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        assert result[doc_id].text == "".join(
            segment.decode(errors="ignore") for segment in remaining_segments
        )
        n_span_bytes = sum(end - start for start, end in result[doc_id].spans)
        assert (
            n_span_bytes
            == result[doc_id].n_passage_bytes
            == len(text.encode()) - len(result[doc_id].text.encode())
        )

"""Test SimHash components against a brute-force pairwise comparison. All texts are synthetic."""

from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lowrank.llm import queries, simhash
from lowrank.llm.components import compact_edges
from lowrank.llm.hamming import HammingBalls, ball_size
from lowrank.llm.simhash import (
    drop_simhash_duplicates,
    fingerprint,
    fingerprint_links,
    simhash_components,
)
from lowrank.llm.xxh64 import xxh64
from lowrank.operators import joins
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    split_lowercase_words,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)


def reference_simhash(text, width=3):
    words = split_lowercase_words(text)
    shingles = [
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def label_connected_components(n_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(n_nodes)
    for left, right in edges:
        if labels[left] != labels[right]:
            labels[labels == max(labels[left], labels[right])] = min(
                labels[left], labels[right]
            )
    return labels.tolist()


def label_hamming_components(hashes, radius):
    hashes = np.array(hashes, np.uint64)
    return label_connected_components(
        len(hashes), np.argwhere(np.bitwise_count(hashes[:, None] ^ hashes) <= radius)
    )


def expected_rows(rows, width=3, radius=3):
    fingerprints = [reference_simhash(text, width) for _, text in rows]
    labels = label_hamming_components(fingerprints, radius)
    component_ids = {}
    for doc_id, label in sorted(
        (doc_id, label)
        for (doc_id, _), label in zip(rows, labels)
        if doc_id is not None
    ):
        component_ids.setdefault(label, doc_id)
    return sort_rows(
        (doc_id, fp, component_ids.get(label))
        for (doc_id, _), fp, label in zip(rows, fingerprints, labels)
    )


def collect_unsigned_rows(df):
    return sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in df.collect()
    )


def make_random_walk_fingerprints(seed, count=400):
    """Generate distinct fingerprints by flipping a few random bits of earlier ones."""
    rng = np.random.default_rng(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(fingerprints) < count:
        flipped_bits = rng.choice(64, rng.integers(1, 8), replace=False).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def collect_links(balls, fingerprints, budget):
    shard_ids = balls.shard_of(fingerprints)[:, None] ^ balls.offsets
    shards = (
        (shard, fingerprints[(shard_ids == shard).any(axis=1)])
        for shard in np.unique(shard_ids)
    )
    return np.concatenate(
        [
            links
            for shard, members in shards
            for links in balls.links_in(shard, members, budget)
        ]
    )


@settings(deadline=None, max_examples=20)
@given(st.binary(min_size=200, max_size=200), st.integers(0, 2**64 - 1))
def test_xxh64_matches_xxhash_library_for_every_slice(data, seed):
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[start:end], seed)
        for start, end in zip(starts, ends)
    ]
    assert (
        xxh64(np.frombuffer(data, np.uint8), starts, ends - starts, seed).tolist()
        == expected
    )


@pytest.mark.parametrize("shard_bits", [1, 7, 26])
def test_shards_contain_each_variant_within_half_radius_exactly_once(shard_bits):
    balls = HammingBalls(3, shard_bits)
    center = make_random_walk_fingerprints(0)[7:8]
    variants = []
    for shard in balls.shard_of(center) ^ balls.offsets:
        for batch, _ in balls.variants_in(shard, center, 500):
            assert (balls.shard_of(batch) == shard).all()
            variants += batch.tolist()
    assert len(variants) == len(set(variants)) == ball_size(3) == 2081
    assert max((variant ^ int(center[0])).bit_count() for variant in variants) == 2


@pytest.mark.parametrize(
    ("radius", "shard_bits", "budget"),
    [(r, 5, 10**6) for r in range(7)] + [(3, 2, 20_000)],
)
def test_links_yield_same_components_as_pairwise_comparison(radius, shard_bits, budget):
    hashes = make_random_walk_fingerprints(radius, 400 if radius < 5 else 60)
    links = collect_links(HammingBalls(radius, shard_bits), hashes, budget)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) <= radius).all()
    assert label_connected_components(
        len(hashes), np.searchsorted(hashes, links)
    ) == label_hamming_components(hashes, radius)


def test_fingerprints_four_bits_apart_collide_but_do_not_link():
    assert not len(
        collect_links(HammingBalls(3, 3), np.array([0, 0b1111], np.uint64), 10**6)
    )


@pytest.mark.parametrize("budget", [20, 10**6])
def test_compact_edges_preserves_connected_components(budget):
    edges = np.random.default_rng(0).integers(0, 300, (200, 2))
    compacted_edges = np.concatenate(
        list(compact_edges(np.array_split(edges, 31), budget))
    )
    assert label_connected_components(
        300, compacted_edges
    ) == label_connected_components(300, edges)


def test_link_count_is_linear_in_dense_component_size(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_VARIANTS", 5000)
    fingerprints = sorted(
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(20), size)
    )
    links = fingerprint_links(
        spark.createDataFrame(zip(fingerprints), "fingerprint long")
    ).collect()
    assert set(
        label_connected_components(
            len(fingerprints), np.searchsorted(fingerprints, links)
        )
    ) == {0}
    assert len(links) <= 3 * len(fingerprints)


def make_near_duplicates():
    text_gen = TextGenerator(1)
    texts = [
        text_gen.text(n_words)
        for n_words in (3, 4, 6, 254, 257, 258, 400, 400, 600, 30_000)
    ]
    for _ in range(25):
        texts.append(text_gen.edited(texts[-1] if len(texts) > 10 else texts[6], 1))
    return with_edge_case_rows(
        [
            *texts,
            *[texts[7].upper()] * 3,
            *[texts[8]] * 25,
            texts[8].replace(" ", "\t "),
        ]
    )


@pytest.mark.parametrize(
    ("width", "radius", "broadcast_bytes"),
    [(3, 3, 1 << 25), (3, 3, 0), (1, 2, 1 << 25)],
)
def test_components_match_brute_force(
    spark, monkeypatch, width, radius, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    rows = make_near_duplicates()
    docs = with_columns(
        documents(spark, rows), "fingerprint row leader root component_id"
    )
    expected = expected_rows(rows, width, radius)
    assert (
        collect_unsigned_rows(
            simhash_components(docs, shingle_words=width, radius=radius)
        )
        == expected
    )
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for *_, component_id in expected}) + 3
    )


def test_fingerprint_bit_is_zero_on_tie(spark):
    first, second = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert (
        spark.range(1).select(fingerprint(F.lit("A b C d"), 3)).first()[0] % 2**64
        == first & second
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = TextGenerator(2).text(900)
    other_text = TextGenerator(3).text(50)
    rows = [
        (5, text),
        (3, text + " more"),
        (None, text),
        (8, other_text),
        (8, other_text),
        (9, None),
        (11, " "),
    ]
    docs = with_columns(documents(spark, rows), "fingerprint row carried a.b")
    deduplicated_df = drop_simhash_duplicates(docs, shingle_words=3)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        docs.filter("doc_id IN (3, 8, 9)").distinct().collect()
    )


def test_texts_without_words_form_one_component(spark):
    assert collect_unsigned_rows(
        simhash_components(documents(spark, [(4, None), (2, "")]))
    ) == [(2, 0, 2), (4, 0, 2)]


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    expected = expected_rows(read_table_rows(tables, "documents", "doc_id", "text"))
    expected_hex = sort_rows(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
    assert sort_rows(queries.simhash_groups(spark, tables).collect()) == expected_hex

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lowrank.llm import mixing, queries
from lowrank.operators import joins
from tests.llm.samples import (
    TextGenerator,
    documents,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
    split_words,
)


def allocate_with_caps(total, weights, caps):
    capped = set()
    while True:
        remaining, uncapped_weight = total - sum(caps[i] for i in capped), sum(
            w for i, w in enumerate(weights) if i not in capped
        )
        targets = [
            caps[i] if i in capped else remaining * w / (uncapped_weight or 1)
            for i, w in enumerate(weights)
        ]
        if not (
            over_cap := {i for i, target in enumerate(targets) if target > caps[i]}
        ):
            return targets
        capped |= over_cap


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 1000)), max_size=12),
    st.integers(0, 5000),
)
def test_capped_shares_match_iterative_reallocation(sources, total):
    weights = [weight for weight, _ in sources]
    caps = [cap for _, cap in sources]
    assert mixing.allocate_capped_shares(total, weights, caps) == pytest.approx(
        allocate_with_caps(total, weights, caps)
    )


def test_shard_quotas_are_exact_and_hypergeometric():
    quotas = np.array([20_000, 0, 9_990, 30])
    offsets, counts = map(
        np.array,
        zip(*(mixing.shard_quota(quotas, 100, shard, seed=1) for shard in range(301))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist() and counts.sum(
        axis=1
    ).tolist() == [100] * 300 + [20]
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert counts[:300, 0].var() == pytest.approx(100 * 2 / 9, rel=0.25)


@pytest.mark.parametrize("limit", [1, 2, 5, 64, 1000])
def test_permutations_are_bijective_and_differ_by_key(limit):
    values = np.arange(limit)
    limits = np.full(limit, limit)
    first, second = (
        mixing.permute(values, limits, np.full(limit, key)).tolist() for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(limit))
    assert limit < 64 or sorted(first) != first != second


def test_mix_meets_targets_with_balanced_shards_regardless_of_partitioning(
    spark, configure
):
    text_gen = TextGenerator(18)
    sources = ["hot"] * 6 + ["mid", "mid", None, "unweighted"]
    texts = with_edge_case_rows(
        [text_gen.text(text_gen.random.randint(1, 60)) for _ in range(1500)]
    )
    rows = [
        (*row, None, "tiny" if i < 20 else sources[i % 10])
        for i, row in enumerate(texts)
    ]

    def run_mix(n_partitions):
        configure("spark.sql.shuffle.partitions", n_partitions)
        docs = with_columns(
            documents(spark, rows, n_partitions), "size shard start draw target"
        )
        mix = mixing.mix_sources(
            docs,
            {"hot": 1, "mid": 2, None: 1, "tiny": 2},
            block_size=64,
            shard_blocks=100,
        )
        return {
            row.source: row for row in mix.targets.collect()
        }, mix.documents.collect()

    targets, sampled_rows = run_mix(2)
    assert sorted(sampled_rows, key=lambda row: row.shard) == sorted(
        run_mix(7)[1], key=lambda row: row.shard
    )
    assert (
        targets["tiny"].target == 3 * targets["tiny"].source_size
        and targets["unweighted"].target == 0
    )
    assert sum(row.target for row in targets.values()) == pytest.approx(
        sum(len(split_words(row[1])) for row in rows)
    )
    sampled_sizes = Counter()
    shard_sizes = defaultdict(Counter)
    for row in sampled_rows:
        assert row.size == len(split_words(row.text)) > 0
        assert (row.start, row.draw, row.target) == ("start", "draw", "target")
        sampled_sizes[row.source] += row.size
        shard_sizes[row.shard][row.source] += row.size
    for source, row in targets.items():
        assert (
            abs(sampled_sizes[source] - row.target)
            <= max(len(split_words(doc[1])) for doc in rows if doc[3] == source) / 2
        )
    input_counts = Counter((row[0], row[1], row[3]) for row in rows)
    for epoch in range(3):
        assert (
            Counter(
                (row.doc_id, row.text, row.source)
                for row in sampled_rows
                if row.epoch == epoch
            )
            <= input_counts
        )
    for shard in range(len(shard_sizes) - 1):
        assert shard_sizes[shard].total() == pytest.approx(6400, rel=0.2)
        assert shard_sizes[shard]["mid"] / shard_sizes[shard].total() == pytest.approx(
            sampled_sizes["mid"] / sampled_sizes.total(), abs=0.2
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_table_without_words_produces_empty_mix(spark, rows):
    assert (
        mixing.mix_sources(
            documents(spark, rows), queries.alternating_weights
        ).documents.collect()
        == []
    )


def test_document_larger_than_multiple_shards_is_not_split(spark):
    docs = documents(spark, [(1, "word " * 300_000)])
    sampled_df = mixing.mix_sources(
        docs, {"web": 1}, share=2.4, shard_blocks=10
    ).documents
    assert sorted(
        (row.epoch, row.size, len(row.text)) for row in sampled_df.collect()
    ) == [(epoch, 300_000, 1_500_000) for epoch in (0, 1)]


def test_query_targets_and_sampled_sizes(spark, tables):
    rows = read_table_rows(tables, "documents", "doc_id", "text", "source")
    sizes = defaultdict(list)
    for _, text, source in rows:
        sizes[source].append(len(split_words(text)))
    names = sorted(sizes, key=lambda name: (name is None, name))
    totals = [sum(sizes[name]) for name in names]
    targets = dict(
        zip(
            names,
            allocate_with_caps(
                sum(totals),
                ([5, 2, 1] * len(names))[: len(names)],
                [3 * n for n in totals],
            ),
        )
    )
    result = {row.doc_id: row for row in queries.source_mix(spark, tables).collect()}
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        row = result[doc_id]
        assert row[1:4] == (
            len(split_words(text)),
            sum(sizes[source]),
            pytest.approx(targets[source]),
        )
        assert row.taken in [n_copies * row.size for n_copies in range(4)]
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name]) <= max(sizes[name]) / 2
        for name in names
    )


def test_query_reports_block_to_shard_assignments(spark, tables, monkeypatch):
    monkeypatch.setitem(mixing.mix_sources.__kwdefaults__, "shard_blocks", 16)
    result = queries.source_mix(spark, tables).collect()
    names, targets = zip(*sorted({(row.source, row.target) for row in result}))
    quotas = np.ceil(np.divide(targets, 2048)).astype(np.int64)
    assignments = {
        (names[i], block): shard
        for i, block, shard in mixing.deal_blocks(spark, quotas, 16, 0).collect()
    }
    assert set(assignments) == {
        (name, block) for name, quota in zip(names, quotas) for block in range(quota)
    }
    for shard in set(assignments.values()):
        block_counts = Counter(
            name
            for (name, _), assigned_shard in assignments.items()
            if assigned_shard == shard
        )
        assert [block_counts[name] for name in names] == mixing.shard_quota(
            quotas, 16, shard, 0
        )[1].tolist()
        positions = sorted(
            copy.position
            for row in result
            for copy in row.copies
            if copy.shard == shard
        )
        assert positions == list(range(len(positions)))
    assert all(
        assignments[row.source, copy.block] == copy.shard
        for row in result
        for copy in row.copies
    )
    assert all(row.taken == row.size * len(row.copies) for row in result)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_mix_includes_only_assigned_blocks(spark, monkeypatch, broadcast_bytes):
    original_deal_blocks = mixing.deal_blocks
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        mixing,
        "deal_blocks",
        lambda *args: original_deal_blocks(*args).filter("shard != 1"),
    )
    docs = documents(
        spark,
        [
            (doc_id, "one two three four", None, "ab"[doc_id % 2])
            for doc_id in range(120)
        ],
    )
    sampled_rows = mixing.mix_sources(
        docs, {"a": 1, "b": 2}, block_size=8, shard_blocks=20
    ).documents.collect()
    assert Counter(row.shard for row in sampled_rows) == {0: 40, 2: 40}
    assert set(Counter((row.source, row.block) for row in sampled_rows).values()) == {2}

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from lowrank.llm import jaccard, queries
from lowrank.llm.arrays import lengths_to_offsets
from lowrank.llm.components import component_roots
from lowrank.llm.crowds import partition_crowds
from lowrank.llm.set_index import SetIndex, JaccardThreshold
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


def brute_force_similar_pairs(rows, width, similarity):
    shingle_sets = []
    inverted_index = defaultdict(list)
    for index, (_, text) in enumerate(rows):
        words = split_lowercase_words(text)
        shingle_sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(index)
    threshold = Fraction(str(similarity))
    adjacency = []
    for index, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != index
        )
        adjacency.append(
            {
                other
                for other, n in overlaps.items()
                if n >= threshold * (len(shingles) + len(shingle_sets[other]) - n)
            }
        )
    expected = []
    for index, (doc_id, _) in enumerate(rows):
        visited = frontier = {index}
        while (
            frontier := {other for node in frontier for other in adjacency[node]}
            - visited
        ):
            visited = visited | frontier
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        expected.append(
            (doc_id, len(shingle_sets[index]), component_id, len(adjacency[index]))
        )
    return expected


def make_corpus_with_duplicates():
    text_gen = TextGenerator(1)
    texts = [text_gen.text(text_gen.random.randint(5, 150)) for _ in range(40)]
    footer = text_gen.text(25)
    base_text = text_gen.text(120)
    texts += [
        f"{text_gen.text(text_gen.random.randint(1, 12))}\n{footer}" for _ in range(40)
    ]
    texts += [
        text_gen.edited(base_text, text_gen.random.randint(0, 4)) for _ in range(150)
    ]
    texts += [f"{texts[3]} serial{number}" for number in range(10)] + [
        f"a b c d e f g{number}" for number in range(4)
    ]
    for _ in range(25):
        texts.append(
            text_gen.edited(
                texts[-1] if len(texts[-1]) > 300 else text_gen.text(100), 1
            )
        )
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "width, similarity, broadcast_bytes", [(3, 0.9, joins.BROADCAST_BYTES), (5, 0.8, 0)]
)
def test_components_and_links_match_brute_force(
    spark, small_blocks, monkeypatch, width, similarity, broadcast_bytes
):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 3000)
    monkeypatch.setattr(jaccard, "LANE_TOKENS", 5000)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_corpus_with_duplicates()
    docs = with_columns(documents(spark, rows), "size row block")
    expected = brute_force_similar_pairs(rows, width, similarity)
    assert sort_rows(
        jaccard.jaccard_components(docs, width, similarity).collect()
    ) == sort_rows(row[:3] for row in expected)
    assert sort_rows(
        jaccard.jaccard_components(docs, width, similarity, count_links=True).collect()
    ) == sort_rows(expected)


@pytest.fixture
def visits(monkeypatch):
    """Capture the tile probes planned by each similarity join in a test."""
    captured, plan_visits = [], jaccard._visits
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda *args: captured.append(plan_visits(*args)) or captured[-1],
    )
    return captured


def make_templated_pages(count):
    """Generate 300-word pages from a template with ten slots, each taking one of twenty values."""
    rng = random.Random(31)
    pages = (
        [f"w{i}" if i % 30 != 15 else f"w{i}v{rng.randrange(20)}" for i in range(300)]
        for _ in range(count)
    )
    return list(enumerate(map(" ".join, pages)))


def test_templated_pages_probe_few_tiles_without_missing_links(
    spark, monkeypatch, visits
):
    """Two pages are linked if and only if at least five slots match. The 3,000 pages fill 100 tiles."""
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 9000)
    rows = make_templated_pages(3000)
    slots = np.unique_inverse(
        [text.split()[15::30] for _, text in rows]
    ).inverse_indices
    component_ids = np.arange(len(rows))
    for page_slots in slots:
        linked_ids = component_ids[(slots == page_slots).sum(axis=1) >= 5]
        component_ids[np.isin(component_ids, linked_ids)] = linked_ids.min()
    result = jaccard.jaccard_components(documents(spark, rows), 3, 0.9).collect()
    assert {row.doc_id: row.component_id for row in result} == dict(
        enumerate(component_ids.tolist())
    )
    assert len(set(component_ids)) < len(rows) - 100 and visits[0].count() < 25 * len(
        rows
    )


def test_partitioning_colocates_similar_sets_of_different_sizes(spark):
    """Sets in group 0 sample 2 to 6 items of unequal weight. Group 1 is too homogeneous to benefit from partitioning."""
    rng = random.Random(32)
    threshold = JaccardThreshold.of(0.7)
    samples = (rng.sample(range(25), rng.randint(2, 6)) for _ in range(600))
    sets = [
        {10 * item + part for item in items for part in range(1 + item % 3)}
        for items in samples
    ]
    sizes = [len(tokens) + rng.randrange(2) for tokens in sets]
    rows = [(0, i, sizes[i], sorted(tokens)) for i, tokens in enumerate(sets)]
    rows += [
        (1, 1000 + i, 39, sorted(set(range(40)) - {i % 40})) for i in range(80)
    ] + [(None, 2000, 1, [0])]
    df = spark.createDataFrame(
        rows, "crowd bigint, id bigint, size bigint, tokens array<bigint>"
    )
    probed_cells = defaultdict(set)
    member_cells = defaultdict(set)
    for entry in partition_crowds(df, threshold, tile_tokens=100).collect():
        probed_cells[entry.id].add(entry.cell)
        member_cells[entry.id] |= {entry.cell} if entry.member else set()
    pairs = combinations(sorted(range(len(sets)), key=sizes.__getitem__), 2)
    links = [
        (a, b)
        for a, b in pairs
        if threshold.is_met(len(sets[a] & sets[b]), sizes[a], sizes[b])
    ]
    assert len(links) > 20 and all(
        member_cells[smaller] & probed_cells[larger] for smaller, larger in links
    )
    assert max(probed_cells) < 1000


def test_large_near_duplicate_group_probes_few_tiles(spark, monkeypatch, visits):
    monkeypatch.setattr(jaccard, "TILE_TOKENS", 5000)
    text_gen = TextGenerator(23)
    text = text_gen.text(200)
    rows = [(doc_id, text_gen.edited(text, doc_id % 4)) for doc_id in range(3000)]
    assert {
        row.component_id
        for row in jaccard.jaccard_components(documents(spark, rows)).collect()
    } == {0}
    assert visits[0].count() < 3 * len(rows)


def test_deduplication_keeps_one_unchanged_row_per_component(spark):
    text_gen = TextGenerator(2)
    short_text = text_gen.text(200)
    long_text = text_gen.text(30_000)
    retained_rows = [
        (1, short_text),
        (4, long_text),
        (6, None),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    duplicate_rows = [
        (1, short_text),
        (2, text_gen.edited(short_text, 1)),
        (None, short_text),
        (5, text_gen.edited(long_text, 20)),
    ]
    extra_columns = "carried has_text block row a.b"
    deduplicated_df = jaccard.drop_near_duplicates(
        with_columns(documents(spark, retained_rows + duplicate_rows), extra_columns)
    )
    expected_df = with_columns(documents(spark, retained_rows), extra_columns)
    assert deduplicated_df.dtypes == expected_df.dtypes
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected_df.collect())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_table_without_words(spark, rows):
    assert sort_rows(jaccard.jaccard_components(documents(spark, rows)).collect()) == [
        (row[0], 0, row[0]) for row in rows
    ]


def test_query_matches_brute_force(spark, tables):
    expected = brute_force_similar_pairs(
        read_table_rows(tables, "documents", "doc_id", "text"), 3, 0.9
    )
    assert sort_rows(queries.similar_documents(spark, tables).collect()) == sort_rows(
        row[:3] for row in expected
    )


def build_set_index(sets, threshold):
    sizes = np.array([len(tokens) + n_unshared for tokens, n_unshared in sets])
    offsets = lengths_to_offsets(np.array([len(tokens) for tokens, _ in sets]))
    return (
        SetIndex(
            sizes,
            offsets,
            np.concatenate([sorted(tokens) for tokens, _ in sets]),
            threshold,
        ),
        sizes,
    )


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_searched_and_derived_results_match_brute_force(similarity):
    rng = random.Random(3)
    threshold = JaccardThreshold.of(similarity)
    bases = [set(rng.sample(range(400), rng.randint(20, 80))) for _ in range(5)]
    sets = [
        (
            base ^ set(rng.sample([*base, *range(400, 420)], rng.randint(0, 6))),
            rng.randint(0, 2) // 2,
        )
        for base in bases
        for _ in range(60)
    ]
    index, sizes = build_set_index(sets, threshold)
    for (tokens, _), size in zip(sets, sizes):
        overlaps = np.array([len(tokens & other) for other, _ in sets])
        expected = np.flatnonzero(
            (overlaps / (size + sizes - overlaps) >= similarity) & (sizes <= size)
        )
        assert (
            index.similar(size, np.array(sorted(tokens))).tolist() == expected.tolist()
        )
    assert index.n_searched and (index.n_derived or similarity == 1)


def test_positional_filter_prunes_candidates():
    """Token 0 is in every set's prefix, but only the first two pass the positional filter for a query of size 22."""
    sets = [
        ({0, *range(100 * (n_unshared + 1), 99 * n_unshared + 119)}, n_unshared)
        for n_unshared in range(3)
    ]
    index, _ = build_set_index(sets, JaccardThreshold.of(0.8))
    assert index.candidates(20, np.array([0]), np.array([20])).tolist() == [0, 1, 2]
    assert index.candidates(22, np.array([0]), np.array([22])).tolist() == [0, 1]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100, 124), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 540)),
        (7, 7),
        (8, 9),
        (9, 8),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    )
    assert roots == {9: 8} | dict.fromkeys(range(101, 124), 100) | dict.fromkeys(
        [999, *range(501, 540)], 500
    )


@pytest.mark.parametrize("similarity", [0, 1.1])
def test_rejects_out_of_range_threshold(similarity):
    with pytest.raises(ValueError, match="threshold"):
        JaccardThreshold.of(similarity)

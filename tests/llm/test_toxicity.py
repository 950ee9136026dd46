import math
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lowrank.llm import ordinal, queries, toxicity
from lowrank.llm.words import TokenizedTexts
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)

# Synthetic placeholders for rude, abusive and threatening words.
TOXIC_WORDS_BY_GRADE = [
    [],
    ["grumph", "blarg"],
    ["snarfle", "wretchox"],
    ["zorkill", "maulix"],
]
GRADES_SCHEMA = "doc_id bigint, grade int"


def make_graded_texts(count):
    text_gen = TextGenerator(14)
    for doc_id in range(count):
        grade = max(doc_id % 6 - 2, 0)
        words = text_gen.words(text_gen.random.randint(10, 200))
        for word in (
            text_gen.random.choices(TOXIC_WORDS_BY_GRADE[grade], k=2) if grade else []
        ):
            words.insert(
                text_gen.random.randrange(len(words)),
                word.upper() + text_gen.random.choice(["", "s", "ed", "!"]),
            )
        yield doc_id, " ".join(words), grade


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(15)
    point = np.append(rng.normal(size=30), [-1.0, 0.2, 1.5])
    grades = rng.integers(4, size=30)

    def loss(values):
        exceedance = np.pad(
            ordinal.exceedance_probabilities(values[:30], values[30:]),
            [(0, 0), (1, 1)],
            constant_values=(1, 0),
        )
        return -np.log(-np.diff(exceedance)[np.arange(30), grades]).sum()

    assert ordinal.loss(point[:30], point[30:], grades) == pytest.approx(loss(point))
    expected = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in 1e-6 * np.eye(33)
    ]
    assert np.concatenate(
        ordinal.gradients(point[:30], point[30:], grades)
    ) == pytest.approx(expected, abs=1e-5)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(16)
    features = rng.random((20_000, 4)) < 0.3
    weights = [2, -1, 0.5, 0]
    thresholds = [-0.5, 1, 2.5]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = ordinal.fit_ordinal(
        ordinal.SparseRows(20_000, 4, *np.nonzero(features), np.ones(features.sum())),
        grades,
    )
    assert np.concatenate(fitted[:2]) == pytest.approx([*weights, *thresholds], abs=0.1)
    assert fitted.converged


def test_fit_reports_non_convergence_at_max_steps(monkeypatch):
    monkeypatch.setattr(ordinal, "MAX_STEPS", 1)
    rows = np.arange(50)
    assert not ordinal.fit_ordinal(
        ordinal.SparseRows(50, 2, rows, rows % 2, np.ones(50)), rows % 2
    ).converged


def reference_features(text):
    """Count words and stems, keyed by ``(0, word)`` and ``(stem length, stem)`` respectively."""
    words = re.findall(
        f"[^\\s{re.escape(string.punctuation)}]+".encode(),
        (text or "").encode().lower(),
    )
    return Counter(
        (size, word[: size or None])
        for word in words
        for size in (0, 4, 6)
        if len(word) >= size
    )


def hash_feature(stem_length, word):
    tokenized = TokenizedTexts(pa.array([word]))
    return int(
        (tokenized.stem_hashes(stem_length)[1] if stem_length else tokenized.hashes())[
            0
        ]
    )


def test_scores_match_reference_and_weights_are_optimal_over_all_features(
    spark, monkeypatch
):
    monkeypatch.setattr(toxicity, "LEAST_GROWTH", 8)
    graded_texts = list(make_graded_texts(120))
    rows = with_edge_case_rows([text for _, text, _ in graded_texts])
    labels = [(doc_id, grade) for (doc_id, _), (*_, grade) in zip(rows, graded_texts)]
    model = toxicity.fit_severity(
        documents(spark, rows[:120]), spark.createDataFrame(labels, GRADES_SCHEMA)
    )
    weights, counts_per_doc = dict(zip(model.features.tolist(), model.weights)), [
        reference_features(text) for _, text in rows
    ]
    weights = {
        feature: weights.get(hash_feature(*feature), 0)
        for feature in set().union(*counts_per_doc)
    }
    scores = [
        sum(weights[feature] * math.log2(1 + n) for feature, n in counts.items())
        for counts in counts_per_doc
    ]
    exceedance = [
        [1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds]
        for score in scores
    ]
    actual = (
        toxicity.score_severity(documents(spark, rows), model)
        .select("doc_id", "expected_severity")
        .collect()
    )
    assert sort_rows(actual) == [
        pytest.approx(row)
        for row in sort_rows(
            (row[0], sum(probs)) for row, probs in zip(rows, exceedance)
        )
    ]

    gradients = Counter()
    for counts, probs, (_, grade) in zip(counts_per_doc, exceedance, labels):
        residual = sum([1, *probs, 0][grade : grade + 2]) - 1
        gradients.update(
            {feature: residual * math.log2(1 + n) for feature, n in counts.items()}
        )
    assert model.converged
    for feature, gradient in gradients.items():
        weight = weights[feature]
        assert (
            abs(gradient + 0.01 * weight + np.sign(weight))
            if weight
            else abs(gradient) - 1
        ) <= ordinal.TOLERANCE


def test_model_learns_weights_for_large_toxic_vocabulary(spark):
    """Use random letter sequences as the toxic words."""
    text_gen = TextGenerator(23, n_words=300)
    toxic_words = [
        "".join(text_gen.random.choices("chjqwxyz", k=9)) for _ in range(2500)
    ]
    rows = [
        (n, " ".join(text_gen.words(12) + [toxic_words[n // 2 % 2500]] * (n % 2)))
        for n in range(35_000)
    ]
    docs = documents(spark, rows)
    labels = spark.range(25_000).selectExpr("id AS doc_id", "id % 2 AS grade")
    model = toxicity.fit_severity(docs, labels)
    assert model.converged and len(model.features) > 2048
    held_out_df = toxicity.score_severity(docs.filter("doc_id >= 25000"), model)
    assert held_out_df.filter("toxic = (doc_id % 2 = 1)").count() >= 9900


def test_score_equal_to_threshold_gets_lower_grade(spark):
    model = toxicity.SeverityModel(
        np.array([hash_feature(0, b"ugh")], np.uint64),
        np.array([2.0]),
        np.array([0.0, 2.0]),
    )
    scored_df = toxicity.score_severity(
        documents(spark, [(0, "fine"), (1, "Ugh!"), (2, "ugh ugh")]), model
    )
    assert sort_rows(scored_df.select("doc_id", "toxic", "grade").collect()) == [
        (0, False, 0),
        (1, True, 1),
        (2, True, 2),
    ]


def test_model_predicts_held_out_grades(spark):
    rows = list(make_graded_texts(900))
    long_toxic_doc = (
        1000,
        f"{TextGenerator(14).text(20_000)} zorkill maulix {TextGenerator(14).text(20_000)}",
    )
    docs = with_columns(
        documents(spark, [*(row[:2] for row in rows), long_toxic_doc]),
        "grade key toxic",
    )
    labels = [(doc_id, grade) for doc_id, _, grade in rows[:700]] + [
        (3, 0),
        (0, None),
        (1, -1),
        (None, 3),
        (5000, 3),
    ]
    model = toxicity.fit_severity(
        docs, spark.createDataFrame(labels, GRADES_SCHEMA), max_rows=600
    )
    assert len(model.thresholds) == 3 and np.all(np.diff(model.thresholds) > 0)
    scored_df = toxicity.score_severity(
        docs, toxicity.SeverityModel.from_json(model.to_json())
    )
    scores = {row.doc_id: row for row in scored_df.collect()}
    assert (
        np.mean([scores[doc_id].grade == grade for doc_id, _, grade in rows[700:]])
        >= 0.97
    )
    assert (
        np.mean(
            [
                abs(scores[doc_id].expected_severity - grade)
                for doc_id, _, grade in rows[700:]
            ]
        )
        < 0.15
    )
    assert scores[1000].grade == 3


def test_all_edge_case_rows_are_scored(spark):
    rows = with_edge_case_rows([text for _, text, _ in make_graded_texts(60)])
    docs = documents(spark, rows)
    labels = spark.createDataFrame(
        [(doc_id, int("ZORKILL" in (text or ""))) for doc_id, text in rows],
        GRADES_SCHEMA,
    )
    scores = toxicity.score_severity(
        docs, toxicity.fit_severity(docs, labels, split_top_grade=True)
    ).collect()
    assert sort_rows([row.doc_id] for row in scores) == sort_rows(
        [doc_id] for doc_id, _ in rows
    )
    blank_doc_ids = {
        doc_id
        for doc_id, text in rows
        if doc_id is not None and not (text or "").strip()
    }
    assert (
        len(
            {row[1:] for row in scores if row.doc_id in blank_doc_ids and not row.toxic}
        )
        == 1
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    docs = documents(spark, [(1, "some text")])
    empty_df = documents(spark, [])
    model = toxicity.fit_severity(
        empty_df, spark.createDataFrame([], GRADES_SCHEMA), split_top_grade=True
    )
    assert sort_rows(toxicity.score_severity(docs, model).collect()) == [
        (1, False, 0.0, 0.0, 0)
    ]
    assert toxicity.score_severity(empty_df, model).collect() == []


def test_query_matches_labels_and_uses_three_grades(spark, tables):
    scores = {
        row.doc_id: row for row in queries.toxicity_grades(spark, tables).collect()
    }
    assert len(scores) == len(read_table_rows(tables, "documents", "doc_id"))
    labels = read_table_rows(tables, "labels", "doc_id", "toxic")
    assert np.mean([scores[doc_id].toxic == toxic for doc_id, toxic in labels]) > 0.97
    assert {row.grade for row in scores.values()} == {0, 1, 2}

import math
import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lowrank.llm import queries
from lowrank.llm.language_model import BUCKET_EDGES, fit_weights, score_documents
from tests.llm.samples import (
    TextGenerator,
    sort_rows,
    documents,
    split_lowercase_words,
    read_table_rows,
    with_columns,
    with_edge_case_rows,
)

START, END = "start", "end"


def get_token_contexts(text, order):
    """Return each token paired with its contexts of 0 to order - 1 preceding tokens."""
    tokens = [START] * (order - 1) + split_lowercase_words(text) + [END]
    return [
        (tokens[i], [tuple(tokens[i - n : i]) for n in range(order)])
        for i in range(order - 1, len(tokens))
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [
            (context, token)
            for text in texts
            for token, contexts in get_token_contexts(text, order)
            for context in contexts
        ]
        self.ngrams = Counter(ngrams)
        self.contexts = Counter(context for context, _ in ngrams)
        self.vocabulary = {token for _, token in ngrams}

    def terms(self, token, contexts, held_out_model=None):
        """Yield the context's count bucket and the token's conditional frequency for each n-gram order."""
        for context in contexts:
            total = self.contexts[context]
            count = self.ngrams[context, token]
            if held_out_model:
                total = total - held_out_model.contexts[context]
                count = count - held_out_model.ngrams[context, token]
            yield (
                bisect_right(BUCKET_EDGES, total) if context else min(total, 1)
            ), count / max(total, 1)

    def probability(self, terms, weights):
        result = 1 / (len(self.vocabulary) + 1)
        for order_weights, (bucket, frequency) in zip(weights, terms):
            result = (
                order_weights[bucket] * frequency + (1 - order_weights[bucket]) * result
            )
        return result

    def scores(self, text, weights):
        events = get_token_contexts(text, self.order)
        counts = [self.ngrams[(), token] for token, _ in events]
        unigram_score = sum(
            math.log10((count + 1) / (self.contexts[()] + len(self.vocabulary) + 1))
            for count in counts
        )
        score = sum(
            math.log10(self.probability(self.terms(*event), weights))
            for event in events
        )
        return len(events), sum(map(bool, counts)), unigram_score, score


def make_texts_from_phrases(count):
    """Generate texts from recurring phrases so that context helps predict the next token."""
    text_gen = TextGenerator(7, n_words=300)
    phrases = [
        " ".join(text_gen.words(text_gen.random.randint(1, 5))) for _ in range(200)
    ]
    return [
        " ".join(text_gen.random.choices(phrases + text_gen.words(100), k=25))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [1, 3])
def test_scores_and_weights_match_reference_model(spark, small_blocks, order):
    rows = with_edge_case_rows(make_texts_from_phrases(120))
    docs = with_columns(documents(spark, rows), "trained score block")
    scoring = score_documents(docs, F.col("doc_id") % 5 != 0, order)
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 5
    ]
    model = ReferenceNgramModel(training_texts, order)
    assert (scoring.size.n_tokens, scoring.size.n_types) == (
        model.contexts[()],
        len(model.vocabulary),
    )

    expected = sort_rows(
        (doc_id, *model.scores(text, scoring.weights)) for doc_id, text in rows
    )
    scores = sort_rows(
        scoring.scores.select(
            "doc_id", "n_tokens", "n_known", "unigram_score", "score"
        ).collect()
    )
    assert scores == [pytest.approx(row, abs=1e-8) for row in expected]

    for _, contexts in get_token_contexts(training_texts[0], order)[:4]:
        terms = (model.terms(token, contexts) for token in [*model.vocabulary, "new"])
        total = sum(
            model.probability(token_terms, scoring.weights) for token_terms in terms
        )
        assert total == pytest.approx(1)

    def score_leave_one_out(doc_id, text):
        doc_model = (
            ReferenceNgramModel([text], order)
            if doc_id is not None and doc_id % 5
            else None
        )
        terms = (
            model.terms(*event, doc_model) for event in get_token_contexts(text, order)
        )
        return doc_id, sum(
            math.log10(model.probability(token_terms, scoring.weights))
            for token_terms in terms
        )

    expected = [
        pytest.approx(row, abs=1e-8)
        for row in sort_rows(score_leave_one_out(*row) for row in rows)
    ]
    assert (
        sort_rows(scoring.scores.select("doc_id", "left_out_score").collect())
        == expected
    )

    doc_models = [(text, ReferenceNgramModel([text], order)) for text in training_texts]
    held_out = [
        list(model.terms(*event, doc_model))
        for text, doc_model in doc_models
        for event in get_token_contexts(text, order)
    ]
    buckets, frequencies = np.array(held_out).T
    optimal_weights = fit_weights(
        buckets.astype(int),
        frequencies,
        np.ones(len(held_out)),
        1 / (len(model.vocabulary) + 1),
    )
    actual_log_prob, optimal_log_prob = (
        np.log([model.probability(token_terms, w) for token_terms in held_out]).mean()
        for w in (scoring.weights, optimal_weights)
    )
    assert actual_log_prob > optimal_log_prob - 0.002


def test_expectation_maximisation_recovers_known_weights():
    """Two of ten tokens have conditional frequency 1/2. The true mixture weights of the two buckets are 0.9 and 0.3."""
    buckets = np.array([[1, 1, 2, 2]])
    frequencies = np.array([[0.5, 0.0, 0.5, 0.0]])
    n_events = 1e6 * np.array([0.9 + 0.1 * 0.2, 0.1 * 0.8, 0.3 + 0.7 * 0.2, 0.7 * 0.8])
    assert fit_weights(buckets, frequencies, n_events, uniform=0.1)[
        0, :3
    ] == pytest.approx([0, 0.9, 0.3], abs=1e-4)


def test_scores_are_zero_without_training_rows(spark):
    docs = documents(spark, [(1, "word " * 200_000), (2, None)])
    scores = score_documents(docs, F.lit(None).cast("boolean"), 2).scores
    assert sort_rows(scores.collect()) == [
        (1, False, 200_001, 0, 0, 0, 0, 1),
        (2, False, 1, 0, 0, 0, 0, 1),
    ]


def test_scores_long_training_text_without_truncation(spark, small_blocks):
    rows = [
        (1, " ".join(make_texts_from_phrases(40)) * 30),
        (2, make_texts_from_phrases(1)[0]),
    ]
    scoring = score_documents(documents(spark, rows), F.lit(True), 2)
    model = ReferenceNgramModel([text for _, text in rows], 2)
    scores = scoring.scores.select(
        "doc_id", "n_tokens", "n_known", "unigram_score", "score"
    ).collect()
    assert sort_rows(scores) == [
        pytest.approx((doc_id, *model.scores(text, scoring.weights)))
        for doc_id, text in rows
    ]


def test_empty_table(spark):
    assert score_documents(documents(spark, []), F.lit(True), 2).scores.collect() == []


def test_query_counts_match_and_model_outperforms_unigrams_on_held_out_documents(
    spark, tables
):
    rows = read_table_rows(tables, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 1
    )
    result = {
        row.doc_id: row
        for row in queries.language_model_scores(spark, tables).collect()
    }
    assert len(result) == len(rows)
    for doc_id, text in rows:
        n_tokens, n_known, base_score, _ = model.scores(text, [])
        expected = (
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            model.contexts[()],
            pytest.approx(base_score),
        )
        assert result[doc_id][1:6] == expected
    assert (
        sum(result[doc_id].score - result[doc_id].base_score for doc_id in held_out_ids)
        > 0
    )
    medians = (
        np.median(
            [row.perplexity for row in result.values() if row.held_out == is_held_out]
        )
        for is_held_out in (False, True)
    )
    assert next(medians) == pytest.approx(next(medians), rel=0.25)

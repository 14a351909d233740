"""Tests for the interpolated n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gapsignals.llm import batches, ngram_counts
from gapsignals.llm.batches import RaggedArray, lengths_to_offsets
from gapsignals.llm.interpolated_lm import (
    BUCKETS_PER_ORDER,
    fit_interpolation,
    score_documents,
)
from gapsignals.llm.queries import interpolated_lm_scores
from gapsignals.llm.varints import decode_varints, encode_varints
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    ascii_lower,
    make_documents_from_texts,
    shuffled_prose,
    split_words,
)

START, END = " start", " end"
TEXTS = [
    *EDGE_CASE_TEXTS,
    *map(shuffled_prose, range(30)),
    shuffled_prose(1),
    "the " * 30_000,
]


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), END]


def padded_ngrams(text, order):
    padded = [START] * (order - 1) + tokenize_text(text)
    return [tuple(padded[end - order : end]) for end in range(order, len(padded) + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        ngrams = [ngram for text in texts for ngram in padded_ngrams(text, order)]
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def event(self, ngram, vocab_size):
        bucket, estimates = 0, [1 / vocab_size]
        for length in range(1, self.order + 1):
            if context_count := self.contexts[ngram[-length:][:-1]]:
                bucket = length * BUCKETS_PER_ORDER + int(math.log2(context_count))
            estimates.append(
                self.counts[ngram[-length:]] / context_count if context_count else 0
            )
        return bucket, np.array(estimates)

    def probability(self, ngram, weights):
        bucket, estimates = self.event(ngram, len(self.vocabulary) + 1)
        return weights[bucket] @ estimates


@pytest.fixture(scope="module", params=[1, 3])
def fitted(request, spark):
    docs = make_documents_from_texts(spark, TEXTS)
    held_out = F.col("doc_id") % 4 == 2
    model = fit_interpolation(
        docs, held_out, request.param, F.lit(True), max_passes=3, tolerance=0
    )
    training_texts = [text for doc_id, text in enumerate(TEXTS) if doc_id % 4 != 2]
    return model, ReferenceModel(training_texts, request.param), training_texts


def reference_scores(reference, weights):
    def score_text(text):
        return sum(
            math.log10(reference.probability(ngram, weights))
            for ngram in padded_ngrams(text, reference.order)
        )

    return pytest.approx(list(map(score_text, TEXTS)), rel=1e-9)


def test_scores_match_reference_model(fitted):
    model, reference, _ = fitted
    assert values(score_documents(model), "score") == reference_scores(
        reference, model.weights
    )


def test_weights_match_leave_one_document_out_estimation(fitted):
    model, reference, training_texts = fitted
    events = []
    for i, text in enumerate(training_texts):
        leave_one_out_model = ReferenceModel(
            training_texts[:i] + training_texts[i + 1 :], reference.order
        )
        for ngram, count in Counter(padded_ngrams(text, reference.order)).items():
            events.append(
                (
                    count,
                    *leave_one_out_model.event(ngram, len(reference.vocabulary) + 1),
                )
            )
    prior = np.repeat(np.tri(reference.order + 1), BUCKETS_PER_ORDER, axis=0)
    expected = prior
    for _ in range(3):
        weights, expected = expected, prior.copy()
        for count, bucket, estimates in events:
            expected[bucket] += (
                count * weights[bucket] * estimates / (weights[bucket] @ estimates)
            )
    assert model.weights == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )
    assert model.likelihoods == sorted(model.likelihoods)


def test_probabilities_sum_to_one_for_any_context(fitted):
    model, reference, _ = fitted
    for context in [
        (START, START),
        ("the", "the"),
        ("never", "the"),
        ("the", "unseen"),
    ]:
        ngrams = [
            (*context, word)[-reference.order :]
            for word in [*reference.vocabulary, "unseen"]
        ]
        assert sum(
            reference.probability(ngram, model.weights) for ngram in ngrams
        ) == pytest.approx(1)


def test_query_trains_on_six_of_seven_folds_and_beats_add_one_baseline(
    spark, sample_dir, sample_docs
):
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2 for doc in sample_docs]
    tokens = [tokenize_text(doc["text"]) for doc in sample_docs]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    rows = interpolated_lm_scores(spark, sample_dir).orderBy("doc_id").collect()
    for row, doc, is_held_out in zip(rows, tokens, held_out, strict=True):
        n_known = sum(token in counts for token in doc)
        assert row[1:5] == (is_held_out, len(doc), n_known, total)
        add_one_score = sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc
        )
        assert row.base_score == pytest.approx(add_one_score, rel=1e-9)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_counts_match_reference_when_shards_span_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 2000)
    monkeypatch.setattr(ngram_counts, "MIN_SHARDS", 3)
    model = fit_interpolation(
        make_documents_from_texts(spark, TEXTS), order=2, max_passes=0
    )
    reference = ReferenceModel(TEXTS, 2)
    assert model.corpus.n_distinct_tokens == len(reference.vocabulary)
    assert values(score_documents(model), "score") == reference_scores(
        reference, model.weights
    )


def test_null_ids_and_duplicate_rows_are_counted_and_scored(spark):
    docs = make_documents_df(spark, [(None, "a b"), (1, "A"), (1, "A"), (2, None)])
    model = fit_interpolation(
        corpus.with_clashing_columns(docs), F.col("doc_id") == 2, order=2
    )
    assert values(
        score_documents(model), "doc_id", "held_out", "n_tokens", "train_tokens"
    ) == [
        (None, False, 3, 7),
        (1, False, 2, 7),
        (1, False, 2, 7),
        (2, True, 1, 7),
    ]


def test_scores_are_zero_without_training_data(spark):
    untrained_model = fit_interpolation(
        make_documents_from_texts(spark, ["a b"]), F.lit(True), order=2
    )
    assert values(
        score_documents(untrained_model), "n_known", "base_score", "score"
    ) == [(0, 0, 0)]
    assert score_documents(
        fit_interpolation(make_documents_from_texts(spark, []), order=1)
    ).isEmpty()


@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    flattened = [value for row in rows for value in row]
    encoded = encode_varints(
        RaggedArray(
            np.array(flattened, np.int64), lengths_to_offsets(list(map(len, rows)))
        )
    )
    assert [
        decode_varints(encoded[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows

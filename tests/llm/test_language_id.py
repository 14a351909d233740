"""Tests for PPM code lengths against a bytewise coder, and predictions against held-out labels."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gapsignals.llm.language_id import fit_language_models, identify_languages
from gapsignals.llm.queries import ppm_languages
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents_df,
    make_documents_from_texts,
    shuffled_prose,
)

GERMAN = (
    "Die Fähre verließ den Hafen kurz nach sieben, als sich der Nebel gehoben hatte."
)
TRAINING = [(1, GERMAN, "de"), (2, "Grüße", "de"), (3, PROSE, "en")]


def contexts_and_bytes(text, order):
    padded = b"\xff" * order + text.encode()
    return [
        (padded[pos - order : pos], padded[pos]) for pos in range(order, len(padded))
    ]


def reference_code_length(text, training_texts, order):
    tree = defaultdict(Counter)
    for training_text in training_texts:
        for context, byte in contexts_and_bytes(training_text, order):
            for start in range(order + 1):
                tree[context[start:]][byte] += 1
    bits = 0
    for context, byte in contexts_and_bytes(text, order):
        excluded = set()
        for counts in filter(
            None, (tree.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    unusable_rows = [(4, None, "fr"), (5, "", "fr"), (None, "no label", None)]
    docs = make_documents_df(spark, TRAINING + TRAINING + unusable_rows)
    return fit_language_models(corpus.with_clashing_columns(docs))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [*EDGE_CASE_TEXTS[1:], GERMAN, shuffled_prose(0)]
    actual = fit_language_models(
        make_documents_df(spark, TRAINING), order
    ).code_lengths(pa.array(texts))
    for bits, training_texts in zip(actual, [[GERMAN, "Grüße"], [PROSE]], strict=True):
        assert bits == pytest.approx(
            [reference_code_length(t, training_texts, order) for t in texts]
        )


def test_prediction_uses_full_text_not_just_prefix(spark, models):
    long_text = PROSE * 20 + GERMAN * 20_000
    assert values(
        identify_languages(make_documents_from_texts(spark, [long_text]), models),
        "lang_pred",
    ) == ["de"]


def test_texts_without_letters_are_undetermined(spark, models):
    docs = make_documents_from_texts(
        spark, [None, "", " 12 + 3 ² 🙂", "der Hafen", "the harbour", "字"]
    )
    rows = values(identify_languages(docs, models), "lang_pred", "score", "code_bits")
    assert rows[:3] == [("und", 0, None)] * 3
    assert [lang for lang, _, _ in rows[3:5]] == ["de", "en"]
    assert rows[5][0] in models.trees
    assert list(models.trees) == ["de", "en"]


def test_ties_are_broken_alphabetically(spark):
    identical_models = fit_language_models(
        make_documents_df(spark, [(1, PROSE, "b"), (2, PROSE, "a")])
    )
    predictions_df = identify_languages(
        make_documents_from_texts(spark, ["fog"]), identical_models
    )
    assert values(predictions_df, "lang_pred", "score") == [("a", 0.5)]


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(doc_id, shuffled_prose(doc_id), "en") for doc_id in range(500)] + TRAINING[
        :1
    ]
    trees = fit_language_models(
        make_documents_df(spark, rows), 0, max_training_bytes=20_000
    ).trees
    assert trees["de"][0].counts.sum() == len(GERMAN.encode())
    assert 10_000 <= trees["en"][0].counts.sum() < 11_000


def test_trains_on_oversized_documents_only_if_language_has_no_others(spark):
    rows = [(doc_id, "z" * (30_000 + doc_id), "en") for doc_id in range(50)] + [
        (50, PROSE, "en")
    ]
    rows += [(51, GERMAN * 400, "de"), (52, GERMAN * 300, "de")]
    trees = fit_language_models(
        make_documents_df(spark, rows), 0, max_training_bytes=20_000
    ).trees
    assert trees["en"][0].counts.sum() == len(PROSE)
    assert trees["de"][0].counts.sum() == 300 * len(GERMAN.encode())


def test_rejects_trees_too_large_to_broadcast(spark):
    docs = make_documents_df(spark, [(1, "abc", "en")])
    assert len(fit_language_models(docs, 0, max_entries=3).trees["en"][0].grams) == 3
    with pytest.raises(ValueError, match="3 entries are too many"):
        fit_language_models(docs, 0, max_entries=2)


def test_query_predicts_language_of_held_out_documents(spark, sample_dir, sample_docs):
    rows = ppm_languages(spark, sample_dir).orderBy("doc_id").collect()
    folds = [zlib.crc32(str(doc["doc_id"]).encode()) % 4 for doc in sample_docs]
    assert [row.held_out for row in rows] == [fold == 2 for fold in folds]
    is_correct = [
        row.lang_pred == doc["lang"]
        for row, doc in zip(rows, sample_docs)
        if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_preserves_edge_case_rows_and_input_columns(spark, models):
    docs = make_documents_df(spark, [(None, GERMAN, "en"), (1, PROSE), (1, PROSE)])
    predictions_df = identify_languages(corpus.with_clashing_columns(docs), models)
    assert values(predictions_df, "lang_pred") == ["de", "en", "en"]
    corpus.assert_input_columns_preserved(predictions_df, "score")
    empty_df = make_documents_from_texts(spark, [])
    assert identify_languages(empty_df, models).isEmpty()
    untrained_models = fit_language_models(empty_df)
    assert (
        values(identify_languages(docs, untrained_models), "lang_pred") == ["und"] * 3
    )

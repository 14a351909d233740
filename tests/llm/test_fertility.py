"""Tests for fertility metrics against full-text tokenization, and for the quality thresholds."""

from __future__ import annotations

import base64
import math
import random
from collections import Counter
from dataclasses import replace

import pytest
import sentencepiece
import tiktoken

from gapsignals.llm import fertility
from gapsignals.llm.fertility import (
    SCRIPT_THRESHOLDS,
    apply_quality_rules,
    with_fertility_metrics,
)
from gapsignals.llm.queries import fertility_quality
from gapsignals.llm.vocabularies import WORD_PATTERN, resolve_vocabulary_path
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents_df,
    make_documents_from_texts,
    split_words,
)

RUSSIAN = """Паром вышел из гавани вскоре после семи, когда туман немного рассеялся и лоцман увидел
второй буй. Почти все пассажиры остались внизу с кофе и газетами. Несколько детей стояли у борта и
считали чаек, а пожилая женщина рассказывала каждому, кто хотел слушать, как изменился остров со
времени её первой поездки. Никто не сказал ей, что пекарня закрылась прошлой зимой."""


def word_measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        pos + offset
        for pos, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def texts(sample_docs):
    return [
        *EDGE_CASE_TEXTS,
        PROSE * 3000,
        RUSSIAN,
        *(doc["text"] for doc in sample_docs),
    ]


def test_word_metrics_match_reference_counts(spark, texts):
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = values(
        with_fertility_metrics(make_documents_from_texts(spark, texts)), *columns
    )
    assert actual == list(map(word_measures, texts))


def test_token_metrics_match_full_text_tokenization(spark, texts):
    lines = resolve_vocabulary_path(fertility.BYTE_VOCABULARY).read_bytes().splitlines()
    ranks = {
        base64.b64decode(line.split(b" ")[0]): rank for rank, line in enumerate(lines)
    }
    bpe = tiktoken.Encoding(
        "", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    model = sentencepiece.SentencePieceProcessor(
        str(resolve_vocabulary_path(fertility.PIECE_VOCABULARY))
    )
    for row in (
        with_fertility_metrics(make_documents_from_texts(spark, texts))
        .filter("n_words > 0")
        .collect()
    ):
        text = row.text.rstrip()
        tokens, pieces = bpe.encode_ordinary(f" {text}"), model.encode(
            text, out_type=str
        )
        fallbacks = [
            p
            for p in pieces
            if p.startswith("<0x") and p[3:5] not in ("09", "0A", "0D")
        ]
        counts, n = Counter(tokens).values(), len(tokens)
        equal_pairs = max(1, sum(math.comb(count, 2) for count in counts))
        assert row.n_tokens == n
        assert row.chars_per_token == pytest.approx(len(text) / n)
        assert row.chars_per_piece == pytest.approx(len(text) / len(pieces))
        assert row.byte_fallback_share == pytest.approx(len(fallbacks) / len(pieces))
        assert row.token_entropy == pytest.approx(
            sum(c / n * math.log2(n / c) for c in counts)
        )
        assert 2**row.collision_entropy == pytest.approx(
            max(1, math.comb(n, 2)) / equal_pairs
        )


def test_low_quality_texts_fail_expected_rule(spark):
    rng = random.Random(0)
    # Synthetic texts mapped to the rule that rejects them, or None if they pass.
    cases = {
        PROSE: None,
        RUSSIAN: None,
        None: "few_words",
        "": "few_words",
        " ".join(PROSE.split()[:49]): "few_words",
        " ".join(PROSE.split()[:50]): None,
        f"{PROSE} {PROSE}": "repetition",
        " ".join(
            f"{w}{chr(0xE000 + rng.randrange(999))}" for w in PROSE.split()
        ): "byte_fallback",
        " ".join(rng.randbytes(6).hex() for _ in range(80)): "short_tokens",
        " | ".join(PROSE.split()): "low_entropy",
        PROSE + "\n" * 1_100_000 + "end": "short_tokens",
    }
    actual = values(
        apply_quality_rules(make_documents_from_texts(spark, cases)),
        "rejected_for",
        "kept",
    )
    assert actual == [(rule, rule is None) for rule in cases.values()]


def test_allows_at_most_half_of_words_to_repeat(spark):
    words = [f"w{i}" for i in range(45)]
    at_limit = words + words[:15]
    over_limit = words + words[:16]
    docs = make_documents_from_texts(spark, [" ".join(at_limit), " ".join(over_limit)])
    assert values(apply_quality_rules(docs), "n_repeat_words", "base_failed") == [
        (30, False),
        (32, True),
    ]


def test_detects_dominant_script_by_letter_count(spark):
    texts = [
        PROSE,
        f"{RUSSIAN} Wi-Fi",
        "汉字没有空格 ok",
        "ქართული ენა",
        "12 + 34",
        None,
    ]
    scripts = values(
        with_fertility_metrics(make_documents_from_texts(spark, texts)), "script"
    )
    assert scripts == ["Latin", "Cyrillic", "Han", "Other", "Other", "Other"]


def test_language_thresholds_override_script_thresholds(spark):
    strict_thresholds = replace(SCRIPT_THRESHOLDS["Latin"], min_chars_per_token=6)
    docs = make_documents_df(
        spark, [(1, PROSE, "en"), (2, PROSE, "de"), (3, PROSE), (4, RUSSIAN, "ru")]
    )
    quality_df = apply_quality_rules(
        docs, {"en": strict_thresholds}, {"Cyrillic": strict_thresholds}
    )
    assert values(quality_df, "kept") == [False, True, True, False]


def test_query_agrees_with_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = (
        fertility_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    confusion_matrix = Counter(values(quality_df, "quality", "kept"))
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = make_documents_df(spark, [(None, PROSE), (1, PROSE), (1, PROSE)])
    quality_df = apply_quality_rules(corpus.with_clashing_columns(docs))
    assert values(quality_df, "doc_id", "kept") == [(None, True), (1, True), (1, True)]
    corpus.assert_input_columns_preserved(quality_df, "kept", "n_tokens")
    assert apply_quality_rules(make_documents_from_texts(spark, [])).isEmpty()
    assert values(
        apply_quality_rules(make_documents_from_texts(spark, [None, ""])), "n_tokens"
    ) == [0, 0]

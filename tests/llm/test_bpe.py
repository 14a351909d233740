"""Tests for speculative BPE against the `tokenizers` library and a pairwise merge reference."""

from __future__ import annotations

import hashlib
import random
import sys
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gapsignals.llm.batches import RaggedArray
from gapsignals.llm.bpe import (
    DEFAULT_VOCABULARY,
    decode,
    encode,
    encode_and_decode,
    load_codec,
)
from gapsignals.llm.merges import MergeTable
from gapsignals.llm.queries import bpe_round_trip
from gapsignals.llm.vocabularies import resolve_vocabulary_path
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents_df,
    make_documents_from_texts,
)

FRAGMENTS = [*" \n\t\u00a0\u3000\x1c'sa1!é", "ll", "  ", "<|endoftext|>", "<|", "🙂"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_vocabulary_path(DEFAULT_VOCABULARY)))


def encode_with_library(tokenizer, texts):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def to_python_lists(tokens):
    return tokens.to_lists().to_pylist()


def reference_bpe_merge(word, merges):
    tokens = list(word)
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(tokens)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        tokens[pos : pos + 2] = [merges[rank][2]]
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_proposal_is_accepted_iff_it_matches_reference_merge(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = list(b"ab")
    while len(merges) < 14:
        left, right = rng.choices(mergeable_ids, k=2)
        if (token := tokens[left] + tokens[right]) not in tokens and len(token) < 6:
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(token)
    raw_words = [
        bytes(word) for length in range(10) for word in product(b"ab", repeat=length)
    ]
    raw_words += [bytes(rng.choices(b"ab", k=200)) for _ in range(5)]
    table = MergeTable(tokens, merges)
    words = RaggedArray.of_bytes(pa.array(raw_words))
    expected = [reference_bpe_merge(word, merges) for word in raw_words]
    proposal = table.propose(words)
    assert table.verify(proposal).tolist() == [
        a == b for a, b in zip(to_python_lists(proposal), expected)
    ]
    assert to_python_lists(table.encode(words)) == expected


def test_proposals_are_accepted_for_most_prose_words():
    table = load_codec().table
    words = RaggedArray.of_bytes(
        pa.array([f" {word.strip('.,')}" for word in PROSE.split()])
    )
    assert table.verify(table.propose(words)).mean() > 0.9


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_encode_matches_library_for_arbitrary_texts(library, texts):
    assert to_python_lists(
        load_codec().encode(pa.array(texts, pa.string()))
    ) == encode_with_library(library, texts)


def test_encode_matches_library_across_unicode_planes(library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, sys.maxunicode, 101),
    ]
    texts = [f" {c}'s a{c} {c}1" for c in map(chr, code_points)]
    assert to_python_lists(load_codec().encode(pa.array(texts))) == encode_with_library(
        library, texts
    )


def test_edge_case_and_long_texts_round_trip(spark, library):
    letters = "".join(random.Random(0).choices("abcdefgh", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS,
        PROSE * 2000,
        "a" * 50_001,
        " " * 5000,
        "=" * 5001,
        letters,
    ]
    rows = values(
        decode(encode(make_documents_from_texts(spark, texts))),
        "token_ids",
        "decoded_text",
    )
    assert rows == list(
        zip(encode_with_library(library, texts), [text or "" for text in texts])
    )


def test_decode_matches_library_for_arbitrary_ids(spark, library):
    rng = random.Random(0)
    random_ids = [
        rng.choices([*range(256), 300, 50256, 60_000], k=12) for _ in range(300)
    ]
    token_ids = [*random_ids, None, [None, -1, 64]]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_ids)), "doc_id bigint, token_ids array<int>"
    )
    expected = library.decode_batch(random_ids, skip_special_tokens=False)
    assert values(decode(tokens_df), "decoded_text") == [*expected, "", "a"]


def test_query_hashes_token_ids_and_decoded_text(
    spark, library, sample_dir, sample_docs
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [doc["text"] for doc in sample_docs]
    rows = values(
        bpe_round_trip(spark, sample_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert rows == [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for ids, text in zip(encode_with_library(library, texts), texts)
    ]


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = make_documents_df(spark, [(None, "a"), (1, "b"), (1, "b")])
    result_df = encode_and_decode(corpus.with_clashing_columns(docs))
    assert values(result_df, "token_ids") == [[64], [65], [65]]
    corpus.assert_input_columns_preserved(result_df, "token_ids")
    assert encode_and_decode(make_documents_from_texts(spark, [])).isEmpty()
    # Synthetic input containing invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert (
        encode_and_decode(invalid_utf8_df).select("decoded_text").first()[0]
        == "a\ufffd"
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        load_codec(resolve_vocabulary_path("word_bpe_49k.json"))

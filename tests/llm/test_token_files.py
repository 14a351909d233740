"""Test the separator scan against a sequential read of each token file."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from gapsignals.llm import token_files
from gapsignals.llm.bpe import DEFAULT_VOCABULARY
from gapsignals.llm.token_files import END_OF_TEXT, count_tokens, write_token_files
from gapsignals.llm.vocabularies import resolve_vocabulary_path
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, PROSE, make_documents_from_texts

COLUMNS = ("doc_index", "first_token", "n_tokens", "terminated")


def reference_split_documents(ids, separator):
    documents, start = [], 0
    for position, token in enumerate(ids):
        if token == separator:
            documents.append((len(documents), start, position - start, True))
            start = position + 1
    return documents + [(len(documents), start, len(ids) - start, False)] * (
        start < len(ids)
    )


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 10**6)]
)
def test_counts_tokens_across_block_boundaries(
    spark, tmp_path, monkeypatch, token_bytes, block_tokens
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SPAN", 3)
    rng, separator = random.Random(0), END_OF_TEXT
    # Adjacent tokens 0x5000 and 0x00C4 contain the separator's bytes at an unaligned offset.
    random_ids = rng.choices([0x5000, 0x00C4, 7, separator], [5, 5, 5, 1], k=600)
    files = {
        "a mixed #1%": [*random_ids, *[1] * 300, separator],
        "b-separators": [separator] * 9,
        "c-open-ended": [separator, 1, separator, 2, 3],
        "d-no-separator": [4] * 50,
        "e-empty": [],
    }
    for name, ids in files.items():
        np.array(ids, f"<u{token_bytes}").tofile(tmp_path / name)
    counts = count_tokens(spark, str(tmp_path), separator, token_bytes, block_tokens)
    expected = [
        document
        for ids in files.values()
        for document in reference_split_documents(ids, separator)
    ]
    assert values(counts, *COLUMNS) == expected


def test_writes_token_ids_for_every_row(spark, tmp_path):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(DEFAULT_VOCABULARY)))
    tokenizer.encode_special_tokens = True
    texts = [*EDGE_CASE_TEXTS, PROSE * 1000, "twin", "twin"]
    encoded = [tokenizer.encode(text or "").ids for text in texts]
    docs = spark.createDataFrame(
        corpus.make_documents_table((None, text) for text in texts)
    ).coalesce(1)
    write_token_files(corpus.with_clashing_columns(docs), f"{tmp_path}/tokens")
    [file] = Path(tmp_path, "tokens").glob("part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        n for ids in encoded for n in [*ids, END_OF_TEXT]
    ]
    counts = count_tokens(spark, f"{tmp_path}/tokens", block_tokens=1000)
    assert values(counts, "n_tokens") == list(map(len, encoded))


def test_empty_input_returns_no_counts(spark, tmp_path):
    write_token_files(make_documents_from_texts(spark, []), f"{tmp_path}/tokens")
    assert count_tokens(spark, f"{tmp_path}/tokens").isEmpty()


def test_rejects_truncated_files_and_invalid_formats(spark, tmp_path):
    # Synthetic file truncated mid-token.
    (tmp_path / "torn").write_bytes(b"\x01\x00\x02")
    with pytest.raises(
        SparkRuntimeException, match="torn ends in the middle of a token"
    ):
        count_tokens(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot be stored in 1 bytes"):
        count_tokens(spark, str(tmp_path), token_bytes=1)
    with pytest.raises(ValueError, match="ordinary token"):
        write_token_files(
            make_documents_from_texts(spark, ["a"]), f"{tmp_path}/tokens", separator=0
        )

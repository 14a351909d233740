"""Tests for computing columns in sub-batches: bounded size, unsplit texts and row alignment."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gapsignals.llm.batches import (
    MAX_SUB_BATCH_BYTES,
    RaggedArray,
    sanitize_text,
    with_computed_columns,
)
from gapsignals.llm.bpe import decode, encode
from tests.compare import values
from tests.llm.corpus import EDGE_CASE_TEXTS, PROSE, make_documents_table

TEXTS = [
    *(f"{number} {PROSE * (number % 7)}" for number in range(2000)),
    PROSE * 4000,
    *EDGE_CASE_TEXTS * 50,
]


def one_task(spark):
    return spark.createDataFrame(make_documents_table(enumerate(TEXTS))).coalesce(1)


def test_only_single_text_sub_batches_exceed_size_limit(spark):
    def compute_sizes(texts):
        lengths = RaggedArray.of_bytes(texts).lengths
        return {"own": lengths, "portion": np.full(len(texts), lengths.sum())}

    sizes_df = with_computed_columns(
        one_task(spark), sanitize_text(), compute_sizes, "own long, portion long"
    )
    rows = values(sizes_df, "own", "portion")
    assert [text_bytes for text_bytes, _ in rows] == [
        len((text or "").encode()) for text in TEXTS
    ]
    assert {
        (text_bytes, batch_bytes)
        for text_bytes, batch_bytes in rows
        if batch_bytes > MAX_SUB_BATCH_BYTES
    } == {(len(PROSE) * 4000, len(PROSE) * 4000)}


def test_array_and_string_columns_round_trip_across_sub_batches(spark):
    decoded_df = decode(encode(one_task(spark)))
    matches_input = F.col("decoded_text") == sanitize_text()
    assert decoded_df.filter(matches_input).count() == len(TEXTS)

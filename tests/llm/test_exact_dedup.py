"""Tests for exact deduplication against a reference grouping, including hash collisions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gapsignals.llm import exact_dedup
from gapsignals.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gapsignals.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from tests.compare import assert_same_rows, run_sql, values
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PROSE,
    make_documents_df,
    ascii_lower,
    make_documents_from_texts,
)

LONG = PROSE * 3000
TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    "ONE",
    "ä",
    "Ä",
    LONG,
    LONG.upper(),
    f"{LONG}.",
    *["Hot", "hot"] * 200,
]


def reference_duplicate_groups(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[ascii_lower(text)].append(doc_id)
    groups = [
        (i, max(ids), len(ids), i == max(ids))
        for ids in ids_by_text.values()
        for i in ids
    ]
    return sorted(groups)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir), run_sql(EXACT_DUPLICATES_SQL, sample_dir)
    )


def test_ignores_case_for_ascii_letters_only(spark):
    groups_df = find_exact_duplicates(make_documents_from_texts(spark, TEXTS))
    assert values(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == reference_duplicate_groups(TEXTS)
    digests = [hashlib.sha256(ascii_lower(text).encode()).hexdigest() for text in TEXTS]
    assert values(groups_df, "digest") == digests


@pytest.mark.parametrize("salted_digests", [0, 1, 100])
def test_hash_collisions_do_not_merge_distinct_texts(
    spark, monkeypatch, salted_digests
):
    monkeypatch.setattr(exact_dedup, "SALTED_DIGESTS", salted_digests)
    groups_df = find_exact_duplicates(
        make_documents_from_texts(spark, TEXTS), digest=lambda text: F.length(text) % 7
    )
    assert values(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == reference_duplicate_groups(TEXTS)


def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (1, "A"),
        (None, "b"),
        (None, "b"),
        (2, "c", "en"),
        (2, "c", "de"),
    ]
    rows += [(2, "d"), (3, "d"), (4, None), (5, "")]
    docs = corpus.with_clashing_columns(make_documents_df(spark, rows))
    assert find_exact_duplicates(docs).count() == len(rows)
    deduped_df = drop_exact_duplicates(docs)
    assert values(deduped_df, "doc_id", "text") == [
        (None, "b"),
        (1, "A"),
        (2, "c"),
        (3, "d"),
        (5, ""),
    ]
    assert deduped_df.columns == docs.columns
    corpus.assert_input_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents_from_texts(spark, [])).isEmpty()

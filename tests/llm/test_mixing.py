"""Tests for Poisson resampling: exact inverse CDF, target weights and a deterministic shuffle."""

from __future__ import annotations

import math
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from gapsignals.llm.mixing import (
    mix_sources,
    compute_sampling_rates,
    explicit_weights,
    temperature_weights,
)
from gapsignals.llm.queries import poisson_mix
from tests.compare import values
from tests.llm import corpus
from tests.llm.corpus import PROSE, make_documents_df, make_documents_from_texts


def poisson_quantile(rate, probability):
    cdf = 0
    for k in count():
        cdf += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        if cdf > probability:
            return k


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id = 0 THEN 'gem' WHEN id < 500 THEN 'books' WHEN id >= 1500 THEN 'web' END"
    return spark.range(6000).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def test_copy_counts_match_inverse_cdf_at_low_and_high_rates(docs):
    weights = explicit_weights({"gem": 3, "books": 2, None: 1, "web": 1})
    rates = {"gem": 3600, "books": 2400 / 499, None: 1.2, "web": 1200 / 4500}
    hashed_rows = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(7), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy_index)
        for doc_id, source, row_hash in hashed_rows
        for copy_index in range(
            poisson_quantile(rates[source], (row_hash % 2**64 >> 11) / 2**53)
        )
    ]
    mixed_df = mix_sources(docs, weights, epochs=1.4, seed=7)
    assert sorted(values(mixed_df, "doc_id", "copy_index")) == expected


def test_source_proportions_match_weights_throughout_shuffled_output(docs):
    mixed_df = mix_sources(docs, explicit_weights({"books": 3, "web": 1}), epochs=4)
    rows = mixed_df.collect()
    assert len(rows) == pytest.approx(24_000, rel=0.03)
    for chunk in (rows[:4000], rows[-4000:]):
        proportions = {
            source: n / 4000
            for source, n in Counter(row.source for row in chunk).items()
        }
        assert proportions == pytest.approx({"books": 0.75, "web": 0.25}, abs=0.03)
    assert sum(a.doc_id == b.doc_id for a, b in pairwise(rows)) < 100
    assert all(a.shuffle_key <= b.shuffle_key for a, b in pairwise(rows))
    assert not corpus.uses_python_udf(mixed_df)


@pytest.mark.usefixtures("large_scale")
def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_mixed_ids(df, seed):
        return (
            mix_sources(df, temperature_weights(2), seed=seed)
            .select("doc_id")
            .collect()
        )

    assert (
        collect_mixed_ids(docs, 1)
        == collect_mixed_ids(docs.repartition(5), 1)
        != collect_mixed_ids(docs, 2)
    )


def test_sampling_rates_use_source_size_in_bytes(spark):
    docs = make_documents_df(
        spark, [(1, "é" * 8, None, "a"), (2, "abcd", None, "b"), (3, None, None, "c")]
    )
    rates = values(
        compute_sampling_rates(docs, temperature_weights(2)),
        "size",
        "target_weight",
        "rate",
    )
    expected = [(16, 2 / 3, 20 * 2 / 3 / 16), (4, 1 / 3, 20 / 3 / 4), (0, 0, 0)]
    assert rates == [pytest.approx(row) for row in expected]


def test_query_samples_about_one_epoch_of_whole_documents(
    spark, sample_dir, sample_docs
):
    rows = values(poisson_mix(spark, sample_dir), "doc_id", "text")
    assert len(rows) == pytest.approx(len(sample_docs), rel=0.1)
    assert set(rows) < {(doc["doc_id"], doc["text"]) for doc in sample_docs}


def test_preserves_edge_case_rows_and_input_columns(spark):
    docs = make_documents_df(
        spark, [(None, None), (1, ""), (2, PROSE * 2000), (3, "twin"), (3, "twin")]
    )
    mixed_df = mix_sources(
        corpus.with_clashing_columns(docs), temperature_weights(1), 20, F.lit(1)
    )
    row_counts = Counter(values(mixed_df, "doc_id", "n_copies", by="doc_id"))
    assert [
        (doc_id, n_rows / n_copies) for (doc_id, n_copies), n_rows in row_counts.items()
    ] == [
        (None, 1),
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    corpus.assert_input_columns_preserved(mixed_df, "rate")


def test_handles_empty_input_and_unmatched_or_negative_weights(spark, docs):
    assert mix_sources(
        make_documents_from_texts(spark, []), temperature_weights(2)
    ).isEmpty()
    assert mix_sources(docs, explicit_weights({"absent": 1})).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        explicit_weights({"web": -1})

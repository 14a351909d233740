"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from corpus_pipeline import COLUMNS, STAGES, run
from gapsignals.llm.bpe import decode
from gapsignals.llm.queries import exact_copies
from tests.compare import assert_same_rows, values
from tests.llm import corpus
from tests.llm.corpus import PROSE, make_documents_df, shuffled_prose


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    long_text = shuffled_prose(0, 20_000)
    rng, words = random.Random(0), PROSE.split()
    shuffled_texts = {
        n: " ".join(rng.sample(words, len(words))) for n in range(100, 300)
    }
    clean = [
        (n, text, "en", "web" if n % 10 else None) for n, text in shuffled_texts.items()
    ]
    # Synthetic low-quality and duplicate documents.
    low_quality = [(1, None), (2, ""), (3, " | ".join(PROSE.split()))]
    duplicates = [(None, PROSE), (4, PROSE.lower()), (5, PROSE), (5, PROSE)]
    near_duplicates = [
        (6, long_text, "en", "web"),
        (7, f"{long_text} The end.", "en", "web"),
    ]
    docs = corpus.with_clashing_columns(
        make_documents_df(spark, clean + low_quality + duplicates + near_duplicates)
    )
    ids_by_stage = {}
    for name, stage in STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage[name] = values(docs, "doc_id")
        assert docs.columns == COLUMNS or name == "bpe_encoding"

    clean_ids = [row[0] for row in clean]
    assert ids_by_stage["quality_rules"] == [None, 4, 5, 5, 6, 7, *clean_ids]
    assert ids_by_stage["exact_dedup"] == [5, 6, 7, *clean_ids]
    assert ids_by_stage["simhash_near_dedup"] == [5, 6, *clean_ids]
    mixed_ids = ids_by_stage["source_mixing"]
    assert set(mixed_ids) < set(ids_by_stage["simhash_near_dedup"])
    assert sum(doc_id % 10 == 0 for doc_id in mixed_ids) > 40
    text_by_id = {row[0]: row[1] for row in clean + duplicates + near_duplicates}
    assert values(decode(docs), "decoded_text") == [
        text_by_id[doc_id] for doc_id in mixed_ids
    ]


def test_pipeline_deduplicates_and_tokenizes_sample(spark, sample_dir, sample_docs):
    rows = values(run(spark, sample_dir), "doc_id", "decoded_sha256")
    assert 0.6 * len(sample_docs) < len(rows) < len(sample_docs)
    assert len(set(rows)) == len({digest for _, digest in rows})


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    pq.write_table(corpus.make_documents_table([]), tmp_path / "documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()


def test_results_are_unchanged_after_shuffle_file_loss(spark, sample_dir):
    result_df = exact_copies(spark, sample_dir)
    expected = result_df.toArrow()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)

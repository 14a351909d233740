"""Build a shuffled, tokenised training mix from raw documents.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
Intermediate results are materialized as Parquet on shared storage, so losing an executor only
reruns its own tasks. The first stage drops null and empty texts and the second drops duplicate rows.
Columns outside the `documents` schema are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gapsignals.llm import queries
from gapsignals.llm.bpe import encode_and_decode
from gapsignals.llm.exact_dedup import drop_exact_duplicates
from gapsignals.llm.fertility import apply_quality_rules
from gapsignals.llm.mixing import mix_sources, temperature_weights
from gapsignals.llm.simhash import drop_near_duplicates
from gapsignals.llm.tables import materialize
from gapsignals.session import get_or_create_session

COLUMNS = queries.DOCUMENTS.columns


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word-level quality rules or the tokeniser fertility bounds."""
    return apply_quality_rules(docs).filter("kept").select(*COLUMNS)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs.select(*COLUMNS))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(
        docs.select(*COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch. All copies of an upsampled document share its id."""
    return mix_sources(docs, temperature_weights(queries.MIX_TEMPERATURE)).select(
        *COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, then decode it to show that the round trip is lossless."""
    encoded = encode_and_decode(docs)
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", *queries.token_digests()
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. The caller writes the final result."""
    docs = queries.read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run all stages, and write the tokenised mix as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the result"
    )
    options = parser.parse_args()
    run(get_or_create_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()

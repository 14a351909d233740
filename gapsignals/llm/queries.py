"""Queries that run the corpus operators on the `documents` table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.llm.bpe import encode_and_decode
from gapsignals.llm.exact_dedup import find_exact_duplicates
from gapsignals.llm.fertility import apply_quality_rules
from gapsignals.llm.interpolated_lm import fit_interpolation, score_documents
from gapsignals.llm.language_id import fit_language_models, identify_languages
from gapsignals.llm.licenses import find_licenses, summarize_document_licenses
from gapsignals.llm.mixing import mix_sources, temperature_weights
from gapsignals.llm.simhash import find_near_duplicates
from gapsignals.sources.inputs import input_path
from gapsignals.sources.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4

# Each source's share of the mix is proportional to the square root of its size.
MIX_TEMPERATURE = 2.0

# DuckDB reference implementation of `exact_copies`. Not designed to scale.
EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`. Only `doc_id` and `text` are required."""
    raw_df = spark.read.parquet(input_path(data_dir, DOCUMENTS))
    missing_cols = {"lang", "source", "n_chars"} - set(raw_df.columns)
    docs_df = raw_df.withColumns(dict.fromkeys(missing_cols, F.lit(None)))
    return docs_df.select(
        *(F.col(name).cast(dtype) for name, dtype in DOCUMENTS.types.items())
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag one of `n_folds` deterministic folds as held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and token metrics and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "rejected_for",
            "script",
            "n_tokens",
            "chars_per_token",
        ),
        *(
            "chars_per_piece",
            "byte_fallback_share",
            "token_entropy",
            "collision_entropy",
        ),
    )


def interpolated_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        fit_interpolation(read_documents(spark, data_dir), _is_held_out(7))
    )


def ppm_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using byte-level models trained with a 25% holdout."""
    docs_df = read_documents(spark, data_dir).withColumn("held_out", _is_held_out(4))
    predictions_df = identify_languages(
        docs_df, fit_language_models(docs_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "code_bits"
    )


def poisson_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, upsampling small sources and downsampling large ones."""
    return mix_sources(
        read_documents(spark, data_dir), temperature_weights(MIX_TEMPERATURE)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the ID of the document to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate cluster."""
    clusters_df = find_near_duplicates(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    )


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 columns for comparing `token_ids` and `decoded_text`."""
    serialized_ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return [
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir)).select(
        "doc_id", *token_digests()
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses (comma-separated) and notice locations (JSON)."""
    docs_df = read_documents(spark, data_dir)
    licenses_df = summarize_document_licenses(docs_df, find_licenses(docs_df))
    serialized_cols = {
        "licenses": F.array_join("licenses", ","),
        "notices": F.to_json("notices"),
    }
    return licenses_df.withColumns(serialized_cols)

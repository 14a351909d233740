"""Exact deduplication by skew-resistant aggregation, using only built-in Spark functions.

Duplicates are aggregated in three stages: within each input partition, then by digest and salt, and
then across salts. Every stage groups by the full normalised text, so the digest only routes rows
and a hash collision never causes different texts to be treated as duplicates.

Only the most frequent digests are salted. All others are fully aggregated after the second stage,
so most of the text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.llm.tables import (
    apply_dedup_flags,
    row_identity,
    deterministic_salt,
    salted_join,
    materialize,
)
from gapsignals.operators.skew import get_shuffle_parallelism

# Maximum number of digests to salt and broadcast. Any other digest covers under 1 in 20,000 rows.
SALTED_DIGESTS = 20_000

ColumnTransform = Callable[[Column], Column]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


def _group_by_content(contents: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct text, retaining `content` only for `salted` digests."""
    is_salted = F.col("salted")
    # Spark runs a partial aggregate before the shuffle and a final one after it. The salt is fixed
    # per partition, even across task retries, so each partition shuffles each text only once.
    salt = F.when(
        is_salted,
        F.spark_partition_id() % get_shuffle_parallelism(contents.sparkSession),
    )
    partial_groups = (
        contents.withColumn("salt", salt)
        .groupBy("digest", "content", "salted", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return partial_groups.groupBy(
        "digest", F.when(is_salted, F.col("content")).alias("content")
    ).agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.greatest(F.count_if(~is_salted), F.lit(1)).alias("n_texts"),
    )


def _join_duplicate_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    lookup = groups.select(key, "keep_id", "group_size")
    joined = salted_join(rows, lookup, [key], deterministic_salt(rows, "doc_id"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept, "digest", "identity"
    )


def _flag_duplicates(
    docs: DataFrame, normalise: ColumnTransform, digest: ColumnTransform
) -> DataFrame:
    content = normalise(F.coalesce("text", F.lit(""))).alias("content")
    contents = docs.select("doc_id", row_identity().alias("identity"), content)
    contents = contents.withColumn("digest", digest(F.col("content")))
    digests = materialize(contents.drop("content"), "digests")
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    hot_digests = duplicate_digests.orderBy(F.desc("count"), "digest").limit(
        SALTED_DIGESTS
    )
    with_counts = contents.join(F.broadcast(hot_digests), "digest", "left")
    aggregated = _group_by_content(
        with_counts.withColumn("salted", F.col("count").isNotNull())
    )
    groups = materialize(aggregated.drop("content"), "copy-groups")

    # The digest is a safe join key if it maps to a single text. Collisions are joined on content.
    collisions = (
        groups.groupBy("digest")
        .agg(F.sum("n_texts").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    if collisions.isEmpty():
        return _join_duplicate_groups(digests, groups, "digest")
    colliding_rows = materialize(
        contents.join(collisions, "digest", "semi"), "digest-collisions"
    )
    content_groups = _group_by_content(colliding_rows.withColumn("salted", F.lit(True)))
    resolved = _join_duplicate_groups(colliding_rows, content_groups, "content")
    return _join_duplicate_groups(
        digests, groups.join(collisions, "digest", "anti"), "digest"
    ).union(resolved)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: ColumnTransform = ascii_lower,
    digest: ColumnTransform = sha256,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the normalised text's `digest` per row.

    Among texts that are equal after `normalise`, the one with the largest `doc_id` is kept. Null
    text is treated as empty, and null ids sort lowest. Identical rows each count in `group_size`
    and get the same `kept` flag. Other columns are ignored, and empty input gives empty output.
    """
    return _flag_duplicates(docs, normalise, digest).drop("identity")


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: ColumnTransform = ascii_lower,
    digest: ColumnTransform = sha256,
) -> DataFrame:
    """Return the rows `find_exact_duplicates` keeps, unchanged. Identical rows appear only once."""
    return apply_dedup_flags(docs, _flag_duplicates(docs, normalise, digest))

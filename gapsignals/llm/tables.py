"""Helpers for materializing intermediate tables and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.operators.skew import lookup_join, get_shuffle_parallelism
from gapsignals.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage, where it survives executor loss, and read it back.

    The upstream shuffle files are no longer needed, so they are cleaned up immediately.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    original_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)
    return spark.read.schema(df.schema).parquet(path)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join, because Spark underestimates the size of exploded data."""
    return df.hint("merge")


def deterministic_salt(df: DataFrame, *cols: str | Column) -> Column:
    """Hash `cols` into one salt bucket per task slot. The salt is stable across task retries."""
    return F.pmod(F.xxhash64(*cols), F.lit(get_shuffle_parallelism(df.sparkSession)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join a `lookup_df` of any size, using `salt` to distribute skewed keys.

    Lookup rows are replicated only for the salts seen with their key, so rare keys add no overhead.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, salt)
    key_salts_df = salted_df.groupBy(*join_keys).agg(
        F.collect_set(salt_col).alias(salt_col)
    )
    replicated_df = key_salts_df.join(
        force_shuffle_join(lookup_df), list(join_keys)
    ).withColumn(salt_col, F.explode(salt_col))
    return salted_df.join(
        force_shuffle_join(replicated_df), [*join_keys, salt_col], how
    ).drop(salt_col)


def compute_group_minima(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's `minimum` value, group `size`, and the distinct `salts` of its values."""
    return df.groupBy(key_col).agg(
        F.min(value_col).alias("minimum"),
        F.count("*").alias("size"),
        F.collect_set(deterministic_salt(df, value_col)).alias("salts"),
    )


def with_group_minimum(
    df: DataFrame,
    key_col: str,
    value_col: str,
    output_col: str,
    minima_df: DataFrame | None = None,
) -> DataFrame:
    """Add the per-key minimum of `value_col` via a salted join to `compute_group_minima` output."""
    salt_col = unique_column_name(df, "salt")
    minima_df = (
        compute_group_minima(df, key_col, value_col) if minima_df is None else minima_df
    )
    replicated_df = minima_df.select(
        key_col, F.explode("salts").alias(salt_col), F.col("minimum").alias(output_col)
    )
    salted_df = df.withColumn(salt_col, deterministic_salt(df, value_col))
    return salted_df.join(force_shuffle_join(replicated_df), [key_col, salt_col]).drop(
        salt_col
    )


def row_identity() -> Column:
    """Return a composite document key that handles null or reused IDs. Duplicate rows share it."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def apply_dedup_flags(docs_df: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Keep one row per identity flagged as `kept` in `flags_df`, which has one row per input row.

    Only dropped or duplicated identities are joined, which avoids shuffling the document text as
    long as there are few of them.
    """
    identity_col = unique_column_name(docs_df, "identity")
    rank_col = unique_column_name(docs_df, "rank")
    identity_stats_df = flags_df.groupBy(F.col("identity").alias(identity_col)).agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys_df = materialize(
        identity_stats_df.filter("NOT kept OR n_rows > 1"), "exceptions"
    )
    keyed_df = docs_df.withColumn(identity_col, row_identity())
    result_df = lookup_join(
        keyed_df, affected_keys_df.select(identity_col), [identity_col], "anti"
    )
    duplicate_keys_df = affected_keys_df.filter("kept").select(identity_col)
    if not duplicate_keys_df.isEmpty():
        dedup_window = Window.partitionBy(identity_col).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        ranked_df = lookup_join(
            keyed_df, duplicate_keys_df, [identity_col], "semi"
        ).withColumn(rank_col, F.row_number().over(dedup_window))
        result_df = result_df.union(
            ranked_df.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return result_df.drop(identity_col)

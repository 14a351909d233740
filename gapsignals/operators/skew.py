"""Partitioning, join and deduplication helpers for data with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint

# Up to this row count, sorting in a single task is faster than splitting the data.
MIN_HOT_ROWS = 100_000

# Target rows per task, which keeps sorts and aggregations within a few hundred megabytes.
TASK_ROWS = 500_000

# More tasks create too many small shuffle blocks. Only `spark.sql.shuffle.partitions` can raise it.
MAX_TASKS = 20_000

# Lookup rows hold a key and a few numbers, so this limits a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class HotSymbols:
    """Skew statistics for symbols whose row count exceeds the per-task threshold `fair_share`.

    Operators detect hot symbols by eagerly counting their input. Those that accept a `hot`
    argument skip that job when it is provided; `HotSymbols()` means there are no hot symbols.

    The same count determines `tasks`, the number of tasks needed for all rows, or 0 if the default
    parallelism is sufficient. `hot_tasks` is the equivalent for hot symbol rows only.
    """

    row_counts: Mapping[str, int] = field(default_factory=dict)
    fair_share: int = MIN_HOT_ROWS
    tasks: int = 0
    hot_tasks: int = 0

    def spread(self, rows: DataFrame, *key: str) -> DataFrame:
        """Repartition by `key` for window functions so the task count scales with the row count.

        Spark never adds shuffle partitions for a window, and coalesces them by compressed size,
        which is a small fraction of the memory the rows need across successive sorts.
        """
        return rows.repartition(self.tasks, *key) if self.tasks else rows

    def reusable(self, rows: DataFrame) -> DataFrame:
        """Checkpoint expensive input if any symbol is hot, as splitting a series rereads it."""
        return checkpoint(rows) if self.row_counts else rows

    def join_days(
        self,
        bars: DataFrame,
        days: DataFrame,
        how: str = "inner",
        key: Sequence[str] = DAY_KEY,
    ) -> DataFrame:
        """Join deduplicated bars to daily rows, salting hot symbols to handle skew within a day.

        Hot symbol bars are hashed on `bar_time` into one salt bucket per `fair_share` rows, and
        only those symbols' daily rows are replicated across buckets. In a right join, every
        unmatched replica produces a row.
        """
        if not self.row_counts:
            return bars.join(days, list(key), how)
        symbols = list(self.row_counts)
        salt_counts = [1 + n // self.fair_share for n in self.row_counts.values()]
        symbol_salt_count = F.map_from_arrays(F.lit(symbols), F.lit(salt_counts))[
            F.col("symbol")
        ]
        num_salts = F.when(F.col("symbol").isin(symbols), symbol_salt_count).otherwise(
            1
        )
        salted_bars = bars.withColumn("_salt", F.pmod(F.hash("bar_time"), num_salts))
        salted_days = days.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_bars.join(salted_days, [*key, "_salt"], how).drop("_salt")


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks a shuffle can be distributed across."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed for a row count, or 0 if the default parallelism suffices."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(math.ceil(rows / TASK_ROWS), max(shuffle_partitions, MAX_TASKS))
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else 0
    )


def find_hot_symbols_from_counts(counts: DataFrame) -> HotSymbols:
    """Find hot symbols from per-symbol `row_count` values. There are always fewer than tasks."""
    spark = counts.sparkSession
    total_rows, max_rows = (
        n or 0 for n in counts.agg(F.sum("row_count"), F.max("row_count")).first()
    )
    num_tasks = _estimate_task_count(spark, total_rows)
    skew_threshold = max(
        MIN_HOT_ROWS, total_rows // max(num_tasks, get_shuffle_parallelism(spark))
    )
    if max_rows <= skew_threshold:
        return HotSymbols({}, skew_threshold, num_tasks)
    hot_counts = counts.filter(f"symbol IS NOT NULL AND row_count > {skew_threshold}")
    row_counts = dict(hot_counts.select("symbol", "row_count").collect())
    return HotSymbols(
        row_counts,
        skew_threshold,
        num_tasks,
        _estimate_task_count(spark, sum(row_counts.values())),
    )


def find_hot_symbols(rows: DataFrame) -> HotSymbols:
    """Find hot symbols by counting rows per symbol, reading only that column."""
    return find_hot_symbols_from_counts(
        rows.groupBy("symbol").agg(F.count("*").alias("row_count"))
    )


def deduplicate_by_version(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping one complete row with the highest `version` values.

    Spark also applies the rank limit before the shuffle, so a key with millions of duplicates
    shuffles only one row per input task.
    """
    version_window = Window.partitionBy(*key).orderBy(*map(F.desc, version))
    ranked = rows.withColumn("_rank", F.row_number().over(version_window))
    return ranked.filter("_rank = 1").drop("_rank")


def fits_broadcast(materialized_df: DataFrame, weight: int = 1) -> bool:
    """Check whether the row count, multiplied by `weight`, is within the broadcast limit."""
    limit = MAX_BROADCAST_ROWS // weight
    # A single task stops counting once it exceeds the limit, avoiding a shuffle and a full scan.
    return materialized_df.select().coalesce(1).limit(limit + 1).count() <= limit


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Join `rows` to a `lookup` table that is unique on `key`, avoiding skew from hot keys.

    The lookup is checkpointed and counted first, then broadcast if small enough. Otherwise, only
    the most frequent keys (one per shuffle task) use a broadcast join; the rest use a shuffle join.
    `how` is inner, left, semi or anti. `weight` is a lookup row's size relative to a typical one.
    """
    key = list(key)
    lookup = checkpoint(lookup)
    if fits_broadcast(lookup, weight):
        return rows.join(F.broadcast(lookup), key, how)
    key_counts = rows.groupBy(*key).count().orderBy(F.desc("count"))
    hot_keys = F.broadcast(
        checkpoint(key_counts.limit(get_shuffle_parallelism(rows.sparkSession)))
    )
    hot_lookup = F.broadcast(lookup.join(hot_keys, key, "semi"))
    hot_joined = rows.join(hot_keys, key, "semi").join(hot_lookup, key, how)
    return (
        rows.join(hot_keys, key, "anti").join(lookup, key, how).unionByName(hot_joined)
    )

"""Exact order statistics for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.operators.skew import lookup_join
from gapsignals.sources.scratch import checkpoint

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY; the bracket leaves a 10x margin.
SKETCH_ACCURACY = 10_000
MEDIAN_BRACKET = (0.499, 0.501)


def summarize_with_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **aggregates: Column
) -> DataFrame:
    """Compute each group's `size`, the exact `median` of `value_col`, and any extra aggregates.

    Approximate percentiles first bound the median. Values are then clamped to those bounds and
    counted, so only the few distinct values within them are sorted. `value_col` must not contain
    nulls. `df` is read twice.
    """
    group_stats = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, MEDIAN_BRACKET, SKETCH_ACCURACY).alias(
            "bracket"
        ),
        F.count("*").alias("size"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    summary_cols = [*group_cols, "size", *aggregates]
    clamped = F.expr(f"least(greatest({value_col}, bracket[0]), bracket[1])").alias(
        "level"
    )
    value_counts = (
        lookup_join(df.select(*group_cols, value_col), group_stats, group_cols)
        .groupBy(*summary_cols, clamped)
        .count()
    )
    value_window = Window.partitionBy(*group_cols).orderBy("level")
    ranked = value_counts.withColumn("rank", F.sum("count").over(value_window))
    lower = "min(IF(2 * rank >= size, level, NULL))"
    upper = "min(IF(2 * rank > size, level, NULL))"
    return ranked.groupBy(*summary_cols).agg(
        F.expr(f"({lower} + {upper}) / 2").alias("median")
    )


def add_global_row_number(
    df: DataFrame, order_cols: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number in the given order. Each output partition is sorted by it.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    offsets (one row per partition) are computed in a single task and broadcast.
    """
    sorted_df = checkpoint(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_sizes = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_id").alias("last_id")
    )
    offsets = partition_sizes.selectExpr(
        "_range", "sum(size) OVER (ORDER BY _range) - last_id AS _shift"
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.expr("_id + _shift")
    )
    return numbered.drop("_range", "_id", "_shift").sortWithinPartitions(output_col)

"""Range partitioning of hot symbols into similarly sized segments, without a full sort.

Rows are sampled by a hash of their sort key, and every n-th sample becomes a segment boundary. The
boundaries therefore follow the data distribution and are deterministic across task retries.
Sampling only affects segment balance: each segment gets exactly the lookback rows it needs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.operators.skew import HotSymbols

# Segments are hash partitioned, so several small ones per task balance better than one large one.
SEGMENTS_PER_TASK = 4

# More samples give more evenly sized segments.
SAMPLES_PER_SEGMENT = 128

# Minimum ratio of target segment size to lookback size.
ROWS_PER_BORROWED_ROW = 8


@dataclass(frozen=True)
class HotKeyPartitioner:
    """Range partitioner that splits `hot` symbols into segments by the `order` columns."""

    hot: HotSymbols
    order: Sequence[str]
    lookback: int

    def is_landmark(self) -> Column:
        """Return the sampling predicate, which gives the same result for all versions of a row."""
        return (
            F.xxhash64(*self.order) / 2.0**64 + 0.5
            <= SAMPLES_PER_SEGMENT / self._segment_rows
        )

    def place(self, rows: DataFrame, samples: DataFrame) -> DataFrame:
        """Assign each row its segment ID in the `_home` column."""
        # Safe to broadcast: there are only a few boundaries per task slot, regardless of data size.
        rows = rows.join(F.broadcast(self._starts(samples)), "symbol", "left")
        rows = rows.withColumns({"_position": F.struct(*self.order), "_home": F.lit(0)})
        max_boundaries = 2 * max(self.hot.row_counts.values()) // self._segment_rows
        # Binary search over the boundaries, unrolled to stay within whole-stage codegen.
        for step in (
            1 << bit for bit in reversed(range(max_boundaries.bit_length() + 1))
        ):
            reaches_boundary = f"get(_starts, _home + {step - 1}) <= _position"
            rows = rows.withColumn(
                "_home", F.expr(f"_home | IF({reaches_boundary}, {step}, 0)")
            )
        return rows.drop("_starts", "_position")

    def borrowed(self, segmented_rows: DataFrame) -> DataFrame:
        """Replicate the `lookback` rows preceding each `_segment`, or all of them if fewer exist.

        Samples are actual rows, so the sample count bounds how many segments a lookback can span.
        Each of those segments contributes its last rows, and the target segment keeps the latest.
        """
        span = math.ceil(self.lookback / SAMPLES_PER_SEGMENT)
        target_segments = F.expr(f"explode(sequence(_home + 1, _home + {span}))")
        candidates = self._last_rows(segmented_rows, "_home").withColumn(
            "_segment", target_segments
        )
        return candidates if span == 1 else self._last_rows(candidates, "_segment")

    @property
    def _segment_rows(self) -> int:
        balanced_size = self.hot.fair_share // SEGMENTS_PER_TASK
        return max(1, balanced_size, ROWS_PER_BORROWED_ROW * self.lookback)

    def _last_rows(self, rows: DataFrame, segment_col: str) -> DataFrame:
        latest_first = Window.partitionBy("symbol", segment_col).orderBy(
            *map(F.desc, self.order)
        )
        ranked = rows.withColumn("_age", F.row_number().over(latest_first))
        return ranked.filter(F.col("_age") <= self.lookback).drop("_age")

    def _starts(self, samples: DataFrame) -> DataFrame:
        """Return a sorted array of segment boundaries for each symbol."""
        order_sql = ", ".join(self.order)
        numbered = samples.selectExpr(
            "symbol",
            f"struct({order_sql}) AS _position",
            f"row_number() OVER (PARTITION BY symbol ORDER BY {order_sql}) AS _number",
        )
        boundaries = numbered.filter(f"_number % {SAMPLES_PER_SEGMENT} = 0").groupBy(
            "symbol"
        )
        return boundaries.agg(
            F.sort_array(F.collect_list("_position")).alias("_starts")
        )

"""Skew-tolerant window functions over per-symbol time series.

A window partitioned by symbol puts a symbol's entire history in one task. That is the cheapest plan
for most symbols: a single shuffle and sort serves both deduplication and every window. Hot symbols
are instead deduplicated across many tasks and split into segments of similar size. Each segment
also gets copies of the rows just before it so that its trailing frames are complete; these overlap
rows are dropped afterwards. This is transparent to callers:

    segments = Series(bronze, ["bar_time"], version=["load_time"]).segments(lookback=19)
    means = segments.with_columns(mean=F.avg("close_price").over(segments.trailing(20))).result()
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapsignals.functions.numeric import add_known
from gapsignals.operators.cuts import HotKeyPartitioner
from gapsignals.operators.skew import (
    HotSymbols,
    find_hot_symbols,
    deduplicate_by_version,
)

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Segments:
    """Deduplicated rows partitioned for window functions. Add columns, then call `result`."""

    rows: DataFrame
    order: Sequence[str]
    period: Sequence[str]
    hot_rows: DataFrame | None = None
    has_ties: bool = False

    @property
    def _partition(self) -> list[str]:
        return ["symbol"] if self.hot_rows is None else ["symbol", "_segment"]

    def window(self, *leading_order_cols: str) -> WindowSpec:
        """Return a window over a symbol's rows in time order.

        `leading_order_cols` must be non-decreasing over time.
        """
        return Window.partitionBy(*self._partition).orderBy(
            *leading_order_cols, *self.period, *self.order
        )

    def trailing(self, num_rows: int) -> WindowSpec:
        """Return a trailing window of `num_rows` rows, including the current row."""
        return self.window().rowsBetween(1 - num_rows, 0)

    def so_far(self, *group_cols: str) -> WindowSpec:
        """Return a cumulative window through the current row, per segment and `group_cols`."""
        window = Window.partitionBy(*self._partition, *group_cols).orderBy(*self.order)
        return (
            window
            if self.has_ties
            else window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def still_to_come(self, *group_cols: str) -> WindowSpec:
        """Return a window over the rows after the current row, per segment and `group_cols`."""
        # Sort descending because Spark recomputes an unbounded-following frame for every row.
        window = Window.partitionBy(*self._partition, *group_cols).orderBy(
            *map(F.desc, self.order)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def sequence(self) -> Column:
        """Return an increasing per-symbol sequence number, not consecutive across segments."""
        row_number = F.row_number().over(self.window()).cast("bigint")
        return (
            row_number
            if self.hot_rows is None
            else row_number + F.expr("shiftleft(bigint(_segment), 32)")
        )

    def with_columns(self, **columns: Column) -> Segments:
        return replace(self, rows=self.rows.withColumns(columns))

    def with_running_sums(self, **exprs: Column) -> Segments:
        """Add running sums of input columns within each period, across segment boundaries."""
        return self._with_running(F.sum, add_known, exprs)

    def with_running_maxima(self, **exprs: Column) -> Segments:
        """Add running maxima of input columns within each period, across segment boundaries."""
        return self._with_running(
            F.max, lambda local, carried: F.expr(f"greatest({local}, {carried})"), exprs
        )

    def with_carries(self, carries: DataFrame) -> Segments:
        """Broadcast-join `carries`, which must have at most one row per hot symbol and `_segment`."""
        return replace(
            self, rows=self.rows.join(F.broadcast(carries), self._partition, "left")
        )

    def result(self) -> DataFrame:
        """Return the rows with the added columns, dropping overlap rows and segment metadata."""
        if self.hot_rows is None:
            return self.rows
        return self.rows.filter("_segment = _home").drop("_segment", "_home")

    def _with_running(
        self,
        aggregate: Aggregate,
        merge: Callable[[str, str], Column],
        exprs: Mapping[str, Column],
    ) -> Segments:
        window = self.so_far(*self.period)
        if self.hot_rows is None:
            return self.with_columns(
                **{name: aggregate(expr).over(window) for name, expr in exprs.items()}
            )
        is_original = F.expr("_segment = _home")
        local_aggs = {
            name: aggregate(F.when(is_original, expr)).over(window)
            for name, expr in exprs.items()
        }
        is_same_period = (
            " AND ".join(f"_carried.{name} = {name}" for name in self.period) or "true"
        )
        totals = {
            name: merge(name, f"IF({is_same_period}, _carried.{name}, NULL)")
            for name in exprs
        }
        df = self.with_carries(self._before_segment(aggregate, exprs)).rows
        return replace(
            self, rows=df.withColumns(local_aggs).withColumns(totals).drop("_carried")
        )

    def _before_segment(
        self, aggregate: Aggregate, exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Compute the aggregates carried into each segment from preceding segments.

        There is at most one row per segment, since only its first period can have started earlier.
        """
        grouped = self.hot_rows.groupBy(
            "symbol", *self.period, F.col("_home").alias("_segment")
        )
        totals = grouped.agg(
            *(aggregate(expr).alias(name) for name, expr in exprs.items())
        )
        segment_window = Window.partitionBy("symbol", *self.period).orderBy("_segment")
        preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
        preceding_aggs = (
            aggregate(F.col(name)).over(preceding_window).alias(name) for name in exprs
        )
        carried = F.when(
            F.row_number().over(segment_window) > 1,
            F.struct(*self.period, *preceding_aggs),
        )
        return totals.select(*self._partition, carried.alias("_carried")).dropna()


def _add_period_columns(
    df: DataFrame, period: Mapping[str, Column] | None
) -> DataFrame:
    return df.withColumns(period) if period else df


@dataclass(frozen=True)
class Series:
    """Time series for multiple symbols, keyed and sorted within a symbol by the `order` columns.

    Deduplication keeps the row with the highest `version` per key. An empty `version` means that
    duplicates are exact copies, and None means that there are no duplicates. If `hot` is not given,
    hot symbols are detected from `source` (the DataFrame that `stored` was selected from), falling
    back to `stored`.
    """

    stored: DataFrame
    order: Sequence[str]
    version: Sequence[str] | None = None
    source: DataFrame | None = None
    hot: HotSymbols | None = None
    has_ties: bool = False

    @classmethod
    def of_events(
        cls, events: DataFrame, order_cols: Sequence[str], hot_symbols: HotSymbols
    ) -> Series:
        """Build a series of derived events for running sums and maxima.

        Rows that tie on `order_cols` are included in each other's window frames.
        """
        return cls(
            hot_symbols.reusable(events), order_cols, hot=hot_symbols, has_ties=True
        )

    def unique(self, **period: Column) -> DataFrame:
        """Return the latest version of each row, with the `period` columns added.

        Grouping or joining the result by symbol and period reuses the deduplication shuffle.
        """
        df = _add_period_columns(self.stored, period)
        partition_cols = ["symbol", *period]
        if self.version is None:
            return df
        if not self._hot.row_counts:
            return self._last_versions(self.spread(df, *partition_cols), partition_cols)
        non_hot_rows = self._last_versions(
            self.spread(df.filter(~self._is_hot), *partition_cols), partition_cols
        )
        return non_hot_rows.unionByName(
            self._combined_in_small_tasks(df.filter(self._is_hot))
        )

    def segments(
        self, lookback: int = 0, period: Mapping[str, Column] | None = None
    ) -> Segments:
        """Deduplicate and partition the rows for windows that need `lookback` preceding rows.

        `period` defines a column, such as the date, that resets running sums when it changes.
        """
        df = _add_period_columns(self.stored, period)
        period_cols = list(period or ())
        if not self._hot.row_counts:
            partition_cols, leading_order_cols = (
                (["symbol"], period_cols)
                if lookback
                else (["symbol", *period_cols], [])
            )
            # Keep the existing partitioning of events to avoid a second shuffle.
            rows = df if self.has_ties else self.spread(df, *partition_cols)
            rows = self._last_versions(rows, partition_cols, leading_order_cols)
            return Segments(rows, self.order, period_cols, has_ties=self.has_ties)
        partitioner = HotKeyPartitioner(self._hot, self.order, lookback)
        hot_rows = _add_period_columns(self._placed_hot_rows(partitioner), period)
        non_hot_rows = df.filter(~self._is_hot).selectExpr("*", "0 AS _home")
        rows = non_hot_rows.unionByName(hot_rows).withColumn("_segment", F.col("_home"))
        if lookback:
            rows = rows.unionByName(partitioner.borrowed(hot_rows))
        partition_cols = ["symbol", "_segment"]
        rows = self._last_versions(
            self.spread(rows, *partition_cols), partition_cols, period_cols
        )
        return Segments(rows, self.order, period_cols, hot_rows, self.has_ties)

    def spread(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Repartition by `partition_cols`, with a partition count based on this series' size."""
        return self._hot.spread(df, *partition_cols)

    @cached_property
    def _hot(self) -> HotSymbols:
        return self.hot or find_hot_symbols(
            self.stored if self.source is None else self.source
        )

    @cached_property
    def _is_hot(self) -> Column:
        return F.col("symbol").isin(list(self._hot.row_counts))

    def _placed_hot_rows(self, partitioner: HotKeyPartitioner) -> DataFrame:
        hot_rows = self.stored.filter(self._is_hot)
        sampled_rows = self._combined(hot_rows.filter(partitioner.is_landmark()))
        return partitioner.place(self._combined_in_small_tasks(hot_rows), sampled_rows)

    def _combined_in_small_tasks(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot rows in two stages, with a partition count based on their row count.

        An explicit repartition has no map-side combine, so rows are first deduplicated per input
        partition. Otherwise, millions of copies of one row could end up in a single task.
        """
        num_partitions = self._hot.hot_tasks
        if self.version is None or not num_partitions:
            return self._combined(df)
        tagged = df.withColumn("_origin", F.spark_partition_id())
        partially_deduped = self._combined(
            tagged.repartition(num_partitions, *self.order, "_origin"), "_origin"
        )
        return self._combined(
            partially_deduped.drop("_origin").repartition(num_partitions, *self.order)
        )

    def _combined(self, df: DataFrame, *group_cols: str) -> DataFrame:
        """Deduplicate within `group_cols` without shuffling a whole symbol into one partition."""
        if self.version is None:
            return df
        if not self.version:
            return df.distinct()
        return deduplicate_by_version(
            df, [*self.order, "symbol", *group_cols], self.version
        )

    def _last_versions(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        leading_order_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Keep the latest version of each row, using a sort that downstream windows can reuse."""
        if self.version is None:
            return df
        window = Window.partitionBy(*partition_cols).orderBy(
            *leading_order_cols, *self.order, *self.version
        )
        is_duplicate = F.lit(True)
        for column in self.order:
            is_duplicate &= F.lead(column).over(window).eqNullSafe(F.col(column))
        return (
            df.withColumn("_repeats", is_duplicate)
            .filter("NOT _repeats")
            .drop("_repeats")
        )

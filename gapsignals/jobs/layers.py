"""Jobs that fully rebuild or incrementally refresh the silver and gold tables.

A refresh receives the changed bars before they are merged into bronze. Bronze is written last, so
a rerun after a failure detects the same changes and no layer is left stale.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from gapsignals.functions.clock import DAY, to_local_date
from gapsignals.jobs.bronze import (
    get_pending_changes,
    with_load_time,
    read_overlapping_bars,
)
from gapsignals.jobs.indexed import IndexedTable
from gapsignals.operators import refresh
from gapsignals.operators.bars import get_latest_bars
from gapsignals.operators.daily import AVERAGE_DAYS, compute_daily_summary
from gapsignals.operators.gold import HAS_GAP, compute_opening_gaps
from gapsignals.operators.indicators import WINDOW_BARS, silver_indicators
from gapsignals.operators.skew import (
    HotSymbols,
    find_hot_symbols_from_counts,
    lookup_join,
)
from gapsignals.operators.trades import resample
from gapsignals.sources.schemas import (
    BARS,
    BRONZE,
    DAILY,
    DATED_BRONZE,
    DAY_KEY,
    GOLD,
    SILVER,
)
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table, TableStore

# Trade prices are unrounded doubles, so their means have up to this relative floating-point error.
TRADE_PRICE_TOLERANCE = 1e-12


def rebuild_silver(
    bronze: DataFrame, silver: Table, hot_symbols: HotSymbols | None = None
) -> DataFrame:
    """Overwrite silver with indicators computed from all of bronze."""
    return silver.replace(silver_indicators(BRONZE.conform(bronze), hot=hot_symbols))


def rebuild_gold(silver: DataFrame, gold: Table) -> DataFrame:
    """Overwrite gold with opening gaps computed from all of silver."""
    return gold.replace(
        compute_opening_gaps(compute_daily_summary(SILVER.conform(silver)))
    )


def rebuild_gold_from_trades(ticks: DataFrame, bronze: Table, gold: Table) -> DataFrame:
    """Overwrite bronze with bars resampled from trades, and gold with their opening gaps."""
    bars = bronze.replace(with_load_time(resample(ticks)))
    return gold.replace(
        compute_opening_gaps(compute_daily_summary(bars), TRADE_PRICE_TOLERANCE)
    )


@dataclass(frozen=True)
class IncrementalSilver:
    """Silver partitioned by date, so a refresh reads and rewrites only the days near its changes."""

    silver: IndexedTable

    @classmethod
    def stored_in(cls, store: TableStore) -> Self:
        """Open the silver table and its index in `store`."""
        return cls(IndexedTable.stored_in(store, SILVER.partitioned_by("bar_time")))

    def rebuild(self, bronze: DataFrame, label: str = "") -> DataFrame:
        """Rebuild silver from all of bronze."""
        bars = BRONZE.conform(bronze)
        entries = self.silver.entries_of(bars)
        return self.silver.replace(
            silver_indicators(bars, hot=find_hot_symbols_from_counts(entries)),
            label,
            entries,
        )

    def refresh(self, changed_bars: DataFrame, label: str = "") -> DataFrame:
        """Recompute, upsert and return the silver rows affected by the changed bars."""
        if not self.silver.exists():
            return self.rebuild(changed_bars, label)
        # Only changed bars need index entries; the other affected rows are already indexed.
        entries = self.silver.entries_of(changed_bars)
        nearby = checkpoint(self.silver.around(changed_bars, WINDOW_BARS - 1, entries))
        affected = refresh.recompute_affected_silver(BARS.conform(nearby), changed_bars)
        return self.silver.merge(affected, label, entries, nearby)


@dataclass(frozen=True)
class IncrementalGold:
    """Gold backed by stored daily summaries, so a refresh reads only the changed days' bars."""

    bronze: Table
    daily: IndexedTable
    gold: Table

    @classmethod
    def stored_in(cls, store: TableStore, base: DataFrame | None = None) -> Self:
        """Open the bronze, daily and gold tables in `store`. `base` holds bronze's initial rows."""
        gold = store.table(GOLD.partitioned_by("trading_date"))
        return cls(
            store.table(DATED_BRONZE, base), IndexedTable.stored_in(store, DAILY), gold
        )

    def rebuild(self) -> DataFrame:
        """Rebuild the daily summaries and gold from all of bronze."""
        summaries = self.daily.replace(
            compute_daily_summary(get_latest_bars(self.bronze.read()))
        )
        return self.gold.replace(compute_opening_gaps(summaries))

    def refresh(self, changed_bars: DataFrame, label: str = "") -> DataFrame:
        """Apply changed bars to the daily summaries and gold, and return the affected gold rows.

        A day whose open or previous close has become null is deleted from gold.
        """
        bars = refresh.upsert_bars(
            self._stored_on_days_of(changed_bars), changed_bars
        ).unique()
        changed_summaries = checkpoint(compute_daily_summary(bars))
        self.daily.merge(changed_summaries, label)
        summaries = self.daily.around(changed_summaries, AVERAGE_DAYS)
        affected = refresh.recompute_affected_gold(summaries, changed_summaries)
        return self.gold.merge(affected, label, delete_if=f"NOT ({HAS_GAP})")

    def _stored_on_days_of(self, changed_bars: DataFrame) -> DataFrame:
        dates = changed_bars.select(
            "symbol", to_local_date("bar_time").alias("trading_date")
        ).distinct()
        # A New York date extends into the next UTC date, so read both partitions.
        start_micros = f"unix_date(trading_date) * {DAY}"
        utc_days_sql = f"explode(array(timestamp_micros({start_micros}), timestamp_micros({start_micros} + {DAY})))"
        existing_bars = self.bronze.read(
            self.bronze.days_of(dates.selectExpr(f"{utc_days_sql} AS bar_time"))
        )
        bars_with_date = existing_bars.withColumn(
            "trading_date", to_local_date("bar_time")
        )
        return lookup_join(bars_with_date, dates, DAY_KEY, "semi")


def merge_feed(
    feed: DataFrame, bronze: Table, *layers: IncrementalSilver | IncrementalGold
) -> list[DataFrame]:
    """Merge a feed into bronze and refresh downstream layers. Return each layer's affected rows."""
    overlap = read_overlapping_bars(feed, bronze)
    changes = get_pending_changes(feed, bronze, overlap)
    affected = [layer.refresh(changes) for layer in layers]
    bronze.merge(changes, nearby=overlap)
    return affected

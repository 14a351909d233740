"""Append-only streaming jobs that process each symbol's bars in event-time order.

Bronze rows arrive ordered by `load_time`, then `bar_time`. Each job keeps a small per-symbol state
table and prepends it to the next micro-batch. This lets it use the same segmented windows as a
batch job, whereas a per-key state function would send all of a hot symbol's rows to one task.
State is written last, so a retried batch starts from the same state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapsignals.functions.clock import HOUR, elapsed_between
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT
from gapsignals.operators.bar_gaps import with_rounded_gap
from gapsignals.operators.ema import with_ema
from gapsignals.operators.fills import compute_fill_outcomes
from gapsignals.operators.ingest import high_water_marks, get_watermarks_before_loads
from gapsignals.operators.series import Series
from gapsignals.operators.skew import lookup_join, deduplicate_by_version
from gapsignals.sources.schemas import (
    BAR_EMA,
    BAR_KEY,
    GAP_EXITS,
    LAST_EMA,
    LOAD_KEY,
    RECENT_BARS,
)
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table, TableStore
from gapsignals.streaming.runner import StreamRunner


def filter_in_order_rows(bronze_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Keep rows past their symbol's high-water mark across `accepted_df` and all earlier loads.

    Corrections and late bars are dropped. Exact duplicates within a load are not removed.
    """
    watermarks_df = (
        get_watermarks_before_loads(bronze_df)
        .join(high_water_marks(accepted_df), "symbol", "left")
        .selectExpr(*LOAD_KEY, "greatest(high_water_mark, mark_before) AS reached")
    )
    return lookup_join(bronze_df, watermarks_df, LOAD_KEY).filter(
        "reached IS NULL OR bar_time > reached"
    )


@dataclass(frozen=True)
class RunningEma:
    """Appends each new bar with its EMA. `last_rows` holds one state row per symbol."""

    averages: Table
    last_rows: Table

    @classmethod
    def stored_in(cls, store: TableStore) -> RunningEma:
        """Create the job with its tables in `store`."""
        return cls(store.table(BAR_EMA), store.table(LAST_EMA))

    def start(self, bronze_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [
            runner.start(
                "ema", bronze_df.filter("close_price IS NOT NULL"), self._advance
            )
        ]

    def _advance(self, bronze_df: DataFrame, label: str) -> None:
        state_df = self.last_rows.read()
        # An EMA is seeded by its first price, so prepend the previous EMA as that price.
        seeds_df = state_df.selectExpr(
            *BAR_KEY, "ema_20 AS close_price", "bar_number AS bars", "false AS is_new"
        )
        new_bars_df = filter_in_order_rows(bronze_df, state_df).selectExpr(
            *BAR_KEY, "close_price", "1L AS bars", "true AS is_new"
        )
        series = Series(
            seeds_df.unionByName(new_bars_df),
            ["bar_time"],
            version=[],
            source=bronze_df,
        )
        segments = with_ema(series, "close_price")
        ema_df = (
            segments.with_running_sums(bar_number=F.col("bars"))
            .result()
            .filter("is_new")
        )
        appended_df = self.averages.append(
            ema_df.withColumnRenamed("ema", "ema_20"), label
        )
        self.last_rows.replace(
            deduplicate_by_version(
                state_df.unionByName(appended_df), ["symbol"], ["bar_time"]
            ),
            label,
        )


@dataclass(frozen=True)
class GapExits:
    """Appends each gap's outcome when its exit bar arrives.

    `recent_bars` buffers each symbol's bars from the last holding period, whose exits are pending.
    """

    outcomes: Table
    recent_bars: Table
    threshold_pct: float = BAR_GAP_THRESHOLD_PCT
    hold: int = HOUR

    @classmethod
    def stored_in(cls, store: TableStore) -> GapExits:
        """Create the job with its tables in `store`."""
        return cls(store.table(GAP_EXITS), store.table(RECENT_BARS))

    def start(self, bronze_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("gap_exits", bronze_df, self._advance)]

    def _advance(self, bronze_df: DataFrame, label: str) -> None:
        pending_df = self.recent_bars.read()
        new_bars_df = filter_in_order_rows(bronze_df, pending_df).selectExpr(
            *BAR_KEY, "open_price", "close_price", "true AS is_new"
        )
        combined_df = pending_df.unionByName(new_bars_df, allowMissingColumns=True)
        segments = Series(
            combined_df, ["bar_time"], version=[], source=bronze_df
        ).segments(lookback=1)
        lagged_close = F.lag("close_price").over(segments.window())
        prev_close = F.when(F.col("is_new"), lagged_close).otherwise(
            F.col("prev_close")
        )
        bars_df = checkpoint(segments.with_columns(prev_close=prev_close).result())
        outcomes_df = compute_fill_outcomes(
            with_rounded_gap(bars_df), self.threshold_pct, self.hold
        )
        self.outcomes.append(outcomes_df, label)
        watermarked_df = lookup_join(bars_df, high_water_marks(bars_df), ["symbol"])
        is_pending = elapsed_between("bar_time", "high_water_mark") < self.hold
        self.recent_bars.replace(watermarked_df.filter(is_pending), label)

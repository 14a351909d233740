"""Streaming jobs for live trades, which arrive ordered by `reported_at`."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapsignals.functions.clock import (
    BAR,
    DAY_PHASE,
    MINUTE,
    PREMARKET_OPEN,
    elapsed_between,
    floor_time,
    with_market_time,
)
from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT
from gapsignals.functions.numeric import pct_change, weighted_mean
from gapsignals.jobs.indexed import IndexedTable
from gapsignals.operators.signals import filter_signal_days
from gapsignals.operators.trades import (
    IS_VALID_TRADE,
    TRADE_COLUMNS,
    TRADE_ORDER,
    bar_aggregates,
)
from gapsignals.sources import schemas
from gapsignals.sources.inputs import TimeRange
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table, TableStore
from gapsignals.streaming.runner import StreamRunner


def _get_max_epoch_micros(df: DataFrame, *timestamp_columns: str) -> Row:
    return df.agg(
        *(F.max(F.unix_micros(column)) for column in timestamp_columns)
    ).first()


@dataclass(frozen=True)
class TradeBars:
    """Aggregates trades into five-minute bars and appends each after its grace period.

    A trade reported more than `grace` after its event time goes to `late_trades`. A bar closes once
    an accepted trade's event time is `grace` past the bar's end. It is appended when report time
    reaches that point too, since only then can no on-time trade follow, whatever the venue clock skew.
    A Spark watermark tracks only one of these times, so open bars' trades are buffered in `pending`.

    Every valid trade is in a bar, pending or late. An out-of-order trade that arrives after its bar
    was appended also counts as late.
    """

    bars: Table
    late_trades: Table
    pending: Table
    grace: int = 10 * MINUTE

    @classmethod
    def stored_in(cls, store: TableStore) -> TradeBars:
        """Create the job with its tables in `store`."""
        table_specs = schemas.TICK_BARS, schemas.LATE_TRADES, schemas.PENDING_TRADES
        return cls(*map(store.table, table_specs))

    def start(self, ticks_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("bars", ticks_df, self.advance)]

    def advance(self, ticks_df: DataFrame, label: str) -> None:
        """Process a micro-batch. `pending` is written last, so a retry starts from the same state."""
        if self.pending.has_write(label):
            return
        trades_df = ticks_df.filter(IS_VALID_TRADE)
        pending_df = self.pending.read()
        combined_df = ticks_df.unionByName(pending_df, allowMissingColumns=True)
        max_reported_at, closed_until = _get_max_epoch_micros(
            combined_df, "reported_at", "closed_until"
        )
        is_late = elapsed_between("trade_time", "reported_at") > self.grace
        if closed_until is not None:
            is_late |= F.unix_micros("trade_time") < closed_until
        late_df = trades_df.filter(is_late)
        if days := self.late_trades.days_of(late_df):
            new_late_df = late_df.distinct().join(
                self.late_trades.read(days), "trade_id", "anti"
            )
            self.late_trades.append(new_late_df, label)
        accepted_df = trades_df.filter(~is_late).unionByName(
            pending_df.drop("closed_until")
        )
        self._close(
            checkpoint(accepted_df.distinct()), max_reported_at, closed_until, label
        )

    def finish(self) -> None:
        """At the end of a bounded stream, flush closed bars still waiting on report time."""
        pending_df = checkpoint(self.pending.read())
        self._close(pending_df, math.inf, None, f"finish-{self.pending.revision()}")

    def _close(
        self,
        trades_df: DataFrame,
        max_reported_at: float,
        closed_until: int | None,
        label: str,
    ) -> None:
        [max_trade_time] = _get_max_epoch_micros(trades_df, "trade_time")
        if max_trade_time is None:
            return
        cutoff_micros = (min(max_trade_time, max_reported_at) - self.grace) // BAR * BAR
        watermark = F.timestamp_micros(
            F.greatest(F.lit(cutoff_micros), F.lit(closed_until))
        )
        finalized_df = trades_df.filter(F.col("trade_time") < watermark)
        trades_by_bar = finalized_df.groupBy(
            "symbol", floor_time("trade_time").alias("bar_time")
        )
        self.bars.append(trades_by_bar.agg(*bar_aggregates()), label)
        pending_df = trades_df.filter(F.col("trade_time") >= watermark)
        self.pending.replace(pending_df.withColumn("closed_until", watermark), label)


def _trades_to_session_rows(trades_df: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial aggregate in the session board schema."""
    return with_market_time(trades_df, "trade_time").selectExpr(
        *DAY_KEY,
        f"{DAY_PHASE} AS day_phase",
        "1L AS trade_count",
        "shares AS volume",
        *(
            f"price AS {name}"
            for name in ("vwap", "high_price", "low_price", "last_price")
        ),
        f"{TRADE_ORDER} AS last_trade",
    )


def _merge_session_rows(partial_aggregates_df: DataFrame) -> DataFrame:
    return partial_aggregates_df.groupBy(*schemas.SESSION_BOARD.key).agg(
        F.sum("trade_count").alias("trade_count"),
        F.sum("volume").alias("volume"),
        weighted_mean("vwap", "volume").alias("vwap"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("last_price", "last_trade").alias("last_price"),
        F.max("last_trade").alias("last_trade"),
    )


@dataclass(frozen=True)
class SessionBoard:
    """Maintains volume, VWAP, price range and last price per symbol, day and trading session.

    Allowed lateness is unbounded, so sessions could never be evicted from Spark's state store.
    The `board` table serves as the state instead. Duplicates of a trade share its `reported_at`, and
    `recent_trades` retains each ID for deduplication until the stream has advanced by `redelivery`.
    """

    board: Table
    recent_trades: Table
    redelivery: int = 10 * MINUTE

    @classmethod
    def stored_in(cls, store: TableStore) -> SessionBoard:
        """Create the job with its tables in `store`."""
        return cls(
            store.table(schemas.SESSION_BOARD), store.table(schemas.RECENT_TRADES)
        )

    def start(self, ticks_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        return [runner.start("board", ticks_df, self.advance)]

    def advance(self, ticks_df: DataFrame, label: str) -> None:
        """Process a micro-batch, rewriting only the date partitions of its trades."""
        ticks_df = ticks_df.filter(IS_VALID_TRADE)
        seen_ids_df = self.recent_trades.read()
        new_trades_df = (
            ticks_df.select(*TRADE_COLUMNS)
            .distinct()
            .join(seen_ids_df, "trade_id", "anti")
        )
        batch_stats_df = checkpoint(
            _merge_session_rows(_trades_to_session_rows(new_trades_df))
        )
        board_df = self.board.read(self.board.days_of(batch_stats_df))
        existing_stats_df = board_df.join(
            batch_stats_df, list(self.board.layout.key), "semi"
        )
        self.board.merge(
            _merge_session_rows(batch_stats_df.unionByName(existing_stats_df)), label
        )
        trade_ids_df = seen_ids_df.union(ticks_df.select(*seen_ids_df.columns))
        max_reported_at = TimeRange.of(trade_ids_df, "reported_at").last
        is_recent = TimeRange(
            max_reported_at - self.redelivery, max_reported_at
        ).contains("reported_at")
        self.recent_trades.replace(trade_ids_df.filter(is_recent).distinct(), label)


@dataclass(frozen=True)
class GapAlerts:
    """Emits an alert when the first-reported trade from 04:00 onward gaps from the previous close.

    `days` provides each day's `regular_close`. Each batch looks up only the closes it needs, so
    another job can keep them up to date. Lateness is unbounded, so evaluated symbols and dates are
    persisted in the `decided` table, from which a batch reads only the dates of its own trades.
    """

    days: IndexedTable
    alerts: Table
    decided: Table
    threshold_pct: float = SIGNAL_THRESHOLD_PCT

    @classmethod
    def stored_in(
        cls, store: TableStore, days: IndexedTable | None = None
    ) -> GapAlerts:
        """Create the job in `store`. `days` defaults to the gold daily summaries in that store."""
        days = days or IndexedTable.stored_in(store, schemas.DAILY, read_only=True)
        return cls(
            days, store.table(schemas.GAP_ALERTS), store.table(schemas.DECIDED_DAYS)
        )

    def start(self, ticks_df: DataFrame, runner: StreamRunner) -> list[StreamingQuery]:
        if not self.days.exists():
            raise FileNotFoundError(
                f"no table {self.days.rows.path} to take the closes from"
            )
        return [runner.start("alerts", ticks_df, self.advance)]

    def advance(self, ticks_df: DataFrame, label: str) -> None:
        """Process a micro-batch. `decided` is written last, so a retry gives the same result."""
        first_trades_df = checkpoint(
            with_market_time(ticks_df.filter(IS_VALID_TRADE), "trade_time")
            .filter(f"clock >= {PREMARKET_OPEN}")
            .groupBy(*DAY_KEY)
            .agg(
                F.expr("min(struct(reported_at, trade_id, trade_time, price))").alias(
                    "trade"
                )
            )
            .select(*DAY_KEY, "trade.trade_id", "trade.trade_time", "trade.price")
        )
        processed_df = self.decided.read(self.decided.days_of(first_trades_df))
        unprocessed_df = checkpoint(
            first_trades_df.join(processed_df, list(DAY_KEY), "anti")
        )
        if not unprocessed_df.isEmpty():
            self.alerts.append(self._alerts_for(unprocessed_df), label)
            self.decided.append(unprocessed_df, label)

    def _alerts_for(self, trades_df: DataFrame) -> DataFrame:
        closes_df = self.days.around(trades_df, 1).selectExpr(
            *DAY_KEY, "struct(regular_close) AS day"
        )
        # Sort each trade before its own date's summary so its window frame has only earlier closes.
        symbol_window = Window.partitionBy("symbol").orderBy(
            "trading_date", F.isnotnull("day")
        )
        prev_close = F.last("day", ignorenulls=True).over(symbol_window)[
            "regular_close"
        ]
        gaps_df = (
            trades_df.unionByName(closes_df, allowMissingColumns=True)
            .withColumn("prev_regular_close", prev_close)
            .withColumns(
                {
                    "gap_value": F.expr("price - prev_regular_close"),
                    "gap_percentage": pct_change("price", "prev_regular_close"),
                }
            )
        )
        return filter_signal_days(gaps_df, self.threshold_pct)

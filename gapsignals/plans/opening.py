"""Opening gap queries: signals, screens, market context and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.operators import (
    backtest,
    costs,
    gap_context,
    gold,
    reversion,
    screens,
    sessions,
    signals,
)
from gapsignals.operators.scan_replay import replay_scans, find_revised_scans
from gapsignals.plans.layers import (
    read_bars,
    read_bronze,
    read_daily_prices,
    read_gap_sizes,
    read_gold,
)
from gapsignals.sources import schemas
from gapsignals.sources.inputs import read_input
from gapsignals.sources.table import Table


def scan_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each symbol's latest opening gap as SHORT, LONG or NO TRADE."""
    return signals.scan_signals(read_gap_sizes(spark, data_dir))


def scan_replay_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scan as of each historical load, reporting the signal and the age of its gap."""
    return replay_scans(read_bronze(spark, data_dir))


def signal_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical scans whose gap was revised by later loads, and flag changed signals."""
    return find_revised_scans(read_bronze(spark, data_dir))


def gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows rounded for display and numbered per symbol, latest day first."""
    return gold.build_gold_report(read_gold(spark, data_dir))


def volume_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each gap day's pre-market and total volume exceed the 20-day average."""
    return gold.compute_volume_regime(read_bars(spark, data_dir))


def gap_up_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gaps of 2 to 5 percent that open above the 20-day SMA on high-volume days."""
    table = Table.scratch(spark, schemas.GAP_UP_SIGNALS)
    return table.replace(screens.screen_gaps(read_gold(spark, data_dir)))


def premarket_gap_up_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gap-up screen as of 09:30, using pre-market volume."""
    return screens.screen_before_open(read_bars(spark, data_dir))


def rule_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of matching gap days and the fill rate for each configured rule."""
    rules_df = read_input(spark, data_dir, schemas.GAP_RULES)
    return screens.score_rules(read_gold(spark, data_dir), rules_df)


def top_gaps_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten signals with the largest gaps per day and side."""
    return signals.get_top_gaps_per_day(read_gold(spark, data_dir))


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical signal with the symbol's point-in-time track record."""
    return signals.compute_signal_history(read_gold(spark, data_dir))


def fill_rate_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signal fill rates by side, trend and position relative to the SMA, with subtotals."""
    return signals.compute_fill_rate_by_regime(read_gold(spark, data_dir))


def adjusted_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust opening gaps for dividends and splits, and flag the false signals these cause."""
    actions_df = read_input(spark, data_dir, schemas.CORPORATE_ACTIONS)
    return gap_context.adjusted_gaps(read_daily_prices(spark, data_dir), actions_df)


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust daily closes and their 20-day SMA for splits, which would otherwise look like trends."""
    actions_df = read_input(spark, data_dir, schemas.CORPORATE_ACTIONS)
    return gap_context.split_adjusted_closes(
        read_daily_prices(spark, data_dir), actions_df
    )


def sector_relative_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each opening gap with the same day's market and sector gaps."""
    watchlist_df = read_input(spark, data_dir, schemas.WATCHLIST)
    return gap_context.compute_sector_relative_gaps(
        read_gap_sizes(spark, data_dir), watchlist_df
    )


def calendar_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gaps between regular-hours sessions, accounting for holidays and early closes."""
    calendar_df = read_input(spark, data_dir, schemas.TRADING_DAYS)
    return sessions.compute_session_gaps(read_bars(spark, data_dir), calendar_df)


def opening_30m_reversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each opening gap has reverted by 10:00."""
    return reversion.compute_opening_reversion(read_bars(spark, data_dir))


def gap_time_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to fill for each opening gap and identify unfilled gaps."""
    return reversion.compute_time_to_fill(read_bronze(spark, data_dir))


def tick_fill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade that filled each signal's gap and the maximum adverse excursion before it."""
    ticks_df = read_input(spark, data_dir, schemas.TICKS)
    return reversion.find_gap_fill_trades(read_gap_sizes(spark, data_dir), ticks_df)


def reversion_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's return for full-reversion, half-reversion and one-hour exits."""
    return backtest.reversion_exits(read_bronze(spark, data_dir))


def exit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and risk metrics per exit rule for long and short signals."""
    return backtest.compute_exit_performance(reversion_exits(spark, data_dir))


def net_exit_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and risk metrics per exit rule, net of bid-ask spreads and borrow fees."""
    return costs.net_exit_performance(
        backtest.simulate_reversion_positions(read_bronze(spark, data_dir)),
        read_input(spark, data_dir, schemas.QUOTES),
        read_input(spark, data_dir, schemas.BORROW_FEES),
    )


def threshold_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best threshold from prior months and evaluate it on the next month."""
    return backtest.backtest_thresholds(read_gap_sizes(spark, data_dir))

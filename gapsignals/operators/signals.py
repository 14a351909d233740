"""Trading signals derived from the gold layer, and their historical performance."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT, is_signal, signal_side
from gapsignals.functions.numeric import round_to_decimal
from gapsignals.operators.daily import daily_window, previous_days_window
from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.sources.schemas import DAY_KEY

NO_TRADE = "NO TRADE"
WIN_RATE_LOOKBACK_SIGNALS = 20


def classify_signal(threshold_pct: float = SIGNAL_THRESHOLD_PCT) -> Column:
    """Classify a gold row as SHORT, LONG or NO TRADE."""
    return F.when(is_signal(threshold_pct), signal_side()).otherwise(NO_TRADE)


def filter_signal_days(
    gold: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Return the gold rows that trigger a signal, with the trade side in `signal`."""
    return gold.filter(is_signal(threshold_pct)).withColumn("signal", signal_side())


def scan_signals(
    gold: DataFrame,
    threshold_pct: float = SIGNAL_THRESHOLD_PCT,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Classify each symbol's latest gold row (up to `as_of`, if set) and add a summary message."""
    gold_as_of = gold if as_of is None else gold.filter(F.col("trading_date") <= as_of)
    gap_text = round_to_decimal("gap_percentage", precision=38).cast("string")
    message_template = (
        F.when(gap_text.isNull(), "%s: the opening gap cannot be measured")
        .when(F.col("signal") == NO_TRADE, "%s: the opening gap of %s%% is too small")
        .otherwise("%s: expect the opening gap of %s%% to fill")
    )
    return (
        deduplicate_by_version(gold_as_of, ["symbol"], ["trading_date"])
        .select(
            *DAY_KEY,
            "gap_value",
            "gap_percentage",
            classify_signal(threshold_pct).alias("signal"),
        )
        .withColumn("message", F.printf(message_template, "signal", gap_text))
    )


def compute_signal_history(
    gold: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Return each signal with its symbol's trailing win rate and losing streak.

    The win rate excludes the current signal; the losing streak includes it.
    """
    symbol_window = daily_window()
    signals = filter_signal_days(gold, threshold_pct).withColumns(
        {
            "won": F.expr("gap_filled_flag = 1"),
            "signal_number": F.row_number().over(symbol_window),
        }
    )
    win_rate = F.avg("gap_filled_flag").over(
        previous_days_window(WIN_RATE_LOOKBACK_SIGNALS)
    )
    last_win_number = F.expr("max(IF(won, signal_number, 0))").over(symbol_window)
    return signals.select(
        *DAY_KEY,
        "gap_percentage",
        "signal",
        "won",
        "signal_number",
        win_rate.alias("trailing_win_rate"),
        (F.col("signal_number") - last_win_number).alias("losing_streak"),
    )


def get_top_gaps_per_day(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` signals by absolute gap size for each day and side.

    Only the top-ranked rows of each input partition are shuffled.
    """
    rank_window = Window.partitionBy("trading_date", "signal").orderBy(
        F.abs("gap_percentage").desc(), "symbol"
    )
    return (
        filter_signal_days(
            gold.filter("pre_market_open > 0 AND prev_regular_close > 0")
        )
        .withColumn("gap_rank", F.row_number().over(rank_window))
        .filter(F.col("gap_rank") <= top_n)
        .select(
            "trading_date",
            "signal",
            "gap_rank",
            "symbol",
            "gap_percentage",
            "gap_filled_flag",
        )
    )


def compute_fill_rate_by_regime(
    gold: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Compute signal fill rates by side, trend and moving average position, with subtotals."""
    dimensions = ["signal", "daily_trend", "ma_position"]
    return (
        filter_signal_days(gold, threshold_pct)
        .withColumn(
            "ma_position", F.expr("IF(is_above_ma_20 = 1, 'ABOVE', 'NOT_ABOVE')")
        )
        .cube(*dimensions)
        .agg(
            F.count("*").alias("gap_count"),
            F.sum("gap_filled_flag").alias("filled_count"),
            F.avg("gap_filled_flag").alias("fill_rate"),
            F.avg(F.abs("gap_percentage")).alias("mean_abs_gap_pct"),
        )
        .fillna("ALL", dimensions)
    )

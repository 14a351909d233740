"""Measure when and how far opening gaps revert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    IN_PREMARKET,
    IN_REGULAR_HOURS,
    MINUTE,
    REGULAR_CLOSE,
    REGULAR_OPEN,
    market_time_of_day,
    with_market_time,
)
from gapsignals.functions.gaps import is_signal, reaches_target_sql
from gapsignals.functions.numeric import (
    earliest_value,
    latest_value,
    pct_change,
    weighted_mean,
)
from gapsignals.operators.bars import HAS_POSITIVE_PRICES, partition_bars_by_day
from gapsignals.operators.daily import get_daily_prices, compute_daily_summary
from gapsignals.operators.gold import compute_opening_gaps, with_gap
from gapsignals.operators.skew import find_hot_symbols, lookup_join
from gapsignals.operators.trades import TRADE_ORDER, filter_valid_trades
from gapsignals.sources.schemas import DAY_KEY


def opening_aggregates(minutes: int) -> dict[str, Column]:
    """Return extra `compute_daily_summary` aggregates for the pre-market and opening `minutes`."""
    is_premarket = f"{HAS_POSITIVE_PRICES} AND {IN_PREMARKET}"
    is_opening = (
        f"{HAS_POSITIVE_PRICES} AND clock >= {REGULAR_OPEN}"
        f" AND clock < {REGULAR_OPEN + minutes * MINUTE}"
    )
    return {
        "premarket_vwap": weighted_mean(
            "close_price", "volume", f"{is_premarket} AND volume > 0"
        ),
        "premarket_close": latest_value("close_price", is_premarket),
        "opening_vwap": weighted_mean(
            "close_price", "volume", f"{is_opening} AND volume > 0"
        ),
        "start_price": earliest_value("open_price", is_opening),
        "end_price": latest_value("close_price", is_opening),
        "opening_low": F.expr(f"min(IF({is_opening}, low_price, NULL))"),
        "opening_high": F.expr(f"max(IF({is_opening}, high_price, NULL))"),
    }


def compute_opening_moves(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Return gold rows that have a gap and opening bars, with `opening_aggregates` and `move_pct`."""
    gold = compute_opening_gaps(
        compute_daily_summary(bars, **opening_aggregates(minutes))
    )
    gap_days = gold.filter("gap_percentage <> 0 AND start_price IS NOT NULL")
    return gap_days.withColumn("move_pct", pct_change("end_price", "start_price"))


def compute_opening_reversion(bars: DataFrame, minutes: int = 30) -> DataFrame:
    """Compute how much of each opening gap reverts in the first `minutes` of regular trading."""
    return compute_opening_moves(bars, minutes).selectExpr(
        *DAY_KEY,
        "gap_percentage",
        "premarket_vwap",
        "opening_vwap",
        "start_price",
        "end_price",
        "move_pct",
        "try_divide(pre_market_open - end_price, gap_value) * 100 AS reverted_pct",
        f"{reaches_target_sql('opening_low', 'opening_high')} AS touched",
    )


def _find_fill_dates(daily_prices: DataFrame) -> DataFrame:
    """Find the first date, on or after each gap's date, when it fills during regular hours.

    A symbol's daily price ranges fit in a single row. Monthly ranges are checked first to prune the
    daily search to two matching months. Two are enough because only the gap's own month can match
    on a price from before the gap.
    """

    def fill_predicate_sql(lambda_var: str) -> str:
        reaches_target = reaches_target_sql(
            f"{lambda_var}.low", f"{lambda_var}.high", "gap.target", "gap.size"
        )
        return f"{lambda_var} -> {lambda_var}.date >= gap.date AND {reaches_target}"

    gap_struct = "named_struct('date', trading_date, 'size', gap_value, 'target', prev_regular_close)"
    day_struct = "named_struct('date', trading_date, 'low', rth_low, 'high', rth_high)"
    monthly_ranges = (
        with_gap(daily_prices)
        .groupBy("symbol", F.trunc("trading_date", "month"))
        .agg(
            F.max("trading_date").alias("date"),
            F.min("rth_low").alias("low"),
            F.max("rth_high").alias("high"),
            F.expr(f"sort_array(collect_list({day_struct}))").alias("days"),
            F.expr(f"collect_list(IF(gap_value <> 0, {gap_struct}, NULL))").alias(
                "gaps"
            ),
        )
    )
    symbol_history = monthly_ranges.groupBy("symbol").agg(
        F.expr("sort_array(collect_list(struct(date, low, high, days)))").alias(
            "months"
        ),
        F.expr("flatten(collect_list(gaps))").alias("gaps"),
    )
    candidate_days = (
        f"flatten(slice(filter(months, {fill_predicate_sql('month')}), 1, 2).days)"
    )
    return symbol_history.selectExpr(
        "symbol",
        f"""inline(transform(gaps, gap -> named_struct(
            'trading_date', gap.date,
            'gap_value', gap.size,
            'prev_regular_close', gap.target,
            'fill_date', get(filter({candidate_days}, {fill_predicate_sql('day')}), 0).date)))""",
    )


def compute_time_to_fill(bronze: DataFrame) -> DataFrame:
    """Find the first regular-hours bar that fills each gap, with no time limit.

    `fill_time` and `days_to_fill` are null for unfilled gaps.
    """
    regular_bars = bronze.filter(
        market_time_of_day("bar_time").between(REGULAR_OPEN, REGULAR_CLOSE)
    )
    hot_symbols = find_hot_symbols(regular_bars)
    bars = partition_bars_by_day(regular_bars, hot_symbols)
    daily_ranges = bars.groupBy(*DAY_KEY).agg(
        F.min("low_price").alias("rth_low"), F.max("high_price").alias("rth_high")
    )
    gap_cols = [*DAY_KEY, "gap_value", "prev_regular_close"]
    first_fill_time = (
        f"min(IF({reaches_target_sql('low_price', 'high_price')}, bar_time, NULL))"
    )
    gaps = _find_fill_dates(
        get_daily_prices(bronze).join(daily_ranges, list(DAY_KEY), "left")
    )
    candidate_bars = bars.withColumnRenamed("trading_date", "fill_date")
    return (
        hot_symbols.join_days(candidate_bars, gaps, "right", ["symbol", "fill_date"])
        .groupBy(*gap_cols, "fill_date")
        .agg(F.expr(first_fill_time).alias("fill_time"))
        .selectExpr(
            *gap_cols, "fill_time", "datediff(fill_date, trading_date) AS days_to_fill"
        )
    )


def find_gap_fill_trades(gold: DataFrame, ticks: DataFrame) -> DataFrame:
    """Find the first trade that fills each signal's gap and summarize the trades before it."""
    trades = with_market_time(filter_valid_trades(ticks), "trade_time").filter(
        IN_REGULAR_HOURS
    )
    signals = gold.filter(is_signal()).selectExpr(
        *DAY_KEY, "gap_value > 0 AS is_short", "prev_regular_close AS target"
    )
    fills_gap = "IF(is_short, price <= target, price >= target)"
    # Duplicates do not affect the minimum, so this pass avoids shuffling trades to deduplicate.
    first_fills = (
        lookup_join(trades, signals, DAY_KEY)
        .groupBy(*DAY_KEY, "is_short")
        .agg(F.expr(f"min(IF({fills_gap}, {TRADE_ORDER}, NULL))").alias("fill"))
    )
    is_before_fill = f"(fill IS NULL OR {TRADE_ORDER} < fill)"
    return (
        lookup_join(trades, first_fills, DAY_KEY)
        .filter(f"fill IS NULL OR {TRADE_ORDER} <= fill")
        .distinct()
        .groupBy(*DAY_KEY, "is_short", "fill")
        .agg(
            F.expr(f"count_if({is_before_fill})").alias("trades_before"),
            F.expr(f"sum(IF({is_before_fill}, shares, 0))").alias("shares_before"),
            F.expr(f"max(IF({is_before_fill}, price, NULL))").alias("highest"),
            F.expr(f"min(IF({is_before_fill}, price, NULL))").alias("lowest"),
        )
        .selectExpr(
            *DAY_KEY,
            "fill.trade_id AS fill_trade_id",
            "fill.trade_time AS fill_time",
            "trades_before",
            "shares_before",
            "IF(is_short, highest, lowest) AS worst_price",
        )
    )

"""Daily aggregates per symbol and New York date, and their moving averages.

A symbol has at most one row per date, so daily windows can safely partition by symbol alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    PREMARKET_OPEN,
    REGULAR_CLOSE,
    REGULAR_OPEN,
    to_local_date,
    with_market_time,
)
from gapsignals.functions.numeric import (
    earliest_value,
    latest_value,
    pct_change,
    weighted_mean,
)
from gapsignals.operators.skew import HotSymbols
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint

AVERAGE_DAYS = 20

# Maps each 20-day moving average to its daily source column.
MOVING_AVERAGE_SOURCES = {
    "daily_sma_20": "regular_close",
    "daily_vol_ma_20": "daily_total_volume",
    "daily_vwap_20": "daily_raw_vwap",
}


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trading date."""
    return Window.partitionBy("symbol").orderBy("trading_date")


def previous_days_window(num_days: int = AVERAGE_DAYS) -> WindowSpec:
    """Return a window over the preceding `num_days` rows, which are known at the day's open."""
    return daily_window().rowsBetween(-num_days, -1)


def compute_daily_summary(
    bars: DataFrame, close_cutoff: int = REGULAR_CLOSE, **extra_aggs: Column
) -> DataFrame:
    """Aggregate bars into each day's open, close, volume, VWAP and regular-hours range.

    The open comes from the first bar at or after 04:00, and the close from the last bar starting by
    `close_cutoff`. The default includes the bar starting at 16:00; pass 15:55 to exclude it.
    `extra_aggs` are computed in the same pass and may reference the `clock` column.
    """
    in_regular_hours = f"clock >= {REGULAR_OPEN} AND clock <= {close_cutoff}"
    aggs = {
        "bar_count": F.expr("count(*)"),
        "pre_market_open": earliest_value("open_price", f"clock >= {PREMARKET_OPEN}"),
        "regular_close": latest_value("close_price", f"clock <= {close_cutoff}"),
        "daily_total_volume": F.expr("sum(volume)"),
        "daily_raw_vwap": weighted_mean("close_price", "volume"),
        "rth_high": F.expr(f"max(IF({in_regular_hours}, high_price, NULL))"),
        "rth_low": F.expr(f"min(IF({in_regular_hours}, low_price, NULL))"),
        **extra_aggs,
    }
    by_day = with_market_time(bars).groupBy(*DAY_KEY)
    return by_day.agg(*(agg.alias(name) for name, agg in aggs.items()))


def get_prices_by_load(bronze: DataFrame) -> DataFrame:
    """Return the open and close, with their bar times, per symbol, date and load."""
    open_filter = f"clock >= {PREMARKET_OPEN}"
    close_filter = f"clock <= {REGULAR_CLOSE}"
    return (
        with_market_time(bronze)
        .groupBy(*DAY_KEY, "load_time")
        .agg(
            earliest_value("bar_time", open_filter).alias("opened_at"),
            earliest_value("open_price", open_filter).alias("pre_market_open"),
            latest_value("bar_time", close_filter).alias("closed_at"),
            latest_value("close_price", close_filter).alias("regular_close"),
        )
    )


def get_daily_prices(bronze: DataFrame) -> DataFrame:
    """Return the `compute_daily_summary` open and close, plus the opening bar time, `opened_at`.

    Unlike sums, highs and lows, these need no prior deduplication, so only one row per load and day
    is shuffled. Prefer this function when the other daily aggregates are not needed.
    """
    open_args = "opened_at IS NOT NULL", "struct(-unix_micros(opened_at), load_time)"
    close_args = "closed_at IS NOT NULL", "struct(closed_at, load_time)"
    return (
        get_prices_by_load(bronze)
        .groupBy(*DAY_KEY)
        .agg(
            F.min("opened_at").alias("opened_at"),
            latest_value("pre_market_open", *open_args).alias("pre_market_open"),
            latest_value("regular_close", *close_args).alias("regular_close"),
        )
    )


def previous_close() -> Column:
    """Return the close from the symbol's previous daily row, regardless of its age."""
    return F.lag("regular_close").over(daily_window())


def with_lagged_averages(daily_df: DataFrame) -> DataFrame:
    """Add 20-day moving averages lagged by one row to avoid look-ahead bias."""
    prior_window = previous_days_window()
    return daily_df.withColumns(
        {
            f"prev_{name}": F.avg(column).over(prior_window)
            for name, column in MOVING_AVERAGE_SOURCES.items()
        }
    )


def compute_moving_averages(daily_df: DataFrame) -> DataFrame:
    """Compute current and previous-day 20-day moving averages of close, volume and VWAP."""
    window = daily_window().rowsBetween(1 - AVERAGE_DAYS, 0)
    return with_lagged_averages(daily_df).select(
        *DAY_KEY,
        *(
            F.avg(column).over(window).alias(name)
            for name, column in MOVING_AVERAGE_SOURCES.items()
        ),
        previous_close().alias("prev_regular_close"),
        *(f"prev_{name}" for name in MOVING_AVERAGE_SOURCES),
    )


def select_bars_with_averages(
    bars: DataFrame, condition: Column, columns: Sequence[str], hot: HotSymbols
) -> DataFrame:
    """Select `columns` from bars matching `condition`, with prior 20-day average close and volume.

    A single scan retains the matching bars and pre-aggregates the rest of each day.
    """
    close_filter = f"clock <= {REGULAR_CLOSE}"
    partial_aggs = checkpoint(
        with_market_time(bars)
        .groupBy(*DAY_KEY, F.when(condition, F.struct(*columns)).alias("chosen"))
        .agg(
            latest_value("bar_time", close_filter).alias("bar_time"),
            latest_value("close_price", close_filter).alias("close_price"),
            F.sum("volume").alias("volume"),
        )
    )
    averages = partial_aggs.groupBy(*DAY_KEY).agg(
        F.avg(latest_value("close_price"))
        .over(previous_days_window())
        .alias("sma_20_daily"),
        F.avg(F.sum("volume")).over(previous_days_window()).alias("vol_ma_20_daily"),
    )
    selected_bars = partial_aggs.filter("chosen IS NOT NULL").select(
        *DAY_KEY, "chosen.*"
    )
    return hot.join_days(selected_bars, averages, "left")


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Compute the VWAP and its 20-day moving average for days with traded volume."""
    traded_bars = bars.filter("volume > 0").withColumn(
        "trading_date", to_local_date("bar_time")
    )
    daily_df = traded_bars.groupBy(*DAY_KEY).agg(
        weighted_mean("close_price", "volume").alias("vwap")
    )
    moving_avg = F.avg("vwap").over(daily_window().rowsBetween(1 - AVERAGE_DAYS, 0))
    return daily_df.withColumn("vwma_20d", moving_avg).withColumnRenamed(
        "trading_date", "trade_date"
    )


def compute_daily_volatility(daily_df: DataFrame) -> DataFrame:
    """Compute daily true range and return, lagged ATR and volatility, and the gap in ATR units."""
    true_range = """greatest(
        rth_high - rth_low, abs(rth_high - prev_close), abs(rth_low - prev_close))"""
    prior_window = previous_days_window()
    return (
        daily_df.withColumn("prev_close", previous_close())
        .withColumns(
            {
                "true_range": F.expr(true_range),
                "return_pct": pct_change("regular_close", "prev_close"),
            }
        )
        .withColumns(
            {
                "prev_atr_20": F.avg("true_range").over(prior_window),
                "prev_stddev_20": F.stddev_samp("return_pct").over(prior_window),
            }
        )
        .selectExpr(
            *DAY_KEY,
            "true_range",
            "return_pct",
            "prev_atr_20",
            "prev_stddev_20",
            "try_divide(pre_market_open - prev_close, prev_atr_20) AS gap_in_atr",
        )
    )

"""Daily, bar-level and trade-level indicator queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.operators import bars, daily, ema, indicators, snapshots, trades
from gapsignals.operators import relative_volume as volume
from gapsignals.plans.layers import read_bars, read_bronze, read_days
from gapsignals.sources.inputs import read_input
from gapsignals.sources.schemas import TICKS


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open, close, volume, VWAP and regular-hours range per symbol and New York date."""
    return read_days(spark, data_dir)


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day moving averages of close, volume and VWAP, with their previous-day values."""
    return daily.compute_moving_averages(read_days(spark, data_dir))


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the VWAP of each day with trades, and its 20-day moving average."""
    return daily.daily_vwap(read_bars(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's gap relative to the symbol's average true range, and return volatility."""
    return daily.compute_daily_volatility(read_days(spark, data_dir))


def bar_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to 30-minute, hourly and daily intervals."""
    return bars.resample_bars(read_bars(spark, data_dir))


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest silver row for each symbol."""
    return snapshots.get_latest_silver_rows(read_bronze(spark, data_dir))


def sma_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each symbol's latest 100 bar closes from its 20-day SMA."""
    return snapshots.compute_sma_deviation(read_bronze(spark, data_dir))


def rolling_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close and volume-weighted sums over a rolling 1,560-bar window."""
    return indicators.compute_long_rolling_sums(read_bronze(spark, data_dir))


def rolling_20_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar moving averages over 20 trading days, regardless of bar count."""
    return indicators.compute_rolling_day_means(read_bronze(spark, data_dir))


def session_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative volume and VWAP at each bar, resetting on each New York date."""
    return indicators.compute_session_running_vwap(read_bronze(spark, data_dir))


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative daily volume at each bar with the typical volume by that time of day."""
    return volume.relative_volume(read_bronze(spark, data_dir))


def ema_20_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period EMA of each symbol's close prices."""
    return ema.compute_bar_ema(read_bronze(spark, data_dir))


def tick_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-period EMA of trade prices, sampled every five minutes."""
    return ema.compute_trade_ema(read_input(spark, data_dir, TICKS))


def tick_rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-trade moving averages and cumulative daily volume at each trade."""
    return trades.compute_rolling_trade_indicators(read_input(spark, data_dir, TICKS))


def approx_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's volume-weighted median price and the middle 70 percent volume band.

    `volume` is exact. The three prices have a rank error below 0.5 percent of that volume.
    """
    return trades.compute_price_bands(read_input(spark, data_dir, TICKS))

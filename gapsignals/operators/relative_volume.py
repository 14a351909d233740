"""Relative volume: cumulative daily volume versus the symbol's average at the same time of day.

Joining every bar to the previous 20 days would multiply the data by 20. Instead, each 20-day block
is sorted together with the previous block by time of day, with one running sum per day, so a bar
is processed at most twice. Blocks of hot symbols are further split by time of day.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import with_market_time
from gapsignals.functions.numeric import null_as_false
from gapsignals.operators.bars import build_bar_series
from gapsignals.operators.daily import AVERAGE_DAYS, daily_window
from gapsignals.operators.series import Series
from gapsignals.operators.skew import HotSymbols, find_hot_symbols
from gapsignals.sources.schemas import BAR_KEY, DAY_KEY

HIGH_VOLUME_RATIO = Fraction(6, 5)


def _add_day_numbers(df: DataFrame) -> DataFrame:
    numbered = df.withColumn("day_number", F.dense_rank().over(daily_window()) - 1)
    last_day_number = F.max("day_number").over(Window.partitionBy("symbol"))
    return numbered.withColumn("last_day_number", last_day_number).filter(
        "trading_date IS NOT NULL"
    )


def _get_bars_with_day_numbers(bronze: DataFrame, hot_symbols: HotSymbols) -> DataFrame:
    """Return deduplicated bars with their date's `day_number` and symbol's `last_day_number`.

    If there are no hot symbols, the numbering reuses the existing partitioning by symbol.
    """
    bars = with_market_time(build_bar_series(bronze, hot_symbols).unique())
    if not hot_symbols.row_counts:
        return _add_day_numbers(bars)
    dates = with_market_time(bronze).select(*DAY_KEY).distinct()
    return hot_symbols.join_days(bars, _add_day_numbers(dates))


def _add_day_sums(
    bars: DataFrame, lookback_days: int, hot_symbols: HotSymbols
) -> DataFrame:
    """Add `day_sums`, an array of cumulative volumes as of the bar's time of day.

    The array covers the previous `lookback_days` days, followed by the bar's own day.
    """
    block_index = f"day_number div {lookback_days}"
    replicated_bars = (
        bars.withColumn(
            "block", F.expr(f"explode(array({block_index}, {block_index} + 1))")
        )
        .filter(f"block <= last_day_number div {lookback_days}")
        .withColumn("place", F.expr(f"int(day_number - (block - 1) * {lookback_days})"))
        .selectExpr(
            *BAR_KEY,
            "day_number",
            "block",
            "clock",
            "place",
            "greatest(volume, 0) shares",
        )
    )
    day_volumes = {
        f"day_{offset}": F.expr(f"IF(place = {offset}, shares, 0)")
        for offset in range(2 * lookback_days)
    }
    series = Series.of_events(replicated_bars, ["block", "clock", "place"], hot_symbols)
    running_sums = (
        series.segments(period={"block": F.col("block")})
        .with_running_sums(**day_volumes)
        .result()
    )
    day_sums = F.slice(
        F.array(*day_volumes), F.col("place") - lookback_days + 1, lookback_days + 1
    )
    return running_sums.filter(f"place >= {lookback_days}").withColumn(
        "day_sums", day_sums
    )


def relative_volume(
    bronze: DataFrame,
    lookback_days: int = AVERAGE_DAYS,
    high_volume_ratio: Fraction = HIGH_VOLUME_RATIO,
) -> DataFrame:
    """Compare each bar's cumulative daily volume with the average at that time on previous days.

    Null and negative volumes count as 0. `high_volume` is evaluated in DECIMAL(38, 0) arithmetic to
    avoid overflow and rounding errors.
    """
    hot_symbols = find_hot_symbols(bronze)
    bars = _get_bars_with_day_numbers(bronze, hot_symbols)
    lookback_total = " + ".join(
        f"CAST(day_sums[{day}] AS DECIMAL(38, 0))" for day in range(lookback_days)
    )
    is_high_volume = (
        f"CAST(volume_so_far AS DECIMAL(38, 0)) * earlier_days * {high_volume_ratio.denominator}"
        f" > earlier_total * {high_volume_ratio.numerator}"
    )
    return (
        _add_day_sums(bars, lookback_days, hot_symbols)
        .selectExpr(
            *BAR_KEY,
            f"day_sums[{lookback_days}] AS volume_so_far",
            f"{lookback_total} AS earlier_total",
            f"least(day_number, {lookback_days}) AS earlier_days",
        )
        .withColumn(
            "usual_volume", F.expr("try_divide(double(earlier_total), earlier_days)")
        )
        .select(
            *BAR_KEY,
            "volume_so_far",
            "usual_volume",
            F.try_divide("volume_so_far", "usual_volume").alias("volume_ratio"),
            null_as_false(is_high_volume).alias("high_volume"),
        )
    )

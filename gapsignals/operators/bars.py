"""Deduplication and resampling of five-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    HOUR,
    MINUTE,
    to_local_date,
    floor_time,
    market_time_of_day,
    start_of_day,
)
from gapsignals.functions.numeric import earliest_value, latest_value
from gapsignals.operators.series import Series
from gapsignals.operators.skew import HotSymbols
from gapsignals.sources.schemas import PRICE_COLUMNS

HAS_POSITIVE_PRICES = f"({' AND '.join(f'{price} > 0' for price in PRICE_COLUMNS)})"


def build_bar_series(
    bronze: DataFrame, hot_symbols: HotSymbols | None = None
) -> Series:
    """Build a bar time series, keeping the latest load. Without `load_time`, bars must be unique."""
    # Joins infer this filter on one side. Applying it up front lets all consumers reuse one shuffle.
    bars_with_symbol = bronze.filter("symbol IS NOT NULL")
    version_columns = ["load_time"] if "load_time" in bronze.columns else None
    return Series(bars_with_symbol, ["bar_time"], version_columns, hot=hot_symbols)


def get_latest_bars(bronze: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the most recently loaded version of each."""
    return build_bar_series(bronze).unique()


def partition_bars_by_day(
    bronze: DataFrame, hot_symbols: HotSymbols | None = None
) -> DataFrame:
    """Return deduplicated bars with `trading_date` and `clock`, partitioned to join daily rows."""
    bars = build_bar_series(bronze, hot_symbols).unique(
        trading_date=to_local_date("bar_time")
    )
    return bars.withColumn("clock", market_time_of_day("bar_time"))


def _aggregate_ohlcv(bars: DataFrame, *group_columns: str) -> DataFrame:
    return bars.groupBy("symbol", *group_columns).agg(
        earliest_value("open_price", "open_price IS NOT NULL").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        latest_value("close_price", "close_price IS NOT NULL").alias("close_price"),
        F.sum("volume").alias("volume"),
        F.sum("bar_count").alias("bar_count"),
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample to 30-minute bars, plus hourly and New York daily bars rolled up from them."""
    binned = bars.withColumns(
        {"start": floor_time("bar_time", 30 * MINUTE), "bar_count": F.lit(1)}
    )
    half_hour_bars = _aggregate_ohlcv(binned, "start").withColumnRenamed(
        "start", "bar_time"
    )
    starts = {
        "30m": F.col("bar_time"),
        "1h": floor_time("bar_time", HOUR),
        "1d": start_of_day("date"),
    }
    exploded_periods = F.explode(
        F.map_from_arrays(F.lit(list(starts)), F.array(*starts.values()))
    )
    bars_by_period = half_hour_bars.withColumn(
        "date", to_local_date("bar_time")
    ).select("*", exploded_periods.alias("timeframe", "period_start"))
    return _aggregate_ohlcv(bars_by_period, "timeframe", "period_start")

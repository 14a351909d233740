"""Tick data cleaning, resampling to bars, and trade-level indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    BAR,
    IN_REGULAR_HOURS,
    to_local_date,
    elapsed_between,
    floor_time,
    with_market_time,
)
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT
from gapsignals.functions.numeric import (
    earliest_value,
    latest_value,
    pct_change,
    weighted_mean,
)
from gapsignals.operators.series import Series
from gapsignals.sources.schemas import BAR_KEY, DAY_KEY

IS_VALID_TRADE = (
    "symbol IS NOT NULL AND trade_time IS NOT NULL AND price > 0 AND shares > 0"
)
TRADE_COLUMNS = ("trade_id", "symbol", "trade_time", "price", "shares")
TRADE_ORDER = "struct(trade_time, trade_id)"
WINDOW_TRADES = 20

# Volume-weighted price quantiles: the median and the bounds of the middle 70 percent of volume.
PRICE_BAND_QUANTILES = {"band_low": 0.15, "band_mid": 0.5, "band_high": 0.85}

# Each day's prices are hashed into BAND_PARTS buckets, each summarized as BAND_STEPS bins.
BAND_PARTS = 16
BAND_STEPS = 200


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep trades with a symbol, timestamp, and positive price and shares. Does not deduplicate."""
    return ticks.filter(IS_VALID_TRADE).selectExpr(*TRADE_COLUMNS)


def build_trade_series(ticks: DataFrame) -> Series:
    """Build a series of valid trades ordered by time, breaking ties by trade ID."""
    return Series(
        filter_valid_trades(ticks), ["trade_time", "trade_id"], version=[], source=ticks
    )


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return valid trades with duplicates removed."""
    return build_trade_series(ticks).unique()


def bar_aggregates() -> list[Column]:
    """Return the aggregations that build a bar from deduplicated trades, in batch or streaming."""
    return [
        earliest_value("price", order=TRADE_ORDER).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        latest_value("price", order=TRADE_ORDER).alias("close_price"),
        F.sum("shares").alias("volume"),
        F.count("*").alias("trade_count"),
        weighted_mean("price", "shares").alias("vwap"),
    ]


def resample(ticks: DataFrame, interval: int = BAR) -> DataFrame:
    """Resample trades to one bar per symbol and non-empty interval."""
    trades = build_trade_series(ticks).unique(
        bar_time=floor_time("trade_time", interval)
    )
    return trades.groupBy(*BAR_KEY).agg(*bar_aggregates())


def compute_rolling_trade_indicators(ticks: DataFrame) -> DataFrame:
    """Compute each trade's previous price, 20-trade SMA and VWAP, and cumulative daily volume."""
    segments = build_trade_series(ticks).segments(
        lookback=WINDOW_TRADES - 1, period={"trading_date": to_local_date("trade_time")}
    )
    rolling_window = segments.trailing(WINDOW_TRADES)
    indicators = {
        "prev_price": F.lag("price").over(segments.window()),
        "sma_20": F.avg("price").over(rolling_window),
        "vwap_20": F.expr("sum(price * shares)").over(rolling_window)
        / F.sum("shares").over(rolling_window),
    }
    return (
        segments.with_columns(**indicators)
        .with_running_sums(cumulative_shares=F.col("shares"))
        .result()
        .select(
            "trade_id",
            "symbol",
            "trade_time",
            "price",
            *indicators,
            "cumulative_shares",
        )
    )


def find_pause_gaps(
    ticks: DataFrame, min_pause: int = BAR, threshold_pct: float = BAR_GAP_THRESHOLD_PCT
) -> DataFrame:
    """Find price gaps across pauses of at least `min_pause` in regular-hours trading.

    Such a pause cannot fit inside an interval of length `min_pause`, so only each interval's first
    and last trades are shuffled, and no deduplication is needed.
    """
    trade_struct = "struct(trade_time, trade_id, price)"
    intervals = (
        with_market_time(filter_valid_trades(ticks), "trade_time")
        .filter(IN_REGULAR_HOURS)
        .groupBy(floor_time("trade_time", min_pause).alias("start"), *DAY_KEY)
        .agg(
            F.expr(f"min({trade_struct}) AS first"),
            F.expr(f"max({trade_struct}) AS last"),
        )
    )
    prev_trade = F.lag("last").over(Window.partitionBy(*DAY_KEY).orderBy("start"))
    return (
        intervals.withColumn("before", prev_trade)
        .selectExpr(
            "first.trade_id AS trade_id",
            "symbol",
            "before.trade_time AS paused_at",
            "first.trade_time AS resumed_at",
            "before.price AS price_before",
            "first.price AS price_after",
        )
        .withColumn("gap_pct", pct_change("price_after", "price_before"))
        .filter(elapsed_between("paused_at", "resumed_at") >= min_pause)
        .filter(F.round(F.abs("gap_pct"), 2) > threshold_pct)
    )


def _add_cumulative_volume(price_levels: DataFrame, *partition_cols: str) -> DataFrame:
    price_window = Window.partitionBy(*partition_cols).orderBy("price")
    full_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = price_window.rowsBetween(Window.unboundedPreceding, 0)
    volume = F.sum("shares")
    return price_levels.withColumns(
        {"through": volume.over(running_window), "total": volume.over(full_window)}
    )


def compute_price_bands(ticks: DataFrame) -> DataFrame:
    """Estimate volume-weighted price quantiles per symbol and day.

    Each hash bucket of a day's prices is summarized as equal-volume bins. A bin is represented by
    its highest price, which introduces an error of less than one bin's volume. Quantiles are
    computed over all bins, with a rank error below 0.5 percent of the day's volume.
    """
    bucketed_trades = deduplicate_trades(ticks).withColumns(
        {
            "trading_date": to_local_date("trade_time"),
            "part": F.expr(f"pmod(xxhash64(price), {BAND_PARTS})"),
        }
    )
    price_levels = bucketed_trades.groupBy(*DAY_KEY, "part", "price").agg(
        F.sum("shares").alias("shares")
    )
    volume_bins = (
        _add_cumulative_volume(price_levels, *DAY_KEY, "part")
        .groupBy(
            *DAY_KEY,
            "part",
            F.expr(f"floor((through - shares) / total * {BAND_STEPS})"),
        )
        .agg(F.max("price").alias("price"), F.sum("shares").alias("shares"))
    )
    band_cols = (
        F.expr(f"min(IF(through >= {quantile}D * total, price, NULL))").alias(name)
        for name, quantile in PRICE_BAND_QUANTILES.items()
    )
    bins_by_day = _add_cumulative_volume(volume_bins, *DAY_KEY).groupBy(*DAY_KEY)
    return bins_by_day.agg(F.sum("shares").alias("volume"), *band_cols)

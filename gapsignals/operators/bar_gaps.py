"""Gaps between one bar's close and the next bar's open, and their market-wide distribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    HOUR,
    PREMARKET_OPEN,
    to_local_date,
    market_time_of_day,
    to_local_timestamp,
)
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT, SIGNAL_THRESHOLD_PCT
from gapsignals.functions.numeric import pct_change, round_to_decimal
from gapsignals.operators.bars import build_bar_series
from gapsignals.operators.indicators import WINDOW_BARS
from gapsignals.operators.skew import HotSymbols
from gapsignals.sources.schemas import BAR_KEY

VIEW_COLUMNS = (
    *BAR_KEY,
    "ny_time",
    "open_price",
    "close_price",
    "prev_candle_close",
    "hybrid_vma_20",
    "gap_size",
    "gap_pct",
)

GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers give a distinct count error of about 0.8%.
SKETCH_BITS = 14


def with_previous_close(
    bronze: DataFrame, hot_symbols: HotSymbols | None = None
) -> DataFrame:
    """Deduplicate bars and add the close of the symbol's previous bar as `prev_close`."""
    segments = build_bar_series(bronze, hot_symbols).segments(lookback=1)
    return segments.with_columns(
        prev_close=F.lag("close_price").over(segments.window())
    ).result()


def with_rounded_gap(bars: DataFrame) -> DataFrame:
    """Add the rounded gap, measured from the open back to `prev_close`. A gap up is negative."""
    return bars.withColumns(
        {
            "prev_candle_close": round_to_decimal("prev_close"),
            "gap_size": round_to_decimal("prev_close - open_price"),
            "gap_pct": round_to_decimal(
                "try_divide(prev_close - open_price, prev_close) * 100"
            ),
        }
    )


def bar_gaps(bronze: DataFrame, hot_symbols: HotSymbols | None = None) -> DataFrame:
    """Deduplicate bars and add the New York time, rounded gap and 20-bar moving average price.

    The average is volume-weighted, falling back to a simple average if the window has no volume.
    """
    segments = build_bar_series(bronze, hot_symbols).segments(lookback=WINDOW_BARS - 1)
    window = segments.trailing(WINDOW_BARS)
    turnover = F.expr("sum(close_price * volume)").over(window)
    volume = F.sum("volume").over(window)
    bars = segments.with_columns(
        prev_close=F.lag("close_price").over(segments.window()),
        hybrid_vma_20=F.coalesce(
            F.try_divide(turnover, volume), F.avg("close_price").over(window)
        ),
    ).result()
    return with_rounded_gap(bars).withColumns(
        {
            "ny_time": to_local_timestamp("bar_time"),
            "hybrid_vma_20": round_to_decimal("hybrid_vma_20"),
        }
    )


def is_large_gap(threshold_pct: float = BAR_GAP_THRESHOLD_PCT) -> Column:
    """Return whether the absolute rounded gap strictly exceeds the threshold."""
    return F.expr(f"abs(gap_pct) > {threshold_pct}")


def filter_gaps_at_time(
    gaps: DataFrame, time_of_day: int | Column = PREMARKET_OPEN
) -> DataFrame:
    """Keep bars starting exactly at a New York time of day. Pass a column to vary it by date."""
    return gaps.filter(market_time_of_day("bar_time") == time_of_day)


def estimate_gap_quantiles(bronze: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute gap percentage per New York hour, using sketches."""
    abs_gap_pct = F.abs(pct_change("open_price", "prev_close"))
    quantiles = F.percentile_approx(
        abs_gap_pct, list(GAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    hourly_stats = (
        with_previous_close(bronze)
        .filter("open_price > 0 AND prev_close > 0")
        .groupBy(
            F.floor(market_time_of_day("bar_time") / HOUR).cast("int").alias("ny_hour")
        )
        .agg(F.count("*").alias("gap_count"), quantiles.alias("sizes"))
    )
    quantile_exprs = (
        f"sizes[{index}] AS {name}" for index, name in enumerate(GAP_QUANTILES)
    )
    return hourly_stats.selectExpr("ny_hour", "gap_count", *quantile_exprs)


def estimate_market_breadth(
    gaps: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Estimate how many symbols gapped up or down. Weeks and months merge daily HLL sketches."""
    daily_sketches = (
        gaps.filter(is_large_gap(threshold_pct))
        .groupBy(
            to_local_date("bar_time").alias("DAY"), gap_direction().alias("direction")
        )
        .agg(
            F.count("*").alias("gap_bars"),
            F.hll_sketch_agg(F.xxhash64("symbol"), SKETCH_BITS).alias("symbols"),
        )
    )
    return (
        daily_sketches.withColumns(
            {"WEEK": F.trunc("DAY", "week"), "MONTH": F.trunc("DAY", "month")}
        )
        .unpivot(
            ["direction", "gap_bars", "symbols"],
            ["DAY", "WEEK", "MONTH"],
            "period_kind",
            "period_start",
        )
        .groupBy("period_kind", "period_start", "direction")
        .agg(
            F.sum("gap_bars").alias("gap_bars"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("symbol_count"),
        )
    )


def gap_direction() -> Column:
    """Return the direction of a rounded gap as UP or DOWN."""
    return F.expr("IF(gap_pct < 0, 'UP', 'DOWN')")

"""Rolling and cumulative indicators with one row per bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import to_local_date
from gapsignals.functions.numeric import add_known
from gapsignals.operators.bars import build_bar_series
from gapsignals.operators.daily import AVERAGE_DAYS, previous_days_window
from gapsignals.operators.series import Segments, Series
from gapsignals.operators.skew import HotSymbols, find_hot_symbols
from gapsignals.sources.schemas import BAR_KEY, DAY_KEY, SILVER

WINDOW_BARS = 20

# Twenty regular sessions of 78 bars.
LONG_WINDOW_BARS = 1560

# The bar's volume if it has a close price and positive volume, otherwise null.
_TRADED_VOLUME = "IF(close_price IS NOT NULL AND volume > 0, volume, NULL)"


def add_silver_columns(
    series: Series, timezone: str = "UTC", **extra_sums: Column
) -> Segments:
    """Add the silver columns, returning segments so callers can apply more window functions.

    `extra_sums` are additional expressions whose daily running sums are computed in the same pass.
    """
    segments = series.segments(
        WINDOW_BARS - 1, period={"day": to_local_date("bar_time", timezone)}
    )
    segments = segments.with_running_sums(
        daily_cumulative_vol=F.col("volume"), **extra_sums
    )
    window = segments.trailing(WINDOW_BARS)
    turnover = F.expr("sum(close_price * volume)").over(window)
    return segments.with_columns(
        sma_20=F.avg("close_price").over(window),
        vol_ma_20=F.avg("volume").over(window),
        vwap_20=F.try_divide(turnover, F.sum("volume").over(window)),
        ema_20=F.col("close_price"),
    )


def silver_indicators(
    bronze: DataFrame, timezone: str = "UTC", hot: HotSymbols | None = None
) -> DataFrame:
    """Build the silver layer: bars with 20-bar moving averages, VWAP and cumulative daily volume.

    Cumulative volume resets at midnight in `timezone`. Downstream consumers expect `ema_20` to hold
    the bar's own close; use `ema.compute_bar_ema` for the actual EMA.
    """
    return SILVER.conform(
        add_silver_columns(build_bar_series(bronze, hot), timezone).result()
    )


def compute_long_rolling_sums(
    bronze: DataFrame, window_size: int = LONG_WINDOW_BARS
) -> DataFrame:
    """Compute the SMA and volume-weighted sums over a long trailing window in O(1) per bar.

    A sliding window re-aggregates its whole frame for every row. Instead, bars are split into
    blocks of `window_size`, and each frame is a prefix of its block plus a suffix of the previous
    one. Nothing is subtracted, so an outlier leaves no rounding error once it exits the frame.
    """
    sum_inputs = {
        "closes": "IF(close_price IS NULL, 0, 1)",
        "close_sum": "close_price",
        "weighted_sum": "close_price * volume",
        "total_volume": "volume",
    }
    sums = {name: F.expr(f"sum({expr})") for name, expr in sum_inputs.items()}
    segments = build_bar_series(bronze).segments(lookback=window_size - 1)
    prefix_window = segments.so_far("block")
    suffix_window = segments.still_to_come("block")
    lag_window = segments.window("block")
    segments = (
        segments.with_columns(place=F.row_number().over(segments.window()))
        .with_columns(block=F.expr(f"(place - 1) div {window_size}"))
        .with_columns(
            **{
                f"after_{name}": total.over(suffix_window)
                for name, total in sums.items()
            }
        )
        .with_columns(
            **{
                f"head_{name}": total.over(prefix_window)
                for name, total in sums.items()
            },
            **{
                f"tail_{name}": F.lag(f"after_{name}", window_size).over(lag_window)
                for name in sums
            },
        )
        .with_columns(
            **{name: add_known(f"tail_{name}", f"head_{name}") for name in sums}
        )
        .with_columns(sma_long=F.try_divide("close_sum", "closes"))
    )
    return segments.result().selectExpr(
        *BAR_KEY,
        f"least(place, {window_size}) AS frame_bars",
        "sma_long",
        "weighted_sum",
        "total_volume",
        "coalesce(try_divide(weighted_sum, total_volume), sma_long) AS hybrid_long",
    )


def compute_rolling_day_means(
    bronze: DataFrame, num_days: int = AVERAGE_DAYS
) -> DataFrame:
    """Compute per-bar SMA and VWAP over the day so far and the prior `num_days - 1` trading days."""
    sum_inputs = {
        "bars": F.lit(1),
        "closes": F.expr("IF(close_price IS NULL, 0, 1)"),
        "close_sum": F.expr("coalesce(close_price, 0)"),
        "turnover": F.expr(f"coalesce(close_price * {_TRADED_VOLUME}, 0)"),
        "traded": F.expr(f"coalesce({_TRADED_VOLUME}, 0)"),
    }
    hot = find_hot_symbols(bronze)
    segments = build_bar_series(bronze, hot).segments(
        period={"trading_date": to_local_date("bar_time")}
    )
    prior_window = previous_days_window(num_days - 1)
    prior_totals = (
        segments.result()
        .groupBy(*DAY_KEY)
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_inputs.items()))
        .select(
            *DAY_KEY,
            F.min("trading_date").over(prior_window).alias("first_date"),
            *(
                F.zeroifnull(F.sum(name).over(prior_window)).alias(f"earlier_{name}")
                for name in sum_inputs
            ),
        )
    )
    intraday_totals = segments.with_running_sums(**sum_inputs).result()
    return hot.join_days(intraday_totals, prior_totals, "left").selectExpr(
        *BAR_KEY,
        "coalesce(first_date, trading_date) AS frame_start",
        "earlier_bars + bars AS frame_bars",
        "try_divide(earlier_close_sum + close_sum, earlier_closes + closes) AS sma_20d",
        "try_divide(earlier_turnover + turnover, earlier_traded + traded) AS vwap_20d",
    )


def compute_session_running_vwap(bronze: DataFrame) -> DataFrame:
    """Compute running volume and VWAP since midnight New York time, and the close-to-VWAP ratio."""
    return (
        build_bar_series(bronze)
        .segments(period={"trading_date": to_local_date("bar_time")})
        .with_running_sums(
            traded=F.expr(_TRADED_VOLUME),
            turnover=F.expr(f"close_price * {_TRADED_VOLUME}"),
        )
        .with_columns(running_vwap=F.try_divide("turnover", "traded"))
        .result()
        .selectExpr(
            *BAR_KEY,
            "trading_date",
            "coalesce(traded, 0) AS running_volume",
            "running_vwap",
            "try_divide(close_price, running_vwap) AS close_to_vwap",
        )
    )

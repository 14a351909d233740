"""Gold layer: daily opening gaps with their prevailing trend and fill status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import IN_PREMARKET
from gapsignals.functions.gaps import reaches_target_sql
from gapsignals.functions.numeric import to_int_flag, pct_change, round_to_decimal
from gapsignals.operators.daily import (
    compute_daily_summary,
    previous_close,
    with_lagged_averages,
)
from gapsignals.sources.schemas import DAY_KEY

HAS_GAP = "pre_market_open IS NOT NULL AND prev_regular_close IS NOT NULL"


def with_gap(daily_df: DataFrame) -> DataFrame:
    """Add the previous close and opening gap. Only needs the columns from `get_daily_prices`."""
    return daily_df.withColumn("prev_regular_close", previous_close()).withColumns(
        {
            "gap_value": F.expr("pre_market_open - prev_regular_close"),
            "gap_percentage": pct_change("pre_market_open", "prev_regular_close"),
        }
    )


def compute_gap_sizes(daily_df: DataFrame) -> DataFrame:
    """Return days with an open and a previous close, adding only the `with_gap` columns."""
    return with_gap(daily_df).filter(HAS_GAP)


def add_gold_columns(daily_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add the gold columns to every daily row, including those with no open or previous close.

    A price within relative `tolerance` of the 20-day SMA does not count as above it. This matters
    for double-precision prices, where rounding can put the mean of equal prices just below them.
    """

    def above_sma_sql(price_col: str) -> str:
        return f"{price_col} - sma_20_daily > {tolerance}D * abs(sma_20_daily)"

    trend = f"IF({above_sma_sql('prev_regular_close')}, 'UPWARD', 'DOWNWARD')"
    return (
        with_gap(with_lagged_averages(daily_df))
        .withColumnRenamed("prev_daily_sma_20", "sma_20_daily")
        .withColumns(
            {
                "is_above_ma_20": to_int_flag(above_sma_sql("pre_market_open")),
                "daily_trend": F.expr(trend),
                "gap_filled_flag": to_int_flag(
                    reaches_target_sql("rth_low", "rth_high")
                ),
            }
        )
    )


def compute_opening_gaps(daily_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Return gold rows for days with an open and a previous close, keeping the daily columns."""
    return add_gold_columns(daily_df, tolerance).filter(HAS_GAP)


def build_gold_report(gold: DataFrame) -> DataFrame:
    """Build the gold report, rounding prices to cents and ranking each symbol's days by recency."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trading_date"))
    return gold.select(
        *DAY_KEY,
        F.row_number().over(latest_first).alias("recency"),
        "pre_market_open",
        round_to_decimal("prev_regular_close").alias("prev_regular_close"),
        round_to_decimal("gap_value").alias("gap_value"),
        round_to_decimal("gap_percentage").alias("gap_percentage"),
        "is_above_ma_20",
        "daily_trend",
        "gap_filled_flag",
        "prev_daily_vol_ma_20",
        round_to_decimal("prev_daily_vwap_20").alias("prev_daily_vwap_20"),
    )


def premarket_volume() -> Column:
    """Return total pre-market volume as an extra aggregate for `compute_daily_summary`."""
    return F.expr(f"coalesce(sum(IF({IN_PREMARKET}, volume, NULL)), 0)")


def compute_volume_regime(bars: DataFrame) -> DataFrame:
    """Flag whether each gap day's pre-market and total volumes exceed the prior 20-day average."""
    gold = compute_opening_gaps(
        compute_daily_summary(bars, premarket_volume=premarket_volume())
    )
    return gold.withColumn(
        "day_volume", F.expr("coalesce(daily_total_volume, 0)")
    ).select(
        *DAY_KEY,
        "gap_percentage",
        "prev_daily_vol_ma_20",
        "premarket_volume",
        "day_volume",
        to_int_flag("premarket_volume > prev_daily_vol_ma_20").alias(
            "premarket_above_avg"
        ),
        to_int_flag("day_volume > prev_daily_vol_ma_20").alias("day_above_avg"),
        F.try_divide("premarket_volume", "prev_daily_vol_ma_20").alias(
            "premarket_ratio"
        ),
    )

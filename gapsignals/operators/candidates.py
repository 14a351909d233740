"""Screen for bars that gap up and close above their 20-day average. Here a gap up is positive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    PREMARKET_OPEN,
    to_local_date,
    market_time_of_day,
    to_local_timestamp,
)
from gapsignals.functions.numeric import null_as_false, pct_change, round_to_decimal
from gapsignals.operators.bar_gaps import with_previous_close
from gapsignals.operators.daily import select_bars_with_averages
from gapsignals.operators.skew import find_hot_symbols
from gapsignals.sources.schemas import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS


def gap_candidates(
    bronze: DataFrame, min_pct: float = 1.0, max_pct: float = 10.0
) -> DataFrame:
    """Return unrounded candidate bars with `gap_pct` and moving averages over prior days."""
    hot_symbols = find_hot_symbols(bronze)
    bars = with_previous_close(bronze, hot_symbols)
    gaps = bars.withColumn("gap_pct", pct_change("open_price", "prev_close"))
    in_range = F.col("gap_pct").between(min_pct, max_pct)
    gap_ups = select_bars_with_averages(
        gaps, in_range, ["bar_time", *BAR_VALUE_COLUMNS, "gap_pct"], hot_symbols
    )
    return gap_ups.filter("close_price > sma_20_daily")


def format_candidate_report(candidates: DataFrame) -> DataFrame:
    """Format candidates for display, with the UTC minute as text and numbers to two decimals."""
    minute = (
        to_local_timestamp("bar_time", "UTC")
        .cast("string")
        .substr(1, len("yyyy-mm-dd hh:mm"))
    )
    return candidates.select(
        *BAR_KEY,
        minute.alias("time_text"),
        *(round_to_decimal(column).alias(column) for column in PRICE_COLUMNS),
        round_to_decimal("volume", precision=22).alias("volume"),
        round_to_decimal("gap_pct").alias("gap_pct"),
        round_to_decimal("sma_20_daily").alias("sma_20_daily"),
        round_to_decimal("vol_ma_20_daily", precision=22).alias("vol_ma_20_daily"),
    )


def last_utc_date(bronze: DataFrame) -> Column:
    """Return the UTC date of the latest bar as a scalar subquery."""
    return bronze.agg(to_local_date("max(bar_time)", "UTC")).scalar()


def evaluate_optional_filters(
    candidates: DataFrame,
    as_of: Column | dt.date,
    min_volume_ratio: float = 1.2,
    max_range_ratio: float = 0.05,
    open_time: int = PREMARKET_OPEN,
) -> DataFrame:
    """Flag the filters each candidate passes. Recent means on or after the UTC day before `as_of`."""
    filters = {
        "high_volume": null_as_false(f"volume > {min_volume_ratio}D * vol_ma_20_daily"),
        "is_recent": F.datediff(F.lit(as_of), to_local_date("bar_time", "UTC")) <= 1,
        "low_volatility": null_as_false(
            f"try_divide(high_price - low_price, sma_20_daily) < {max_range_ratio}D"
        ),
        "at_open": market_time_of_day("bar_time") == open_time,
    }
    passed_count_sql = " + ".join(f"int({name})" for name in filters)
    return candidates.withColumns(filters).selectExpr(
        *BAR_KEY, "gap_pct", *filters, f"{passed_count_sql} AS filters_passed"
    )

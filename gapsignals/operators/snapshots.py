"""Reports on each symbol's latest bars. Only the days containing those bars are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import to_local_date
from gapsignals.functions.numeric import pct_change
from gapsignals.operators.daily import get_daily_prices, previous_days_window
from gapsignals.operators.day_index import (
    build_day_index,
    get_recent_days,
    filter_by_days,
)
from gapsignals.operators.indicators import WINDOW_BARS, silver_indicators
from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.sources.schemas import BAR_KEY, DAY_KEY


def _get_recent_rows(bronze: DataFrame, num_bars: int) -> DataFrame:
    return filter_by_days(bronze, get_recent_days(build_day_index(bronze), num_bars))


def get_latest_silver_rows(bronze: DataFrame) -> DataFrame:
    """Return the latest silver row for each symbol."""
    return deduplicate_by_version(
        silver_indicators(_get_recent_rows(bronze, WINDOW_BARS)),
        ["symbol"],
        ["bar_time"],
    )


def compute_sma_deviation(bronze: DataFrame, num_bars: int = 100) -> DataFrame:
    """Compute the deviation of each symbol's latest bar closes from the prior 20 days' SMA."""
    sma = F.avg("regular_close").over(previous_days_window())
    daily_sma = get_daily_prices(bronze).select(*DAY_KEY, sma.alias("sma_20_daily"))
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(F.desc("bar_time"))
    )
    return (
        deduplicate_by_version(
            _get_recent_rows(bronze, num_bars), BAR_KEY, ["load_time"]
        )
        .withColumns(
            {"recency": recency_rank, "trading_date": to_local_date("bar_time")}
        )
        .filter(F.col("recency") <= num_bars)
        .join(daily_sma, list(DAY_KEY), "left")
        .select(
            *BAR_KEY,
            "recency",
            "close_price",
            "sma_20_daily",
            F.expr("close_price - sma_20_daily").alias("deviation_value"),
            pct_change("close_price", "sma_20_daily").alias("deviation_pct"),
        )
    )

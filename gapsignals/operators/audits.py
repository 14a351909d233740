"""Data quality reports for vendor bars and the trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    to_local_date,
    elapsed_between,
    floor_time,
)
from gapsignals.functions.numeric import pct_change
from gapsignals.operators.bars import build_bar_series
from gapsignals.operators.ingest import get_watermarks_before_loads
from gapsignals.operators.skew import lookup_join, deduplicate_by_version
from gapsignals.operators.trades import IS_VALID_TRADE, build_trade_series
from gapsignals.sources.inputs import TimeRange
from gapsignals.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BRONZE,
    LOAD_KEY,
    PRICE_COLUMNS,
)

# A trade is out of range beyond these multiples of its bar's low and high.
RANGE_TOLERANCE = (0.999, 1.001)

MIN_SPIKE_PCT = 10.0

# Maps each count column in the delay report to the delay a trade must exceed to be counted.
DELAY_LIMITS = {
    "over_1_second": SECOND,
    "over_1_minute": MINUTE,
    "over_10_minutes": 10 * MINUTE,
    "over_1_hour": HOUR,
}

_MAX_DAY_DURATION = 25 * HOUR


def price_spikes(bronze: DataFrame, min_pct: float = MIN_SPIKE_PCT) -> DataFrame:
    """Find prices far above or far below the closes of both adjacent bars.

    Such a high or low passes every validation rule but can make a gap look filled. `spike_pct` is
    the percentage change from the nearer of the two closes.
    """
    segments = build_bar_series(bronze).segments(lookback=2)
    window = segments.window()
    stack_args = ", ".join(f"'{column}', middle.{column}" for column in PRICE_COLUMNS)
    lower = "least(close_before, close_after)"
    upper = "greatest(close_before, close_after)"
    return (
        # Segments only support lookback, so each row checks the previous bar.
        segments.with_columns(
            middle=F.lag(F.struct("bar_time", *PRICE_COLUMNS)).over(window),
            close_before=F.lag("close_price", 2).over(window),
        )
        .result()
        .selectExpr(
            "symbol",
            "middle.bar_time",
            f"stack({len(PRICE_COLUMNS)}, {stack_args}) AS (price_column, price)",
            "close_before",
            "close_price AS close_after",
        )
        .filter("close_before > 0 AND price > 0 AND close_after > 0")
        .withColumn(
            "spike_pct",
            pct_change("price", f"least(greatest(price, {lower}), {upper})"),
        )
        .filter(F.abs("spike_pct") > min_pct)
    )


def summarize_load_history(bronze: DataFrame) -> DataFrame:
    """Count the new, late, corrected, unchanged and duplicate bars in each load."""
    values = F.struct(*BAR_VALUE_COLUMNS)
    prev_values = F.lag(values).over(Window.partitionBy(*BAR_KEY).orderBy("load_time"))
    is_first_version = F.isnull("previous")
    is_unchanged = values.eqNullSafe(F.col("previous"))
    is_behind_watermark = F.expr("coalesce(bar_time <= mark_before, false)")
    return (
        lookup_join(bronze, get_watermarks_before_loads(bronze), LOAD_KEY)
        .groupBy(*BRONZE.columns, is_behind_watermark.alias("behind"))
        .count()
        .withColumn("previous", prev_values)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count_if(is_first_version & ~F.col("behind")).alias("new_bars"),
            F.count_if(is_first_version & F.col("behind")).alias("late_bars"),
            F.count_if(~is_first_version & ~is_unchanged).alias("corrected_bars"),
            F.count_if(is_unchanged).alias("unchanged_bars"),
            F.expr("sum(count - 1)").alias("extra_copies"),
        )
    )


def summarize_reporting_delays(ticks: DataFrame) -> DataFrame:
    """Count late trades per venue and day to show what a streaming watermark delay would drop."""
    delay = elapsed_between("trade_time", "reported_at").alias("delay")
    return (
        ticks.filter(IS_VALID_TRADE)
        .select(
            "trade_id",
            "venue",
            to_local_date("trade_time").alias("trading_date"),
            delay,
        )
        .distinct()
        .groupBy(F.expr("coalesce(venue, 'unknown')").alias("venue"), "trading_date")
        .agg(
            F.count("*").alias("trade_count"),
            *(
                F.expr(f"count_if(delay > {limit}) AS {name}")
                for name, limit in DELAY_LIMITS.items()
            ),
            (F.max("delay") / SECOND).alias("longest_delay_seconds"),
        )
    )


def reconcile_with_trades(bronze: DataFrame, ticks: DataFrame) -> DataFrame:
    """Reconcile trade intervals and prices with vendor bars for each symbol and day with trades."""
    trade_range = TimeRange.of(ticks, "trade_time", margin=_MAX_DAY_DURATION)
    bars = deduplicate_by_version(
        bronze.filter(trade_range.contains("bar_time")), BAR_KEY, ["load_time"]
    )
    trades_by_price = (
        build_trade_series(ticks)
        .unique(bar_time=floor_time("trade_time"))
        .groupBy(*BAR_KEY, "price")
        .agg(F.count("*").alias("trades"))
    )
    low_factor, high_factor = RANGE_TOLERANCE
    is_out_of_range = (
        f"price > {high_factor}D * high_price OR price < {low_factor}D * low_price"
    )
    intervals = (
        trades_by_price.join(bars, list(BAR_KEY), "full")
        .groupBy(*BAR_KEY)
        .agg(
            F.expr("coalesce(sum(trades), 0)").alias("trades"),
            F.expr("count(load_time) > 0").alias("has_bar"),
            F.expr(f"sum(IF({is_out_of_range}, trades, 0))").alias("outside"),
        )
    )
    return (
        intervals.groupBy("symbol", to_local_date("bar_time").alias("trading_date"))
        .agg(
            F.sum("trades").alias("trade_count"),
            F.expr("count_if(trades > 0 AND has_bar)").alias("matched_intervals"),
            F.expr("count_if(trades > 0 AND NOT has_bar)").alias("tick_only_intervals"),
            F.expr("count_if(trades = 0)").alias("vendor_only_bars"),
            F.sum("outside").alias("out_of_range_trades"),
        )
        .filter("trade_count > 0")
    )

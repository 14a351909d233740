"""Backtests of signal returns before transaction costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import HOUR, REGULAR_CLOSE
from gapsignals.functions.gaps import reaches_target_sql
from gapsignals.functions.numeric import latest_value, pct_change, round_to_decimal
from gapsignals.operators.bars import HAS_POSITIVE_PRICES, partition_bars_by_day
from gapsignals.operators.daily import get_daily_prices
from gapsignals.operators.gold import compute_gap_sizes
from gapsignals.operators.ranking import summarize_with_median
from gapsignals.operators.signals import filter_signal_days
from gapsignals.operators.skew import find_hot_symbols
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint

CANDIDATE_THRESHOLDS_PCT = (0.5, 1.0, 2.0, 5.0)

# Take-profit price for each reversion rule.
TARGETS = {
    "FULL": "prev_regular_close",
    "HALF": "(pre_market_open + prev_regular_close) / 2",
}

_IS_TRADABLE = "pre_market_open > 0 AND prev_regular_close > 0"
_EXIT_COLUMNS = ("exit_time", "exit_price", "target_hit")


def _exit_aggregate(
    rule: str, target: str = "double(NULL)", usable: str = "true"
) -> Column:
    """Build an aggregate that exits at the target when first hit, or at the last usable close."""
    hit_at = F.expr(
        f"min(IF({reaches_target_sql('low_price', 'high_price', target)}, bar_time, NULL))"
    )
    price = F.when(hit_at.isNull(), latest_value("close_price", usable)).otherwise(
        F.expr(target)
    )
    return F.struct(
        F.lit(rule).alias("exit_rule"),
        F.coalesce(hit_at, F.expr(f"max(IF({usable}, bar_time, NULL))")).alias(
            "exit_time"
        ),
        price.alias("exit_price"),
        hit_at.isNotNull().alias("target_hit"),
    )


def simulate_reversion_positions(
    bronze: DataFrame, time_limit: int = HOUR
) -> DataFrame:
    """Simulate each signal's return from the open to full reversion, half reversion or a time limit.

    A position is entered at `opened_at`. If its target is not reached, it is closed on the last
    bar of regular hours.
    """
    position_columns = [*DAY_KEY, "signal", "opened_at", "gap_value"]
    position_columns += ["pre_market_open", "prev_regular_close"]
    signals = filter_signal_days(
        compute_gap_sizes(get_daily_prices(bronze)).filter(_IS_TRADABLE)
    )
    within_time_limit = (
        f"unix_micros(bar_time) - unix_micros(opened_at) <= {time_limit}"
    )
    target_exits = [_exit_aggregate(rule, target) for rule, target in TARGETS.items()]
    change = pct_change("exit_price", "pre_market_open")
    return_pct = (
        F.when(F.col("signal") == "SHORT", 0 - change)
        .otherwise(change)
        .alias("return_pct")
    )
    hot_symbols = find_hot_symbols(bronze)
    bars = partition_bars_by_day(bronze, hot_symbols).filter(
        f"{HAS_POSITIVE_PRICES} AND clock <= {REGULAR_CLOSE}"
    )
    return (
        hot_symbols.join_days(bars, signals)
        .filter("bar_time > opened_at")
        .groupBy(*position_columns)
        .agg(
            F.array(
                *target_exits, _exit_aggregate("TIME", usable=within_time_limit)
            ).alias("exits")
        )
        .selectExpr(*position_columns, "inline(exits)")
        .filter("exit_time IS NOT NULL")
        .select(
            *DAY_KEY, "exit_rule", "signal", "opened_at", *_EXIT_COLUMNS, return_pct
        )
    )


def reversion_exits(bronze: DataFrame, time_limit: int = HOUR) -> DataFrame:
    """Return the exit of each position from `simulate_reversion_positions`."""
    return simulate_reversion_positions(bronze, time_limit).drop("opened_at")


def _compute_max_drawdown(exits: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    cumulative_window = Window.partitionBy(*group_columns).orderBy("trading_date")
    return (
        exits.groupBy(*group_columns, "trading_date")
        .agg(F.avg("return_pct").alias("day_return"))
        .withColumn("equity", F.sum("day_return").over(cumulative_window))
        .withColumn(
            "peak", F.greatest(F.max("equity").over(cumulative_window), F.lit(0.0))
        )
        .groupBy(*group_columns)
        .agg(F.expr("max(peak - equity)").alias("max_drawdown"))
    )


def compute_exit_performance(exits: DataFrame) -> DataFrame:
    """Compute return and risk per exit rule and side. Drawdown equal-weights each day's signals."""
    group_columns = ["exit_rule", "signal"]
    returns = checkpoint(exits.select(*group_columns, "trading_date", "return_pct"))
    gains = F.expr("sum(greatest(return_pct, 0))")
    losses = F.expr("-sum(least(return_pct, 0))")
    summary = summarize_with_median(
        returns,
        group_columns,
        "return_pct",
        win_rate=F.expr("avg(int(return_pct > 0))"),
        mean_return_pct=F.avg("return_pct"),
        stddev_return_pct=F.stddev_samp("return_pct"),
        profit_factor=F.try_divide(gains, losses),
    )
    return summary.join(
        _compute_max_drawdown(returns, group_columns), group_columns
    ).selectExpr(
        *group_columns,
        "size AS signal_count",
        "win_rate",
        "mean_return_pct",
        "median AS median_return_pct",
        "stddev_return_pct",
        "profit_factor",
        "max_drawdown",
    )


def backtest_thresholds(
    gold: DataFrame, thresholds_pct: Sequence[float] = CANDIDATE_THRESHOLDS_PCT
) -> DataFrame:
    """For each symbol and month, evaluate the threshold with the best return over all prior months.

    The daily return comes from fading the gap from open to close, rounded to whole basis points.
    """
    change_bp = "try_divide(regular_close - pre_market_open, pre_market_open) * 10000"
    exceeds_threshold = "abs(gap_percentage) > threshold_pct"
    monthly_gains = (
        gold.filter(f"{_IS_TRADABLE} AND regular_close > 0")
        .withColumn(
            "gain",
            round_to_decimal(f"IF(gap_value > 0, -1, 1) * {change_bp}", 0).cast(
                "bigint"
            ),
        )
        .withColumn("threshold_pct", F.explode(F.lit(list(thresholds_pct))))
        .groupBy(
            "symbol",
            F.trunc("trading_date", "month").alias("month_start"),
            "threshold_pct",
        )
        .agg(
            F.expr(f"count_if({exceeds_threshold})").alias("signal_count"),
            F.expr(f"sum(IF({exceeds_threshold}, gain, 0))").alias("gain_bp"),
        )
    )
    prior_months = (
        Window.partitionBy("symbol", "threshold_pct")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_gains.withColumn("past_gain_bp", F.sum("gain_bp").over(prior_months))
        .filter("past_gain_bp IS NOT NULL")
        .groupBy("symbol", "month_start")
        .agg(
            F.expr(
                "max(struct(past_gain_bp, threshold_pct, signal_count, gain_bp)) AS best"
            )
        )
        .selectExpr(
            "symbol",
            "month_start",
            "CAST(best.threshold_pct AS DECIMAL(3, 1)) AS threshold_pct",
            "best.past_gain_bp",
            "best.signal_count",
            "best.gain_bp",
        )
    )

"""Gap fill outcomes after a holding period. `gaps` is the output of `bar_gaps`."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    HOUR,
    IN_REGULAR_HOURS,
    MINUTE,
    PREMARKET_OPEN,
    to_local_date,
    shift_time,
    to_local_timestamp,
    with_market_time,
)
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT, fill_outcome, fill_ratio
from gapsignals.functions.numeric import share_pct
from gapsignals.operators.as_of import join_as_of
from gapsignals.operators.bar_gaps import gap_direction, is_large_gap
from gapsignals.operators.daily import select_bars_with_averages
from gapsignals.operators.skew import HotSymbols, find_hot_symbols
from gapsignals.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DAY_KEY,
    OUTCOME_REPORT,
)

SWEEP_THRESHOLDS_PCT = (0.5, 1.0, 2.0, 5.0)
SWEEP_HOLD_MINUTES = (15, 30, 60, 120)
MIN_CONSISTENT_FILL_RATE = Fraction(7, 10)

_SHARE_KEY = (*DAY_KEY, "result")


def _exit_bar(hold: int, step: int) -> Column:
    """Return `has_exit` and `exit_price` for the bar exactly `hold` later, as a struct.

    `step` must divide `hold`, so both timestamps are equal modulo `step`. The date range bounds the
    number of bars per symbol and remainder, so a window over them can replace a self-join.
    """
    micros = F.unix_micros("bar_time")
    exit_window = (
        Window.partitionBy("symbol", micros % step)
        .orderBy(micros)
        .rangeBetween(hold, hold)
    )
    return F.struct(
        (F.count("*").over(exit_window) > 0).alias("has_exit"),
        F.max("close_price").over(exit_window).alias("exit_price"),
    )


def with_fill(exits: DataFrame) -> DataFrame:
    """Add `fill_ratio`, `pct_of_gap_filled` and `result` to gaps that have an `exit_price`."""
    return exits.withColumn("fill_ratio", fill_ratio()).withColumns(
        {"pct_of_gap_filled": F.expr("fill_ratio * 100"), "result": fill_outcome()}
    )


def _with_exit(gaps: DataFrame, hold: int) -> DataFrame:
    return gaps.withColumn("exit", _exit_bar(hold, hold)).select(
        *gaps.columns, "exit.*"
    )


def compute_fill_outcomes(
    gaps: DataFrame, threshold_pct: float = BAR_GAP_THRESHOLD_PCT, hold: int = HOUR
) -> DataFrame:
    """Return large gaps that have a bar exactly `hold` later, with the fill at that bar's close."""
    return with_fill(
        _with_exit(gaps, hold).filter(F.col("has_exit") & is_large_gap(threshold_pct))
    )


def _with_category_percentage(outcomes: DataFrame, hot: HotSymbols) -> DataFrame:
    """Add per-symbol outcome percentages. The join key includes the date to avoid skew."""
    symbol_window = Window.partitionBy("symbol")
    category_window = Window.partitionBy("symbol", "result")
    percentages = (
        outcomes.groupBy(*_SHARE_KEY)
        .count()
        .withColumn("total", F.sum("count").over(symbol_window))
        .withColumn("alike", F.sum("count").over(category_window))
        .select(*_SHARE_KEY, share_pct("alike", "total").alias("category_percentage"))
    )
    return hot.join_days(outcomes, percentages, "left", _SHARE_KEY)


def compute_fill_results(
    gaps: DataFrame,
    threshold_pct: float = BAR_GAP_THRESHOLD_PCT,
    hold: int = HOUR,
    hot: HotSymbols | None = None,
) -> DataFrame:
    """Compute each gap's outcome and the percentage of the symbol's gaps with the same outcome.

    If there are no hot symbols, the percentages use per-symbol windows instead of a join.
    """
    hot = hot or find_hot_symbols(gaps)
    columns = [
        *BAR_KEY,
        "gap_time",
        "gap_pct",
        "exit_price",
        "pct_of_gap_filled",
        "result",
    ]
    outcomes = compute_fill_outcomes(gaps, threshold_pct, hold)
    outcomes = outcomes.withColumn("gap_time", to_local_timestamp("bar_time"))
    if not hot.row_counts:
        counts = {
            "total": F.count("*").over(Window.partitionBy("symbol")),
            "alike": F.count("*").over(Window.partitionBy("symbol", "result")),
        }
        percentage = share_pct("alike", "total").alias("category_percentage")
        return (
            outcomes.select(*columns).withColumns(counts).select(*columns, percentage)
        )
    dated_outcomes = hot.reusable(
        outcomes.select(*columns, to_local_date("bar_time").alias("trading_date"))
    )
    return _with_category_percentage(dated_outcomes, hot).select(
        *columns, "category_percentage"
    )


def build_outcome_report(gaps: DataFrame, hot: HotSymbols | None = None) -> DataFrame:
    """Return outcomes with their bar values and daily averages, cast to the report schema."""
    hot = hot or find_hot_symbols(gaps)
    outcomes = select_bars_with_averages(
        _with_exit(gaps, HOUR),
        F.col("has_exit") & is_large_gap(),
        ["bar_time", *BAR_VALUE_COLUMNS, "gap_pct", "prev_candle_close", "exit_price"],
        hot,
    )
    return _with_category_percentage(with_fill(outcomes), hot).selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in OUTCOME_REPORT.types.items()
        )
    )


def compute_outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Compute outcome percentages across all symbols, by session phase and gap direction."""
    phase = f"""CASE
        WHEN clock = {PREMARKET_OPEN} THEN 'OVERNIGHT'
        WHEN {IN_REGULAR_HOURS} THEN 'REGULAR'
        ELSE 'EXTENDED'
    END"""
    return (
        with_market_time(outcomes)
        .groupBy(
            F.expr(phase).alias("day_phase"),
            gap_direction().alias("direction"),
            "result",
        )
        .agg(F.count("*").alias("gap_count"))
        .withColumn(
            "total",
            F.sum("gap_count").over(Window.partitionBy("day_phase", "direction")),
        )
        .withColumn("share_pct", share_pct("gap_count", "total"))
        .drop("total")
    )


def check_reversion_consistency(
    outcomes: DataFrame, min_rate: Fraction = MIN_CONSISTENT_FILL_RATE
) -> DataFrame:
    """Check each symbol's rate of full or partial fills against `min_rate`, overall and monthly."""

    def meets_min_rate_sql(reverted_count: str, gap_count: str) -> str:
        return f"{reverted_count} * {min_rate.denominator} >= {gap_count} * {min_rate.numerator}"

    monthly_counts = (
        with_market_time(outcomes)
        .groupBy("symbol", F.trunc("trading_date", "month"))
        .agg(
            F.count("*").alias("gaps"),
            F.expr("count_if(fill_ratio > 0)").alias("reverted"),
        )
    )
    return monthly_counts.groupBy("symbol").agg(
        F.sum("gaps").alias("gap_count"),
        F.sum("reverted").alias("reverted_count"),
        F.expr("sum(reverted) / sum(gaps)").alias("reversion_rate"),
        F.expr(meets_min_rate_sql("sum(reverted)", "sum(gaps)")).alias("is_consistent"),
        F.expr("int(count(*))").alias("month_count"),
        F.expr(f"int(count_if({meets_min_rate_sql('reverted', 'gaps')}))").alias(
            "consistent_months"
        ),
    )


def sweep_fill_parameters(
    gaps: DataFrame,
    thresholds_pct: Sequence[float] = SWEEP_THRESHOLDS_PCT,
    hold_minutes: Sequence[int] = SWEEP_HOLD_MINUTES,
) -> DataFrame:
    """Count outcomes for every threshold and holding period in a single pass over the bars."""
    step = math.gcd(*hold_minutes) * MINUTE
    exits = F.array(
        *(
            _exit_bar(m * MINUTE, step).withField("hold_minutes", F.lit(m))
            for m in hold_minutes
        )
    )
    exploded_thresholds = F.explode(
        F.lit(list(thresholds_pct)).cast("array<decimal(3,1)>")
    )
    count_conditions = {
        "gap_count": "true",
        "no_exit_count": "NOT has_exit",
        "full_count": "has_exit AND outcome = 'full'",
        "partial_count": "has_exit AND outcome = 'partial'",
        "failed_count": "has_exit AND outcome = 'failed'",
    }
    counts = (
        gaps.withColumn("exits", exits)
        .filter(is_large_gap(min(thresholds_pct)))
        .selectExpr("gap_pct", "open_price", "prev_candle_close", "inline(exits)")
        .withColumn("fill_ratio", fill_ratio())
        .withColumn("outcome", fill_outcome(("full", "partial", "failed")))
        .withColumn("min_gap_pct", exploded_thresholds)
        .filter("abs(gap_pct) > min_gap_pct")
        .groupBy("min_gap_pct", "hold_minutes")
        .agg(
            *(
                F.expr(f"count_if({condition})").alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    grid = gaps.sparkSession.range(1).select(exploded_thresholds.alias("min_gap_pct"))
    grid = grid.withColumn("hold_minutes", F.explode(F.lit(list(hold_minutes))))
    reversion_rate = F.expr(
        "try_divide(full_count + partial_count, gap_count - no_exit_count)"
    )
    grid_counts = grid.join(counts, grid.columns, "left").fillna(
        0, list(count_conditions)
    )
    return grid_counts.withColumn("reversion_rate", reversion_rate)


def compute_nearest_exit_outcomes(
    gaps: DataFrame,
    threshold_pct: float = BAR_GAP_THRESHOLD_PCT,
    hold: int = HOUR,
    hot: HotSymbols | None = None,
) -> DataFrame:
    """Classify each large gap by the latest close within `hold`, or as NO_EXIT if there is none.

    An as-of join finds the latest close at the end of each gap's holding period.
    """
    hot = hot or find_hot_symbols(gaps)
    close = F.when(F.isnotnull("close_price"), F.struct("bar_time", "close_price"))
    gap = F.struct("bar_time", "gap_pct", "open_price", "prev_candle_close")
    lookup_fields = (
        shift_time("bar_time", hold),
        F.lit(None),
        F.when(is_large_gap(threshold_pct), gap),
    )
    stacked = F.stack(F.lit(2), "bar_time", close, F.lit(None), *lookup_fields).alias(
        "at", "fact", "gap"
    )
    events = gaps.select("symbol", stacked).filter(
        "fact IS NOT NULL OR gap IS NOT NULL"
    )
    exits = join_as_of(hot.reusable(events), hot).selectExpr(
        "symbol",
        "gap.*",
        "IF(fact.bar_time > gap.bar_time, fact.bar_time, NULL) AS exit_time",
        "IF(fact.bar_time > gap.bar_time, fact.close_price, NULL) AS exit_price",
    )
    outcome = F.when(F.isnull("exit_time"), "NO_EXIT").otherwise(
        fill_outcome(("FULL", "PARTIAL", "FAILED"))
    )
    columns = [*BAR_KEY, "gap_pct", "exit_time", "exit_price", "pct_of_gap_filled"]
    return with_fill(exits).select(*columns, outcome.alias("outcome"))

"""Queries for gaps between consecutive bars or trades, and their fill outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.functions.clock import MINUTE
from gapsignals.jobs.reports import publish_outcome_report
from gapsignals.operators import bar_gaps as gaps
from gapsignals.operators import candidates, costs, fills, spacing, trades
from gapsignals.operators.skew import HotSymbols, find_hot_symbols
from gapsignals.plans.layers import read_bar_gaps, read_bronze
from gapsignals.sources.inputs import register_temp_view, read_input
from gapsignals.sources.schemas import OUTCOME_REPORT, QUOTES, TICKS
from gapsignals.sources.table import Table


def _read_gaps_and_hot_symbols(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, HotSymbols]:
    bronze = read_bronze(spark, data_dir)
    hot_symbols = find_hot_symbols(bronze)
    return gaps.bar_gaps(bronze, hot_symbols).select(*gaps.VIEW_COLUMNS), hot_symbols


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `bar_gaps` view of rounded bar-to-bar gaps. Upward gaps are negative."""
    return register_temp_view(
        read_bar_gaps(spark, data_dir).select(*gaps.VIEW_COLUMNS), "bar_gaps"
    )


def premarket_open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overnight gaps, measured at the 04:00 pre-market opening bar."""
    return gaps.filter_gaps_at_time(read_bar_gaps(spark, data_dir)).select(
        *gaps.VIEW_COLUMNS
    )


def gap_fill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `gap_fill_results` view with each large gap's fill result after one hour."""
    gaps_df, hot_symbols = _read_gaps_and_hot_symbols(spark, data_dir)
    results = fills.compute_fill_results(
        register_temp_view(gaps_df, "bar_gaps"), hot=hot_symbols
    )
    return register_temp_view(results, "gap_fill_results")


def gap_fill_30m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each large gap's fill result after 30 minutes."""
    gaps_df, hot_symbols = _read_gaps_and_hot_symbols(spark, data_dir)
    return fills.compute_fill_results(gaps_df, hold=30 * MINUTE, hot=hot_symbols)


def typed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fill outcomes with their bars and daily averages, cast to the report schema."""
    report = Table.scratch(spark, OUTCOME_REPORT)
    return publish_outcome_report(read_bronze(spark, data_dir), report)


def fill_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of full, partial and failed fills by direction and time of day."""
    return fills.compute_outcome_shares(
        fills.compute_fill_outcomes(read_bar_gaps(spark, data_dir))
    )


def consistent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which symbols have a gap reversion rate of at least 70 percent, overall and monthly."""
    return fills.check_reversion_consistency(
        fills.compute_fill_outcomes(read_bar_gaps(spark, data_dir))
    )


def gap_fill_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fill outcomes over a grid of gap thresholds and holding periods."""
    return fills.sweep_fill_parameters(read_bar_gaps(spark, data_dir))


def gap_fill_nearest_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each large gap at the last price within one hour, to include illiquid symbols."""
    gaps_df, hot_symbols = _read_gaps_and_hot_symbols(spark, data_dir)
    return fills.compute_nearest_exit_outcomes(gaps_df, hot=hot_symbols)


def non_overlapping_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the gaps traded with one open position per symbol and a one-hour holding period."""
    gaps_df, hot_symbols = _read_gaps_and_hot_symbols(spark, data_dir)
    return spacing.non_overlapping_gaps(gaps_df, hot=hot_symbols)


def gap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rounded report of bars that gap up 1 to 10 percent and close above the 20-day SMA."""
    return candidates.format_candidate_report(
        candidates.gap_candidates(read_bronze(spark, data_dir))
    )


def gap_candidate_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the volume, recency, volatility and opening-time filters for each candidate."""
    bronze = read_bronze(spark, data_dir)
    as_of = candidates.last_utc_date(bronze)
    return candidates.evaluate_optional_filters(
        candidates.gap_candidates(bronze), as_of
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gap size quantiles by hour of day, for choosing thresholds.

    `gap_count` is exact. `p50`, `p90` and `p99` have a rank error of at most 0.05 percent.
    """
    return gaps.estimate_gap_quantiles(read_bronze(spark, data_dir))


def approx_gapping_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols that gapped up or down per day, week and month.

    `gap_bars` is the exact count of bars that gap over 1%. `symbol_count` has about 1% error.
    """
    return gaps.estimate_market_breadth(read_bar_gaps(spark, data_dir))


def effective_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective spreads against the prevailing quote, per symbol, day and session."""
    ticks = read_input(spark, data_dir, TICKS)
    quotes = read_input(spark, data_dir, QUOTES)
    return costs.effective_spreads(ticks, quotes)


def intraday_pause_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price gaps across pauses of at least five minutes in regular-hours trading."""
    return trades.find_pause_gaps(read_input(spark, data_dir, TICKS))

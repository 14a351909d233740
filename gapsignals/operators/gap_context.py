"""External context for opening gaps: corporate actions and market or sector moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT
from gapsignals.functions.numeric import to_int_flag, null_as_false, pct_change
from gapsignals.operators.daily import AVERAGE_DAYS, daily_window
from gapsignals.operators.gold import compute_gap_sizes
from gapsignals.operators.ranking import summarize_with_median
from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.sources.schemas import DAY_KEY
from gapsignals.sources.scratch import checkpoint


def _get_latest_corporate_actions(notices: DataFrame) -> DataFrame:
    """Return the dividend (`cash`) and split `ratio` of the latest notice per symbol and ex-date."""
    return deduplicate_by_version(
        notices, ["symbol", "ex_date"], ["published_at", "action_id"]
    ).selectExpr(
        "symbol",
        "ex_date",
        "coalesce(dividend, 0D) AS cash",
        "IF(split_ratio > 0, split_ratio, 1D) AS ratio",
    )


def split_adjusted_closes(daily_df: DataFrame, notices: DataFrame) -> DataFrame:
    """Adjust closes for all announced splits and compute their 20-day moving average.

    An unadjusted average mixes pre- and post-split prices for 20 days, producing a false trend.
    """
    splits = _get_latest_corporate_actions(notices).selectExpr(
        "symbol", "date_sub(ex_date, 1) AS trading_date", "ratio"
    )
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trading_date"))
    sma_window = daily_window().rowsBetween(1 - AVERAGE_DAYS, 0)
    return (
        daily_df.select(*DAY_KEY, "regular_close")
        .unionByName(splits, allowMissingColumns=True)
        .withColumn(
            "split_factor", F.product(F.expr("coalesce(ratio, 1)")).over(latest_first)
        )
        .filter("ratio IS NULL")
        .withColumn("adjusted_close", F.try_divide("regular_close", "split_factor"))
        .withColumn("adjusted_sma_20", F.avg("adjusted_close").over(sma_window))
        .drop("ratio")
    )


def adjusted_gaps(
    daily_df: DataFrame, notices: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Adjust each gap for dividends and splits since the previous day with bars.

    A signal is flagged as false if the adjusted gap no longer exceeds the threshold.
    """
    actions = _get_latest_corporate_actions(notices).withColumn(
        "action", F.struct("ex_date", "cash", "ratio")
    )
    gold = compute_gap_sizes(
        daily_df.withColumn("prev_date", F.lag("trading_date").over(daily_window()))
    )
    gap_cols = [*DAY_KEY, "gap_percentage", "pre_market_open", "prev_regular_close"]
    # A symbol's gaps span non-overlapping date ranges, so this yields one row per calendar day.
    gap_dates = gold.selectExpr(
        *gap_cols, "explode(sequence(1, datediff(trading_date, prev_date))) AS n"
    )
    gap_dates = gap_dates.withColumn("ex_date", F.expr("date_sub(trading_date, n - 1)"))
    gaps = (
        gap_dates.join(actions, ["symbol", "ex_date"], "left")
        .groupBy(*gap_cols)
        .agg(F.expr("sort_array(collect_list(action))").alias("actions"))
    )
    adjusted_close = "aggregate(actions, prev_regular_close, (price, a) -> (price - a.cash) / a.ratio)"
    is_false_signal = f"abs(gap_percentage) > {threshold_pct} AND abs(adjusted_gap_percentage) <= {threshold_pct}"
    return (
        gaps.withColumn("adjusted_prev_close", F.expr(adjusted_close))
        .withColumn(
            "adjusted_gap_percentage",
            pct_change("pre_market_open", "adjusted_prev_close"),
        )
        .select(
            *DAY_KEY,
            "gap_percentage",
            F.size("actions").alias("action_count"),
            "adjusted_prev_close",
            "adjusted_gap_percentage",
            null_as_false(is_false_signal).alias("false_signal"),
        )
    )


def compute_sector_relative_gaps(gold: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compare each gap with that day's exact median gap for the market and the symbol's sector."""
    gaps = checkpoint(
        gold.filter("gap_percentage IS NOT NULL")
        .join(watchlist, "symbol", "left")
        .selectExpr(
            *DAY_KEY,
            "coalesce(nullif(lower(trim(sector)), ''), 'unknown') AS sector",
            "gap_percentage",
        )
    )
    # Sector names are never empty, so the empty string is a safe sentinel for the whole market.
    exploded_gaps = gaps.withColumn("sector", F.expr("explode(array(sector, ''))"))
    medians = checkpoint(
        summarize_with_median(
            exploded_gaps,
            ["trading_date", "sector"],
            "gap_percentage",
            up_share=F.avg(to_int_flag("gap_percentage > 0")),
        )
    )
    market_stats = medians.filter("sector = ''").selectExpr(
        "trading_date", "median AS market_gap", "up_share AS market_up_share"
    )
    benchmarks = medians.join(market_stats, "trading_date")
    return gaps.join(benchmarks, ["trading_date", "sector"]).selectExpr(
        *DAY_KEY,
        "sector",
        "gap_percentage",
        "market_gap",
        "median AS sector_gap",
        "size AS sector_size",
        "gap_percentage - median AS excess_gap",
        "market_up_share",
    )

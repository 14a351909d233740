"""Closed-form and bootstrap statistics for opening gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import IN_REGULAR_HOURS, with_market_time
from gapsignals.operators.reversion import compute_time_to_fill
from gapsignals.operators.signals import filter_signal_days
from gapsignals.operators.skew import get_shuffle_parallelism

MAX_FITTED_GAP_PCT = 10
MIN_FITTED_DAYS = 3

# Gives a Monte Carlo error of about 0.0025 in the tail probability of a 95% confidence bound.
RESAMPLES = 4_000


def fit_reversion_slope(gold: DataFrame) -> DataFrame:
    """Regress the daily move on the gap per symbol (OLS). A slope of -1 means full reversion."""
    points = gold.filter(
        f"abs(gap_percentage) <= {MAX_FITTED_GAP_PCT} AND pre_market_open > 0 AND regular_close > 0"
    ).selectExpr(
        "symbol",
        "gap_percentage AS x",
        "try_divide(regular_close - pre_market_open, prev_regular_close) * 100 AS y",
    )
    can_fit = f"count(*) >= {MIN_FITTED_DAYS} AND min(x) < max(x)"
    return points.groupBy("symbol").agg(
        F.count("*").alias("day_count"),
        F.expr(f"IF({can_fit}, regr_slope(y, x), NULL)").alias("slope"),
        F.expr(f"IF({can_fit}, regr_intercept(y, x), NULL)").alias("intercept"),
        F.expr(f"IF({can_fit} AND min(y) < max(y), regr_r2(y, x), NULL)").alias(
            "r_squared"
        ),
    )


def bootstrap_win_rate(
    gold: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Compute the signal win rate and its bootstrap confidence interval, per side and for ALL.

    Symbols are correlated, so whole dates are resampled rather than individual signals. This needs
    only one aggregate per date, regardless of the number of symbols. Resamples are distributed
    across all tasks. Sampling is hash-based and therefore deterministic.
    """
    daily_counts = (
        filter_signal_days(gold)
        .withColumn("signal", F.expr("explode(array(signal, 'ALL'))"))
        .groupBy("signal", "trading_date")
        .agg(F.count("*").alias("signals"), F.sum("gap_filled_flag").alias("wins"))
    )
    side_stats = daily_counts.groupBy("signal").agg(
        F.sum("signals").alias("signal_count"),
        F.count("*").alias("date_count"),
        F.expr("sum(wins) / sum(signals)").alias("win_rate"),
        F.expr("sort_array(collect_list(struct(trading_date, signals, wins)))").alias(
            "dates"
        ),
    )
    group_columns = ["signal", "signal_count", "date_count", "win_rate"]
    tail_prob = (1 - confidence) / 2
    num_partitions = min(num_resamples, get_shuffle_parallelism(gold.sparkSession))
    sampled_date_sql = f"dates[int(pmod(xxhash64({seed}, resample, draw), date_count))]"
    return (
        side_stats.withColumn("part", F.expr(f"explode(sequence(1, {num_partitions}))"))
        .repartition(num_partitions, "signal", "part")
        .withColumn(
            "resample",
            F.expr(f"explode(sequence(part, {num_resamples}, {num_partitions}))"),
        )
        .withColumn("draw", F.expr("explode(sequence(1, size(dates)))"))
        .withColumn("drawn", F.expr(sampled_date_sql))
        .groupBy(*group_columns, "part", "resample")
        .agg(F.expr("sum(drawn.wins) / sum(drawn.signals)").alias("rate"))
        .groupBy(*group_columns)
        .agg(
            F.percentile("rate", tail_prob).alias("rate_low"),
            F.percentile("rate", 1 - tail_prob).alias("rate_high"),
        )
    )


def estimate_fill_curve(bronze: DataFrame) -> DataFrame:
    """Estimate the cumulative share of signal gaps filled by elapsed calendar days, per side.

    Uses the Kaplan-Meier estimator so recent gaps and delisted symbols do not bias the curve
    downward. A gap can fill only in regular hours, so unfilled gaps are right-censored at the
    symbol's last date with regular-hours bars. Gaps that open after that date are excluded.
    """
    regular_bars = with_market_time(bronze).filter(IN_REGULAR_HOURS)
    censor_dates = regular_bars.groupBy("symbol").agg(
        F.max("trading_date").alias("watched_until")
    )
    observed_days = F.datediff("watched_until", "trading_date")
    gaps = compute_time_to_fill(bronze).withColumn(
        "gap_percentage", F.expr("try_divide(gap_value, prev_regular_close) * 100")
    )
    event_counts = (
        filter_signal_days(gaps)
        .join(censor_dates, "symbol")
        .filter(observed_days >= 0)
        .groupBy("signal", F.coalesce("days_to_fill", observed_days).alias("days"))
        .agg(F.count("*").alias("ended"), F.count("days_to_fill").alias("filled_gaps"))
    )
    side_window = Window.partitionBy("signal")
    survival = F.product(F.expr("1 - filled_gaps / open_gaps")).over(
        side_window.orderBy("days")
    )
    return (
        event_counts.withColumn(
            "open_gaps", F.sum("ended").over(side_window.orderBy(F.desc("days")))
        )
        .filter("filled_gaps > 0")
        .withColumn("filled_share", 1 - survival)
        .select("signal", "days", "open_gaps", "filled_gaps", "filled_share")
    )

"""Point-in-time replay of the scan after each past load, using only the bars stored by then.

Bars are first aggregated to one row per load and date. A date's gap changes only when a load
updates its open, its previous trading date, or that date's close. The scan reports the latest date
with a valid gap as of each load, which is a running maximum unless a later load invalidates a gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import DAY, to_local_date
from gapsignals.functions.gaps import SIGNAL_THRESHOLD_PCT
from gapsignals.functions.numeric import pct_change
from gapsignals.operators.daily import get_daily_prices, get_prices_by_load
from gapsignals.operators.gold import HAS_GAP, compute_gap_sizes
from gapsignals.operators.series import Series
from gapsignals.operators.signals import NO_TRADE, classify_signal
from gapsignals.operators.skew import HotSymbols, find_hot_symbols
from gapsignals.sources.schemas import DAY_KEY, LOAD_KEY
from gapsignals.sources.scratch import checkpoint

# Negate the timestamp so that max() selects the earliest bar as the day's open.
_EARLIEST_OPEN_SORT_KEY = "-unix_micros(opened_at)"


def _find_adjacent_dates(prices_by_load: DataFrame) -> DataFrame:
    """Return each (`trading_date`, `next_date`) pair with the `load_time` it became adjacent.

    Each date is paired with the nearest earlier and later dates known at its first load. These are
    almost always its immediate neighbors, so the symbol's date array (bounded by the calendar) is
    searched only around late-arriving dates.
    """
    latest_known_date = F.max("trading_date").over(
        Window.partitionBy("symbol").orderBy("load_time")
    )
    dates_by_symbol = (
        prices_by_load.groupBy(*DAY_KEY)
        .agg(F.min("load_time").alias("load_time"))
        .withColumn("is_late", latest_known_date > F.col("trading_date"))
        .groupBy("symbol")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trading_date, load_time, is_late))) AS dates"
            )
        )
    )
    is_known = "other -> other.load_time <= day.load_time"
    prev_day = f"""CASE
        WHEN get(dates, n - 1).load_time <= day.load_time THEN dates[n - 1]
        ELSE try_element_at(filter(slice(dates, 1, n), {is_known}), -1)
    END"""
    next_day = f"""CASE
        WHEN get(dates, n + 1).load_time <= day.load_time THEN dates[n + 1]
        WHEN day.is_late THEN filter(slice(dates, n + 2, size(dates)), {is_known})[0]
    END"""
    neighbors_lambda = f"(day, n) -> named_struct('own', day, 'before', {prev_day}, 'after', {next_day})"
    date_pairs = "stack(2, before.trading_date, own.trading_date, own.trading_date, after.trading_date)"
    return (
        dates_by_symbol.selectExpr(
            "symbol", f"inline(transform(dates, {neighbors_lambda}))"
        )
        .selectExpr(
            "symbol", "own.load_time", f"{date_pairs} AS (trading_date, next_date)"
        )
        .dropna()
    )


def _add_as_of_values(
    events: DataFrame, hot_symbols: HotSymbols, **exprs: str
) -> DataFrame:
    """Add the running maximum of each SQL expression per symbol and date, ordered by load time."""
    series = Series.of_events(events, ["trading_date", "load_time"], hot_symbols)
    segments = series.segments(period={"trading_date": F.col("trading_date")})
    return segments.with_running_maxima(
        **{name: F.expr(expr) for name, expr in exprs.items()}
    ).result()


def _build_gap_versions(
    prices_by_load: DataFrame, hot_symbols: HotSymbols
) -> DataFrame:
    """Return each date's open and previous close as of every load that may change them."""
    daily_versions = _add_as_of_values(
        prices_by_load.unionByName(
            _find_adjacent_dates(prices_by_load), allowMissingColumns=True
        ),
        hot_symbols,
        opening=f"nvl2(opened_at, struct({_EARLIEST_OPEN_SORT_KEY}, load_time, pre_market_open), NULL)",
        closing="nvl2(closed_at, struct(closed_at, load_time, regular_close), NULL)",
        following="nvl2(next_date, struct(load_time, next_date), NULL)",
    )
    close_struct = "struct(trading_date, load_time, closing.regular_close)"
    unpivot_sql = f"stack(2, trading_date, opening, NULL, following.next_date, NULL, {close_struct})"
    updates = daily_versions.selectExpr(
        *LOAD_KEY, f"{unpivot_sql} AS (trading_date, new_open, new_close)"
    )
    valid_updates = updates.dropna(subset="trading_date")
    gaps = _add_as_of_values(
        valid_updates, hot_symbols, opening="new_open", closing="new_close"
    )
    return gaps.selectExpr(
        *DAY_KEY,
        "load_time",
        "opening.pre_market_open",
        "closing.regular_close prev_regular_close",
    )


def _add_gap_validity(versions: DataFrame, hot_symbols: HotSymbols) -> DataFrame:
    """Return each version's `gap` and its expiry time, `held_until`.

    `held_until` is set only if a later load invalidates that date's gap.
    """
    versions_with_age = hot_symbols.reusable(
        versions.withColumn("age", -F.unix_micros("load_time"))
    )
    series = Series(
        versions_with_age, ["trading_date", "age"], version=[], hot=hot_symbols
    )
    segments = series.segments(
        lookback=1, period={"trading_date": F.col("trading_date")}
    )
    gap_struct = "struct(trading_date, load_time, pre_market_open, prev_regular_close)"
    return (
        segments.with_running_maxima(is_taken_back=F.expr(f"NOT ({HAS_GAP})"))
        .with_columns(next_load=F.lag("load_time").over(segments.window()))
        .result()
        .selectExpr(
            *LOAD_KEY,
            f"IF({HAS_GAP}, {gap_struct}, NULL) AS gap",
            f"IF({HAS_GAP} AND is_taken_back, next_load, NULL) AS held_until",
        )
    )


def _epoch_day(timestamp_col: str) -> Column:
    return F.expr(f"unix_micros({timestamp_col}) div {DAY}")


def _get_latest_gaps_per_load(
    versions: DataFrame, hot_symbols: HotSymbols
) -> DataFrame:
    """Return the valid `gap` with the latest trading date, per symbol and as of each load."""
    loads = versions.groupBy(*LOAD_KEY).agg(
        F.expr("max(nvl2(held_until, NULL, gap)) AS brought")
    )
    segments = Series.of_events(loads, ["load_time"], hot_symbols).segments()
    open_ended_gaps = segments.with_running_maxima(lasting=F.col("brought")).result()
    # Few gaps are invalidated, so explode them by day and use the day as a key in the range join.
    valid_days = F.explode(
        F.sequence(_epoch_day("load_time"), _epoch_day("held_until"))
    )
    expiring_gaps = versions.filter("held_until IS NOT NULL").select(
        F.col("symbol").alias("holder"), valid_days.alias("day"), "gap", "held_until"
    )
    is_valid_at_load = F.expr(
        "symbol = holder AND load_time >= gap.load_time AND load_time < held_until"
    )
    return (
        open_ended_gaps.join(
            expiring_gaps,
            is_valid_at_load & (_epoch_day("load_time") == F.col("day")),
            "left",
        )
        .groupBy(*LOAD_KEY)
        .agg(F.max(F.greatest("lasting", "gap")).alias("gap"))
    )


def replay_scans(
    bronze: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Return each symbol's scan signal as of each load, with the age of its gap in days."""
    prices_by_load = checkpoint(get_prices_by_load(bronze))
    hot_symbols = find_hot_symbols(prices_by_load)
    versions = checkpoint(
        _add_gap_validity(_build_gap_versions(prices_by_load, hot_symbols), hot_symbols)
    )
    gaps = _get_latest_gaps_per_load(versions, hot_symbols).select(
        *LOAD_KEY,
        "gap.trading_date",
        pct_change("gap.pre_market_open", "gap.prev_regular_close").alias(
            "gap_percentage"
        ),
        F.expr("gap.pre_market_open - gap.prev_regular_close").alias("gap_value"),
    )
    days_behind = F.datediff(to_local_date("load_time"), "trading_date")
    signal = F.when(F.isnotnull("trading_date"), classify_signal(threshold_pct))
    return gaps.withColumns({"signal": signal, "days_behind": days_behind}).drop(
        "gap_value"
    )


def find_revised_scans(
    bronze: DataFrame, threshold_pct: float = SIGNAL_THRESHOLD_PCT
) -> DataFrame:
    """Return past scans whose gap was later changed or removed by late or corrected bars.

    `signal` is what the scan reported at the time; a backtest on current data sees `final_signal`.
    """
    final_signals = compute_gap_sizes(get_daily_prices(bronze)).select(
        *DAY_KEY,
        F.col("gap_percentage").alias("final_gap_percentage"),
        classify_signal(threshold_pct).alias("final_signal"),
    )
    return (
        replay_scans(bronze, threshold_pct)
        .join(final_signals, list(DAY_KEY), "left")
        .filter("gap_percentage IS DISTINCT FROM final_gap_percentage")
        .fillna(NO_TRADE, "final_signal")
        .selectExpr(
            *LOAD_KEY,
            "trading_date",
            "gap_percentage",
            "signal",
            "final_gap_percentage",
            "final_signal",
            "signal <> final_signal AS overturned",
        )
    )

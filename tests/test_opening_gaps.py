"""Test the daily summary, gold layer and signal scan on handcrafted trading days."""

from __future__ import annotations

import datetime as dt

from gapsignals.functions.clock import BAR, REGULAR_CLOSE
from gapsignals.operators.bars import get_latest_bars
from gapsignals.operators.daily import get_daily_prices, compute_daily_summary
from gapsignals.operators.gold import compute_opening_gaps
from gapsignals.operators.reversion import compute_time_to_fill
from gapsignals.operators.screens import GapRule, screen_gaps
from gapsignals.operators.signals import scan_signals
from gapsignals.plans.layers import read_bronze, read_days
from tests.compare import assert_same_rows, values
from tests.market import make_bar, make_bronze_df, ny_time


def make_gold_df(spark, *rows):
    return compute_opening_gaps(
        compute_daily_summary(get_latest_bars(make_bronze_df(spark, *rows)))
    )


def make_gap_day_bars(symbol, open_price, **price_overrides):
    """Build bars that close at 100 and open at `open_price` the next day."""
    return [
        make_bar("2026-01-05 16:00", 100, symbol=symbol),
        make_bar("2026-01-06 04:00", open_price, symbol=symbol),
        make_bar("2026-01-06 10:00", open_price, symbol=symbol, **price_overrides),
    ]


def test_session_bounds_are_inclusive(spark):
    closes = {
        "03:55": 1,
        "04:00": 2,
        "09:25": 3,
        "09:30": 4,
        "15:55": 5,
        "16:00": 6,
        "16:05": 7,
    }
    bars = make_bronze_df(
        spark,
        *(make_bar(f"2026-03-09 {time}", close) for time, close in closes.items()),
    )
    columns = (
        "pre_market_open",
        "regular_close",
        "rth_low",
        "rth_high",
        "daily_raw_vwap",
    )
    assert values(compute_daily_summary(bars), *columns) == [(2, 6, 4, 6, 4)]
    assert values(compute_daily_summary(bars, REGULAR_CLOSE - BAR), *columns) == [
        (2, 5, 4, 5, 4)
    ]


def test_daily_prices_match_daily_summary(spark, odd_dir):
    prices = get_daily_prices(read_bronze(spark, odd_dir)).drop("opened_at")
    assert_same_rows(prices, read_days(spark, odd_dir).select(*prices.columns))


def test_gap_fills_when_regular_hours_price_reaches_previous_close(spark):
    gold = make_gold_df(
        spark,
        *make_gap_day_bars("1 up, filled", 102, low=99.9),
        *make_gap_day_bars("2 up, open", 102, low=100.5),
        *make_gap_day_bars("3 down, filled", 98, high=100),
        *make_gap_day_bars("4 down, open", 98, high=99.9),
        *make_gap_day_bars("5 no gap", 100, low=99, high=101),
        make_bar("2026-01-05 16:00", 100, symbol="6 only pre-market"),
        make_bar("2026-01-06 04:00", 102, symbol="6 only pre-market", low=90),
    )
    assert values(gold, "gap_value") == [2, 2, -2, -2, 0, 2]
    assert values(gold, "gap_filled_flag") == [1, 0, 1, 0, 0, 0]


def test_reload_with_null_close_removes_next_gap(spark):
    reloaded_bar = make_bar("2026-01-05 16:00", None, loaded="2026-07-01")
    assert make_gold_df(spark, *make_gap_day_bars("A", 102), reloaded_bar).isEmpty()


def test_daily_sma_uses_previous_20_days_without_lookahead(spark):
    gold = make_gold_df(
        spark, *(make_bar(f"2026-01-{day:02} 12:00", day) for day in range(1, 24))
    )
    assert values(gold, "sma_20_daily")[:2] == [1, 1.5]
    assert values(gold, "sma_20_daily")[-3:] == [10.5, 11.5, 12.5]


def test_scan_requires_gap_above_threshold(spark):
    gold = make_gold_df(
        spark,
        *make_gap_day_bars("A", 101),
        *make_gap_day_bars("B", 101.5),
        *make_gap_day_bars("C", 97),
    )
    assert values(scan_signals(gold), "message") == [
        "NO TRADE: the opening gap of 1.00% is too small",
        "SHORT: expect the opening gap of 1.50% to fill",
        "LONG: expect the opening gap of -3.00% to fill",
    ]
    assert values(scan_signals(gold, 2.0), "signal") == ["NO TRADE", "NO TRADE", "LONG"]


def test_scan_supports_as_of_date(spark):
    gold = make_gold_df(
        spark, *make_gap_day_bars("A", 110), make_bar("2026-01-07 04:00", 99)
    )
    assert values(scan_signals(gold), "signal") == ["LONG"]
    assert values(scan_signals(gold, as_of=dt.date(2026, 1, 6)), "signal") == ["SHORT"]


def test_screen_applies_only_configured_conditions(spark):
    gold = make_gold_df(
        spark,
        *make_gap_day_bars("A", 102),
        *make_gap_day_bars("B", 106),
        *make_gap_day_bars("C", 97),
    )
    assert values(screen_gaps(gold, GapRule()), "symbol") == ["A", "B", "C"]
    assert values(screen_gaps(gold, GapRule(2, 5, needs_above_ma=True)), "symbol") == [
        "A"
    ]
    assert screen_gaps(gold, GapRule(min_volume_ratio=2)).isEmpty()


def test_gap_can_fill_months_later(spark):
    later_bars = [
        make_bar("2026-02-02 08:00", 90),
        make_bar("2026-04-01 15:00", 101, low=100),
    ]
    fills = compute_time_to_fill(
        make_bronze_df(spark, *make_gap_day_bars("A", 102), *later_bars)
    )
    assert values(fills, "fill_time", "days_to_fill")[0] == (
        ny_time("2026-04-01 15:00"),
        85,
    )

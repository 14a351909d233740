"""Test queries on small datasets with hand-calculated results for boundaries, ties and nulls."""

from __future__ import annotations

import datetime as dt

import pytest

from gapsignals.functions.gaps import FILL_LABELS
from gapsignals.operators.backtest import compute_exit_performance
from gapsignals.plans.registry import QUERIES
from tests.compare import values
from tests.market import FIVE_MINUTES, make_bar, ny_time, write_tables

FULL, PARTIAL, FAILED = FILL_LABELS


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that writes the given tables and runs a named query against them."""
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


def jan(day):
    return dt.date(2026, 1, day)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def make_gap_day_bars(symbol, open_price, *later_bars):
    """Build a previous close of 100, a 04:00 opening bar and `later_bars` (time, close, fields)."""
    return [
        make_bar("2026-01-05 16:00", 100, symbol=symbol),
        make_bar("2026-01-06 04:00", open_price, symbol=symbol),
        *(
            make_bar(f"2026-01-06 {time}", close, symbol=symbol, **fields)
            for time, close, fields in later_bars
        ),
    ]


def test_high_water_marks_include_bars_with_null_prices(query):
    rows = [
        make_bar("2026-01-05", 1),
        make_bar("2026-01-06", None, loaded="2026-01-07"),
    ] * 2
    marks = query(
        "high_water_marks", bronze_bars=[*rows, make_bar("2026-01-02", 1, symbol="a")]
    )
    assert values(marks, *marks.columns) == [
        ("A", ny_time("2026-01-06")),
        ("a", ny_time("2026-01-02")),
    ]


def test_fetch_plan_at_vendor_lookback_limit_and_on_delisting_date(query):
    now = ny_time("2026-06-01")
    microsecond = dt.timedelta(microseconds=1)
    limit = now - dt.timedelta(hours=1440)
    plan = query(
        "fetch_plan",
        bronze_bars=[
            make_bar(limit, 1),
            make_bar(limit - microsecond, 1, symbol="B"),
            make_bar(now, 1, symbol="C"),
        ],
        watchlist=[("C", None, dt.date(2026, 6, 1)), ("D", None, dt.date(2026, 6, 2))],
    )
    assert values(plan, "hours_behind", "fetch_mode", "fetch_from") == [
        (1440, "RESUME", limit),
        (1440, "STALE", limit),
        (0, "SKIP", None),
        (None, "FIRST_LOAD", limit),
    ]


def test_gap_fill_outcomes_after_30_minutes(query):
    rows = [
        *make_gap_day_bars("A", 102, ("04:30", 101, {}), ("05:00", None, {})),
        *make_gap_day_bars("B", 100.5, ("04:30", 100.5, {})),
        *make_gap_day_bars("C", 99.49, ("04:30", 100, {"open": 99.49})),
    ]
    results = query("gap_fill_30m", bronze_bars=rows)
    assert values(
        results, "symbol", "pct_of_gap_filled", "result", "category_percentage"
    ) == [
        ("A", 50, PARTIAL, 50),
        ("A", None, FAILED, 50),
        ("C", 100, FULL, 100),
    ]


def test_nearest_exit_uses_last_close_within_one_hour(query):
    same_open = {"open": 102}
    rows = [
        *make_gap_day_bars("A", 102, ("05:00", 100, same_open)),
        *make_gap_day_bars("B", 102, ("05:00:00.000001", 100, same_open)),
        *make_gap_day_bars("C", 102, ("04:05", 101, same_open), ("04:10", None, {})),
    ]
    assert values(
        query("gap_fill_nearest_exit", bronze_bars=rows), "exit_price", "outcome"
    ) == [
        (100, "FULL"),
        (None, "NO_EXIT"),
        (101, "PARTIAL"),
    ]


def test_premarket_screen_excludes_volume_at_or_after_market_open(query):
    def make_symbol_bars(symbol, open_price, volume):
        previous_bar = make_bar("2026-01-05 09:25", 100, symbol=symbol, volume=1000)
        later_bars = [
            ("09:25", 103, {"volume": volume - 100}),
            ("09:30", 100, {"volume": 10**6}),
        ]
        return [previous_bar, *make_gap_day_bars(symbol, open_price, *later_bars)]

    rows = (
        make_symbol_bars("A", 102, 1201)
        + make_symbol_bars("B", 105, 2000)
        + make_symbol_bars("C", 103, 1200)
        + make_symbol_bars("D", 106, 2000)
    )
    signals = query("premarket_gap_up_signals", bronze_bars=rows)
    assert values(signals, "symbol", "volume_ratio") == [("A", 1.201), ("B", 2)]


def test_price_spike_must_deviate_from_both_adjacent_bars(query):
    bar_specs = [
        (100, {}),
        (120, {"high": 220, "low": 80}),
        (200, {"high": 999}),
        (None, {}),
    ]
    start = ny_time("2026-01-05 10:00")
    rows = [
        make_bar(start + i * FIVE_MINUTES, close, **fields)
        for i, (close, fields) in enumerate(bar_specs)
    ]
    spikes = query("price_spikes", bronze_bars=rows)
    assert values(spikes, "price_column", "price", "spike_pct") == [
        ("low_price", 80, -20)
    ]


def test_load_history_classifies_new_late_corrected_and_unchanged_bars(query):
    def make_batch(day, closes):
        return [
            make_bar(f"{jan(5)} {hour}:00", close, loaded=str(jan(day)))
            for hour, close in closes.items()
        ]

    first = make_batch(6, {10: 1, 12: None, 13: 3})
    second = make_batch(7, {10: 9, 11: 2, 12: None, 14: 4})
    history = query("bronze_load_history", bronze_bars=first + first[:1] * 2 + second)
    assert values(history, *history.columns[2:]) == [(3, 0, 0, 0, 2), (1, 1, 1, 1, 0)]


def test_report_delays_deduplicate_trades_and_use_exclusive_thresholds(query):
    time = ny_time("2026-01-05 23:59")
    delays = [(1, None), (600, None), (601, None), (-2, "X")]
    rows = [
        (trade_id, "A", time, 1.0, 1, venue, time + dt.timedelta(seconds=delay))
        for trade_id, (delay, venue) in enumerate(delays)
    ]
    report = query("trade_report_delays", trade_ticks=rows * 2)
    assert values(report, *report.columns) == [
        ("X", jan(5), 1, 0, 0, 0, 0, -2),
        ("unknown", jan(5), 3, 2, 2, 1, 0, 601),
    ]


REVISED_BARS = [
    make_bar("2026-01-05 12:00", 100, loaded="2026-01-06"),
    make_bar("2026-01-07 12:00", 110, loaded="2026-01-08"),
    # The January 6 bar arrives late; one reload nulls its close and a later one repopulates it.
    make_bar("2026-01-06 12:00", 125, loaded="2026-01-09"),
    make_bar("2026-01-06 12:00", None, open=125, loaded="2026-01-10"),
    make_bar("2026-01-02 12:00", 1, loaded="2026-01-11"),
    make_bar("2026-01-06 12:00", 110, open=125, loaded="2026-01-12"),
]


def test_scan_replay_handles_late_arriving_bars_and_null_closes(query):
    scans = query("scan_replay_by_load", bronze_bars=REVISED_BARS)
    assert values(scans, "trading_date", "gap_percentage", "signal", "days_behind") == [
        (None, None, None, None),
        (jan(7), 10, "SHORT", 1),
        (jan(7), -12, "LONG", 2),
        (jan(6), 25, "SHORT", 4),
        (jan(6), 25, "SHORT", 5),
        (jan(7), 0, "NO TRADE", 5),
    ]


def test_signal_revisions_include_only_scans_with_changed_gaps(query):
    revisions = query("signal_revisions", bronze_bars=REVISED_BARS)
    assert values(
        revisions, "load_time", "final_gap_percentage", "final_signal", "overturned"
    ) == [
        (ny_time("2026-01-08"), 0, "NO TRADE", True),
        (ny_time("2026-01-09"), 0, "NO TRADE", True),
    ]


CORPORATE_ACTIONS = [
    (1, "A", jan(10), 2.0, None, ny_time("2026-01-01")),
    (2, "A", jan(12), None, 4.0, ny_time("2026-01-01")),
    (3, "A", jan(12), None, 2.0, ny_time("2026-01-01")),
    (4, "A", jan(9), 50.0, 0.0, ny_time("2026-01-01")),
]
SPLIT_BARS = [make_bar("2026-01-09 12:00", 102), make_bar("2026-01-12 12:00", 50.5)]


def test_closes_before_split_are_adjusted(query):
    closes = query(
        "split_adjusted_closes",
        bronze_bars=SPLIT_BARS,
        corporate_actions=CORPORATE_ACTIONS,
    )
    assert values(closes, "adjusted_close", "adjusted_sma_20") == [
        (51, 51),
        (50.5, 50.75),
    ]


def test_weekend_gap_subtracts_dividend_before_split_adjustment(query):
    gaps = query(
        "adjusted_gaps", bronze_bars=SPLIT_BARS, corporate_actions=CORPORATE_ACTIONS
    )
    assert values(gaps, *gaps.columns[3:]) == [(2, 50, 1, True)]


SHORT_TRADE_BARS = make_gap_day_bars(
    "A",
    125,
    ("05:00", 130, {}),
    ("05:05", 120, {"low": 112.5}),
    ("12:00", 0, {}),
    ("16:00", 115, {}),
    ("16:05", 90, {}),
)


def test_exit_rules_at_boundaries(query):
    exits = query(
        "reversion_exits",
        bronze_bars=SHORT_TRADE_BARS + make_gap_day_bars("no later bar", 90),
    )
    assert values(
        exits, "exit_time", "exit_price", "target_hit", "return_pct", by="exit_rule"
    ) == [
        (ny_time("2026-01-06 16:00"), 115, False, 8),
        (ny_time("2026-01-06 05:05"), 112.5, True, 10),
        (ny_time("2026-01-06 05:00"), 130, False, -4),
    ]


def test_profit_and_drawdown_of_known_returns(spark):
    exits = spark.sql(
        """SELECT 'FULL' AS exit_rule, signal, make_date(2026, 1, day) AS trading_date, return_pct
        FROM VALUES ('LONG', 5, 3D), ('SHORT', 5, -2D), ('SHORT', 6, 0D), ('SHORT', 6, -2D),
            ('SHORT', 7, 8D) AS exits(signal, day, return_pct)"""
    )
    performance = compute_exit_performance(exits)
    assert values(performance, *performance.columns[2:]) == approx_rows(
        (1, 1, 3, 3, None, None, 0), (4, 0.25, 1, -1, (68 / 3) ** 0.5, 2, 3)
    )


def test_costs_use_point_in_time_quotes_and_fees(query):
    quotes = [
        (1, "A", ny_time("2025-12-01"), 99.0, 101.0),
        (2, "A", ny_time("2026-01-06 05:05"), 90.0, 110.0),
        (3, "A", ny_time("2026-01-06 05:05"), 98.0, 102.0),
        (4, "A", ny_time("2026-01-06 12:00"), 101.0, 99.0),
        (5, "B", ny_time("2026-01-06 04:00:01"), 99.0, 101.0),
    ]
    dated_fees = [(2, 9.0), (2, 0.5), (6, -1.0), (7, 9.0)]
    fees = [
        (fee_id, "A", jan(day), fee) for fee_id, (day, fee) in enumerate(dated_fees)
    ]
    bars = SHORT_TRADE_BARS + make_gap_day_bars("B", 90, ("10:00", 100, {}))
    net_performance = query(
        "net_exit_performance", bronze_bars=bars, quotes=quotes * 2, borrow_fees=fees
    )
    columns = "unpriced_count", "mean_spread_pct", "mean_borrow_pct", "mean_return_pct"
    unpriced = 1, None, None, None
    assert values(net_performance, *columns) == approx_rows(
        unpriced, (0, 3, 0.5, 4.5), unpriced, (0, 3, 0.5, 6.5), (0, 2, 0.5, -6.5)
    )


def test_effective_spreads_join_trades_to_latest_same_day_quote(query):
    def make_trade(trade_id, time, price, shares):
        return (
            trade_id,
            "A",
            ny_time(f"2026-01-06 {time}"),
            price,
            shares,
            "X",
            ny_time("2026-01-07"),
        )

    trades = [
        make_trade(1, "09:29", 1.0, 1),
        make_trade(2, "09:30", 101.0, 3),
        make_trade(3, "16:00", 97.0, 1),
    ]
    quote_specs = [
        ("05 23:59", 1, 2),
        ("06 09:30", 1, 2),
        ("06 09:30", 99, 101),
        ("06 12:00", 0, 2),
    ]
    quotes = [
        (i, "A", ny_time(f"2026-01-{time}"), bid, ask)
        for i, (time, bid, ask) in enumerate(quote_specs)
    ]
    spreads = query("effective_spreads", trade_ticks=trades * 2, quotes=quotes)
    assert values(spreads, *spreads.columns[2:], by="day_phase") == [
        ("PRE", 1, 0, 0, None, None),
        ("REGULAR", 2, 2, 1, 2, 3),
    ]


def test_missing_bar_run_can_span_weekend(query):
    calendar = [
        (jan(d), ny_time(f"{jan(d)} 09:30"), ny_time(f"{jan(d)} 16:00"))
        for d in (9, 12)
    ]
    times = (
        "2026-01-09 14:25",
        "2026-01-09 15:25",
        "2026-01-12 09:45:01",
        "2026-01-12 10:00",
    )
    bars = [make_bar(time, None) for time in times]
    runs = query("missing_bar_runs", bronze_bars=bars, trading_days=calendar)
    first_missing = ny_time("2026-01-09 15:30")
    last_missing = ny_time("2026-01-12 09:55")
    assert values(runs, *runs.columns[1:]) == [(first_missing, last_missing, 12, 2)]


def test_rules_have_inclusive_gap_bounds_and_exclusive_volume_bound(query):
    bars = (
        make_gap_day_bars("A", 102, ("10:00", 100, {}))
        + make_gap_day_bars("B", 95)
        + make_gap_day_bars("C", 400)
    )
    rules = [
        (1,),
        (2, -5.0, 2.0),
        (3, 2.0, -5.0),
        (4, None, None, True, 1.0),
        (5, 300.0, 300.0),
    ]
    scores = query("rule_screen", bronze_bars=bars, gap_rules=rules)
    assert values(scores, "matched_days", "fill_rate", "last_match") == [
        (3, 1 / 3, jan(6)),
        (2, 0.5, jan(6)),
        (0, None, None),
        (1, 1, jan(6)),
        (1, 0, jan(6)),
    ]

"""Test rolling indicators, bar gaps and gap fills on handcrafted bars."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from gapsignals.functions.clock import MARKET_ZONE
from gapsignals.functions.gaps import FILL_LABELS
from gapsignals.operators import skew, spacing
from gapsignals.operators.bar_gaps import bar_gaps
from gapsignals.operators.ema import compute_bar_ema
from gapsignals.operators.fills import compute_fill_results
from gapsignals.operators.indicators import compute_long_rolling_sums, silver_indicators
from gapsignals.operators.relative_volume import relative_volume
from gapsignals.operators.spacing import non_overlapping_gaps
from tests.compare import values
from tests.market import FIVE_MINUTES, make_bar, make_bronze_df, ny_time


def make_bar_series_df(spark, closes, start="2026-01-05 09:30", **fields):
    bars = (
        make_bar(ny_time(start) + n * FIVE_MINUTES, close, **fields)
        for n, close in enumerate(closes)
    )
    return make_bronze_df(spark, *bars)


def generate_noisy_closes(count):
    rng = random.Random(0)
    return [rng.choice([None, 0, 1e6, *[rng.uniform(1, 9)] * 30]) for _ in range(count)]


def test_short_series_uses_partial_windows(spark):
    silver = silver_indicators(make_bar_series_df(spark, [10, None, 14]))
    assert values(silver, "sma_20", "vwap_20", "daily_cumulative_vol", "ema_20") == [
        (10, 10, 100, 10),
        (10, 5, 200, None),
        (12, 8, 300, 14),
    ]


def test_cumulative_volume_resets_at_midnight_in_given_time_zone(spark):
    evening_bars = make_bar_series_df(spark, [1, 1], "2026-01-05 18:55")
    assert values(silver_indicators(evening_bars), "daily_cumulative_vol") == [100, 100]
    assert values(
        silver_indicators(evening_bars, MARKET_ZONE), "daily_cumulative_vol"
    ) == [100, 200]


def test_hybrid_vma_falls_back_to_sma_for_zero_volume(spark):
    bronze = make_bar_series_df(spark, [10, 11], volume=0)
    assert values(silver_indicators(bronze), "vwap_20") == [None, None]
    assert values(bar_gaps(bronze), "hybrid_vma_20", "gap_pct") == [
        (10, None),
        (10.5, -10),
    ]


def test_ema_is_seeded_with_first_non_null_close(spark):
    actual = values(
        compute_bar_ema(make_bar_series_df(spark, [None, 10, 11, None, 12])), "ema_20"
    )
    assert actual == pytest.approx([None, 10, 10.095238, 10.095238, 10.276643])


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("periods", [2, 20, 200])
def test_ema_matches_pandas_ewm(spark, periods):
    closes = [
        5,
        *generate_noisy_closes(40_000),
        *[None] * 3000,
        *generate_noisy_closes(40_000),
    ]
    expected = pd.Series(closes).ewm(span=periods, adjust=False, ignore_na=True).mean()
    actual = values(
        compute_bar_ema(make_bar_series_df(spark, closes), periods), f"ema_{periods}"
    )
    assert actual == pytest.approx(expected.tolist(), rel=1e-11)


@pytest.mark.parametrize("hot_from", [50, 10**6], ids=["split", "unsplit"])
def test_ema_does_not_truncate_decay_of_extreme_closes(spark, monkeypatch, hot_from):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", hot_from)
    closes = [None] * 1500 + [10, 1e50, *[10] * 2500, 1e300, *[0] * 13_000]
    expected = (
        pd.Series(closes).ewm(span=20, adjust=False, ignore_na=True).mean().tolist()
    )
    actual = values(compute_bar_ema(make_bar_series_df(spark, closes)), "ema_20")
    assert actual[:1500] == [None] * 1500
    assert actual[1500:] == pytest.approx(expected[1500:], rel=1e-9, abs=0)


def test_large_volumes_are_compared_without_precision_loss(spark):
    volumes = 5 * 10**18, 5 * 10**18, 6 * 10**18, 64 * 10**17 + 1
    bars = (
        make_bar(f"2026-01-0{5 + n} 10:00", 1, volume=volume)
        for n, volume in enumerate(volumes)
    )
    result = relative_volume(make_bronze_df(spark, *bars))
    assert values(result, "high_volume") == [False, False, False, True]


@pytest.mark.usefixtures("large_scale")
def test_long_sma_is_unaffected_by_outliers_outside_window(spark):
    closes = [1e18 if n % 700 == 0 else 0.1 * (n % 7) for n in range(3000)]
    windows = [closes[max(0, n - 49) : n + 1] for n in range(len(closes))]
    actual = values(
        compute_long_rolling_sums(make_bar_series_df(spark, closes), 50), "sma_long"
    )
    assert actual == pytest.approx(
        [sum(window) / len(window) for window in windows], rel=1e-12
    )


def test_fills_are_evaluated_exactly_one_hour_after_gap(spark):
    exits = {
        "A": ("11:00", 100),
        "B": ("11:00", 101),
        "C": ("11:00", 103),
        "D": ("11:05", 100),
    }
    rows = []
    for symbol, (exit_time, exit_price) in exits.items():
        prices = {"09:55": 100, "10:00": 102, exit_time: exit_price}
        rows += [
            make_bar(f"2026-01-05 {time}", price, symbol=symbol)
            for time, price in prices.items()
        ]
    results = compute_fill_results(bar_gaps(make_bronze_df(spark, *rows)))
    assert values(results, "pct_of_gap_filled", "result") == list(
        zip([100, 50, -50], FILL_LABELS)
    )


def test_fills_treat_repeated_dst_hour_as_distinct(spark):
    start = ny_time("2025-11-02 00:30")
    bars = (make_bar(start + dt.timedelta(hours=n), 100 + 10 * n) for n in range(-1, 3))
    assert values(
        compute_fill_results(bar_gaps(make_bronze_df(spark, *bars))), "exit_price"
    ) == [110, 120]


def test_overlapping_gaps_are_skipped_across_midnight(spark, monkeypatch):
    monkeypatch.setattr(spacing, "BLOCK_GAPS", 111)
    selected_gaps = non_overlapping_gaps(
        bar_gaps(make_bar_series_df(spark, [10, 11] * 500, "2026-01-05 18:20"))
    )
    entry_times = [
        ny_time("2026-01-05 18:25") + dt.timedelta(hours=n) for n in range(84)
    ]
    assert values(selected_gaps, "bar_time", "skipped_gaps") == list(
        zip(entry_times, [11] * 83 + [2])
    )

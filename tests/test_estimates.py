"""Test that approximate results match exact results within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gapsignals.operators.trades import PRICE_BAND_QUANTILES, compute_price_bands
from gapsignals.plans import indicators, intraday
from tests.compare import get_expected_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_indexed_pandas(df, *index_cols):
    return df.toArrow().to_pandas().set_index(list(index_cols)).sort_index()


def assert_quantile(estimate, sample, quantile, rank_error, weights=None):
    sample = np.asarray(sample)
    assert sample.min() <= estimate <= sample.max()
    assert np.average(sample < estimate, weights=weights) <= quantile + rank_error
    assert np.average(sample <= estimate, weights=weights) >= quantile - rank_error


def test_gap_quantiles(spark, data_dir):
    bars = (
        get_expected_rows("bar_steps", data_dir)
        .to_pandas()
        .query("open_price > 0 and previous > 0")
    )
    abs_gap_pct = ((bars.open_price - bars.previous) / bars.previous * 100).abs()
    gaps_by_hour = abs_gap_pct.groupby(bars.ny_time.dt.hour)
    estimates = to_indexed_pandas(
        intraday.approx_gap_quantiles(spark, data_dir), "ny_hour"
    )
    assert estimates.gap_count.to_dict() == gaps_by_hour.size().to_dict()
    for hour, sample in gaps_by_hour:
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_quantile(estimates.loc[hour, name], sample, quantile, 0.002)


def test_price_bands(spark, data_dir):
    grouped_trades = (
        get_expected_rows("trades", data_dir)
        .to_pandas()
        .groupby(["symbol", "trading_date"])
    )
    bands = to_indexed_pandas(
        indicators.approx_price_bands(spark, data_dir), "symbol", "trading_date"
    )
    assert bands.volume.to_dict() == grouped_trades.shares.sum().to_dict()
    for key, trades in grouped_trades:
        for name, quantile in PRICE_BAND_QUANTILES.items():
            assert_quantile(
                bands.loc[key, name], trades.price, quantile, 0.005, trades.shares
            )


def test_price_bands_with_high_cardinality_prices(spark):
    ticks = spark.range(100_000).selectExpr(
        "id AS trade_id",
        "'A' AS symbol",
        "timestamp_micros(id) AS trade_time",
        "exp(randn(1)) AS price",
        "bigint(1 + exp(2 * randn(2))) AS shares",
    )
    trades = ticks.toArrow().to_pandas()
    bands = compute_price_bands(ticks).first()
    for name, quantile in PRICE_BAND_QUANTILES.items():
        assert_quantile(bands[name], trades.price, quantile, 0.005, trades.shares)


def test_market_breadth(spark, data_dir):
    gaps = (
        get_expected_rows("bar_gaps", data_dir).to_pandas().astype({"gap_pct": float})
    )
    gaps = gaps[gaps.gap_pct.abs() > 1]
    direction = np.where(gaps.gap_pct < 0, "UP", "DOWN")

    def compute_exact_counts(period):
        period_starts = gaps.ny_time.dt.to_period(period).dt.start_time.dt.date
        return gaps.groupby([period_starts, direction]).symbol.agg(["size", "nunique"])

    expected = pd.concat(
        {kind: compute_exact_counts(kind[0]) for kind in ("DAY", "MONTH", "WEEK")}
    )
    breadth = intraday.approx_gapping_symbols(spark, data_dir)
    breadth = to_indexed_pandas(breadth, "period_kind", "period_start", "direction")
    assert breadth.gap_bars.to_dict() == expected["size"].to_dict()
    assert breadth.symbol_count.to_dict() == pytest.approx(
        expected["nunique"].to_dict(), rel=0.05
    )

"""Tests that each persistent view shuffles non-skewed symbols once and distributes hot symbols."""

from __future__ import annotations

import datetime as dt

import pytest

from gapsignals.jobs.gap_views import count_daily_gaps, publish_gap_views
from gapsignals.operators import skew
from gapsignals.sources.schemas import BRONZE
from gapsignals.sources.table import TableStore
from tests.compare import values
from tests.market import make_bar, make_bronze_df, ny_time
from tests.test_merge_cost import count_shuffled_rows

START = ny_time("2026-01-05 18:59:58")
HOUR = dt.timedelta(hours=1)


def make_bar_series(symbol, count, step=HOUR):
    times = (START + n * step for n in range(count))
    return [
        make_bar(time, 20 + n * n % 7, symbol=symbol, volume=n % 5)
        for n, time in enumerate(times)
    ]


def publish_test_views(spark, path, rows):
    bronze = TableStore(spark, str(path)).table(BRONZE)
    bronze.replace(make_bronze_df(spark, *rows))
    publish_gap_views(bronze, "cost_views")


def count_bars_and_shuffled_rows(spark, job_group):
    spark.sparkContext.setJobGroup(job_group, "count")
    try:
        daily_counts = count_daily_gaps(spark, "cost_views").collect()
    finally:
        spark._jsc.clearJobGroup()
    return sum(row.bar_count for row in daily_counts), count_shuffled_rows(
        spark, job_group
    )


def test_each_view_shuffles_non_skewed_symbols_once(spark, tmp_path):
    rows = [row for symbol in "ABC" for row in make_bar_series(symbol, 500, HOUR / 12)]
    publish_test_views(spark, tmp_path, rows)
    bar_count, shuffled_row_count = count_bars_and_shuffled_rows(spark, str(tmp_path))
    assert bar_count == len(rows)
    assert shuffled_row_count < 2.1 * len(rows)


def test_hot_bars_are_deduplicated_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
    publish_test_views(
        spark,
        tmp_path,
        make_bar_series("A", 1) * 2000
        + make_bar_series(None, 1) * 2000
        + make_bar_series("B", 3),
    )
    bar_count, shuffled_row_count = count_bars_and_shuffled_rows(spark, str(tmp_path))
    assert bar_count == 5
    assert shuffled_row_count < 1000


@pytest.mark.parametrize("min_hot_rows", [0, 50])
def test_null_symbol_or_time_is_grouped_as_one_key(
    spark, tmp_path, monkeypatch, min_hot_rows
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", min_hot_rows)
    versions = (
        (None, 1.0, None),
        (None, 2.0, START),
        (START, 3.0, START),
        (START, 4.0, None),
    )
    rows = [
        (s, bar_time, *[price] * 4, 1, load_time)
        for s in (None, "A")
        for bar_time, price, load_time in versions
    ]
    publish_test_views(spark, tmp_path, rows * 2)
    gaps_df = spark.table("cost_views.bar_gaps")
    assert values(
        gaps_df, "symbol", "bar_time", "close_price", "prev_candle_close"
    ) == [
        (None, None, 2, None),
        (None, START, 3, 2),
        ("A", None, 2, None),
        ("A", START, 3, 2),
    ]

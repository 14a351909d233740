"""Tests that larger inputs increase the task count, but not task size or shuffle count."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gapsignals.operators import skew
from gapsignals.operators.series import Series
from gapsignals.operators.trades import build_trade_series
from gapsignals.plans.registry import QUERIES
from gapsignals.sources.inputs import read_input
from gapsignals.sources.schemas import TICKS
from tests.compare import assert_same_rows, get_expected_rows, values
from tests.market import make_bar, ny_time, write_tables
from tests.test_scaling import get_executed_plan, find_shuffle_exchanges

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)


@pytest.fixture(scope="module")
def many_symbols(tmp_path_factory):
    """Write enough bars for 40 tasks (5x the session's shuffle partitions), with no hot symbols."""
    times = [
        ny_time("2026-01-05 10:00") + dt.timedelta(n // 4, minutes=25 * n)
        for n in range(8)
    ]
    bars = [
        make_bar(time, 10 + (n + s) % 3, symbol=f"S{s}", volume=n * s)
        for s in range(1000)
        for n, time in enumerate(times)
    ]
    return write_tables(tmp_path_factory.mktemp("many"), bronze_bars=bars)


def assert_correct_and_balanced(spark, query_name, data_dir):
    df = QUERIES[query_name](spark, data_dir)
    assert_same_rows(df, get_expected_rows(query_name, data_dir))
    task_sizes = values(
        df.groupBy(F.spark_partition_id().alias("task")).count(), "count"
    )
    assert max(task_sizes) < sum(task_sizes) / 16


def test_rollup_task_count_scales_with_input(spark, many_symbols):
    assert_correct_and_balanced(spark, "bar_rollups", many_symbols)


def test_long_window_task_count_scales_with_input(spark, many_symbols):
    assert_correct_and_balanced(spark, "rolling_long", many_symbols)


def test_relative_volume_uses_one_shuffle_regardless_of_day_count(
    spark, many_symbols, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    plan = get_executed_plan(QUERIES["relative_volume"](spark, many_symbols), capsys)
    assert find_shuffle_exchanges(plan) == ["hashpartitioning(symbol, 40)"]
    assert_correct_and_balanced(spark, "relative_volume", many_symbols)


def test_series_exceeding_task_size_is_split_regardless_of_input_share(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
    times = (ny_time("2026-03-02 10:00") + dt.timedelta(seconds=n) for n in range(8000))
    trades = [
        (n, f"S{n % 999}" if n % 10 else "BUSY", time, 10.0 + n % 7, 1, "X", time)
        for n, time in enumerate(times)
    ]
    data_dir = write_tables(tmp_path, trade_ticks=trades)
    assert_correct_and_balanced(spark, "tick_ema", data_dir)
    segments = build_trade_series(read_input(spark, data_dir, TICKS)).segments()
    assert (
        max(values(segments.rows.groupBy("symbol", "_segment").count(), "count"))
        <= TASK_ROWS
    )


def test_gaps_and_nearest_exits_share_one_balanced_shuffle(spark, many_symbols, capsys):
    plan = get_executed_plan(
        QUERIES["gap_fill_nearest_exit"](spark, many_symbols), capsys
    )
    assert find_shuffle_exchanges(plan) == ["hashpartitioning(symbol, 40)"]
    assert_correct_and_balanced(spark, "gap_fill_nearest_exit", many_symbols)


def test_task_size_is_bounded_for_hot_symbol_bars_and_exits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
    times = [
        ny_time("2026-01-05 10:00") + dt.timedelta(minutes=5 * n) for n in range(6000)
    ]
    bars = [
        make_bar(time, 10 + n // 4 % 3 if n % 50 else None)
        for n, time in enumerate(times)
    ]
    bars += [make_bar(time, 9, loaded="2026-06-02") for time in times[::40]] * 2
    bars += [
        make_bar(time, 10 + n % 2, symbol="THIN") for n, time in enumerate(times[::200])
    ]
    data_dir = write_tables(tmp_path, bronze_bars=bars)
    original_segments = Series.segments
    max_task_sizes = []

    def segments_spy(series, *args, **kwargs):
        segments = original_segments(series, *args, **kwargs)
        sizes_df = segments.hot_rows.groupBy(
            F.spark_partition_id().alias("task")
        ).count()
        max_task_sizes.append(max(values(sizes_df, "count")))
        return segments

    monkeypatch.setattr(Series, "segments", segments_spy)
    query_name = "gap_fill_nearest_exit"
    assert_same_rows(
        QUERIES[query_name](spark, data_dir), get_expected_rows(query_name, data_dir)
    )
    assert max(max_task_sizes) < 2 * TASK_ROWS


def collect_with_max_shuffle_read(df, job_group):
    """Return `df` as an Arrow table and the maximum number of shuffle records read by any task."""
    spark = df.sparkSession
    spark.sparkContext.setJobGroup(job_group, "task sizes")
    try:
        arrow_table = df.toArrow()
    finally:
        spark._jsc.clearJobGroup()
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_tasks = [
        context.statusStore().taskList(s, 0, 1000) for job in jobs for s in job.stageIds
    ]
    task_metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in stage_tasks
        for n in range(tasks.size())
    )
    return arrow_table, max(
        metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
    )


@pytest.mark.parametrize("version", [[], ["load"]], ids=["copies", "versions"])
def test_deduplication_bounds_task_size_for_long_series_and_duplicate_keys(
    spark, monkeypatch, version
):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 50)
    input_df = spark.range(0, 8000, numPartitions=40).selectExpr(
        "'HOT' AS symbol",
        "IF(id % 4 = 0, NULL, id) AS time",
        f"{'id' if version else 0} AS load",
    )
    deduplicated_df = Series(input_df, ["time"], version).unique()
    actual, max_shuffle_read = collect_with_max_shuffle_read(
        deduplicated_df, f"unique by {version}"
    )
    assert_same_rows(
        actual, input_df.groupBy("symbol", "time").agg(F.max("load").alias("load"))
    )
    assert max_shuffle_read < 3 * TASK_ROWS

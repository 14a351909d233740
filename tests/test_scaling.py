"""Tests that splitting hot keys preserves results and that plans avoid unnecessary shuffles."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gapsignals.operators import cuts, spacing
from gapsignals.operators.bar_gaps import bar_gaps
from gapsignals.operators.indicators import silver_indicators
from gapsignals.operators.ranking import add_global_row_number, summarize_with_median
from gapsignals.operators.series import Series
from gapsignals.operators.skew import HotSymbols, find_hot_symbols, lookup_join
from gapsignals.plans.layers import read_bronze, read_gap_sizes, read_gold
from gapsignals.plans.registry import QUERIES
from tests.compare import assert_same_rows, get_expected_rows, values
from tests.market import make_bar, ny_time, write_tables

ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are HOT and another third duplicate a single row."""
    return spark.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'HOT' WHEN 1 THEN 'COPIED' ELSE string(id % 301) END AS symbol",
        "IF(id % 3 = 1, 0, id * id) AS time",
        "IF(time % 11 = 5, NULL, pmod(xxhash64(time), 100)) AS size",
    )


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def find_shuffle_exchanges(plan):
    return re.findall(r"- Exchange (\w+\(.*?\))", re.sub(r"#\d+L?", "", plan))


@pytest.mark.usefixtures("large_scale")
class TestHotKeys:
    def test_only_symbols_above_skew_threshold_are_hot(self, skewed):
        assert set(find_hot_symbols(skewed).row_counts) == {"HOT", "COPIED"}
        assert set(find_hot_symbols(skewed.replace("HOT", None)).row_counts) == {
            "COPIED"
        }

    def test_segment_size_and_overlap_are_bounded(self, skewed):
        segmented_df = Series(skewed, ["time"], version=[]).segments(lookback=19).rows
        segment_sizes = values(
            segmented_df.groupBy("symbol", "_segment").count(), "count"
        )
        assert max(segment_sizes) < ROWS / 16
        assert sum(segment_sizes) < 1.1 * skewed.distinct().count()

    @pytest.mark.parametrize(
        ("lookback", "fair_share"), [(19, 7500), (1559, 7500), (700, 600)]
    )
    def test_segment_overlap_contains_exactly_the_lookback_rows(
        self, skewed, monkeypatch, lookback, fair_share
    ):
        monkeypatch.setattr(cuts, "ROWS_PER_BORROWED_ROW", 0)
        hot_symbols = HotSymbols({"HOT": ROWS // 3}, fair_share)
        segmented_df = (
            Series(skewed, ["time"], version=[], hot=hot_symbols)
            .segments(lookback)
            .rows
        )
        numbered_df = segmented_df.filter("symbol = 'HOT'").withColumn(
            "n", F.expr("bigint(sqrt(time) / 3)")
        )
        overlaps_df = numbered_df.groupBy("_segment").agg(
            F.expr("min(IF(_home = _segment, n, NULL)) AS start"),
            F.expr(
                "sort_array(collect_list(IF(_home < _segment, n, NULL))) AS borrowed"
            ),
        )
        overlaps = values(overlaps_df.dropna(), "start", "borrowed")
        assert len(overlaps) > 5
        assert all(
            indices == list(range(max(0, start - lookback), start))
            for start, indices in overlaps
        )

    @pytest.mark.parametrize(
        "name", ["relative_volume", "gap_fill_nearest_exit", "non_overlapping_gaps"]
    )
    def test_day_with_many_distinct_timestamps_is_split(
        self, spark, tmp_path, monkeypatch, name
    ):
        start = ny_time("2026-01-06 10:00")
        step = dt.timedelta(seconds=4.7)
        dense_bars = [
            make_bar(start + n * step, 10 + n % 3, volume=n) for n in range(1800)
        ]
        sparse_bars = [
            make_bar(start + dt.timedelta(hours=n / 2 + 0.1), 10 + n % 2)
            for n in range(-60, 60)
        ]
        data_dir = write_tables(tmp_path, bronze_bars=dense_bars + sparse_bars)
        original_segments = Series.segments
        max_segment_sizes = []

        def segments_spy(series, *args, **kwargs):
            segments = original_segments(series, *args, **kwargs)
            sizes_df = segments.rows.groupBy("symbol", "_segment").count()
            max_segment_sizes.append(max(values(sizes_df, "count")))
            return segments

        monkeypatch.setattr(Series, "segments", segments_spy)
        monkeypatch.setattr(spacing, "BLOCK_GAPS", 50)
        assert_same_rows(
            QUERIES[name](spark, data_dir), get_expected_rows(name, data_dir)
        )
        assert max(max_segment_sizes) < len(dense_bars) / 4

    def test_segmented_windows_match_unsegmented_windows(self, skewed):
        era = F.expr("time div 1000000000")
        segments = Series(skewed, ["time"], version=[]).segments(
            19, period={"era": era}
        )
        windowed_segments = segments.with_columns(
            recent=F.sum("size").over(segments.trailing(20))
        )
        symbol_window = Window.partitionBy("symbol").orderBy("time")
        expected_df = skewed.distinct().withColumns(
            {
                "era": era,
                "recent": F.sum("size").over(symbol_window.rowsBetween(-19, 0)),
                "total": F.sum("size").over(symbol_window.partitionBy("symbol", era)),
            }
        )
        actual_df = windowed_segments.with_running_sums(total=F.col("size")).result()
        assert_same_rows(actual_df.select(*expected_df.columns), expected_df)

    @pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
    def test_large_lookup_join_matches_regular_join(self, skewed, how):
        df = skewed.replace("5", None)
        lookup_df = (
            skewed.filter("symbol <> 'COPIED' AND symbol > '2'")
            .groupBy("symbol")
            .count()
        )
        joined_df = lookup_join(df, lookup_df, ["symbol"], how)
        assert_same_rows(joined_df, df.join(lookup_df, "symbol", how))


def test_daily_join_distributes_hot_key_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    bars_df = session.range(ROWS).selectExpr(
        "IF(id % 3 = 0, 'HOT', string(id % 301)) AS symbol",
        "DATE'2026-01-05' AS trading_date",
        "timestamp_micros(id) AS bar_time",
    )
    daily_df = (
        bars_df.filter("symbol <> '7'")
        .groupBy("symbol", "trading_date")
        .count()
        .hint("merge")
    )
    joined_df = HotSymbols({"HOT": ROWS // 3}, ROWS // 64).join_days(
        bars_df, daily_df, "left"
    )
    assert_same_rows(
        joined_df, bars_df.join(daily_df, ["symbol", "trading_date"], "left")
    )
    task_sizes_df = joined_df.groupBy(F.spark_partition_id().alias("task")).count()
    assert max(values(task_sizes_df, "count")) < ROWS / 4


def test_summarize_with_median_matches_exact_median(skewed):
    medians_df = summarize_with_median(skewed, ["symbol"], "time").select(
        "symbol", "median"
    )
    assert_same_rows(
        medians_df, skewed.groupBy("symbol").agg(F.median("time").alias("median"))
    )


def test_global_row_numbers_are_consecutive(spark):
    numbered_df = add_global_row_number(spark.range(500_000), [F.desc("id")], "line")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter("line + id = 500000").count() == 500_000


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "name", ["tick_rolling_indicators", "gap_candidates", "latest_bar"]
)
def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, odd_dir, name
):
    df = QUERIES[name](spark, odd_dir)
    expected = df.toArrow()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(df, expected)


def test_silver_uses_one_shuffle_and_one_sort(spark, sample_dir, capsys):
    plan = get_executed_plan(silver_indicators(read_bronze(spark, sample_dir)), capsys)
    assert find_shuffle_exchanges(plan) == ["hashpartitioning(symbol, 8)"]
    assert plan.count(" Sort [") == 1


def test_fill_results_use_one_shuffle(spark, sample_dir, capsys):
    plan = get_executed_plan(QUERIES["gap_fill_results"](spark, sample_dir), capsys)
    assert find_shuffle_exchanges(plan) == ["hashpartitioning(symbol, 8)"]


def test_building_plan_triggers_no_jobs_when_hot_symbols_are_provided(
    spark, sample_dir
):
    bronze_df = read_bronze(spark, sample_dir)
    scheduler = spark._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    bar_gaps(bronze_df, HotSymbols())
    silver_indicators(bronze_df, hot=HotSymbols({"A": 10**9}))
    assert scheduler.numTotalJobs() == jobs_before


def test_gold_uses_one_shuffle(spark, sample_dir, capsys):
    assert (
        len(
            find_shuffle_exchanges(
                get_executed_plan(read_gold(spark, sample_dir), capsys)
            )
        )
        == 1
    )


def test_gap_sizes_partially_aggregate_bars_before_shuffle(spark, sample_dir, capsys):
    plan = get_executed_plan(read_gap_sizes(spark, sample_dir), capsys)
    first_stage = plan.rpartition("Exchange")[2]
    assert "partial_min_by" in first_stage
    assert "volume" not in first_stage


def test_hot_trades_reuse_exchange_for_window_frames_and_running_sums(
    spark, odd_dir, capsys, large_scale
):
    plan = get_executed_plan(QUERIES["tick_rolling_indicators"](spark, odd_dir), capsys)
    assert re.search(r"ReusedExchange .* hashpartitioning\(", plan)


def test_relative_volume_deduplicates_bars_once(spark, sample_dir, capsys):
    plan = get_executed_plan(QUERIES["relative_volume"](spark, sample_dir), capsys)
    assert plan.count("Window [lead(bar_time") == 1


@pytest.mark.parametrize("name", ["rolling_20_days", "gap_time_to_fill"])
def test_exchange_is_reused_when_bars_are_read_twice(spark, sample_dir, capsys, name):
    assert "ReusedExchange" in get_executed_plan(
        QUERIES[name](spark, sample_dir), capsys
    )

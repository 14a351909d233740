"""Tests that a refresh reuses loaded data instead of rescanning the same files at each step."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from gapsignals.jobs.layers import IncrementalSilver, merge_feed
from gapsignals.operators.day_index import build_day_index
from gapsignals.sources import footprint
from gapsignals.sources import table as storage
from gapsignals.sources.schemas import BRONZE, DATED_BRONZE, FEED
from gapsignals.sources.table import TableStore
from tests.compare import assert_same_rows, get_expected_rows, values
from tests.market import (
    FIVE_MINUTES,
    make_bar,
    make_bronze_df,
    make_df,
    ny_time,
    write_tables,
)

START = ny_time("2026-01-05 04:00")
STORED = [
    make_bar(START + n * FIVE_MINUTES, n, symbol=f"S{s}")
    for s in range(20)
    for n in range(100)
]


@pytest.fixture
def folder(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/tables")


def count_rows_read(spark, action):
    """Run `action` and return the number of rows it reads from files."""
    job_group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(job_group, "refresh")
    try:
        action()
    finally:
        spark._jsc.clearJobGroup()
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    executed_stage_ids = [
        stage.stageId for stage in stages if stage and stage.numCompletedTasks
    ]
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def test_refresh_scans_once_to_prepare_and_once_to_write(spark, folder):
    bronze_df = folder.table(BRONZE).replace(make_bronze_df(spark, *STORED))
    silver_job = IncrementalSilver.stored_in(folder)
    correction_df = make_bronze_df(spark, make_bar(START, 7, symbol="S0"))
    rows_read = [
        count_rows_read(spark, lambda: silver_job.refresh(df))
        for df in (bronze_df, correction_df)
    ]
    assert [count // len(STORED) for count in rows_read] == [2, 2]


@pytest.mark.parametrize("broadcast_bytes", [0, footprint.MAX_BROADCAST_BYTES])
def test_edge_case_batches_keep_silver_and_index_consistent(
    spark, folder, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(footprint, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 1000)
    # The correction affects window frames partway into the next day; later bars must be preserved.
    next_day_bars = [
        make_bar(ny_time("2026-01-06 04:00") + n * FIVE_MINUTES, n, symbol="S0")
        for n in range(30)
    ]
    changes = [
        make_bar(
            START + 95 * FIVE_MINUTES,
            None,
            symbol="S0",
            volume=None,
            loaded="2026-07-01",
        ),
        make_bar("2026-01-02 10:00", 1, symbol="S1"),
        make_bar("2026-01-06 10:00", 2, symbol="NEW"),
    ]
    silver_job = IncrementalSilver.stored_in(folder)
    silver_job.refresh(
        make_bronze_df(
            spark, *STORED, *next_day_bars * 2, make_bar(START, 3, symbol=None)
        )
    )
    silver_job.refresh(
        make_bronze_df(spark, *[*changes, make_bar(START, 4, symbol=None)] * 2)
    )
    assert silver_job.refresh(make_bronze_df(spark)).isEmpty()

    silver_df = silver_job.silver.read()
    assert values(silver_df.filter("symbol IS NULL"), "close_price") == [4]
    non_null_symbol_df = silver_df.filter("symbol IS NOT NULL")
    data_dir = write_tables(tmp_path, bronze_bars=STORED + next_day_bars + changes)
    assert_same_rows(
        non_null_symbol_df, get_expected_rows("silver_indicators", data_dir)
    )
    index_df = silver_job.silver.index.read().selectExpr(
        "symbol", "explode(days) AS (day, slots)"
    )
    assert_same_rows(
        index_df, build_day_index(non_null_symbol_df).select(index_df.columns)
    )


def make_feed_df(spark, *bars):
    return make_df(spark, FEED, [(row_id, *row) for row_id, row in enumerate(bars)])


def test_merge_feed_scans_feed_and_bronze_twice_each(spark, folder):
    bronze = folder.table(DATED_BRONZE)
    bronze.replace(make_bronze_df(spark, *STORED))
    feed_df = folder.table(FEED).replace(
        make_feed_df(spark, *STORED, make_bar(START, 7, symbol="S0"))
    )
    assert (
        count_rows_read(spark, lambda: merge_feed(feed_df, bronze)) // len(STORED) == 4
    )


def test_edge_case_feed_replaces_only_changed_bars(spark, folder):
    corrected_bars = [make_bar(START, 1, loaded="2026-05-01"), make_bar(START, 2)]
    unchanged_bars = [make_bar("2026-01-05 18:55", 3), make_bar("2026-01-05 19:00", 4)]
    base_df = make_bronze_df(
        spark, *[*corrected_bars, *unchanged_bars, make_bar(START, 5, symbol=None)] * 2
    )
    bronze = folder.table(DATED_BRONZE, base_df)
    edge_case_bars = (
        make_bar(START, 6),
        make_bar(START, 7, symbol=None),
        make_bar(None, 8),
        *unchanged_bars,
    )
    merge_feed(make_feed_df(spark, *edge_case_bars * 2), bronze)
    merge_feed(make_feed_df(spark), bronze)
    assert Counter(values(bronze.read(), "close_price")) == {
        3: 2,
        4: 2,
        5: 2,
        6: 1,
        7: 1,
    }

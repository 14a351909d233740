"""Tests that a batch's read and rewrite cost scales with its changes, not with history length."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from gapsignals.jobs.bronze import load_feed
from gapsignals.jobs.layers import IncrementalGold, IncrementalSilver, merge_feed
from gapsignals.sources.schemas import BRONZE, FEED, TICKS
from gapsignals.sources.table import Table, TableStore
from gapsignals.streaming.trades import GapAlerts, SessionBoard
from tests.market import make_bar, make_bronze_df, make_df, ny_time

TODAY = ny_time("2026-03-02 12:00")


def days_ago(days):
    return TODAY - dt.timedelta(days)


def make_trades_df(spark, *days):
    return make_df(
        spark,
        TICKS,
        [(day, "A", days_ago(day), 99.0, 1, "X", days_ago(day)) for day in days],
    )


@contextmanager
def counting_stored_rows():
    """Yield a counter of the total rows in all scanned files, keyed by table path."""
    original_scan, row_counts = Table._scan, Counter()

    def scan_spy(table, folders):
        folders = list(folders)
        files = (
            file
            for name in folders
            for file in Path(table.path, name).rglob("*.parquet")
        )
        num_rows = sum(pq.read_metadata(file).num_rows for file in files)
        row_counts[Path(table.path)] += num_rows
        return original_scan(table, folders)

    with mock.patch.object(Table, "_scan", scan_spy):
        yield row_counts


def next_batch_after(spark, path, days):
    """Seed `days` of history and return a callable that adds today's bar and corrects the oldest."""
    store = TableStore(spark, str(path))
    silver = IncrementalSilver.stored_in(store)
    gold = IncrementalGold.stored_in(store)
    streaming_jobs = SessionBoard.stored_in(store), GapAlerts.stored_in(store)
    day_offsets = range(days, 0, -1)
    silver.rebuild(
        gold.bronze.replace(
            make_bronze_df(spark, *(make_bar(days_ago(n), 10) for n in day_offsets))
        )
    )
    gold.rebuild()
    for job in streaming_jobs:
        job.advance(make_trades_df(spark, *day_offsets), "history")

    def run_batch():
        feed_df = make_df(
            spark, FEED, [(1, *make_bar(TODAY, 11)), (2, *make_bar(days_ago(days), 12))]
        )
        merge_feed(feed_df, gold.bronze, silver, gold)
        for job in streaming_jobs:
            job.advance(make_trades_df(spark, 0), "today")

    return run_batch


@pytest.fixture(scope="module")
def costs(spark, tmp_path_factory):
    """Return (rows read per table, silver partitions rewritten) for a short and a long history."""
    paths = [tmp_path_factory.mktemp("tables") for _ in range(2)]
    with ThreadPoolExecutor() as pool:
        batches = list(pool.map(next_batch_after, [spark] * 2, paths, [44, 64]))
        with counting_stored_rows() as row_counts:
            list(pool.map(lambda run_batch: run_batch(), batches))
    return [
        (
            {
                table_path.name: count
                for table_path, count in row_counts.items()
                if table_path.parent == path
            },
            len(list(path.glob("silver_bars/_done/*/old/day=*"))),
        )
        for path in paths
    ]


def test_rows_read_do_not_grow_with_history_length(costs):
    (short_history_reads, _), (long_history_reads, _) = costs
    assert short_history_reads == long_history_reads
    assert short_history_reads["silver_bars"] > 0


def test_correction_rewrites_only_partitions_within_window_frame(costs):
    assert [num_rewritten for _, num_rewritten in costs] == [20, 20]


def test_load_reuses_previous_watermarks_unless_bronze_changed(spark, tmp_path):
    bronze = TableStore(spark, str(tmp_path)).table(BRONZE)

    def load_days(*days):
        rows = [(day, *make_bar(days_ago(day), 1)[:-1], TODAY) for day in days]
        return load_feed(make_df(spark, FEED, rows), bronze)

    load_days(9, 8, 7, 6)
    with counting_stored_rows() as row_counts:
        assert load_days(6, 5).count() == 1
    assert row_counts[Path(bronze.path)] == 1
    bronze.merge(make_bronze_df(spark, make_bar(days_ago(3), 1)))
    assert load_days(4, 3, 2).count() == 1

"""Test batch job output, including failure recovery and reruns."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError

from gapsignals.jobs import bronze as loads
from gapsignals.jobs import maintenance
from gapsignals.jobs.daily_run import DailyRun, StageError
from gapsignals.jobs.layers import IncrementalGold, IncrementalSilver, merge_feed
from gapsignals.plans.layers import read_bars, read_bronze
from gapsignals.sources import schemas
from gapsignals.sources.inputs import read_input
from gapsignals.sources.schemas import BRONZE, FEED, GOLD, SILVER
from gapsignals.sources.table import TableStore
from tests.compare import assert_same_rows, get_expected_rows, values
from tests.faults import InjectedFailure, crashing
from tests.market import make_bar, make_bronze_df, make_df, ny_time


@pytest.fixture
def folder(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def feed(spark, odd_dir):
    return read_input(spark, odd_dir, FEED)


@pytest.fixture
def bronze(spark, folder, odd_dir):
    return folder.table(BRONZE, base=read_bronze(spark, odd_dir))


def make_feed_df(spark, *bars):
    return make_df(spark, FEED, [(row_id, *row) for row_id, row in enumerate(bars)])


def test_load_feed_is_idempotent(feed, bronze, tmp_path):
    assert not loads.load_feed(feed, bronze).isEmpty()
    written_paths = set(tmp_path.rglob("*"))
    assert loads.load_feed(feed, bronze).isEmpty()
    assert set(tmp_path.rglob("*")) == written_paths


def test_corrupt_table_is_not_treated_as_empty(feed, folder, tmp_path):
    loads.load_feed(feed, folder.table(BRONZE))
    # Simulate corrupt Parquet files.
    for file in tmp_path.rglob("*.parquet"):
        file.write_text("not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        loads.load_feed(feed, folder.table(BRONZE))


def test_upsert_updates_load_time_only_for_changed_rows(spark, folder):
    unchanged_bar, outdated_bar = (
        make_bar(f"2026-01-0{day}", 1, loaded="2026-01-07") for day in (5, 6)
    )
    bronze = folder.table(
        schemas.DATED_BRONZE, base=make_bronze_df(spark, unchanged_bar, outdated_bar)
    )
    feed = make_feed_df(
        spark, unchanged_bar, make_bar("2026-01-06", None), make_bar("2026-01-07", 3)
    )
    with crashing(BRONZE.name), pytest.raises(InjectedFailure):
        loads.upsert_feed(feed, bronze)
    loads.upsert_feed(feed, bronze)
    assert loads.upsert_feed(feed, bronze).isEmpty()
    rows = values(bronze.read(), "close_price", "load_time")
    assert [
        (close, load_time != ny_time("2026-01-07")) for close, load_time in rows
    ] == [
        (1, False),
        (None, True),
        (3, True),
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_pending_fetches_load_exactly_once_after_failure(
    odd_dir, feed, folder, bronze, after_commit
):
    log = folder.table(schemas.LOAD_LOG)
    initial_count = bronze.read().count()
    with crashing(BRONZE.name, after_commit=after_commit), pytest.raises(
        InjectedFailure
    ):
        loads.load_pending_fetches(feed, bronze, log)
    assert_same_rows(
        loads.load_pending_fetches(feed, bronze, log),
        get_expected_rows("catch_up_replay", odd_dir),
    )
    assert bronze.read().count() == initial_count + sum(
        values(log.read(), "appended_bars")
    )


def test_age_limit_applies_only_until_first_bar_is_loaded(spark, folder):
    feed = make_feed_df(
        spark,
        make_bar("2026-01-23 10:00", 1, loaded="2026-03-23 04:00"),
        make_bar("2026-01-23 10:05", 2, loaded="2026-03-26 04:00"),
        make_bar("2026-01-23 10:05", 3, loaded="2026-03-27 04:00"),
    )
    log = loads.load_pending_fetches(
        feed, folder.table(BRONZE), folder.table(schemas.LOAD_LOG)
    )
    first_ts = ny_time("2026-01-23 10:00")
    second_ts = ny_time("2026-01-23 10:05")
    assert values(log, "appended_bars", "mark_after") == [
        (1, first_ts),
        (1, second_ts),
        (0, second_ts),
    ]
    assert values(folder.table(BRONZE).read(), "close_price") == [1, 2]


def test_malformed_lines_are_quarantined_with_file_id_and_line_number(spark, folder):
    # Synthetic vendor file with a malformed line.
    text = (
        "Datetime,Close\n\n2026-01-05 09:30:00-05:00,1\n2026-01-05 09:35:00-05:00,n/a"
    )
    files = make_df(spark, schemas.FEED_FILES, [(7, "A", ny_time("2026-01-06"), text)])
    quarantine = folder.table(schemas.QUARANTINED_LINES)
    assert values(
        loads.load_files(files, folder.table(BRONZE), quarantine), "close_price"
    ) == [1]
    assert quarantine.read().collect() == [(7, 4, "2026-01-05 09:35:00-05:00,n/a")]


def test_validation_routes_each_bar_to_exactly_one_table(spark, odd_dir, folder):
    clean = folder.table(BRONZE)
    quarantine = folder.table(schemas.QUARANTINED_BARS)
    maintenance.validate_bars(read_bronze(spark, odd_dir), clean, quarantine)
    all_bars = clean.read().union(quarantine.read().drop("broken_rules"))
    assert_same_rows(all_bars, read_bars(spark, odd_dir))


class TestDailyRun:
    @pytest.fixture
    def run(self, folder, bronze):
        tables = bronze, folder.table(SILVER), folder.table(GOLD)
        return DailyRun("2025-11-26", *tables, retry_delay_seconds=0)

    def test_failed_stage_is_retried_once(self, odd_dir, feed, run):
        with crashing(BRONZE.name, after_commit=True, times=1):
            assert_same_rows(
                run.run(feed), get_expected_rows("daily_batch_run", odd_dir)
            )

    def test_rerun_recovers_from_failure_in_each_stage(self, odd_dir, feed, run):
        for spec, stage in ((BRONZE, "load"), (SILVER, "silver"), (GOLD, "gold")):
            with crashing(spec.name), pytest.raises(StageError, match=stage):
                run.run(feed)
            assert not run.gold.exists()
        assert_same_rows(run.run(feed), get_expected_rows("daily_batch_run", odd_dir))
        assert (
            run.bronze.read().count()
            == get_expected_rows("loaded_bronze", odd_dir).num_rows
        )


class TestRefresh:
    def test_silver_matches_full_rebuild_after_failure(
        self, odd_dir, feed, folder, bronze
    ):
        tables = IncrementalSilver.stored_in(folder)
        tables.rebuild(bronze.read())
        with crashing(tables.silver.index.layout.name), pytest.raises(InjectedFailure):
            merge_feed(feed, bronze, tables)
        merge_feed(feed, bronze, tables)
        [affected_on_rerun] = merge_feed(feed, bronze, tables)
        assert affected_on_rerun.isEmpty()
        expected = get_expected_rows("silver_indicators_over_merged_bronze", odd_dir)
        assert_same_rows(tables.silver.read(), expected)

    def test_gold_matches_full_rebuild_after_failure(
        self, spark, odd_dir, feed, folder
    ):
        tables = IncrementalGold.stored_in(folder, read_bronze(spark, odd_dir))
        tables.rebuild()
        with crashing(GOLD.name), pytest.raises(InjectedFailure):
            merge_feed(feed, tables.bronze, tables)
        merge_feed(feed, tables.bronze, tables)
        [affected_on_rerun] = merge_feed(feed, tables.bronze, tables)
        assert affected_on_rerun.isEmpty()
        expected = get_expected_rows("gold_gap_signals_over_merged_bronze", odd_dir)
        assert_same_rows(tables.gold.read(), expected)

    def test_gap_is_deleted_when_previous_close_becomes_null(self, spark, folder):
        bars = (make_bar(f"2026-01-0{day} 12:00", day) for day in (5, 6, 7))
        tables = IncrementalGold.stored_in(folder, make_bronze_df(spark, *bars))
        tables.rebuild()
        merge_feed(
            make_feed_df(spark, make_bar("2026-01-05 12:00", None)),
            tables.bronze,
            tables,
        )
        assert values(tables.gold.read(), "pre_market_open", "sma_20_daily") == [(7, 6)]

"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from itertools import pairwise, zip_longest

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gapsignals.plans.layers import read_days
from gapsignals.sources import schemas
from gapsignals.sources.inputs import input_path, read_input
from gapsignals.sources.schemas import BRONZE, FEED, TICKS
from gapsignals.sources.table import TableStore
from gapsignals.streaming import runner
from gapsignals.streaming.bars import GapExits, RunningEma
from gapsignals.streaming.layers import BronzeIngest, GoldRefresh, SilverRefresh
from gapsignals.streaming.trades import GapAlerts, SessionBoard, TradeBars
from tests.compare import assert_same_rows, get_expected_rows, run_sql, values
from tests.faults import crashing
from tests.market import make_df, ny_time

ARRIVAL_ORDER_COLUMNS = {
    BRONZE.name: ("load_time", "bar_time"),
    FEED.name: ("fetched_at", "row_id"),
    TICKS.name: ("reported_at", "trade_id"),
}


@pytest.fixture
def folder(spark, tmp_path):
    return TableStore(spark, f"{tmp_path}/tables")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Return a function that streams a table in three micro-batches split between duplicate rows.

    The first two batches crash after a table commit and are retried. `after_each` is called with
    a data directory containing all rows streamed so far.
    """
    source_dir = tmp_path / "inbox"
    stream_runner = runner.StreamRunner(f"{tmp_path}/progress")
    source_dir.mkdir()

    def run_batches(job, layout, *crash_tables, after_each=None):
        rows = pq.read_table(input_path(odd_dir, layout))
        rows = rows.sort_by(
            [(column, "ascending") for column in ARRIVAL_ORDER_COLUMNS[layout.name]]
        )
        duplicate_indices = [
            i for i, (a, b) in enumerate(pairwise(rows.to_pylist()), start=1) if a == b
        ]
        split_points = (
            min(i for i in duplicate_indices if i > rows.num_rows * part / 3)
            for part in (1, 2)
        )
        stream_df = runner.read_stream(spark, str(source_dir), layout)
        for (start, end), table in zip_longest(
            pairwise([0, *split_points, rows.num_rows]), crash_tables
        ):
            pq.write_table(rows[start:end], source_dir / f"{start}.parquet")
            if table:
                with crashing(table.layout.name, after_commit=True):
                    with pytest.raises(
                        StreamingQueryException, match="crash while writing"
                    ):
                        runner.run(job, stream_df, stream_runner)
            runner.run(job, stream_df, stream_runner)
            if after_each:
                pq.write_table(rows[:end], input_path(tmp_path, layout))
                after_each(str(tmp_path))

    return run_batches


def test_trade_bars(odd_dir, folder, deliver):
    job = TradeBars.stored_in(folder)
    deliver(job, TICKS, job.late_trades, job.bars)
    job.finish()
    assert_same_rows(job.bars.read(), get_expected_rows("stream_tick_bars", odd_dir))
    late_trades_sql = """SELECT DISTINCT * FROM trade_ticks WHERE symbol IS NOT NULL AND price > 0
        AND shares > 0 AND reported_at > trade_time + INTERVAL 10 MINUTE"""
    assert_same_rows(job.late_trades.read(), run_sql(late_trades_sql, odd_dir))


def make_trades_df(spark, *trades):
    rows = [
        (
            trade_id,
            "A",
            ny_time(f"2026-01-05 {trade_time}"),
            1.0,
            1,
            "X",
            ny_time(f"2026-01-05 {reported_at}"),
        )
        for trade_id, (trade_time, reported_at) in trades
    ]
    return make_df(spark, TICKS, rows)


@pytest.mark.parametrize(
    "cuts", [[0, 6], [0, 2, 3, 6], range(7)], ids=["one", "three", "per row"]
)
def test_venue_clock_skew_does_not_drop_trades(spark, folder, cuts):
    times = [
        ("09:52", "09:52"),
        ("10:05:01", "10:04:59"),
        ("10:04:59", "10:04:59.2"),
        ("09:54:59.9", "10:04:59.5"),
        ("10:45", "10:30"),
        ("12:00", "12:00"),
    ]
    job = TradeBars.stored_in(folder)
    for start, end in pairwise(cuts):
        job.advance(
            make_trades_df(spark, *list(enumerate(times))[start:end]), f"from {start}"
        )
    trade_counts = {"09:50": 2, "10:00": 1, "10:05": 1, "10:45": 1}
    expected = [
        (ny_time(f"2026-01-05 {start}"), count) for start, count in trade_counts.items()
    ]
    assert values(job.bars.read(), "bar_time", "trade_count") == expected
    assert values(job.pending.read(), "trade_id") == [5]
    assert job.late_trades.read().isEmpty()


def test_future_dated_trade_does_not_close_bars_until_stream_ends(spark, folder):
    job = TradeBars.stored_in(folder)
    job.advance(
        make_trades_df(spark, (1, ("10:00", "10:00")), (2, ("23:00", "10:01"))), "first"
    )
    job.advance(
        make_trades_df(spark, (3, ("10:04", "10:14")), (4, ("10:03", "10:14"))),
        "second",
    )
    assert job.bars.read().isEmpty()
    job.finish()
    job.advance(make_trades_df(spark, (5, ("10:04:30", "10:14:10"))), "after the end")
    job.finish()
    assert values(job.bars.read(), "trade_count") == [2]
    assert values(job.late_trades.read(), "trade_id") == [4, 5]


def test_replayed_batch_does_not_mark_its_finalized_trades_as_late(spark, folder):
    job = TradeBars.stored_in(folder)
    for _ in range(2):
        job.advance(
            make_trades_df(spark, (1, ("10:00", "10:00")), (2, ("11:00", "11:00"))),
            "only",
        )
    assert (job.bars.read().count(), job.late_trades.read().count()) == (1, 0)


def test_session_board(odd_dir, folder, deliver):
    job = SessionBoard.stored_in(folder)
    deliver(job, TICKS, job.recent_trades, job.board)
    board_df = job.board.read().drop("last_trade")
    assert_same_rows(board_df, get_expected_rows("stream_session_vwap", odd_dir))


def test_gap_alerts(spark, odd_dir, folder, deliver):
    job = GapAlerts.stored_in(folder)
    GoldRefresh.stored_in(folder).daily.replace(read_days(spark, odd_dir))
    deliver(job, TICKS, job.alerts, job.decided)
    assert_same_rows(job.alerts.read(), get_expected_rows("stream_gap_alerts", odd_dir))


def test_bronze_ingest(spark, odd_dir, folder, deliver):
    existing_df = read_input(spark, odd_dir, BRONZE).selectExpr(
        "*", "timestamp(NULL) AS fetched_at"
    )
    job = BronzeIngest.stored_in(folder, existing_df)
    deliver(job, FEED, job.quarantine, job.bronze)
    appended_df = job.bronze.read().filter("fetched_at IS NOT NULL").drop("load_time")
    assert_same_rows(appended_df, get_expected_rows("stream_bronze_ingest", odd_dir))
    null_time_df = read_input(spark, odd_dir, FEED).filter("bar_time IS NULL")
    assert_same_rows(
        job.quarantine.read().select("row_id"), null_time_df.select("row_id")
    )


def test_silver_matches_full_rebuild_after_each_batch(folder, deliver):
    job = SilverRefresh.stored_in(folder)

    def assert_matches_rebuild(data_dir):
        assert_same_rows(
            job.silver.read(), get_expected_rows("silver_indicators", data_dir)
        )

    deliver(
        job,
        BRONZE,
        job.silver.index,
        job.silver.rows,
        after_each=assert_matches_rebuild,
    )


def test_gold_matches_full_rebuild_after_each_batch(folder, deliver):
    job = GoldRefresh.stored_in(folder)

    def assert_matches_rebuild(data_dir):
        assert_same_rows(
            job.gold.read(), get_expected_rows(schemas.GOLD.name, data_dir)
        )

    deliver(job, BRONZE, job.bronze, job.daily.rows, after_each=assert_matches_rebuild)


def test_running_ema(odd_dir, folder, deliver):
    job = RunningEma.stored_in(folder)
    deliver(job, BRONZE, job.last_rows, job.averages)
    assert_same_rows(job.averages.read(), get_expected_rows("stream_ema", odd_dir))


def test_large_replay_is_split_into_more_batches(spark, odd_dir, monkeypatch):
    ticks_df = read_input(spark, odd_dir, TICKS)
    batch_sizes = []

    class BatchSizeRecorder:
        def start(self, stream_df, stream_runner):
            return [
                stream_runner.start(
                    "count", stream_df, lambda df, _: batch_sizes.append(df.count())
                )
            ]

    rows_per_core = ticks_df.count() / spark.sparkContext.defaultParallelism
    monkeypatch.setattr(runner, "DELIVERY_ROWS_PER_CORE", rows_per_core / 4.5)
    runner.replay(BatchSizeRecorder(), ticks_df, TICKS, "reported_at")
    assert len(batch_sizes) == 5
    assert sum(batch_sizes) == ticks_df.count()


def test_stream_overrides_shuffle_partitions_without_changing_session(
    spark, odd_dir, tmp_path
):
    conf_key = "spark.sql.shuffle.partitions"
    observed_values = []
    stream_df = runner.read_stream(
        spark, odd_dir, TICKS, pathGlobFilter="trade_ticks.parquet"
    )
    runner.StreamRunner(str(tmp_path), partitions=3).start(
        "look",
        stream_df,
        lambda df, _: observed_values.append(df.sparkSession.conf.get(conf_key)),
    ).awaitTermination()
    assert (observed_values, spark.conf.get(conf_key)) == (["3"], "8")

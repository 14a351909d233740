"""Replay stored tables through the streaming jobs in arrival order and return the final outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.jobs.indexed import IndexedTable
from gapsignals.plans.layers import read_bronze, read_daily_prices
from gapsignals.sources.inputs import read_input
from gapsignals.sources.schemas import BRONZE, DAILY_CLOSES, FEED, TICKS
from gapsignals.sources.table import TableStore
from gapsignals.streaming.bars import GapExits, RunningEma
from gapsignals.streaming.layers import BronzeIngest, GoldRefresh, SilverRefresh
from gapsignals.streaming.runner import StreamJob, replay
from gapsignals.streaming.trades import GapAlerts, SessionBoard, TradeBars


def _replay_trades(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    replay(job, read_input(spark, data_dir, TICKS), TICKS, "reported_at")


def _replay_loads(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    replay(job, read_bronze(spark, data_dir), BRONZE, "load_time")


def stream_tick_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into five-minute bars, with ten minutes of allowed lateness."""
    job = TradeBars.stored_in(TableStore.scratch(spark))
    _replay_trades(job, spark, data_dir)
    job.finish()
    return job.bars.read()


def stream_session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running volume, VWAP, price range and last price per trading session."""
    job = SessionBoard.stored_in(TableStore.scratch(spark))
    _replay_trades(job, spark, data_dir)
    return job.board.read().drop("last_trade")


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a day's first trade is more than one percent from the previous close."""
    store = TableStore.scratch(spark)
    job = GapAlerts.stored_in(store, IndexedTable.stored_in(store, DAILY_CLOSES))
    job.days.replace(read_daily_prices(spark, data_dir))
    _replay_trades(job, spark, data_dir)
    return job.alerts.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into bronze and return the inserted bars with their first fetch time."""
    existing_df = read_bronze(spark, data_dir).withColumn(
        "fetched_at", F.lit(None).cast("timestamp")
    )
    job = BronzeIngest.stored_in(TableStore.scratch(spark), base=existing_df)
    replay(job, read_input(spark, data_dir, FEED), FEED, "fetched_at")
    return job.bronze.read().filter("fetched_at IS NOT NULL").drop("load_time")


def stream_silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh silver incrementally from the stream of bronze loads."""
    job = SilverRefresh.stored_in(TableStore.scratch(spark))
    _replay_loads(job, spark, data_dir)
    return job.silver.read()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold incrementally from the stream of bronze loads."""
    job = GoldRefresh.stored_in(TableStore.scratch(spark))
    _replay_loads(job, spark, data_dir)
    return job.gold.read()


def stream_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the exponential moving average incrementally as bars arrive."""
    job = RunningEma.stored_in(TableStore.scratch(spark))
    _replay_loads(job, spark, data_dir)
    return job.averages.read()


def stream_gap_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the outcome of each bar gap when its exit bar, one hour later, arrives."""
    job = GapExits.stored_in(TableStore.scratch(spark))
    _replay_loads(job, spark, data_dir)
    return job.outcomes.read()

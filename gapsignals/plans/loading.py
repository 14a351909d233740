"""Vendor data ingestion into the bronze layer, and ingestion reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.jobs import bronze as jobs
from gapsignals.operators import ingest, trades
from gapsignals.operators.skew import deduplicate_by_version
from gapsignals.plans.layers import read_bronze, create_scratch_bronze
from gapsignals.sources import schemas, vendor_csv
from gapsignals.sources.inputs import TimeRange, read_input
from gapsignals.sources.table import Table


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's high-water mark in the bronze table."""
    return ingest.high_water_marks(read_bronze(spark, data_dir))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start of each symbol's next vendor request and flag symbols too far behind."""
    watchlist = read_input(spark, data_dir, schemas.WATCHLIST)
    return ingest.fetch_plan(read_bronze(spark, data_dir), watchlist)


def fetch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and first three bars of each vendor response for spot checks."""
    return ingest.preview_fetches(read_input(spark, data_dir, schemas.FEED))


def bronze_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a bronze table from the feed's last 60 days, and return its bars."""
    bronze = Table.scratch(spark, schemas.BRONZE)
    jobs.load_feed(read_input(spark, data_dir, schemas.FEED), bronze)
    return bronze.read().drop("load_time")


def bronze_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the feed bars newer than each symbol's high-water mark."""
    feed = read_input(spark, data_dir, schemas.FEED)
    return jobs.load_feed(feed, create_scratch_bronze(spark, data_dir)).drop(
        "load_time"
    )


def ingest_move_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's daily load progress and its price change over the new bars."""
    feed = read_input(spark, data_dir, schemas.FEED)
    return ingest.build_move_report(
        ingest.filter_bars_after_watermarks(feed, high_water_marks(spark, data_dir))
    )


def skipped_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving and corrected vendor bars that the daily load skips."""
    feed = read_input(spark, data_dir, schemas.FEED)
    bronze = read_bronze(spark, data_dir)
    overlapping_bars = bronze.filter(
        TimeRange.of(feed, "bar_time").contains("bar_time")
    )
    return ingest.find_skipped_bars(
        ingest.detect_feed_changes(feed, overlapping_bars),
        ingest.high_water_marks(bronze),
    )


def bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full feed into bronze, and return every bar with its `change_kind`."""
    existing_bars = deduplicate_by_version(
        read_bronze(spark, data_dir), schemas.BAR_KEY, ["load_time"]
    )
    unchanged_bars = existing_bars.withColumn("change_kind", F.lit("UNCHANGED"))
    bronze = Table.scratch(spark, schemas.MERGED_BRONZE, base=unchanged_bars)
    jobs.upsert_feed(read_input(spark, data_dir, schemas.FEED), bronze)
    return bronze.read().drop("load_time")


def catch_up_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch backlog from an outage as if loaded sequentially; return the load log."""
    feed = read_input(spark, data_dir, schemas.FEED)
    load_log = Table.scratch(spark, schemas.LOAD_LOG)
    return jobs.load_pending_fetches(
        feed, create_scratch_bronze(spark, data_dir), load_log
    )


def feed_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load vendor CSV files into bronze, quarantine invalid lines, and return the stored bars."""
    files = read_input(spark, data_dir, schemas.FEED_FILES)
    bronze = Table.scratch(spark, schemas.FILE_BRONZE)
    quarantine = Table.scratch(spark, schemas.QUARANTINED_LINES)
    return jobs.load_files(files, bronze, quarantine).drop("load_time")


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and extra columns, and valid and invalid line counts, per vendor file."""
    return vendor_csv.audit_files(read_input(spark, data_dir, schemas.FEED_FILES))


def resample_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample trades into five-minute bars."""
    return trades.resample(read_input(spark, data_dir, schemas.TICKS))

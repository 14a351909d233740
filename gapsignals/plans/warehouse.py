"""Full rebuilds and incremental refreshes of the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.jobs import gap_views
from gapsignals.jobs import layers as jobs
from gapsignals.jobs.bronze import load_feed
from gapsignals.jobs.daily_run import DailyRun
from gapsignals.jobs.reports import export_recent_bars
from gapsignals.jobs.stored_reports import write_reports
from gapsignals.operators import indicators
from gapsignals.plans.layers import read_bronze, create_scratch_bronze
from gapsignals.sources.csv_export import CsvExport
from gapsignals.sources.inputs import register_temp_view, read_input, read_catalog_table
from gapsignals.sources.schemas import (
    BAR_EXPORT,
    BRONZE,
    DATED_BRONZE,
    FEED,
    GOLD,
    SILVER,
    TICKS,
)
from gapsignals.sources.table import Table, TableStore

VIEWS_NAMESPACE = "gapsignals_views"


def silver_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver with each bar's 20-bar moving averages, VWAP and cumulative daily volume."""
    return jobs.rebuild_silver(
        read_bronze(spark, data_dir), Table.scratch(spark, SILVER)
    )


def gold_gap_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold with each day's opening gap, trend features and gap fill flag.

    Silver is a view here, so column pruning skips the indicators that gold does not use.
    """
    register_temp_view(
        indicators.silver_indicators(read_bronze(spark, data_dir)), SILVER.name
    )
    return jobs.rebuild_gold(
        read_catalog_table(spark, SILVER.name, SILVER), Table.scratch(spark, GOLD)
    )


def _build_daily_run(spark: SparkSession, data_dir: str) -> DailyRun:
    return DailyRun(
        run_id="on-demand",
        bronze=create_scratch_bronze(spark, data_dir),
        silver=Table.scratch(spark, SILVER),
        gold=Table.scratch(spark, GOLD),
        retry_delay_seconds=0,
    )


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from feed to signals and return a summary per symbol."""
    return _build_daily_run(spark, data_dir).run(read_input(spark, data_dir, FEED))


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, merge the feed, and return the rewritten silver rows."""
    bronze_table = Table.scratch(spark, DATED_BRONZE, base=read_bronze(spark, data_dir))
    tables = jobs.IncrementalSilver.stored_in(TableStore.scratch(spark))
    tables.rebuild(bronze_table.read())
    [affected_df] = jobs.merge_feed(
        read_input(spark, data_dir, FEED), bronze_table, tables
    )
    return affected_df


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, merge the feed, and return the rewritten gold rows."""
    tables = jobs.IncrementalGold.stored_in(
        TableStore.scratch(spark), read_bronze(spark, data_dir)
    )
    tables.rebuild()
    [affected_df] = jobs.merge_feed(
        read_input(spark, data_dir, FEED), tables.bronze, tables
    )
    return affected_df


def ticks_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bronze and gold from trade ticks instead of vendor bars."""
    bronze_table = Table.scratch(spark, BRONZE)
    gold_table = Table.scratch(spark, GOLD)
    return jobs.rebuild_gold_from_trades(
        read_input(spark, data_dir, TICKS), bronze_table, gold_table
    )


def recent_bars_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last 60 days of bars to CSV, newest first, and read them back.

    `line_number` orders the rows across all files. The round trip preserves numeric precision,
    nulls and unusual symbols.
    """
    export = CsvExport(TableStore.scratch(spark), BAR_EXPORT)
    return export_recent_bars(read_bronze(spark, data_dir), export)


def stored_layer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline, then write and summarize four reports from stored silver and gold."""
    daily_run = _build_daily_run(spark, data_dir)
    daily_run.run(read_input(spark, data_dir, FEED))
    return write_reports(
        daily_run.silver.path, daily_run.gold.path, TableStore.scratch(spark)
    )


def lasting_gap_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish persistent gap views, load the feed, and count daily gaps from a new session."""
    store = TableStore.scratch(spark)
    bronze_table = store.table(BRONZE)
    bronze_table.replace(read_bronze(spark, data_dir))
    gap_views.publish_gap_views(bronze_table, VIEWS_NAMESPACE, store.path)
    load_feed(read_input(spark, data_dir, FEED), bronze_table)
    return gap_views.count_daily_gaps(spark.newSession(), VIEWS_NAMESPACE)

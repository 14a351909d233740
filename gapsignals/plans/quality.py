"""Data quality checks, repairs and migration for the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.jobs import maintenance
from gapsignals.operators import audits, quality, sessions
from gapsignals.plans.layers import read_bars, read_bronze
from gapsignals.sources import schemas
from gapsignals.sources.inputs import read_input
from gapsignals.sources.table import Table, TableStore

MIGRATION_NAMESPACE = "gapsignals_migration"


def duplicate_bar_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate bars and whether their values match."""
    return quality.duplicate_report(read_bronze(spark, data_dir))


def bronze_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated bronze table."""
    repaired_table = Table.scratch(spark, schemas.REPAIRED_BRONZE)
    return maintenance.deduplicate_bronze(read_bronze(spark, data_dir), repaired_table)


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bars with missing or invalid values and return the rule violations."""
    clean_table = Table.scratch(spark, schemas.BRONZE)
    quarantine_table = Table.scratch(spark, schemas.QUARANTINED_BARS)
    return maintenance.validate_bars(
        read_bronze(spark, data_dir), clean_table, quarantine_table
    )


def legacy_bronze_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy and current bronze tables in a dedicated namespace."""
    legacy_df = read_input(spark, data_dir, schemas.LEGACY_BRONZE)
    bronze_df = read_bronze(spark, data_dir)
    return maintenance.migrate_legacy(
        legacy_df, bronze_df, TableStore.scratch(spark), MIGRATION_NAMESPACE
    )


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar coverage per symbol and regular session."""
    calendar_df = read_input(spark, data_dir, schemas.TRADING_DAYS)
    return sessions.compute_session_coverage(read_bars(spark, data_dir), calendar_df)


def missing_bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing bars to backfill that span at least one hour of regular trading."""
    calendar_df = read_input(spark, data_dir, schemas.TRADING_DAYS)
    return sessions.missing_bar_runs(read_bronze(spark, data_dir), calendar_df)


def tick_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile vendor bars with the trade feed, per symbol and day."""
    ticks_df = read_input(spark, data_dir, schemas.TICKS)
    return audits.reconcile_with_trades(read_bronze(spark, data_dir), ticks_df)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad prints: prices more than 10 percent above or below both adjacent closes."""
    return audits.price_spikes(read_bronze(spark, data_dir))


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late, corrected and unchanged bars in each historical load."""
    return audits.summarize_load_history(read_bronze(spark, data_dir))


def trade_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade reporting latency per venue to help choose a streaming watermark delay."""
    return audits.summarize_reporting_delays(read_input(spark, data_dir, schemas.TICKS))

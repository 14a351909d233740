"""SparkSession setup with configuration tuned for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default (INT96) has no statistics, which prevents row group skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The default (100) is too small for one micro-batch, so every batch would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a year of date partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Allow the largest window group limit (1,560 bars) to be applied before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The settings affect performance only, not results."""
    builder = SparkSession.builder.appName("gapsignals").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the active session unchanged, or build one if none is active."""
    return SparkSession.getActiveSession() or build_session()

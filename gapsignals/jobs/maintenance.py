"""Jobs that repair, validate and migrate stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.operators import quality
from gapsignals.operators.bars import get_latest_bars
from gapsignals.operators.series import Series
from gapsignals.sources import catalog
from gapsignals.sources.schemas import BAR_KEY, BRONZE, LEGACY_BRONZE, MIGRATED_BRONZE
from gapsignals.sources.scratch import checkpoint
from gapsignals.sources.table import Table, TableStore


def deduplicate_bronze(bronze: DataFrame, target: Table) -> DataFrame:
    """Deduplicate bronze bars, publishing the result only if it passes a key uniqueness check."""
    return target.replace(
        quality.without_duplicates(bronze), check=quality.assert_unique
    )


def validate_bars(
    bronze: DataFrame, clean_table: Table, quarantine_table: Table
) -> DataFrame:
    """Split bars into clean and quarantine tables, and return one row per rule violation."""
    validated = checkpoint(quality.with_broken_rules(get_latest_bars(bronze)))
    clean_table.replace(validated.filter("size(broken_rules) = 0"))
    invalid = quarantine_table.replace(validated.filter("size(broken_rules) > 0"))
    return invalid.selectExpr(
        *BAR_KEY, "explode(broken_rules) AS broken_rule", "load_time"
    )


def migrate_legacy(
    legacy: DataFrame, bronze: DataFrame, store: TableStore, namespace: str
) -> DataFrame:
    """Merge the legacy and current bronze tables into `bronze_bars` in a catalog namespace.

    Keeps the latest load of each bar, preferring the current table when load times tie. Any view
    registered by a previous run is dropped. The result is published only if every bar from either
    source appears exactly once.
    """
    catalog.create_namespace(store.spark, namespace, store.path)
    catalog.unregister_view(store.spark, namespace, BRONZE.name)
    legacy_bars = LEGACY_BRONZE.conform(legacy).withColumnRenamed(
        "extracted_at", "load_time"
    )
    sources = legacy_bars.withColumn("is_current", F.lit(False)).unionByName(
        BRONZE.conform(bronze).withColumn("is_current", F.lit(True))
    )

    def assert_complete_and_unique(df: DataFrame) -> None:
        keys = sources.selectExpr(*BAR_KEY, "0 AS copies").union(
            df.selectExpr(*BAR_KEY, "1")
        )
        key_counts = keys.groupBy(*BAR_KEY).agg(F.sum("copies").alias("copies"))
        quality.assert_none(
            key_counts.filter("copies <> 1"), "the migration lost or doubled bars"
        )

    deduplicated = Series(sources, ["bar_time"], ["load_time", "is_current"]).unique()
    migrated = deduplicated.withColumn(
        "origin", F.expr("IF(is_current, 'CURRENT', 'LEGACY')")
    )
    target = store.table(MIGRATED_BRONZE)
    target.replace(migrated, check=assert_complete_and_unique)
    return catalog.register_view(target, namespace, BRONZE.name)

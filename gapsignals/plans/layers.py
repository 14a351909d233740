"""Base layers shared by most queries, derived from the bronze table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapsignals.operators.bar_gaps import bar_gaps
from gapsignals.operators.bars import get_latest_bars
from gapsignals.operators.daily import get_daily_prices, compute_daily_summary
from gapsignals.operators.gold import compute_gap_sizes, compute_opening_gaps
from gapsignals.sources.inputs import read_input
from gapsignals.sources.schemas import BRONZE
from gapsignals.sources.table import Table


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table, including all versions of each bar."""
    return read_input(spark, data_dir, BRONZE)


def create_scratch_bronze(spark: SparkSession, data_dir: str) -> Table:
    """Create a writable scratch copy of the bronze table."""
    return Table.scratch(spark, BRONZE, base=read_bronze(spark, data_dir))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar."""
    return get_latest_bars(read_bronze(spark, data_dir))


def read_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its gap from the previous bar."""
    return bar_gaps(read_bronze(spark, data_dir))


def read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily open and close prices."""
    return get_daily_prices(read_bronze(spark, data_dir))


def read_gap_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows without the trend and fill columns. Much cheaper than `read_gold`."""
    return compute_gap_sizes(read_daily_prices(spark, data_dir))


def read_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summaries."""
    return compute_daily_summary(read_bars(spark, data_dir))


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows, including the daily summary columns."""
    return compute_opening_gaps(read_days(spark, data_dir))

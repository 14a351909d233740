"""Jobs that publish reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.functions.clock import DAY
from gapsignals.operators.bar_gaps import bar_gaps
from gapsignals.operators.bars import get_latest_bars
from gapsignals.operators.fills import build_outcome_report
from gapsignals.operators.quality import assert_none
from gapsignals.operators.ranking import add_global_row_number
from gapsignals.operators.skew import find_hot_symbols
from gapsignals.sources.csv_export import CsvExport
from gapsignals.sources.inputs import TimeRange
from gapsignals.sources.table import Table

MAX_RESULT_LENGTH = 50


def publish_outcome_report(bronze: DataFrame, target: Table) -> DataFrame:
    """Overwrite the typed gap outcome report, failing if any label exceeds `MAX_RESULT_LENGTH`."""

    def validate_result_length(df: DataFrame) -> None:
        too_long = df.select("result").filter(F.length("result") > MAX_RESULT_LENGTH)
        assert_none(too_long, f"result is longer than {MAX_RESULT_LENGTH} characters")

    hot_symbols = find_hot_symbols(bronze)
    return target.replace(
        build_outcome_report(bar_gaps(bronze, hot_symbols), hot_symbols),
        check=validate_result_length,
    )


def export_recent_bars(
    bronze: DataFrame, export: CsvExport, lookback: int = 60 * DAY
) -> DataFrame:
    """Overwrite the export with bars within `lookback` of the latest bar, numbered newest first."""
    end_time = TimeRange.of(bronze, "bar_time").last
    bars = get_latest_bars(
        bronze.filter(TimeRange(end_time - lookback, end_time).contains("bar_time"))
    )
    order_by = [F.desc("bar_time"), F.asc("symbol")]
    return export.replace(
        add_global_row_number(bars.drop("load_time"), order_by, "line_number")
    )

"""Incremental refresh: recompute only the silver and gold rows affected by changed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapsignals.operators.daily import AVERAGE_DAYS, daily_window
from gapsignals.operators.gold import add_gold_columns
from gapsignals.operators.indicators import WINDOW_BARS, add_silver_columns
from gapsignals.operators.series import Series
from gapsignals.sources.schemas import BRONZE, DAY_KEY, SILVER


def upsert_bars(stored_bars: DataFrame, changed_bars: DataFrame) -> Series:
    """Upsert changed bars into stored bars. Duplicates within an input resolve to the latest load."""
    bars = BRONZE.conform(changed_bars).withColumn("changed", F.lit(True))
    common_cols = [column for column in BRONZE.columns if column in stored_bars.columns]
    bars = bars.unionByName(
        stored_bars.selectExpr(*common_cols, "false AS changed"),
        allowMissingColumns=True,
    )
    return Series(bars, ["bar_time"], ["changed", "load_time"])


def recompute_affected_silver(
    context_bars: DataFrame, changed_bars: DataFrame
) -> DataFrame:
    """Recompute the silver rows whose window frame or running daily volume includes a changed bar.

    `context_bars` must contain the stored bars for complete UTC days: the days with changes, plus
    enough days on either side to cover a window frame.
    """
    segments = add_silver_columns(
        upsert_bars(context_bars, changed_bars), changes_in_day=F.expr("int(changed)")
    )
    change_in_frame = F.max("changed").over(segments.trailing(WINDOW_BARS))
    flagged = segments.with_columns(change_in_frame=change_in_frame).result()
    return SILVER.conform(flagged.filter("change_in_frame OR changes_in_day > 0"))


def recompute_affected_gold(
    daily_summary: DataFrame, changed_days: DataFrame
) -> DataFrame:
    """Recompute gold columns for each changed day and the next 20, including days without a gap.

    `daily_summary` must contain the updated rows for the changed days, plus at least 20 days on
    either side of each.
    """
    change_flags = changed_days.selectExpr(*DAY_KEY, "true AS changed")
    flagged = daily_summary.join(change_flags, list(DAY_KEY), "left")
    is_affected = F.max("changed").over(daily_window().rowsBetween(-AVERAGE_DAYS, 0))
    return add_gold_columns(flagged.withColumn("affected", is_affected)).filter(
        "affected"
    )

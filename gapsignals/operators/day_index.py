"""Index of the UTC days that contain bars for each symbol, so jobs can skip irrelevant days.

The index has one row per symbol and day. `slots` is a 64-bit bitmap in which each bar sets a bit
based on its five-minute slot. The bit count is a lower bound on the day's bar count that duplicates
cannot inflate, so no deduplication is needed. Undercounting only causes extra days to be selected.

For storage, the index is packed into one row per symbol, with at most one `days` map entry per
date. Twenty years of entries take about as much space as a single day of the symbol's bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import BAR, to_local_date
from gapsignals.operators.skew import lookup_join


def _utc_day() -> Column:
    return to_local_date("bar_time", "UTC").alias("day")


def build_day_index(bars: DataFrame) -> DataFrame:
    """Build the day index. Bars may have multiple versions, all of which count in `row_count`."""
    slot = f"int(pmod(unix_micros(bar_time) div {BAR}, 64))"
    bitmap = F.expr(f"bit_or(shiftleft(1L, {slot})) AS slots")
    return bars.groupBy("symbol", _utc_day()).agg(
        bitmap, F.count("*").alias("row_count")
    )


def get_recent_days(index: DataFrame, num_bars: int) -> DataFrame:
    """Return enough recent days to cover each symbol's latest `num_bars` bars."""
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("day"))
    later_days_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    counts = index.withColumn(
        "later_bars", F.sum(F.bit_count("slots")).over(later_days_window)
    )
    return counts.filter(f"coalesce(later_bars, 0) < {num_bars}").select(
        "symbol", "day"
    )


def pack_index(index: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Pack the index into one row per symbol, computing any `extra_aggs` over its days."""
    days_map = F.map_from_entries(F.collect_list(F.struct("day", "slots")))
    return index.groupBy("symbol").agg(days_map.alias("days"), *extra_aggs)


def _join_index_changes(index: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    merged_days = (
        "map_zip_with(days, changes, (_, old, new) -> coalesce(old | new, old, new))"
    )
    joined = index.join(changes.withColumnRenamed("days", "changes"), "symbol", how)
    return joined.withColumn("days", F.expr(f"coalesce({merged_days}, days, changes)"))


def merge_indexes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge two packed indexes."""
    return _join_index_changes(index, changes, "full").drop("changes")


def get_surrounding_days(
    index: DataFrame, changes: DataFrame, num_bars: int
) -> DataFrame:
    """Return the days in `changes`, plus enough `index` days for `num_bars` bars on either side.

    Both inputs must be packed. Every indexed day has at least one bar, so only `num_bars` days
    before the first change need to be unpacked.
    """
    first_change_pos = "int(array_position(entries.key, array_min(map_keys(changes))))"
    recent_entries = (
        f"slice(entries, greatest({first_change_pos} - {num_bars}, 1), size(entries))"
    )
    to_day_stats = "entry -> struct(entry.key, bit_count(entry.value), changes[entry.key] IS NOT NULL)"
    days = (
        _join_index_changes(index, changes, "right")
        .withColumn("entries", F.sort_array(F.map_entries("days")))
        .selectExpr(
            "symbol",
            f"inline(transform({recent_entries}, {to_day_stats})) AS (day, bars, changed)",
        )
    )
    for distance_col, order in (
        ("since_change", F.asc("day")),
        ("until_change", F.desc("day")),
    ):
        window = Window.partitionBy("symbol").orderBy(order)
        count_at_last_change = F.expr("max(IF(changed, passed, NULL))").over(window)
        days = days.withColumn("passed", F.sum("bars").over(window))
        days = days.withColumn(
            distance_col, F.expr("passed - bars") - count_at_last_change
        )
    return days.filter(f"least(since_change, until_change) < {num_bars}").select(
        "symbol", "day"
    )


def filter_by_days(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Filter bars to the (symbol, day) pairs in `days`."""
    return lookup_join(
        bars.select("*", _utc_day()), days, ["symbol", "day"], "semi"
    ).drop("day")


def filter_by_overlapping_days(bars: DataFrame, other_bars: DataFrame) -> DataFrame:
    """Filter bars to the (symbol, day) pairs in `other_bars`, retaining every possible match."""
    return filter_by_days(bars, other_bars.select("symbol", _utc_day()).distinct())

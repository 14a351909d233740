"""Session gaps and bar coverage based on the exchange calendar, using five-minute slots.

The calendar has at most one row per date and 288 slots per row, regardless of the number of
symbols, so it is safe to broadcast and to number in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapsignals.functions.clock import BAR, to_local_date, elapsed_between
from gapsignals.functions.gaps import reaches_target_sql
from gapsignals.functions.numeric import earliest_value, latest_value, pct_change
from gapsignals.operators.bars import HAS_POSITIVE_PRICES
from gapsignals.operators.daily import daily_window
from gapsignals.sources.schemas import DAY_KEY

MIN_MISSING_BARS = 12

_SLOT_COUNT_SQL = f"int((unix_micros(closes_at) - unix_micros(opens_at)) div {BAR})"
_IN_SESSION = "bar_time >= opens_at AND bar_time < closes_at"


def _number_sessions(calendar: DataFrame) -> DataFrame:
    return calendar.selectExpr(
        "*",
        f"{_SLOT_COUNT_SQL} AS slots",
        "row_number() OVER (ORDER BY trading_date) AS session_number",
        f"sum({_SLOT_COUNT_SQL}) OVER (ORDER BY trading_date) - {_SLOT_COUNT_SQL} AS first_slot",
        "lead(trading_date) OVER (ORDER BY trading_date) AS next_date",
    )


def _explode_dates_until_next() -> str:
    """Return SQL that explodes the dates from `trading_date` up to but excluding `next_date`."""
    last_day = "coalesce(unix_date(next_date) - 1, unix_date(trading_date))"
    days = f"sequence(unix_date(trading_date), {last_day})"
    return f"explode(transform({days}, day -> date_from_unix_date(day)))"


def compute_session_gaps(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute gaps between consecutive exchange sessions, using only valid regular-hours bars."""
    sessions = (
        bars.withColumn("trading_date", to_local_date("bar_time"))
        .join(F.broadcast(_number_sessions(calendar)), "trading_date")
        .filter(f"{HAS_POSITIVE_PRICES} AND {_IN_SESSION}")
        .groupBy(*DAY_KEY, "session_number")
        .agg(
            earliest_value("open_price").alias("session_open"),
            latest_value("close_price").alias("close"),
            F.min("low_price").alias("low"),
            F.max("high_price").alias("high"),
        )
    )
    prev_session = F.lag(F.struct("trading_date", "session_number", "close")).over(
        daily_window()
    )
    is_filled = reaches_target_sql(
        "low", "high", "previous.close", "session_open - previous.close"
    )
    return (
        sessions.withColumn("previous", prev_session)
        .filter("previous.session_number = session_number - 1")
        .select(
            *DAY_KEY,
            F.datediff("trading_date", "previous.trading_date").alias(
                "days_since_prev"
            ),
            "session_open",
            F.col("previous.close").alias("prev_session_close"),
            pct_change("session_open", "previous.close").alias("gap_percentage"),
            F.expr(is_filled).alias("gap_filled"),
        )
    )


def compute_session_coverage(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute slot coverage and the longest missing run per session in each symbol's date range.

    A slot is covered if it has a bar with a non-null close.
    """
    covers_slot = f"{_IN_SESSION} AND offset % {BAR} = 0 AND close_price IS NOT NULL"
    daily_slots = (
        bars.withColumn("trading_date", to_local_date("bar_time"))
        .join(F.broadcast(calendar), "trading_date", "left")
        .withColumn("offset", elapsed_between("opens_at", "bar_time"))
        .groupBy(*DAY_KEY)
        .agg(
            F.expr(
                f"collect_list(IF({covers_slot}, int(offset div {BAR}), NULL))"
            ).alias("covered")
        )
    )
    all_dates = (
        daily_slots.withColumn("next_date", F.lead("trading_date").over(daily_window()))
        .withColumn("date", F.expr(_explode_dates_until_next()))
        .selectExpr(
            "symbol",
            "date AS trading_date",
            "IF(date = trading_date, sort_array(covered), array()) AS covered",
        )
    )
    ends = f"array_append(covered, {_SLOT_COUNT_SQL})"
    starts = "array_prepend(covered, -1)"
    missing_run_lengths = f"zip_with({ends}, {starts}, (to, since) -> to - since - 1)"
    return all_dates.join(F.broadcast(calendar), "trading_date").selectExpr(
        *DAY_KEY,
        f"{_SLOT_COUNT_SQL} AS expected_bars",
        "size(covered) AS covered_bars",
        f"size(covered) / {_SLOT_COUNT_SQL} AS coverage",
        f"array_max({missing_run_lengths}) AS longest_hole",
    )


def _add_nearest_slots(bronze: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the indices of the nearest slots at or before and at or after each row's time."""
    sessions_by_date = sessions.withColumn("date", F.expr(_explode_dates_until_next()))
    first_date, last_date = (
        sessions.agg(agg_fn("trading_date")).scalar() for agg_fn in (F.min, F.max)
    )
    slot_offset = f"((unix_micros(bar_time) - unix_micros(opens_at)) / {BAR})"
    return (
        bronze.withColumn(
            "date",
            F.least(F.greatest(to_local_date("bar_time"), first_date), last_date),
        )
        .join(F.broadcast(sessions_by_date), "date")
        .selectExpr(
            "symbol",
            f"first_slot + least(greatest(floor({slot_offset}), -1), slots - 1) AS slot_up_to",
            f"first_slot + least(greatest(ceil({slot_offset}), 0), slots) AS slot_from",
        )
    )


def missing_bar_runs(
    bronze: DataFrame, calendar: DataFrame, min_bars: int = MIN_MISSING_BARS
) -> DataFrame:
    """Find runs of at least `min_bars` missing bars, across sessions, in each symbol's time range.

    Such a run cannot fit between two bars in the same block of `min_bars` slots, so only each
    block's first and last populated slots are shuffled. Missing slots are never materialized.
    """
    sessions = _number_sessions(calendar)
    populated_slot = "IF(slot_up_to = slot_from, slot_from, NULL)"
    blocks = (
        _add_nearest_slots(bronze, sessions)
        .groupBy("symbol", F.expr(f"slot_from div {min_bars}").alias("block"))
        .agg(
            F.expr(f"min({populated_slot})").alias("first_present"),
            F.expr(f"max({populated_slot})").alias("last_present"),
            F.expr("min(slot_from) - 1").alias("before_first_row"),
            F.expr("max(slot_up_to) + 1").alias("after_last_row"),
        )
    )
    block_window = Window.partitionBy("symbol").orderBy("block")
    # Sentinel slots just outside the symbol's time range delimit leading and trailing runs.
    bounds = F.array(
        F.when(F.lag("block").over(block_window).isNull(), F.col("before_first_row")),
        "first_present",
        "last_present",
        F.when(F.lead("block").over(block_window).isNull(), F.col("after_last_row")),
    )
    runs = (
        blocks.withColumn("bounds", bounds)
        .selectExpr("symbol", "explode(bounds) AS bound")
        .filter("bound IS NOT NULL")
        .withColumn(
            "previous",
            F.lag("bound").over(Window.partitionBy("symbol").orderBy("bound")),
        )
        .selectExpr("symbol", "previous + 1 AS first", "bound - 1 AS last")
        .filter(f"last - first + 1 >= {min_bars}")
    )
    slots = sessions.selectExpr("*", "explode(sequence(0, slots - 1)) AS n").selectExpr(
        "first_slot + n AS slot",
        f"timestamp_micros(unix_micros(opens_at) + bigint(n) * {BAR}) AS starts_at",
        "session_number",
    )
    return (
        runs.join(F.broadcast(slots.alias("head")), F.expr("first = head.slot"))
        .join(F.broadcast(slots.alias("tail")), F.expr("last = tail.slot"))
        .selectExpr(
            "symbol",
            "head.starts_at AS first_missing",
            "tail.starts_at AS last_missing",
            "last - first + 1 AS missing_bars",
            "tail.session_number - head.session_number + 1 AS dates_touched",
        )
    )

"""Dates and clock times of instants, independent of the session's time zone.

Durations and clock times are whole microseconds. The functions take a column name or an SQL
expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKET_ZONE = "America/New_York"

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
BAR = 5 * MINUTE

# Session bounds on the market's clock.
PREMARKET_OPEN = 4 * HOUR
REGULAR_OPEN = 9 * HOUR + 30 * MINUTE
REGULAR_CLOSE = 16 * HOUR

# Conditions on the `clock` column of `with_market_clock`.
IN_PREMARKET = f"(clock >= {PREMARKET_OPEN} AND clock < {REGULAR_OPEN})"
IN_REGULAR_HOURS = f"(clock >= {REGULAR_OPEN} AND clock <= {REGULAR_CLOSE})"

# The trading session at a `clock` time.
DAY_PHASE = f"IF(clock < {REGULAR_OPEN}, 'PRE', IF(clock <= {REGULAR_CLOSE}, 'REGULAR', 'POST'))"

# Whole-number division rounds toward zero, so times before 1970 are first moved this far ahead.
_EPOCH_OFFSET_DAYS = 1_000_000


def _local_micros_sql(instant: str, zone: str) -> str:
    if zone == "UTC":
        return f"unix_micros({instant})"
    return f"unix_micros(from_utc_timestamp({instant}, '{zone}'))"


def to_local_date(instant: str, zone: str = MARKET_ZONE) -> Column:
    """The calendar date of an instant in a time zone."""
    days = f"({_local_micros_sql(instant, zone)} + {_EPOCH_OFFSET_DAYS * DAY}) div {DAY} - {_EPOCH_OFFSET_DAYS}"
    return F.expr(f"date_from_unix_date(int({days}))")


def local_timestamp_sql(instant: str, zone: str = MARKET_ZONE) -> str:
    """`wall_time` as SQL text, for stored views."""
    micros = _local_micros_sql(instant, zone)
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def to_local_timestamp(instant: str, zone: str = MARKET_ZONE) -> Column:
    """What a wall clock in the zone shows at an instant, as a timestamp without time zone."""
    return F.expr(local_timestamp_sql(instant, zone))


def market_time_of_day(instant: str) -> Column:
    """The market's time of day at an instant."""
    return F.expr(f"pmod({_local_micros_sql(instant, MARKET_ZONE)}, {DAY})")


def with_market_time(rows: DataFrame, instant: str = "bar_time") -> DataFrame:
    """Add the market's `trading_date` and `clock` at an instant."""
    return rows.withColumns(
        {"trading_date": to_local_date(instant), "clock": market_time_of_day(instant)}
    )


def start_of_day(date: str, zone: str = MARKET_ZONE) -> Column:
    """The instant at which a date begins in a time zone."""
    return F.expr(
        f"to_utc_timestamp(timestamp_micros(unix_date({date}) * {DAY}), '{zone}')"
    )


def floor_time(instant: str, width: int = BAR) -> Column:
    """The start of the interval, aligned to the UTC hour, that holds an instant."""
    micros = f"unix_micros({instant})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {width}))")


def shift_time(instant: str, elapsed: int) -> Column:
    """An instant moved by elapsed time, so that clock changes have no effect."""
    return F.expr(f"timestamp_micros(unix_micros({instant}) + {elapsed})")


def elapsed_between(start: str, end: str) -> Column:
    """The time from one instant to another."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")

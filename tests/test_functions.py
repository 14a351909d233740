"""Test market time conversion and rounding functions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest

from gapsignals.functions import clock
from gapsignals.functions.numeric import round_to_decimal, share_pct
from tests.compare import values
from tests.market import NEW_YORK, ny_time

TIMESTAMPS = [
    dt.datetime.fromisoformat(f"{text}+00:00")
    for text in (
        "1969-12-31 04:59:59.999999",
        "2026-01-06 00:30",
        "2026-01-06 04:59:59.999999",
        "2026-01-06 05:00",
        "2026-03-06 14:30",
        "2026-03-09 13:30",
        "2026-11-01 05:30",
        "2026-11-01 06:30",
    )
]


def test_market_time_handles_dst_transitions(spark):
    df = spark.createDataFrame(pa.table({"at": TIMESTAMPS}))
    df = clock.with_market_time(df, "at").withColumns(
        {
            "wall": clock.to_local_timestamp("at"),
            "midnight": clock.start_of_day("trading_date"),
        }
    )
    local_times = [ts.astimezone(NEW_YORK).replace(tzinfo=None) for ts in TIMESTAMPS]
    assert values(df, "wall") == local_times
    assert values(df, "trading_date") == [ts.date() for ts in local_times]
    assert values(df, "midnight") == [ny_time(str(ts.date())) for ts in local_times]
    since_midnight = [ts - dt.datetime.combine(ts, dt.time()) for ts in local_times]
    assert [dt.timedelta(microseconds=n) for n in values(df, "clock")] == since_midnight


@pytest.mark.parametrize("scale", [0, 2])
def test_round_to_decimal_rounds_half_away_from_zero(spark, scale):
    rng = random.Random(0)
    boundary_values = [n / 1000 for n in range(-3005, 3005, 5)] + [
        9999999.995,
        12345678901.125,
    ]
    numbers = sorted(
        {
            *boundary_values,
            *(rng.gauss(0, 10 ** rng.randrange(-3, 12)) for _ in range(3000)),
        }
    )
    df = spark.createDataFrame(pa.table({"x": numbers})).withColumn(
        "y", round_to_decimal("x", scale)
    )
    unit = Decimal(1).scaleb(-scale)
    assert values(df, "y") == [
        Decimal(repr(x)).quantize(unit, ROUND_HALF_UP) for x in numbers
    ]


def test_round_to_decimal_returns_null_for_overflow_nan_and_null(spark):
    df = spark.createDataFrame(pa.table({"x": [1e16, -1e300, float("nan"), None]}))
    assert values(df.select(round_to_decimal("x").alias("y")), "y") == [None] * 4


def test_share_pct_rounds_half_up(spark):
    percentages = spark.range(1).select(
        share_pct("1", "32"), share_pct("2", "3"), share_pct("0", "0")
    )
    assert tuple(percentages.first()) == (Decimal("3.13"), Decimal("66.67"), None)

"""Builders for test input tables. All symbols, prices and malformed files are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Iterator, Sequence
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from gapsignals.sources import schemas
from gapsignals.sources.schemas import TableSpec

NEW_YORK = ZoneInfo("America/New_York")
FIVE_MINUTES = dt.timedelta(minutes=5)

INPUTS = (
    schemas.BRONZE,
    schemas.LEGACY_BRONZE.extended("legacy_bars", dividends="double"),
    schemas.FEED.extended("feed_bars", dividends="double", stock_splits="double"),
    schemas.FEED_FILES,
    schemas.TICKS,
    schemas.CORPORATE_ACTIONS,
    schemas.WATCHLIST,
    schemas.TRADING_DAYS,
    schemas.GAP_RULES,
    schemas.QUOTES,
    schemas.BORROW_FEES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Fraction of five-minute intervals that contain a bar, per symbol.
_SYMBOL_ACTIVITY = {
    "HOT": 0.3,
    "abc": 0.06,
    "ABC": 0.06,
    'A,"B ': 0.03,
    "Ünï": 0.01,
    "RARE": 0.001,
}

# The date range covers the end of daylight saving time in New York and a month boundary.
_FIRST_DAY = "2025-10-14"
_TRADES_FROM = "2025-10-31"
_FEED_FROM = "2025-11-08"
_LAST_STORED = "2025-11-12"
_LAST_DAY = "2025-11-15"

# Deliberately malformed vendor files.
_CSV_HEADER = "Datetime,Open,High,Low,Close,Volume"
_EDGE_CASE_CSV_TEXTS = (
    None,
    "",
    _CSV_HEADER,
    "\n\n",
    "Too many requests\nTry again later",
    f"{_CSV_HEADER},Stock Splits\r\n2025-11-03 09:30:00-05:00,1,2,0.5,1.5,100,0\r\n\r\n{_CSV_HEADER}\r\n",
    "close,DATETIME,close\n2.5,2025-11-03 14:30:00+00:00,x\nNaN,2025-11-03 09:35:00-05:00,",
    "Open,Close\n1,2\n",
    "\n".join(
        [
            _CSV_HEADER,
            "2025-11-03 09:40:00-05:00,1e2,.5,5.,-3,-7",
            "2025-11-03 09:40:00-05:00,,NaN,1,1,",
            "2025-02-30 09:45:00-05:00,1,1,1,1,1",
            "2025-11-03 24:00:00-05:00,1,1,1,1,1",
            "2025-11-03 09:45:00,1,1,1,1,1",
            "2025-11-03 09:50:00-05:00,1e999,1,1,1,1",
            "2025-11-03 09:55:00-05:00, 1,1,1,1,1",
            "2025-11-03 10:00:00-05:00,1d,inf,1,1,1",
            "2025-11-03 10:05:00-05:00,1,1,1,1,1.0",
            "2025-11-03 10:10:00-05:00,1,1,1,1,9223372036854775808",
            "2025-11-03 10:15:00-05:00,1,1,1,1,9223372036854775807",
            "2025-11-03 10:20:00-05:00,1,1,1,1,1,1",
            "2025-11-03 10:2",
        ]
    ),
)


def ny_time(text: str) -> dt.datetime:
    """Parse an ISO timestamp as New York local time and convert it to UTC."""
    return (
        dt.datetime.fromisoformat(text)
        .replace(tzinfo=NEW_YORK)
        .astimezone(dt.timezone.utc)
    )


def make_bar(
    time, close, *, symbol="A", volume=100, loaded="2026-06-01", **prices
) -> tuple:
    """Build a bronze row at a New York time. `open`, `high` and `low` default to the close."""
    ohlc = [prices.get(name, close) for name in ("open", "high", "low")] + [close]
    bar_time = ny_time(time) if isinstance(time, str) else time
    return (
        symbol,
        bar_time,
        *(v if v is None else float(v) for v in ohlc),
        volume,
        ny_time(loaded),
    )


def make_arrow_table(spec: TableSpec, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows, filling missing trailing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in spec.types.items()}
    )
    return pa.Table.from_pylist([dict(zip(spec.columns, row)) for row in rows], schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Sequence[tuple]) -> DataFrame:
    """Build a DataFrame from rows using the schema in `spec`."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def make_bronze_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a bronze DataFrame from rows created by `make_bar`."""
    return make_df(spark, schemas.BRONZE, rows)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for spec in INPUTS:
        arrow_table = make_arrow_table(spec, tables.get(spec.name, ()))
        pq.write_table(arrow_table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


class _EdgeCaseMarketGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def spoiled(self, value, *edge_cases):
        return self.random.choice(edge_cases) if self.random.random() < 0.04 else value

    def price(self, time: dt.datetime) -> float:
        raw_price = (
            20 + math.sin(time.timestamp() / 50_000) + self.random.gauss(0, 0.15)
        )
        return float(np.float32(round(raw_price, 2)))

    def values(self, time: dt.datetime, *edge_cases) -> tuple:
        open_, close = self.price(time), self.price(time)
        prices = (open_, max(open_, close) + 0.125, min(open_, close) - 0.125, close)
        volume = self.spoiled(self.random.randrange(1000), None, 0, -50, 10**9)
        return (
            *(self.spoiled(p, None, 0.0, -p, p * 16, *edge_cases) for p in prices),
            volume,
        )

    def times(self, activity: float, start: str, end: str) -> Iterator[dt.datetime]:
        for slot in range((ny_time(end) - ny_time(start)) // FIVE_MINUTES):
            if self.random.random() < activity:
                jitter = dt.timedelta(microseconds=self.spoiled(0, 1, 30_000_000))
                yield ny_time(start) + slot * FIVE_MINUTES + jitter

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[len(rows) // 3]] * 300
        )
        self.random.shuffle(rows)
        return rows

    def stored_bars(self, start: str, end: str) -> list[tuple]:
        rows = []
        for symbol, activity in _SYMBOL_ACTIVITY.items():
            for time in self.times(activity, start, end):
                for delay_days in self.spoiled([1], [1, 2], [1, 3, 9], [6]):
                    load_time = ny_time(
                        f"{time.date() + dt.timedelta(delay_days)} 03:30"
                    )
                    rows.append((symbol, time, *self.values(time), load_time))
        return self.with_copies(rows)

    def feed(self, bronze: list[tuple]) -> list[tuple]:
        bars = [row[:-1] for row in bronze if row[1] >= ny_time(_FEED_FROM)][:300]
        for symbol, activity in {**_SYMBOL_ACTIVITY, "NEW": 0.01}.items():
            start = "2025-09-01" if symbol == "NEW" else _FEED_FROM
            for time in self.times(activity, start, _LAST_DAY):
                for _ in range(self.random.choice([1, 1, 2, 3])):
                    bars.append(
                        (symbol, self.spoiled(time, None), *self.values(time, math.nan))
                    )
        fetch_times = [ny_time(f"2025-11-{day} 03:30") for day in (24, 25, 26)]
        return self.with_copies(
            [(n, *b, self.random.choice(fetch_times)) for n, b in enumerate(bars)]
        )

    def ticks(self) -> list[tuple]:
        trades = []
        for symbol, activity in {**_SYMBOL_ACTIVITY, "NO BARS": 0.02}.items():
            for start in self.times(2 * activity, _TRADES_FROM, "2025-11-05"):
                for _ in range(self.random.randrange(1, 8)):
                    time = start + dt.timedelta(seconds=60 * self.random.randrange(5))
                    reported_at = time + dt.timedelta(
                        seconds=self.spoiled(1, 0, 600, 601, 200_000)
                    )
                    price = self.spoiled(round(self.price(time), 2), None, 0.0, 300.0)
                    shares = self.spoiled(self.random.randrange(1, 500), None, 0, -5)
                    trade_symbol = self.spoiled(symbol, None)
                    trade_time = self.spoiled(time, None)
                    trades.append(
                        (
                            trade_symbol,
                            trade_time,
                            price,
                            shares,
                            self.spoiled("X", None),
                            reported_at,
                        )
                    )
        self.random.shuffle(trades)
        return self.with_copies([(n, *trade) for n, trade in enumerate(trades)])

    def quotes(self) -> list[tuple]:
        quotes = []
        for symbol, activity in _SYMBOL_ACTIVITY.items():
            for time in self.times(activity / 2, "2025-10-20", _LAST_STORED):
                for _ in range(self.random.choice([1, 1, 2])):
                    bid = round(self.price(time), 2)
                    bid_ask = self.spoiled(bid, None, 0.0), self.spoiled(
                        bid + 0.25, None, bid, 1.0
                    )
                    quotes.append(
                        (self.spoiled(symbol, None), self.spoiled(time, None), *bid_ask)
                    )
        self.random.shuffle(quotes)
        return self.with_copies([(n, *quote) for n, quote in enumerate(quotes)])

    def fees(self) -> Iterator[tuple]:
        for fee_id in range(60):
            date = dt.date.fromisoformat(_FIRST_DAY) + dt.timedelta(
                self.random.randrange(5, 25)
            )
            fee = self.random.choice([None, -1.0, 0.0, 0.004, 0.2])
            yield fee_id, self.random.choice(list(_SYMBOL_ACTIVITY)[:4]), date, fee

    def notices(self) -> Iterator[tuple]:
        for action_id in range(120):
            yield (
                action_id,
                self.random.choice(list(_SYMBOL_ACTIVITY)),
                dt.date.fromisoformat(_FIRST_DAY)
                + dt.timedelta(self.random.randrange(-2, 35)),
                self.random.choice([None, 0.0, 0.25]),
                self.random.choice([None, 0.0, -1.0, 0.5, 2.0]),
                ny_time(f"2025-10-0{self.random.randrange(1, 3)}"),
            )


def _generate_calendar() -> Iterator[tuple]:
    for offset in range(2, 27):
        date = dt.date.fromisoformat(_FIRST_DAY) + dt.timedelta(offset)
        if date.weekday() < 5 and offset != 9:
            yield date, ny_time(f"{date} 09:30"), ny_time(
                f"{date} {13 if offset == 10 else 16}:00"
            )


def write_edge_case_market(data_dir: Path, seed: int = 1) -> str:
    """Write input tables with nulls, zeros, duplicates, revisions, late data and symbol skew."""
    generator = _EdgeCaseMarketGenerator(seed)
    bronze = generator.stored_bars(_FIRST_DAY, _LAST_STORED)
    return write_tables(
        data_dir,
        bronze_bars=[
            *bronze,
            make_bar("2025-08-01 10:00", 5, symbol="STALE", loaded="2025-08-02"),
        ],
        legacy_bars=generator.stored_bars("2025-10-10", "2025-10-18"),
        feed_bars=generator.feed(bronze),
        feed_files=[
            (n, "ABC", ny_time(_LAST_DAY), text)
            for n, text in enumerate(_EDGE_CASE_CSV_TEXTS * 2)
        ],
        trade_ticks=generator.ticks(),
        corporate_actions=list(generator.notices()),
        quotes=generator.quotes(),
        borrow_fees=list(generator.fees()),
        watchlist=[
            ("HOT", " Énergie ", None),
            ("abc", "énergie", dt.date(2025, 11, 1)),
            ("ABC", "", dt.date(2030, 1, 1)),
            ("Ünï", None, None),
            ("UNSEEN", "Tech", None),
        ],
        trading_days=list(_generate_calendar()),
        gap_rules=[
            (1, None, None, None, None),
            (2, 2.0, 5.0, True, 1.2),
            (3, 5.0, 2.0, False, None),
            (4, -150.0, -0.5, None, 0.0),
            (5, 30.0, None, True, None),
            (6, 30.0, None, True, None),
        ],
    )

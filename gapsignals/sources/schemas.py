"""Schema definitions for every table that the jobs read or write."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.functions.clock import to_local_date

# The single partition value used by tables without a time column.
UNDATED_PARTITION = "all"


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and SQL types, primary key, and time column for partitioning.

    Only tables that are merged into, read by date or written by a stream need partitioning. The
    others perform better with a few large files.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def extended(self, name: str, **types: str) -> TableSpec:
        """Return a copy of this spec with a new name and any additional columns."""
        return replace(self, name=name, types={**self.types, **types})

    def partitioned_by(self, time_column: str | None) -> TableSpec:
        """Return a copy partitioned by the date of `time_column`, or unpartitioned if None."""
        return replace(self, time_column=time_column)

    def day(self) -> Column:
        """Return the partition date: the time column if it is a date, otherwise its UTC date."""
        is_date = self.types[self.time_column] == "date"
        return (
            F.col(self.time_column)
            if is_date
            else to_local_date(self.time_column, "UTC")
        )

    def is_on(self, days: Collection[str]) -> Column:
        """Build a predicate for the given partition dates that supports file skipping."""
        if not (days and self.time_column):
            return F.lit(UNDATED_PARTITION in days)
        time_column = self.time_column
        dtype = self.types[self.time_column]
        bounds = f"{dtype}('{min(days)} 00:00:00Z') AND {dtype}('{max(days)} 23:59:59.999999Z')"
        return F.expr(f"{time_column} BETWEEN {bounds}") & self.day().cast(
            "string"
        ).isin(list(days))

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in order. Raise if one is missing or has the wrong type."""
        actual_types = dict(rows.dtypes)
        errors = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in self.types.items()
            if actual_types.get(column) != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows if rows.columns == self.columns else rows.selectExpr(*self.columns)

    def of(self, spark: SparkSession, rows: Sequence[Sequence[object]]) -> DataFrame:
        """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
        if not rows:
            return self.empty(spark)
        return spark.createDataFrame(
            pa.table(list(map(list, zip(*rows))), self.columns), self.ddl
        )

    @property
    def empty_query(self) -> str:
        null_columns = [
            f"CAST(NULL AS {dtype}) AS {column}" for column, dtype in self.types.items()
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
        return spark.sql(self.empty_query)


PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_KEY = ("symbol", "bar_time")
DAY_KEY = ("symbol", "trading_date")
FETCH_KEY = ("symbol", "fetched_at")
LOAD_KEY = ("symbol", "load_time")

# Maps upper-case vendor column names to bar columns.
VENDOR_COLUMNS = {
    "DATETIME": "bar_time",
    "OPEN": "open_price",
    "HIGH": "high_price",
    "LOW": "low_price",
    "CLOSE": "close_price",
    "VOLUME": "volume",
}

# Averages and running sums rarely repeat, so they do not benefit from Parquet dictionary encoding.
HIGH_CARDINALITY_COLUMNS = ("sma_20", "vol_ma_20", "vwap_20", "daily_cumulative_vol")

_BAR_KEY_TYPES = {"symbol": "string", "bar_time": "timestamp"}
_DAY_KEY_TYPES = {"symbol": "string", "trading_date": "date"}

BARS = TableSpec(
    "bars",
    {**_BAR_KEY_TYPES, **dict.fromkeys(PRICE_COLUMNS, "double"), "volume": "bigint"},
    BAR_KEY,
)

# Inputs.

BRONZE = BARS.extended("bronze_bars", load_time="timestamp")
LEGACY_BRONZE = BARS.extended("legacy_bars", extracted_at="timestamp")
FEED = TableSpec(
    "feed_bars", {"row_id": "bigint", **BARS.types, "fetched_at": "timestamp"}
)
FEED_FILES = TableSpec(
    "feed_files",
    {
        "file_id": "bigint",
        "symbol": "string",
        "fetched_at": "timestamp",
        "csv_text": "string",
    },
)
TICKS = TableSpec(
    "trade_ticks",
    {
        "trade_id": "bigint",
        "symbol": "string",
        "trade_time": "timestamp",
        "price": "double",
        "shares": "bigint",
        "venue": "string",
        "reported_at": "timestamp",
    },
)
CORPORATE_ACTIONS = TableSpec(
    "corporate_actions",
    {
        "action_id": "bigint",
        "symbol": "string",
        "ex_date": "date",
        "dividend": "double",
        "split_ratio": "double",
        "published_at": "timestamp",
    },
)
QUOTES = TableSpec(
    "quotes",
    {
        "quote_id": "bigint",
        "symbol": "string",
        "quote_time": "timestamp",
        "bid": "double",
        "ask": "double",
    },
)
BORROW_FEES = TableSpec(
    "borrow_fees",
    {
        "fee_id": "bigint",
        "symbol": "string",
        "fee_date": "date",
        "daily_fee_pct": "double",
    },
)
WATCHLIST = TableSpec(
    "watchlist", {"symbol": "string", "sector": "string", "delisted_on": "date"}
)
TRADING_DAYS = TableSpec(
    "trading_days",
    {"trading_date": "date", "opens_at": "timestamp", "closes_at": "timestamp"},
)
GAP_RULES = TableSpec(
    "gap_rules",
    {
        "rule_id": "bigint",
        "min_gap_pct": "double",
        "max_gap_pct": "double",
        "needs_above_ma": "boolean",
        "min_volume_ratio": "double",
    },
)

# Bronze partitioned by date for merges, and bronze variants with lineage columns.

DATED_BRONZE = BRONZE.partitioned_by("bar_time")
FILE_BRONZE = BRONZE.extended("file_bars", file_id="bigint")
STREAMED_BRONZE = DATED_BRONZE.extended("streamed_bars", fetched_at="timestamp")
REPAIRED_BRONZE = BRONZE.extended("repaired_bars", removed_rows="bigint")
MERGED_BRONZE = DATED_BRONZE.extended("merged_bars", change_kind="string")
MIGRATED_BRONZE = BRONZE.extended("migrated_bars", origin="string")

# High-water mark and row count per symbol in a bronze table.
BRONZE_MARKS = TableSpec(
    "bronze_marks",
    {"symbol": "string", "high_water_mark": "timestamp", "row_count": "bigint"},
)

# Logs and quarantine tables.

QUARANTINED_BARS = BRONZE.extended("quarantined_bars", broken_rules="array<string>")
QUARANTINED_FEED = FEED.extended("quarantined_feed").partitioned_by("fetched_at")
LATE_TRADES = TableSpec("late_trades", TICKS.types, ("trade_id",), "reported_at")
QUARANTINED_LINES = TableSpec(
    "quarantined_lines", {"file_id": "bigint", "line_number": "int", "line": "string"}
)
LOAD_LOG = TableSpec(
    "load_log",
    {
        "symbol": "string",
        "fetched_at": "timestamp",
        "received_rows": "bigint",
        "mark_before": "timestamp",
        "appended_bars": "bigint",
        "mark_after": "timestamp",
    },
    FETCH_KEY,
)

# Derived layers.

SILVER = BARS.extended(
    "silver_bars",
    sma_20="double",
    vol_ma_20="double",
    vwap_20="double",
    daily_cumulative_vol="bigint",
    ema_20="double",
)
DAY_INDEX = TableSpec(
    "day_index", {"symbol": "string", "days": "map<date,bigint>"}, ("symbol",)
)
DAILY_CLOSES = TableSpec(
    "daily_closes",
    {**_DAY_KEY_TYPES, "regular_close": "double"},
    DAY_KEY,
    "trading_date",
)
DAILY = TableSpec(
    "daily_summary",
    {
        **_DAY_KEY_TYPES,
        "bar_count": "bigint",
        "pre_market_open": "double",
        "regular_close": "double",
        "daily_total_volume": "bigint",
        "daily_raw_vwap": "double",
        "rth_high": "double",
        "rth_low": "double",
    },
    DAY_KEY,
    "trading_date",
)
GOLD = TableSpec(
    "gold_gap_signals",
    {
        **_DAY_KEY_TYPES,
        "pre_market_open": "double",
        "prev_regular_close": "double",
        "gap_value": "double",
        "gap_percentage": "double",
        "sma_20_daily": "double",
        "is_above_ma_20": "int",
        "daily_trend": "string",
        "gap_filled_flag": "int",
        "prev_daily_vol_ma_20": "double",
        "prev_daily_vwap_20": "double",
    },
    DAY_KEY,
)

# Reports.

GAP_UP_SIGNALS = TableSpec(
    "gap_up_signals",
    {
        **_DAY_KEY_TYPES,
        "pre_market_open": "double",
        "prev_regular_close": "double",
        "gap_percentage": "double",
        "sma_20_daily": "double",
        "daily_total_volume": "bigint",
        "volume_ratio": "double",
        "gap_filled_flag": "int",
    },
    DAY_KEY,
)
OUTCOME_REPORT = TableSpec(
    "outcome_report",
    {
        **_BAR_KEY_TYPES,
        **dict.fromkeys(PRICE_COLUMNS, "decimal(18,2)"),
        "volume": "decimal(18,0)",
        "gap_pct": "decimal(18,2)",
        "sma_20_daily": "decimal(18,2)",
        "vol_ma_20_daily": "decimal(18,2)",
        "fill_ratio": "decimal(18,0)",
        "pct_of_gap_filled": "decimal(18,2)",
        "result": "string",
        "category_percentage": "decimal(18,2)",
    },
    BAR_KEY,
)
BAR_EXPORT = TableSpec(
    "bar_export", {**_BAR_KEY_TYPES, "line_number": "bigint", **BARS.types}, BAR_KEY
)

# Outputs and state of the streaming jobs.

TICK_BARS = BARS.extended("tick_bars", trade_count="bigint").partitioned_by("bar_time")
PENDING_TRADES = TICKS.extended("pending_trades", closed_until="timestamp")
BAR_EMA = TableSpec(
    "bar_ema",
    {
        **_BAR_KEY_TYPES,
        "bar_number": "bigint",
        "close_price": "double",
        "ema_20": "double",
    },
    BAR_KEY,
    "bar_time",
)
LAST_EMA = BAR_EMA.extended("last_ema").partitioned_by(None)
GAP_EXITS = TableSpec(
    "gap_exits",
    {
        **_BAR_KEY_TYPES,
        "gap_pct": "decimal(18,2)",
        "exit_price": "double",
        "pct_of_gap_filled": "double",
        "result": "string",
    },
    BAR_KEY,
    "bar_time",
)
RECENT_BARS = TableSpec(
    "recent_bars",
    {
        **_BAR_KEY_TYPES,
        "open_price": "double",
        "close_price": "double",
        "prev_close": "double",
    },
    BAR_KEY,
)
GAP_ALERTS = TableSpec(
    "gap_alerts",
    {
        **_DAY_KEY_TYPES,
        "trade_id": "bigint",
        "trade_time": "timestamp",
        "price": "double",
        "prev_regular_close": "double",
        "gap_percentage": "double",
        "signal": "string",
    },
    DAY_KEY,
    "trading_date",
)
DECIDED_DAYS = TableSpec("decided_days", _DAY_KEY_TYPES, DAY_KEY, "trading_date")
SESSION_BOARD = TableSpec(
    "session_board",
    {
        **_DAY_KEY_TYPES,
        "day_phase": "string",
        "trade_count": "bigint",
        "volume": "bigint",
        "vwap": "double",
        "high_price": "double",
        "low_price": "double",
        "last_price": "double",
        "last_trade": "struct<trade_time:timestamp,trade_id:bigint>",
    },
    (*DAY_KEY, "day_phase"),
    "trading_date",
)
RECENT_TRADES = TableSpec(
    "recent_trades", {"trade_id": "bigint", "reported_at": "timestamp"}
)

# Trained models.

MODEL = TableSpec("model", {"term": "string", "value": "double"}, ("term",))

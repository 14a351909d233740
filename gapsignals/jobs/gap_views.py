"""Persistent catalog views of bar gaps and gap fills that always reflect the latest load.

For an unskewed symbol, deduplication and the window functions share one shuffle and one sort. The
view counts rows per symbol at query time and processes hot symbols in stages to bound the window
partition size: by second, then by day, then by symbol. Each stage resolves the bars whose window
frame fits within one time bucket. Only the bars at each bucket's boundaries are needed in the
coarser partitions of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapsignals.functions.clock import (
    DAY,
    HOUR,
    SECOND,
    to_local_date,
    local_timestamp_sql,
)
from gapsignals.functions.gaps import BAR_GAP_THRESHOLD_PCT, FILL_LABELS, FILL_RATIO
from gapsignals.operators import skew
from gapsignals.operators.bar_gaps import is_large_gap
from gapsignals.operators.indicators import WINDOW_BARS
from gapsignals.sources import catalog
from gapsignals.sources.schemas import BAR_KEY
from gapsignals.sources.table import Table

GAPS_VIEW = "bar_gaps"
FILLS_VIEW = "gap_fill_results"

_BAR_COLUMNS_SQL = "symbol, bar_time, open_price, close_price, volume"

_PREV_CLOSE_SQL = "lag(close_price) OVER in_order"
_MOVING_AVERAGE_SQL = """coalesce(
    try_divide(sum(close_price * volume) OVER recent, sum(volume) OVER recent),
    avg(close_price) OVER recent)"""


def _window_clause(partition_keys: str) -> str:
    ordered_window = f"PARTITION BY {partition_keys} ORDER BY bar_time"
    rolling_window = f"{ordered_window} ROWS {WINDOW_BARS - 1} PRECEDING"
    return f"WINDOW in_order AS ({ordered_window}), recent AS ({rolling_window})"


def _frame_stage_query(source: str, bucket_micros: int | None) -> str:
    """Build the query for one stage, computing window values for bars with a complete frame.

    Interior bars that no later frame needs are salted by second, using the `parked` column.
    """
    micros = "unix_micros(bar_time)"
    partition_keys = (
        f"symbol, parked, {micros} div {bucket_micros}"
        if bucket_micros
        else "symbol, parked"
    )
    is_complete = (
        f"row_number() OVER in_order >= {WINDOW_BARS}" if bucket_micros else "true"
    )
    is_interior = (
        f"{is_complete} AND lead(bar_time, {WINDOW_BARS - 1}) OVER in_order IS NOT NULL"
    )
    return f"""
        SELECT {_BAR_COLUMNS_SQL},
            CASE WHEN settled THEN prev_close WHEN {is_complete} THEN {_PREV_CLOSE_SQL} END prev_close,
            CASE WHEN settled THEN average WHEN {is_complete} THEN {_MOVING_AVERAGE_SQL} END average,
            settled OR {is_complete} AS settled,
            coalesce(parked, IF({is_interior}, {micros} div {SECOND}, NULL)) AS parked
        FROM {source}
        {_window_clause(partition_keys)}"""


def _hot_frames_query(source: str) -> str:
    """Build a skew-tolerant query that deduplicates bars and adds `prev_close` and `average`."""
    return f"""
        WITH versions AS (
            SELECT *, row_number() OVER (PARTITION BY symbol, bar_time ORDER BY load_time DESC) age
            FROM {source}
        ), bars AS (
            SELECT {_BAR_COLUMNS_SQL}, double(NULL) AS prev_close, double(NULL) AS average,
                false AS settled, bigint(NULL) AS parked
            FROM versions WHERE age = 1
        ), by_second AS ({_frame_stage_query("bars", SECOND)}
        ), by_day AS ({_frame_stage_query("by_second", DAY)}
        ), by_symbol AS ({_frame_stage_query("by_day", None)})
        SELECT {_BAR_COLUMNS_SQL}, prev_close, average FROM by_symbol"""


def _unskewed_frames_query(source: str) -> str:
    """Build the single-shuffle version of `_hot_frames_query` for symbols that fit in one task."""
    return f"""
        WITH versions AS (
            SELECT *,
                row_number() OVER loads > 1 AND lag(bar_time) OVER loads <=> bar_time AS repeats
            FROM {source}
            WINDOW loads AS (PARTITION BY symbol ORDER BY bar_time, load_time DESC)
        )
        SELECT {_BAR_COLUMNS_SQL}, {_PREV_CLOSE_SQL} AS prev_close, {_MOVING_AVERAGE_SQL} AS average
        FROM versions WHERE NOT repeats
        {_window_clause("symbol")}"""


def _bar_gaps_query(bronze_view: str) -> str:
    """Build the bar gaps query, processing hot and unskewed symbols separately.

    The LIMIT caps the broadcast size. Any symbol it excludes has less than one task's share of rows.
    """
    return f"""
        WITH hot AS (
            SELECT symbol AS hot_symbol, count(*) AS row_count FROM {bronze_view}
            GROUP BY symbol HAVING row_count > {skew.MIN_HOT_ROWS}
            ORDER BY row_count DESC, hot_symbol LIMIT {skew.MAX_TASKS}
        ), usual_rows AS (
            SELECT /*+ BROADCAST(hot) */ * FROM {bronze_view} ANTI JOIN hot ON symbol <=> hot_symbol
        ), hot_rows AS (
            SELECT /*+ BROADCAST(hot) */ * FROM {bronze_view} SEMI JOIN hot ON symbol <=> hot_symbol
        ), frames AS (
            ({_unskewed_frames_query("usual_rows")}) UNION ALL ({_hot_frames_query("hot_rows")})
        )
        SELECT symbol, bar_time, {local_timestamp_sql("bar_time")} AS ny_time, open_price, close_price,
            try_cast(prev_close AS DECIMAL(18, 2)) AS prev_candle_close,
            try_cast(average AS DECIMAL(18, 2)) AS hybrid_vma_20,
            try_cast(prev_close - open_price AS DECIMAL(18, 2)) AS gap_size,
            try_cast(try_divide(prev_close - open_price, prev_close) * 100 AS DECIMAL(18, 2))
                AS gap_pct
        FROM frames"""


def _fill_results_query(gaps_view: str) -> str:
    """Build the query that classifies each large gap by the closing price one hour later.

    Bars a whole number of hours apart share a window partition, so the date range bounds its size.
    Bars are repartitioned for this window so that one task does not hold both its sort and the gaps
    view's sort. A bar without a large gap can only be an exit, so only its close price is shuffled.
    Outcome percentages are joined back by day.
    """
    full, partial, failed = FILL_LABELS
    is_large = f"abs(gap_pct) > {BAR_GAP_THRESHOLD_PCT}"
    partition_keys = f"symbol, pmod(unix_micros(bar_time), {HOUR})"
    return f"""
        WITH bars AS (
            SELECT symbol, bar_time, ny_time, close_price,
                IF({is_large}, gap_pct, NULL) AS gap_pct,
                IF({is_large}, open_price, NULL) AS open_price,
                IF({is_large}, prev_candle_close, NULL) AS prev_candle_close
            FROM {gaps_view}
            DISTRIBUTE BY {partition_keys}
        ), exits AS (
            SELECT *, count(*) OVER later > 0 AS has_exit, max(close_price) OVER later AS exit_price
            FROM bars
            WINDOW later AS (
                PARTITION BY {partition_keys}
                ORDER BY unix_micros(bar_time) RANGE BETWEEN {HOUR} FOLLOWING AND {HOUR} FOLLOWING)
        ), outcomes AS (
            SELECT *, unix_micros(bar_time) div {DAY} AS day,
                {FILL_RATIO} * 100 AS pct_of_gap_filled,
                CASE WHEN {FILL_RATIO} >= 1 THEN '{full}' WHEN {FILL_RATIO} > 0 THEN '{partial}'
                    ELSE '{failed}' END AS result
            FROM exits
            WHERE has_exit AND {is_large}
        ), shares AS (
            SELECT symbol, day, result,
                CAST(sum(count(*)) OVER (PARTITION BY symbol, result) AS DECIMAL(18, 0)) * 100
                    / sum(count(*)) OVER (PARTITION BY symbol) AS share
            FROM outcomes
            GROUP BY symbol, day, result
        )
        SELECT symbol, bar_time, ny_time AS gap_time, gap_pct, exit_price, pct_of_gap_filled,
            result, CAST(share AS DECIMAL(18, 2)) AS category_percentage
        FROM outcomes LEFT JOIN shares USING (symbol, day, result)"""


def publish_gap_views(
    bronze: Table, namespace: str, location: str | None = None
) -> None:
    """Create or replace the bronze, bar gap and gap fill views. They are not materialized."""
    spark = bronze.spark
    bronze_name = bronze.layout.name
    catalog.create_namespace(spark, namespace, location)
    catalog.register_view(bronze, namespace, bronze_name)
    gaps_query = _bar_gaps_query(catalog.qualify_name(namespace, bronze_name))
    catalog.create_view(spark, namespace, GAPS_VIEW, gaps_query)
    fills_query = _fill_results_query(catalog.qualify_name(namespace, GAPS_VIEW))
    catalog.create_view(spark, namespace, FILLS_VIEW, fills_query)


def count_daily_gaps(spark: SparkSession, namespace: str) -> DataFrame:
    """Count bars, large gaps and fill outcomes in the published views by symbol and date."""
    gaps, fills = (
        spark.table(catalog.qualify_name(namespace, v)) for v in (GAPS_VIEW, FILLS_VIEW)
    )
    bars = gaps.select(*BAR_KEY, is_large_gap().alias("is_gap"))
    combined = bars.unionByName(
        fills.select(*BAR_KEY, "result"), allowMissingColumns=True
    )
    outcomes = zip(("full_count", "partial_count", "failed_count"), FILL_LABELS)
    return combined.groupBy(
        "symbol", to_local_date("bar_time").alias("trading_date")
    ).agg(
        F.count_if(F.isnull("result")).alias("bar_count"),
        F.count_if("is_gap").alias("gap_count"),
        *(F.count_if(F.col("result") == label).alias(name) for name, label in outcomes),
    )
